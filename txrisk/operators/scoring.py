"""Rule-based risk scoring. Each row is scored independently, so batch and streaming jobs share this code."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import ALERT_FIELDS

# Business parameters for the default rules.
HIGH_AMOUNT = 3000
ELEVATED_AMOUNT = 1000
NIGHT_END_HOUR = 6
ELECTRONICS = "elektronika"

LABEL_SEPARATOR = ", "


@dataclass(frozen=True)
class Rule:
    """A scoring rule that adds ``points`` to a transaction's score when the SQL ``condition`` is true.

    Null values never match a condition, and a NaN amount compares greater than every limit.
    """

    name: str
    label: str
    condition: str
    points: int

    @property
    def points_sql(self) -> str:
        return f"if({self.condition}, {self.points}, 0)"

    def fires(self) -> Column:
        """Return whether the condition is true; never null."""
        return F.expr(f"coalesce({self.condition}, false)")

    def earned(self) -> Column:
        """Return the rule's points if it fires, otherwise 0."""
        return F.expr(self.points_sql)


rule_high_amount = Rule("rule_high_amount", "HIGH_AMOUNT", f"amount > {HIGH_AMOUNT}", 2)
rule_electronics = Rule(
    "rule_electronics", "ELECTRONICS", f"category = '{ELECTRONICS}'", 1
)
rule_night = Rule("rule_night", "NIGHT_TX", f"hour < {NIGHT_END_HOUR}", 2)
rule_electronics_high = Rule(
    "rule_electronics_high",
    "ELEC+HIGH_AMT",
    f"category = '{ELECTRONICS}' AND amount > {ELEVATED_AMOUNT}",
    1,
)


@dataclass(frozen=True)
class Policy:
    """A scoring policy: ordered rules, an alert threshold and risk level bands.

    The score, risk level and triggered rules all derive from the policy, so adding a rule takes a single entry.
    """

    rules: tuple[Rule, ...] = (
        rule_high_amount,
        rule_electronics,
        rule_night,
        rule_electronics_high,
    )
    threshold: int = 3
    bands: tuple[tuple[str, int], ...] = (("CRITICAL", 5), ("HIGH", 3), ("MEDIUM", 1))
    lowest_level: str = "LOW"

    @property
    def highest_score(self) -> int:
        return sum(rule.points for rule in self.rules if rule.points > 0)

    def risk_score(self) -> Column:
        """Return the total points of all rules that fire; never null."""
        return F.expr(" + ".join(rule.points_sql for rule in self.rules) or "0")

    def is_alert(self) -> Column:
        """Return whether the score reaches the alert threshold; never null."""
        return self.risk_score() >= self.threshold

    def risk_level(self, score_col: str = "risk_score") -> Column:
        """Return the name of the highest band that the score in ``score_col`` reaches."""
        bands = sorted(self.bands, key=lambda band: band[1], reverse=True)
        branches = " ".join(
            f"WHEN {score_col} >= {min_score} THEN {sql_string_literal(level)}"
            for level, min_score in bands
        )
        return F.expr(
            f"CASE {branches} ELSE {sql_string_literal(self.lowest_level)} END"
        )

    def triggered_rules(self) -> Column:
        """Concatenate the labels of fired rules with positive points, in rule order; empty if there are none."""
        labels = [
            f"if({rule.condition}, {sql_string_literal(rule.label)}, NULL)"
            for rule in self.rules
            if rule.points > 0
        ]
        return F.expr(
            f"concat_ws({', '.join([sql_string_literal(LABEL_SEPARATOR), *labels])})"
        )


DEFAULT_POLICY = Policy()


def sql_string_literal(text: str) -> str:
    """Encode ``text`` as a SQL string constant. Hex encoding avoids escaping, regardless of parser settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def with_score(transactions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``risk_score``, ``risk_level``, ``triggered_rules`` and ``is_alert``."""
    return transactions.withColumn("risk_score", policy.risk_score()).withColumns(
        {
            "risk_level": policy.risk_level(),
            "triggered_rules": policy.triggered_rules(),
            "is_alert": F.col("risk_score") >= policy.threshold,
        }
    )


def score_transactions(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add a points column for each rule, followed by the columns of :func:`with_score`."""
    return with_score(
        transactions.withColumns({rule.name: rule.earned() for rule in policy.rules}),
        policy,
    )


def filter_alerts(
    scored: DataFrame, threshold: int = DEFAULT_POLICY.threshold
) -> DataFrame:
    """Return the rows whose ``risk_score`` is at least ``threshold``."""
    return scored.filter(F.col("risk_score") >= threshold)


def score_and_filter_alerts(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score transactions and return only the alerts, preserving all input columns."""
    return filter_alerts(with_score(transactions, policy), policy.threshold)


def with_processed_at(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processed_at``, which defaults to the start time of the query or micro-batch."""
    return df.withColumn(
        "processed_at", F.current_timestamp() if clock is None else clock
    )


def select_alert_columns(alerts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the twelve columns of the alert schema, followed by the ``keep`` columns."""
    return alerts.select(*ALERT_FIELDS, *keep)


def build_alerts(
    transactions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keep: Sequence[str] = (),
    clock: Column | None = None,
) -> DataFrame:
    """Build alert records from transactions in a single stage, using only narrow transformations."""
    return select_alert_columns(
        with_processed_at(score_and_filter_alerts(transactions, policy), clock), keep
    )


def flag_suspicious(transactions: DataFrame) -> DataFrame:
    """Add ``is_suspicious``, the publisher's pre-screening flag for high-amount or night-time transactions.

    The flag is broader than an alert, because either condition alone scores only 2.
    """
    return transactions.withColumn(
        "is_suspicious", rule_high_amount.fires() | rule_night.fires()
    )
