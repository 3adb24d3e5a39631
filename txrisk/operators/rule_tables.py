"""Table-driven scoring policies, stored as one row per rule so that adding a rule needs no code change.

A rule fires when all its non-null conditions hold: ``amount_above``, ``hour_below``,
``category`` and ``payment_method``. A small rule table is compiled into column expressions,
which avoids a shuffle. A larger one is joined to the transactions instead.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txrisk.operators.labels import with_fraud_label
from txrisk.operators.scoring import (
    DEFAULT_POLICY,
    LABEL_SEPARATOR,
    Policy,
    Rule,
    sql_string_literal,
)
from txrisk.operators.skew import SALT_COLUMN, compute_salt

MAX_COMPILED_RULES = 200
LIVE_POLICY = "live"

_SCORES_TYPE = (
    "array<struct<policy_name: string, risk_score: int, triggered_rules: string>>"
)


def _compile_rule(row: Row) -> Rule:
    predicate_builders = {
        "amount_above": lambda limit: f"amount > double('{limit!r}')",
        "hour_below": lambda limit: f"hour < {limit}",
        "category": lambda value: f"category = {sql_string_literal(value)}",
        "payment_method": lambda value: f"payment_method = {sql_string_literal(value)}",
    }
    condition = " AND ".join(
        build(row[name])
        for name, build in predicate_builders.items()
        if row[name] is not None
    )
    return Rule(f"rule_{row.rule_id}", row.rule_label, condition or "true", row.points)


def compile_policies(
    rules: DataFrame, max_rules: int = MAX_COMPILED_RULES
) -> dict[str, Policy] | None:
    """Compile the rule table into policies keyed by name, or return None if it exceeds ``max_rules`` rules."""
    rows = rules.take(max_rules + 1)
    if len(rows) > max_rules:
        return None
    rules_by_policy = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rule_id):
        rules_by_policy[row.policy_name].append(_compile_rule(row))
    return {
        name: Policy(tuple(compiled_rules))
        for name, compiled_rules in rules_by_policy.items()
    }


def _score_by_expression(
    transactions: DataFrame, policies: dict[str, Policy], keep: Sequence[str]
) -> DataFrame:
    scores = [
        F.struct(
            F.lit(name),
            policy.risk_score(),
            F.when(policy.is_alert(), policy.triggered_rules()),
        )
        for name, policy in policies.items()
    ]
    return transactions.select(
        "record_id", *keep, F.array(*scores).cast(_SCORES_TYPE).alias("scores")
    )


def _score_by_join(
    transactions: DataFrame, rules: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score transactions with a salted join on category and payment method, where null in a rule is a wildcard."""
    # Add an unconditional zero-point rule so that every transaction gets a row for every policy.
    catch_all_rules = (
        rules.select("policy_name").distinct().withColumn("points", F.lit(0))
    )
    rules = rules.unionByName(catch_all_rules, allowMissingColumns=True)
    rules = rules.withColumn("asked", F.struct("category", "payment_method")).drop(
        "category", "payment_method"
    )
    salted_transactions = (
        transactions.withColumn(
            "category", F.explode(F.expr("array_distinct(array(NULL, category))"))
        )
        .withColumn(
            "payment_method",
            F.explode(F.expr("array_distinct(array(NULL, payment_method))")),
        )
        .select(
            "record_id",
            *keep,
            "amount",
            "hour",
            F.struct("category", "payment_method").alias("asked"),
        )
        .withColumn(SALT_COLUMN, compute_salt(transactions, ["record_id"]))
    )
    salted_rules = (
        salted_transactions.select("asked", SALT_COLUMN).distinct().join(rules, "asked")
    )
    rule_matches = salted_transactions.join(
        salted_rules, ["asked", SALT_COLUMN]
    ).filter(
        "(amount_above IS NULL OR amount > amount_above) AND (hour_below IS NULL OR hour < hour_below)"
    )
    labels = F.sort_array(
        F.collect_list(F.when(F.col("points") > 0, F.struct("rule_id", "rule_label")))
    )
    return (
        rule_matches.groupBy("record_id", *keep, "policy_name")
        .agg(
            F.sum("points").cast("int").alias("risk_score"),
            F.array_join(labels.getField("rule_label"), LABEL_SEPARATOR).alias(
                "triggered_rules"
            ),
        )
        .groupBy("record_id", *keep)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("policy_name", "risk_score", "triggered_rules"))
            ).alias("scores")
        )
    )


def score_with_policies(
    transactions: DataFrame,
    rules: DataFrame,
    keep: Sequence[str] = (),
    max_compiled: int = MAX_COMPILED_RULES,
) -> DataFrame:
    """Return ``record_id``, the ``keep`` columns and a ``scores`` array with one entry per policy.

    ``triggered_rules`` is only guaranteed for alerts, since concatenating labels costs more than scoring.
    """
    policies = compile_policies(rules, max_compiled)
    if policies is None:
        return _score_by_join(transactions, rules, keep)
    return _score_by_expression(transactions, policies, keep)


def score_with_rule_table(
    transactions: DataFrame, rules: DataFrame, max_compiled: int = MAX_COMPILED_RULES
) -> DataFrame:
    """Return one row for each policy and transaction whose score reaches the alert threshold."""
    scores = score_with_policies(transactions, rules, max_compiled=max_compiled).select(
        "record_id", F.inline_outer("scores")
    )
    return scores.filter(F.col("risk_score") >= DEFAULT_POLICY.threshold).select(
        "policy_name",
        "record_id",
        "risk_score",
        DEFAULT_POLICY.risk_level().alias("risk_level"),
        "triggered_rules",
    )


def policy_change_impact(
    transactions: DataFrame,
    rules: DataFrame,
    chargebacks: DataFrame,
    live: str = LIVE_POLICY,
    max_compiled: int = MAX_COMPILED_RULES,
) -> DataFrame:
    """Count transactions and frauds by candidate policy, ``live`` risk level and candidate risk level.

    Transactions with identical scores under every policy are pre-aggregated, so exploding by
    policy expands only a few aggregate rows rather than the full table.
    """
    scored = score_with_policies(
        with_fraud_label(transactions, chargebacks), rules, ["is_fraud"], max_compiled
    )
    score_counts = scored.groupBy("scores").agg(
        F.count("*").alias("n_transactions"), F.count_if("is_fraud").alias("n_fraud")
    )
    live_score = F.get(
        F.filter("scores", lambda score: score.policy_name == live), 0
    ).risk_score
    return (
        score_counts.withColumn("live_score", F.coalesce(live_score, F.lit(0)))
        .select("live_score", "n_transactions", "n_fraud", F.inline_outer("scores"))
        .filter(F.col("policy_name") != live)
        .groupBy(
            "policy_name",
            DEFAULT_POLICY.risk_level("live_score").alias("live_level"),
            DEFAULT_POLICY.risk_level("risk_score").alias("new_level"),
        )
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("n_fraud").alias("n_fraud"),
        )
    )
