"""Backtest the fraud rules and evaluate alternative thresholds, limits and rules.

Each function takes transactions and the chargebacks that label them. Only a few narrow
columns go through the label join, and rows are aggregated to counts immediately after it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import finite_or_null, is_finite, sum_or_zero
from txrisk.operators import behaviour
from txrisk.operators.frames import explode_rows, union_all
from txrisk.operators.labels import with_fraud_label
from txrisk.operators.ordered import compute_range_bounds, running_totals
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, flag_suspicious
from txrisk.session import checkpoint, run_in_parallel
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint

CANDIDATE_LIMITS = (500, 1000, 1500, 2000, 2500, 3000)


def count_frauds(
    df: DataFrame, chargebacks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count transactions (``n``) and frauds (``n_fraud``), grouped by ``keys``."""
    labelled_df = with_fraud_label(df.select("record_id", *keys), chargebacks)
    return labelled_df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if("is_fraud").alias("n_fraud")
    )


def count_rule_patterns(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run :func:`count_frauds` per combination of fired rules (one flag per rule) and ``risk_score``."""
    rule_flags = {rule.name: rule.fires() for rule in policy.rules}
    scored_df = transactions.withColumns(
        {**rule_flags, "risk_score": policy.risk_score()}
    )
    return count_frauds(scored_df, chargebacks, [*rule_flags, "risk_score"])


def _total(column: str, condition: str) -> Column:
    return F.expr(f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)")


def threshold_sweep(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute alert volume, frauds caught and missed, precision and recall at every possible threshold."""
    score_counts = count_frauds(
        transactions.withColumn("risk_score", policy.risk_score()),
        chargebacks,
        ["risk_score"],
    )
    threshold_metrics = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            _total("n", f"risk_score >= {threshold}").alias("n_alerts"),
            _total("n_fraud", f"risk_score >= {threshold}").alias("n_caught"),
            _total("n_fraud", f"risk_score < {threshold}").alias("n_missed"),
        )
        for threshold in range(1, policy.highest_score + 1)
    ]
    return (
        score_counts.agg(F.array(*threshold_metrics).alias("sweep"))
        .select(F.inline("sweep"))
        .selectExpr(
            "*",
            "try_divide(n_caught, n_alerts) AS alert_precision",
            "try_divide(n_caught, n_caught + n_missed) AS alert_recall",
        )
    )


def rule_effectiveness(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count how often each rule fires and how many alerts would fall below the threshold without it."""
    rule_metrics = []
    for rule in policy.rules:
        is_decisive = f"{rule.name} AND risk_score BETWEEN {policy.threshold} AND {policy.threshold + rule.points - 1}"
        rule_metrics.append(
            F.struct(
                F.lit(rule.label).alias("rule_label"),
                _total("n", rule.name).alias("n_fired"),
                _total("n_fraud", rule.name).alias("n_fired_fraud"),
                _total("n", is_decisive).alias("n_decisive"),
                _total("n_fraud", is_decisive).alias("n_decisive_fraud"),
            )
        )
    pattern_counts = count_rule_patterns(transactions, chargebacks, policy)
    return pattern_counts.agg(F.array(*rule_metrics).alias("rules")).select(
        F.inline("rules")
    )


def evaluate_flags(
    flagged_by_rule: Mapping[str, DataFrame],
    alert_status_df: DataFrame,
    chargebacks: DataFrame,
) -> DataFrame:
    """Count the frauds among each rule's flagged ``record_id`` values and its gain over the current alerts.

    ``alert_status_df`` provides ``is_alert`` for each transaction. ``n_added`` counts flagged rows that
    raise no alert, and ``n_added_caught`` the frauds among them. A rule that flags nothing gets zero counts.
    """
    flagged_df = union_all(
        df.select(F.lit(name).alias("rule"), "record_id")
        for name, df in flagged_by_rule.items()
    )
    joined_df = flagged_df.join(
        alert_status_df.select("record_id", "is_alert"), "record_id"
    )
    zero_counts = alert_status_df.sparkSession.range(1).select(
        explode_rows({"rule": name, "n": 0, "n_fraud": 0} for name in flagged_by_rule)
    )
    return (
        union_all(
            [count_frauds(joined_df, chargebacks, ["rule", "is_alert"]), zero_counts]
        )
        .groupBy("rule")
        .agg(
            F.sum("n").alias("n_flagged"),
            F.sum("n_fraud").alias("n_caught"),
            _total("n", "NOT is_alert").alias("n_added"),
            _total("n_fraud", "NOT is_alert").alias("n_added_caught"),
        )
        .withColumn("added_precision", F.try_divide("n_added_caught", "n_added"))
    )


def behaviour_rule_backtest(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run :func:`evaluate_flags` for every behaviour rule that flags transactions.

    The rules share one checkpointed timeline. Only the split payment rule rescans the source,
    because it compares all fields.
    """
    columns = (
        "record_id",
        "user_id",
        "store",
        "amount",
        "timestamp",
        "received_at",
        policy.is_alert().alias("is_alert"),
    )
    timeline = checkpoint(
        transactions.filter(F.col("user_id").isNotNull()).select(*columns)
    )
    rules = {
        "velocity_rule": lambda: behaviour.velocity_rule(timeline),
        "unusual_amount_rule": lambda: behaviour.unusual_amount_rule(timeline),
        "split_payment_rule": lambda: behaviour.find_split_payment_transactions(
            transactions
        ),
        "store_hopping_rule": lambda: behaviour.store_hopping_rule(timeline),
        "new_store_rule": lambda: behaviour.new_store_rule(timeline),
    }
    flagged_dfs = run_in_parallel(
        transactions.sparkSession, lambda run_rule: run_rule(), rules.values()
    )
    return evaluate_flags(dict(zip(rules, flagged_dfs)), timeline, chargebacks)


def screen_versus_score(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cross-tabulate the publisher's pre-screen against the full score, with fraud counts and amounts."""
    flagged_df = flag_suspicious(transactions).withColumn("is_alert", policy.is_alert())
    return (
        with_fraud_label(flagged_df, chargebacks)
        .groupBy("is_suspicious", "is_alert")
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if("is_fraud").alias("n_fraud"),
            sum_or_zero(F.when(F.col("is_fraud"), finite_or_null("amount"))).alias(
                "fraud_amount"
            ),
        )
    )


def amount_limit_tuning(transactions: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Find the amount limit with the best F1 score for each category; ties go to the highest limit.

    All distinct amounts are evaluated at once, using running totals of the per-amount counts.
    """
    valid_df = transactions.filter(is_finite("amount") & F.col("category").isNotNull())
    counts = checkpoint(count_frauds(valid_df, chargebacks, ["category", "amount"]))
    candidates = running_totals(
        counts,
        ["category"],
        "amount",
        ["n", "n_fraud"],
        compute_range_bounds(counts, "amount"),
        F.col("n_fraud_total") > 0,
    ).selectExpr(
        "category",
        "amount AS amount_limit",
        "n_total - n_upto AS n_flagged",
        "n_fraud_total - n_fraud_upto AS n_caught",
        "n_fraud_total AS n_fraud",
    )
    columns = ["amount_limit", "n_flagged", "n_caught", "n_fraud"]
    best_candidate = F.max(
        F.struct(F.expr("2 * n_caught / (n_flagged + n_fraud) AS f1"), *columns)
    )
    best_limits = (
        candidates.groupBy("category")
        .agg(best_candidate.alias("best"))
        .select("category", "best.*")
    )
    return best_limits.select("category", *columns, "f1")


def candidate_rule_search(
    transactions: DataFrame,
    chargebacks: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    limits: Sequence[int] = CANDIDATE_LIMITS,
) -> DataFrame:
    """Rank simple rules by F1 score on the transactions that currently raise no alert.

    A candidate combines an amount limit, a category and a payment method; null means that the
    condition is unused. Rows are pre-aggregated by amount band, category and payment method,
    and only those counts are exploded to the candidates they match.
    """
    limits = sorted(limits)
    amount_band = F.expr(" + ".join(f"if(amount > {limit}, 1, 0)" for limit in limits))
    unalerted_df = transactions.filter(~policy.is_alert()).withColumn(
        "band", amount_band
    )
    counts = checkpoint(
        count_frauds(unalerted_df, chargebacks, ["band", "category", "payment_method"])
    )
    condition_columns = ["amount_above", "category", "payment_method"]
    candidates = (
        counts.withColumn(
            "amount_above",
            F.explode(F.slice(F.lit([None, *limits]), 1, F.col("band") + 1)),
        )
        .withColumn(
            "category", F.explode(F.expr("array_distinct(array(NULL, category))"))
        )
        .withColumn(
            "payment_method",
            F.explode(F.expr("array_distinct(array(NULL, payment_method))")),
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in condition_columns))
        .groupBy(*condition_columns)
        .agg(F.sum("n").alias("n_flagged"), F.sum("n_fraud").alias("n_caught"))
        .filter("n_caught > 0")
    )
    total_frauds = counts.agg(F.sum("n_fraud")).scalar()
    candidates = checkpoint(
        candidates.withColumn(
            "f1", 2 * F.col("n_caught") / (F.col("n_flagged") + total_frauds)
        )
    )
    f1_counts = candidates.groupBy("f1").agg(F.count("*").alias("n"))
    ranks = running_totals(
        f1_counts, [], "f1", ["n"], compute_range_bounds(candidates, "f1")
    )
    ranks = ranks.selectExpr("f1", "int(n_total - n_upto + 1) AS rank_no")
    return lookup(candidates, ranks, ["f1"], condition_columns).select(
        *candidates.columns, "rank_no"
    )
