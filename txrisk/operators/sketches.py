"""Approximate aggregations using mergeable sketches: one pass over the data, then a two-level sketch merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import truncate_to_day
from txrisk.operators.skew import tree_aggregation_key


def approx_amount_quantiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per category with a KLL sketch. Each result is an observed amount.

    Results are exact for up to ``accuracy`` amounts (at most 65,535). Beyond that the sketch samples
    randomly, and the rank error is below 3n/``accuracy`` with 99% confidence.
    """
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    return (
        transactions.filter(is_finite("amount") & F.col("category").isNotNull())
        .groupBy("category", tree_aggregation_key(transactions))
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("amount", accuracy).alias("sketch"),
        )
        .groupBy("category")
        .agg(
            F.sum("n").alias("n_amounts"),
            F.kll_merge_agg_double("sketch", accuracy).alias("sketch"),
        )
        .withColumn(
            "amounts", F.kll_sketch_get_quantile_double("sketch", probabilities)
        )
        .select(
            "category", "n_amounts", F.posexplode("amounts").alias("place", "amount")
        )
        .select(
            "category",
            F.get(F.lit(list(percentiles)), "place").alias("percentile"),
            "n_amounts",
            "amount",
        )
    )


def approx_alerted_users(
    alerts: DataFrame, window_days: int = 7, precision: int = 15
) -> DataFrame:
    """Estimate distinct alerted users per processing day and over the trailing ``window_days`` with HyperLogLog.

    Each window is the union of its daily sketches. The default precision has a standard error of 0.6%.
    """
    daily_sketches = (
        alerts.dropna(subset=["user_id", "processed_at"])
        .groupBy(
            truncate_to_day("processed_at").alias("processed_day"),
            tree_aggregation_key(alerts),
        )
        # Hash the IDs because the sketch ignores empty strings, which are valid user IDs.
        .agg(
            F.count("*").alias("n_alerts"),
            F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("users"),
        )
        .groupBy("processed_day")
        .agg(
            F.sum("n_alerts").alias("n_alerts"), F.hll_union_agg("users").alias("users")
        )
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return (
        exploded_sketches.groupBy(
            F.date_add("processed_day", "age").alias("processed_day")
        )
        .agg(
            F.expr("max(n_alerts) FILTER (WHERE age = 0) AS n_alerts"),
            F.expr(
                "max(hll_sketch_estimate(users)) FILTER (WHERE age = 0) AS users_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_week"),
        )
        .filter(F.col("n_alerts").isNotNull())
    )


def frequent_alert_users(
    alerts: DataFrame, min_share: float = 0.005, max_tracked: int = 10_000
) -> DataFrame:
    """Find users who account for at least ``min_share`` of all alerts, using a frequent-items sketch.

    The estimation error is at most 3.5/``max_tracked`` of all alerts. The threshold is lowered by
    that margin to avoid false negatives.
    """
    threshold = min_share - 3.5 / max_tracked
    if threshold <= 0:
        raise ValueError(
            f"A sketch of {max_tracked} users cannot resolve a share of {min_share}."
        )
    n_candidates = min(max_tracked, int(2 / threshold))
    top_users = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {n_candidates})"
    )
    return (
        alerts.filter(F.col("user_id").isNotNull())
        .groupBy(tree_aggregation_key(alerts))
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would have no sketch to combine.
        .groupBy(F.lit(True))
        .agg(top_users.alias("leaders"), F.sum("n").alias("n_total"))
        .select(F.inline("leaders").alias("user_id", "est_alerts"), "n_total")
        .filter(F.col("est_alerts") >= F.col("n_total") * threshold)
    )
