"""Alert and amount metrics over time and by store, category and rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import finite_or_null, is_finite, sum_or_zero
from txrisk.functions.times import (
    HOUR,
    truncate_to_day,
    event_time,
    truncate_to_month,
    seconds_between,
)
from txrisk.operators.frames import pushdown_barrier
from txrisk.operators.ordered import (
    compute_range_bounds,
    quantiles_from_counts,
    running_totals,
)
from txrisk.operators.scoring import DEFAULT_POLICY, HIGH_AMOUNT, Policy
from txrisk.session import checkpoint

CUBE_DIMENSIONS = ("store", "category", "payment_method")


def compute_alert_totals(
    transactions: DataFrame,
    keys: Sequence[Column | str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute ``n_transactions``, ``n_alerts`` and the total ``alert_amount``, grouped by ``keys``."""
    return (
        transactions.withColumn("is_alert", policy.is_alert())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if("is_alert").alias("n_alerts"),
            sum_or_zero(F.when(F.col("is_alert"), finite_or_null("amount"))).alias(
                "alert_amount"
            ),
        )
    )


def alert_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up the output of :func:`compute_alert_totals`."""
    return [
        F.sum(name).alias(name)
        for name in ("n_transactions", "n_alerts", "alert_amount")
    ]


def alert_rate_cube(
    transactions: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute alert counts and rates with all subtotals. ``rolled_up`` is a bitmask of the rolled-up dimensions.

    The cube runs on totals pre-aggregated at the finest grain, so the input table is not expanded eightfold.
    """
    base_totals = compute_alert_totals(transactions, dimensions, policy)
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *alert_total_aggregates()
    )
    alert_rate = (F.col("n_alerts") / F.col("n_transactions")).alias("alert_rate")
    return cube.select(
        "rolled_up",
        *dimensions,
        "n_transactions",
        "n_alerts",
        alert_rate,
        "alert_amount",
    )


def daily_store_alert_trend(
    alerts: DataFrame,
    lookback_days: int = 7,
    min_alerts: int = 5,
    spike_factor: int = 3,
) -> DataFrame:
    """Count alerts per store and event day, and flag spikes against the daily mean of the prior ``lookback_days``."""
    daily_counts = (
        alerts.select(
            "store", pushdown_barrier(truncate_to_day(event_time())).alias("event_day")
        )
        .dropna()
        .groupBy("store", "event_day")
        .agg(F.count("*").alias("n_alerts"))
    )
    lookback_window = (
        Window.partitionBy("store")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.withColumn(
        "earlier", F.coalesce(F.sum("n_alerts").over(lookback_window), F.lit(0))
    ).selectExpr(
        "store",
        "event_day",
        "n_alerts",
        f"earlier / {lookback_days} AS baseline",
        f"n_alerts >= {min_alerts} AND n_alerts * {lookback_days} > {spike_factor} * earlier AS is_spike",
    )


def alert_latency(alerts: DataFrame, late_threshold: int = HOUR) -> DataFrame:
    """Summarize event-to-processing latency in seconds for each processing day, with exact percentiles."""
    delay = seconds_between(event_time(), "processed_at").cast("double")
    delays = alerts.select(
        truncate_to_day("processed_at").alias("processed_day"),
        pushdown_barrier(delay).alias("delay"),
    ).dropna()
    delays = checkpoint(
        delays.groupBy("processed_day", "delay").agg(F.count("*").alias("n"))
    )
    daily_stats = delays.groupBy("processed_day").agg(
        F.sum("n").alias("n_alerts"),
        F.expr("sum(if(delay < 0, n, 0)) AS n_early"),
        F.expr(f"sum(if(delay > {late_threshold}, n, 0)) AS n_late"),
        F.max("delay").alias("max_seconds"),
    )
    percentiles = quantiles_from_counts(
        delays, ["processed_day"], "delay", {"median_seconds": 0.5, "p95_seconds": 0.95}
    )
    return daily_stats.join(percentiles, "processed_day").select(
        "processed_day",
        "n_alerts",
        "n_early",
        "n_late",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
    )


def amount_drift(
    transactions: DataFrame, amount_limit: float = HIGH_AMOUNT
) -> DataFrame:
    """Measure month-over-month drift in each category's amounts as the exact Kolmogorov-Smirnov distance.

    Each amount's count is emitted once for its own month and once for the next, which
    aligns the two distributions without a self-join.
    """
    valid_transactions = transactions.filter(
        is_finite("amount") & F.col("category").isNotNull()
    )
    keys = ["category", "received_month"]
    explode_months_sql = """inline(array(
        named_struct('received_month', month, 'current', n, 'previous', 0L),
        named_struct('received_month', add_months(month, 1), 'current', 0L, 'previous', n)))"""
    paired_counts = checkpoint(
        valid_transactions.groupBy(
            "category", truncate_to_month("received_at").alias("month"), "amount"
        )
        .agg(F.count("*").alias("n"))
        .selectExpr("category", "amount", explode_months_sql)
        .groupBy(*keys, "amount")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    has_both_months = F.expr("current_total > 0 AND previous_total > 0")
    cumulative_counts = running_totals(
        paired_counts,
        keys,
        "amount",
        ["current", "previous"],
        compute_range_bounds(paired_counts, "amount"),
        has_both_months,
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("current").alias("n_current"),
        F.sum("previous").alias("n_previous"),
        F.expr(
            "max(abs(current_upto / current_total - previous_upto / previous_total)) AS distance"
        ),
        F.expr(
            f"sum(if(amount > {amount_limit}, current, 0)) / sum(current) AS share_over_limit"
        ),
        F.expr(
            f"sum(if(amount > {amount_limit}, previous, 0)) / sum(previous) AS previous_share_over_limit"
        ),
    )


def rule_cooccurrence(alerts: DataFrame) -> DataFrame:
    """Compute the count, Jaccard index and lift for each pair of labels that co-occur in ``triggered_rules``.

    Alerts are pre-aggregated by ``triggered_rules``, so pairs are generated only from the few labels
    in each distinct value.
    """
    tokens_sql = "transform(split(triggered_rules, ','), piece -> trim(piece))"
    labels_sql = f"array_sort(array_distinct(array_remove({tokens_sql}, '')))"
    label_set_counts = (
        alerts.groupBy("triggered_rules")
        .agg(F.count("*").alias("n"))
        .selectExpr(f"{labels_sql} AS labels", "n")
        .filter("size(labels) > 0")
    )
    label_counts = (
        label_set_counts.select(F.explode("labels").alias("label"), "n")
        .groupBy("label")
        .agg(F.sum("n").alias("n"))
    )
    pair_counts = (
        label_set_counts.selectExpr(
            "labels", "n", "posexplode(labels) AS (place, label_a)"
        )
        .selectExpr(
            "label_a", "explode(slice(labels, place + 2, size(labels))) AS label_b", "n"
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("n").alias("n_both"))
    )
    return (
        pair_counts.join(label_counts.toDF("label_a", "n_a"), "label_a")
        .join(label_counts.toDF("label_b", "n_b"), "label_b")
        .withColumn("n_labelled", label_set_counts.agg(F.sum("n")).scalar())
        .selectExpr(
            "label_a",
            "label_b",
            "n_both",
            "n_both / (n_a + n_b - n_both) AS jaccard",
            "double(n_both) * n_labelled / (double(n_a) * n_b) AS lift",
        )
    )
