"""Sessionize each user's alerts into cases, using an inactivity gap of 30 minutes by default.

Spark's session windows require a watermark, which drops late alerts, and process all of a user's
rows in one task. Instead, each batch appends its own partial cases. Partial cases within the gap
are merged at read time, so a late alert that bridges two cases merges them into one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.numbers import finite_or_null
from txrisk.functions.times import (
    MINUTE,
    truncate_to_day,
    event_time,
    floor_time,
    seconds,
)
from txrisk.sources.feeds import Stream
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_foreach_batch

CASE_GAP_SECONDS = 30 * MINUTE


def _case_aggregates() -> list[Column]:
    agg_funcs = {
        "case_start": F.min,
        "case_end": F.max,
        "n_alerts": F.sum,
        "max_score": F.max,
        "total_amount": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def build_partial_cases(alerts: DataFrame, gap: int = CASE_GAP_SECONDS) -> DataFrame:
    """Pre-aggregate alerts by user and time bucket of ``gap`` seconds.

    A user's alerts in one bucket always belong to the same case, so even a hot key yields one row per bucket.
    """
    single_alert_cases = alerts.select(
        "user_id",
        event_time().alias("case_start"),
        F.lit(1).alias("n_alerts"),
        F.col("risk_score").alias("max_score"),
        F.coalesce(finite_or_null("amount"), F.lit(0.0)).alias("total_amount"),
    )
    return (
        single_alert_cases.dropna(subset=["user_id", "case_start"])
        .withColumn("case_end", F.col("case_start"))
        .groupBy(
            "user_id",
            truncate_to_day("case_start").alias("event_day"),
            floor_time("case_start", gap).alias("slot"),
        )
        .agg(*_case_aggregates())
        .drop("slot")
    )


def merge_partial_cases(
    partial_cases: DataFrame, keys: Sequence[str], gap: int = CASE_GAP_SECONDS
) -> DataFrame:
    """Merge the partial cases in each group that overlap or are at most ``gap`` seconds apart."""
    window_spec = Window.partitionBy(*keys).orderBy("case_start", "case_end")
    merge_cutoff = F.max("case_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    ) + seconds(gap)
    return (
        partial_cases.withColumn("opens", F.col("case_start") > merge_cutoff)
        .withColumn("case_no", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "case_no")
        .agg(*_case_aggregates())
        .drop("case_no")
    )


def _merge_daily_cases(partial_cases: DataFrame, gap: int) -> DataFrame:
    return merge_partial_cases(partial_cases, ["user_id", "event_day"], gap)


def start_alert_cases(
    alerts: Stream,
    table: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    gap: int = CASE_GAP_SECONDS,
) -> StreamingQuery:
    """Append each batch's partial cases to ``table``. Use :func:`read_alert_cases` to read the merged cases."""

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        cases_table = VersionedTable(batch_df.sparkSession, table)
        cases_table.append(
            build_partial_cases(batch_df, gap),
            load_id,
            lambda df: _merge_daily_cases(df, gap),
        )

    projected_alerts = alerts.transform(
        lambda df: df.select("user_id", "timestamp", "risk_score", "amount")
    )
    return start_foreach_batch(
        projected_alerts, write_batch, "alert-cases", progress, trigger, cache=False
    )


def read_alert_cases(
    spark: SparkSession, table: str, gap: int = CASE_GAP_SECONDS
) -> DataFrame:
    """Return all cases, including open ones. Cases that span midnight are merged here."""
    cases = _merge_daily_cases(VersionedTable(spark, table).read(), gap).drop(
        "event_day"
    )
    near_midnight = truncate_to_day(
        F.col("case_start") - seconds(gap)
    ) != truncate_to_day(F.col("case_end") + seconds(gap))
    return cases.filter(~near_midnight).unionByName(
        merge_partial_cases(cases.filter(near_midnight), ["user_id"], gap)
    )
