"""Detect attacks on a store: sliding windows in which several distinct users trigger alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import HOUR, MINUTE, event_time, floor_time, seconds
from txrisk.sources.feeds import Stream
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_foreach_batch

_WINDOW_KEYS = ["store", "span_start"]


def _sum_alert_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_WINDOW_KEYS, "user_id").agg(
        F.sum("n_alerts").alias("n_alerts")
    )


def start_store_bursts(
    alerts: Stream,
    table: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    length: int = HOUR,
    step: int = 15 * MINUTE,
) -> StreamingQuery:
    """Maintain exact distinct user and alert counts per store and sliding window. Late alerts are never dropped.

    Streaming aggregations do not support exact distinct counts, and a set of users per window would grow with
    the attack. Instead, each batch appends one small row per store, window and user, aggregated at read time.
    """
    if length % step:
        raise ValueError("The length of a span must be a multiple of the step.")

    def assign_windows(df: DataFrame) -> DataFrame:
        window_start = (F.col("last_start") - seconds(F.col("age"))).alias("span_start")
        return (
            df.select(
                "store", "user_id", floor_time(event_time(), step).alias("last_start")
            )
            .dropna(subset=["store", "last_start"])
            .withColumn("age", F.explode(F.lit(list(range(0, length, step)))))
            .select(
                "store",
                window_start,
                "user_id",
                F.lit(1).cast("long").alias("n_alerts"),
            )
        )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        VersionedTable(batch_df.sparkSession, table).append(
            batch_df, load_id, _sum_alert_counts
        )

    return start_foreach_batch(
        alerts.transform(assign_windows),
        write_batch,
        "store-bursts",
        progress,
        trigger,
        cache=False,
    )


def read_store_bursts(spark: SparkSession, table: str, min_users: int = 3) -> DataFrame:
    """Return the store windows with at least ``min_users`` distinct users."""
    counts = F.count_distinct("user_id").alias("n_users"), F.sum("n_alerts").alias(
        "n_alerts"
    )
    return (
        VersionedTable(spark, table)
        .read()
        .groupBy(*_WINDOW_KEYS)
        .agg(*counts)
        .filter(F.col("n_users") >= min_users)
    )
