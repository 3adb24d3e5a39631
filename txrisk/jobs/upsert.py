"""Idempotent upserts into a keyed alert table: a replayed alert updates its row instead of duplicating it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import truncate_to_day, event_time
from txrisk.schema import ALERT_FIELDS
from txrisk.sources.versioned import VersionedTable

MERGE_KEYS = ("tx_id", "user_id", "timestamp")

_DEDUP_ORDER_COLUMNS = (
    "processed_at",
    *(name for name in ALERT_FIELDS if name not in (*MERGE_KEYS, "processed_at")),
)


def _open_alert_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, partition_by="event_day")


def winning_rows(alerts: DataFrame) -> DataFrame:
    """Deduplicate by merge key, keeping the most recently processed row. Ties go to the greater value in the other columns.

    Max and min are insensitive to row order and duplicates, so load order and replays do not affect the table.
    """
    return (
        alerts.groupBy("event_day", *MERGE_KEYS)
        .agg(
            F.max(F.struct(*_DEDUP_ORDER_COLUMNS)).alias("winner"),
            F.min("first_processed_at").alias("first_processed_at"),
        )
        .select("event_day", *MERGE_KEYS, "winner.*", "first_processed_at")
    )


def upsert_alerts(alerts: DataFrame, table_path: str) -> None:
    """Upsert a batch of alerts into the table, creating it if it does not exist.

    The event day is derived from the merge key, so only the partitions in the batch are read and rewritten.
    """
    updates = alerts.select(
        *ALERT_FIELDS,
        F.col("processed_at").alias("first_processed_at"),
        truncate_to_day(event_time()).alias("event_day")
    )
    _open_alert_table(alerts.sparkSession, table_path).merge(updates, winning_rows)


def read_alert_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest version of each alert, with the time it was first processed."""
    return (
        _open_alert_table(spark, table_path)
        .read()
        .select(*ALERT_FIELDS, "first_processed_at")
    )
