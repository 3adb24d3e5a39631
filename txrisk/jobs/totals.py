"""Daily totals per store, updated incrementally from new and late-arriving transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import (
    truncate_to_day,
    event_time,
    truncate_to_month,
    timestamp_ntz_literal,
)
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.operators.trends import compute_alert_totals, alert_total_aggregates
from txrisk.session import checkpoint
from txrisk.sources.versioned import LoadId, VersionedTable


def _open_totals_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, partition_by="event_month")


def get_loaded_increments(
    spark: SparkSession, table_path: str
) -> list[tuple[datetime, datetime]]:
    """Return the sorted ``received_at`` ranges already loaded into the table."""
    return sorted(
        tuple(map(datetime.fromisoformat, load_id.split("/")))
        for load_id in _open_totals_table(spark, table_path).loads()
    )


def load_increment(
    transactions: DataFrame,
    table_path: str,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    policy: Policy = DEFAULT_POLICY,
) -> bool:
    """Merge the transactions received in ``[start, end)`` into the totals for their event days.

    The totals and the load ID are committed atomically. Returns False without writing if the increment
    is already loaded, and raises ValueError if it overlaps a different loaded increment.
    """
    spark = transactions.sparkSession
    loaded_ranges = get_loaded_increments(spark, table_path)
    if (start, end) in loaded_ranges:
        return False
    for loaded_start, loaded_end in loaded_ranges:
        if start < loaded_end and loaded_start < end:
            raise ValueError(
                f"{start} to {end} overlaps the loaded increment {loaded_start} to {loaded_end}."
            )
    increment = transactions.filter(
        (F.col("received_at") >= timestamp_ntz_literal(start))
        & (F.col("received_at") < timestamp_ntz_literal(end))
    )
    totals = compute_alert_totals(
        increment, [truncate_to_day(event_time()).alias("event_day"), "store"], policy
    )
    _open_totals_table(spark, table_path).merge(
        checkpoint(totals.withColumn("event_month", truncate_to_month("event_day"))),
        lambda combined: combined.groupBy("event_month", "event_day", "store").agg(
            *alert_total_aggregates()
        ),
        LoadId(f"{start.isoformat()}/{end.isoformat()}"),
    )
    return True


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the totals per event day and store. Rows without an event time are grouped under a null day."""
    return _open_totals_table(spark, table_path).read().drop("event_month")
