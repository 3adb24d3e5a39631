"""Streaming jobs that update dashboard panels incrementally instead of reloading the whole log.

Each job publishes to a versioned table after every batch, so readers always see a consistent
snapshot. No watermark is used: the state is one row per panel item, and late rows are never dropped.
:mod:`txrisk.streaming.dashboard` maintains all panels for an alert folder in a single job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import HOUR, event_time, floor_time, seconds
from txrisk.operators import reports
from txrisk.operators.alert_files import load_alerts
from txrisk.operators.messages import parse_transactions
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.sources.feeds import Feed, Stream
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import (
    Trigger,
    processing_time_trigger,
    start_foreach_batch,
    with_state_partitions,
)

REFRESH_SECONDS = 5
REFRESH_TRIGGER = processing_time_trigger(REFRESH_SECONDS)
PANEL_PARTITIONS = 4


def start_live_report(
    aggregated_df: DataFrame,
    name: str,
    table: str,
    progress: str,
    trigger: Trigger = REFRESH_TRIGGER,
    max_state_partitions: int = PANEL_PARTITIONS,
) -> StreamingQuery:
    """Publish the complete result of a streaming aggregation after each batch.

    Each task pre-aggregates its own rows, so a few state partitions are enough for any input volume.
    Publishing is idempotent: a batch replayed after a crash writes the same result again.
    """

    def publish(result_df: DataFrame, _: LoadId) -> None:
        VersionedTable(result_df.sparkSession, table).replace(result_df)

    aggregated_df = with_state_partitions(aggregated_df, max_state_partitions)
    return start_foreach_batch(
        aggregated_df, publish, name, progress, trigger, mode="complete", cache=False
    )


def start_live_figures(
    alerts: DataFrame, table: str, progress: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Publish the summary metrics and the latest processing time as a single row."""
    metrics_df = alerts.agg(
        reports.alert_count(),
        *reports.severity_counts(),
        reports.mean_amount(),
        reports.max_amount(),
        F.max("processed_at").alias("last_processed_at"),
    )
    return start_live_report(metrics_df, "live-figures", table, progress, trigger)


def start_live_breakdowns(
    files: Stream, table: str, progress: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Publish alert counts per store, category and risk level from a stream of alert files, reading each file once."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("panel", "item").agg(
            F.sum("n_alerts").alias("n_alerts")
        )

    def publish(batch_df: DataFrame, load_id: LoadId) -> None:
        VersionedTable(batch_df.sparkSession, table).merge(
            reports.count_by_panel(load_alerts(batch_df)), sum_counts, load_id
        )

    return start_foreach_batch(
        files, publish, "live-breakdowns", progress, trigger, cache=False
    )


def _merge_latest_alerts(
    batch_df: DataFrame, table: str, limit: int, load_id: LoadId
) -> VersionedTable:
    latest_table = VersionedTable(batch_df.sparkSession, table)
    latest_table.merge(
        reports.newest(batch_df, limit),
        lambda df: reports.newest(df.drop("row_no"), limit),
        load_id,
    )
    return latest_table


def start_live_feed(
    alerts: DataFrame,
    table: str,
    progress: str,
    trigger: Trigger = REFRESH_TRIGGER,
    limit: int = 100,
) -> StreamingQuery:
    """Publish the ``limit`` most recently processed alerts. The output table is the only state."""

    def publish(batch_df: DataFrame, load_id: LoadId) -> None:
        _merge_latest_alerts(batch_df, table, limit, load_id)

    return start_foreach_batch(
        alerts, publish, "live-feed", progress, trigger, cache=False
    )


def start_live_timeline(
    alerts: DataFrame,
    table: str,
    progress: str,
    trigger: Trigger = REFRESH_TRIGGER,
    limit: int = 300,
) -> StreamingQuery:
    """Publish the data points for the chart of amount against event time.

    The full alert rows are stored next to the checkpoint, because they are needed to break ties.
    """

    def publish(batch_df: DataFrame, load_id: LoadId) -> None:
        latest_table = _merge_latest_alerts(
            batch_df, f"{progress}/timeline-alerts", limit, load_id
        )
        points_df = reports.select_display_columns(
            latest_table.read(), reports.TIMELINE_COLUMNS
        )
        VersionedTable(batch_df.sparkSession, table).replace(points_df)

    return start_foreach_batch(
        alerts, publish, "live-timeline", progress, trigger, cache=False
    )


def start_hourly_alert_rate(
    messages: Stream,
    table: str,
    progress: str,
    trigger: Trigger = REFRESH_TRIGGER,
    late_after: int = HOUR,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Publish message, alert and late-arrival counts per event-time hour. A late message updates its hour's row.

    Messages without an event time are grouped under a null hour. A ``Feed`` has no state store, so the
    counts from each of its batches are added to the published totals.
    """

    def with_alert_rate(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.selectExpr(
            "hour_start",
            "n_messages",
            "n_alerts",
            "n_alerts / n_messages AS alert_rate",
            "n_late",
        )

    def count_by_hour(df: DataFrame) -> DataFrame:
        return with_alert_rate(
            parse_transactions(df, ["appended_at"])
            .withColumn("event_time", event_time())
            .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if(policy.is_alert()).alias("n_alerts"),
                F.count_if(
                    F.col("appended_at") > F.col("event_time") + seconds(late_after)
                ).alias("n_late"),
            )
        )

    def sum_counts(hourly_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("n_messages", "n_alerts", "n_late")
        )
        return with_alert_rate(hourly_df.groupBy("hour_start").agg(*sums))

    def publish(batch_df: DataFrame, load_id: LoadId) -> None:
        VersionedTable(batch_df.sparkSession, table).merge(
            count_by_hour(batch_df), sum_counts, load_id
        )

    if isinstance(messages, Feed):
        return start_foreach_batch(
            messages, publish, "hourly-alert-rate", progress, trigger, cache=False
        )
    return start_live_report(
        count_by_hour(messages), "hourly-alert-rate", table, progress, trigger
    )
