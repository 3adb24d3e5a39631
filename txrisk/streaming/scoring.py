"""Streaming job that scores messages and writes alerts to a CSV folder and to the console.

Scoring is stateless and needs no shuffle, so it scales with the number of source partitions.
The two sinks run as separate queries. The CSV sink writes every alert exactly once, even across restarts.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import timestamp_ntz_literal
from txrisk.operators.frames import union_all
from txrisk.operators.messages import parse_transactions
from txrisk.operators.reports import count_by
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, build_alerts
from txrisk.operators.skew import BROADCAST_ROWS
from txrisk.schema import POSITION_FIELDS
from txrisk.sources.alert_csv import append_alerts_exactly_once, read_alerts
from txrisk.sources.feeds import Stream
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.topics import KafkaTopic, Topic, utc_now
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import (
    IMMEDIATE_TRIGGER,
    Trigger,
    start_queries,
    start_foreach_batch,
)

CONSOLE_ROWS = 50

_MAX_PUSHDOWN_BOUNDS = 64


def stream_alerts(
    messages: Stream, policy: Policy = DEFAULT_POLICY, keep: Sequence[str] = ()
) -> Stream:
    """Parse, score and filter messages into alerts. ``keep`` lists passthrough columns, such as partition and offset."""
    return messages.transform(
        lambda df: build_alerts(parse_transactions(df, keep), policy, keep)
    )


def start_csv_output(
    alerts: Stream, folder: str, progress: str, trigger: Trigger = IMMEDIATE_TRIGGER
) -> StreamingQuery:
    """Append alerts to a CSV folder, which may already contain files. Restarts resume from the ``progress`` checkpoint."""

    def append_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        append_alerts_exactly_once(
            batch_df, folder, load_id, f"{progress}/alerts-csv/committed"
        )

    HadoopFileSystem(alerts.sparkSession).make(folder)
    return start_foreach_batch(
        alerts, append_batch, "alerts-csv", progress, trigger, cache=False
    )


def start_console_sink(
    alerts: Stream,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    max_rows: int = CONSOLE_ROWS,
    receipts: str | None = None,
) -> StreamingQuery:
    """Print up to ``max_rows`` untruncated alerts per batch, and count all alerts in the ``receipts`` table if given.

    Spark's built-in console sink collects the whole batch to print its first rows; this fetches only those rows.
    """

    def show_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        print(f"Alerts of batch {load_id.sequence}:")
        batch_df.show(max_rows, truncate=False)
        if receipts:
            counts_table = VersionedTable(batch_df.sparkSession, receipts)
            counts_table.merge(count_by(batch_df, "risk_level"), _sum_by_level, load_id)

    return start_foreach_batch(
        alerts, show_batch, "alerts-console", progress, trigger, cache=False
    )


def _sum_by_level(counts: DataFrame) -> DataFrame:
    return counts.groupBy("risk_level").agg(F.sum("n_alerts").alias("n_alerts"))


def start_scoring(
    messages: Stream,
    alert_folder: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
    receipts: str | None = None,
) -> list[StreamingQuery]:
    """Start the console and CSV sinks. Pass the result to ``await_queries``, which ends the job when either stops."""
    alerts = stream_alerts(messages, policy)
    return start_queries(
        [
            lambda: start_console_sink(alerts, progress, trigger, receipts=receipts),
            lambda: start_csv_output(alerts, alert_folder, progress, trigger),
        ]
    )


def count_delivered_alerts(
    spark: SparkSession, alert_folder: str, receipts: str
) -> DataFrame:
    """Count the alerts delivered to each sink, per risk level. The counts match once both sinks have caught up."""
    counts_by_sink = {
        "console": VersionedTable(spark, receipts).read(),
        "csv": count_by(read_alerts(spark, alert_folder), "risk_level"),
    }
    return union_all(
        df.select(F.lit(sink).alias("sink"), "*") for sink, df in counts_by_sink.items()
    )


def _start_positions_table(spark: SparkSession, progress: str) -> VersionedTable:
    return VersionedTable(spark, f"{progress}/start-positions")


def resolve_start_positions(
    topic: DataFrame, start_at: datetime, progress: str
) -> DataFrame:
    """Return the start position of each partition of a folder topic, computed and saved on the first run.

    ``start_offset`` is the lowest offset appended at or after ``start_at``. If there is none yet,
    ``read_from`` is the first offset after the backlog. Messages without a position are filtered by
    append time. For Kafka, use ``KafkaTopic.start_at``.
    """
    positions_table = _start_positions_table(topic.sparkSession, progress)
    if not positions_table.exists():
        is_at_or_after_start = F.col("appended_at") >= timestamp_ntz_literal(start_at)
        start_offset = F.min(F.when(is_at_or_after_start, F.col("offset_no")))
        positions_df = topic.groupBy("partition_no").agg(
            start_offset.alias("start_offset"),
            F.coalesce(start_offset, F.max("offset_no") + 1).alias("read_from"),
        )
        positions_table.replace(
            positions_df.withColumn("start_at", timestamp_ntz_literal(start_at))
        )
    return positions_table.read()


def _broadcast_if_small(positions_df: DataFrame) -> DataFrame:
    positions_df = positions_df.withColumnRenamed("partition_no", "known_partition")
    return (
        F.broadcast(positions_df)
        if positions_df.count() <= BROADCAST_ROWS
        else positions_df
    )


def _join_start_positions(messages: DataFrame, lookup_df: DataFrame) -> DataFrame:
    is_read = F.expr("coalesce(offset_no >= read_from, appended_at >= start_at, true)")
    return messages.join(
        lookup_df, F.expr("partition_no <=> known_partition"), "left"
    ).withColumn("is_read", is_read)


def skip_backlog(messages: Stream, positions_df: DataFrame) -> Stream:
    """Drop messages before each partition's start position. Partitions added later are read in full.

    The join determines the result. The literal offset filters before it enable predicate pushdown, so the
    scan can skip the backlog.
    """
    partition_col, offset_col = map(F.col, POSITION_FIELDS)
    bounds = (
        positions_df.select("partition_no", "read_from")
        .dropna()
        .orderBy(F.desc("read_from"))
        .take(_MAX_PUSHDOWN_BOUNDS)
    )
    lookup_df = _broadcast_if_small(positions_df)

    def drop_backlog(df: DataFrame) -> DataFrame:
        for partition_no, min_offset in bounds:
            df = df.filter(
                (partition_col != partition_no)
                | (offset_col >= min_offset)
                | partition_col.isNull()
                | offset_col.isNull()
            )
        return (
            _join_start_positions(df, lookup_df).filter("is_read").select(*df.columns)
        )

    return messages.transform(drop_backlog)


def subscribe(
    spark: SparkSession,
    topic: Topic,
    progress: str,
    start_at: datetime | None = None,
    from_start: bool = False,
) -> Stream:
    """Read the topic as a stream. The first run skips messages before ``start_at`` (UTC), which defaults to now.

    Kafka and published folders look up the start position in their index. Any other folder is scanned once to find it.
    """
    if isinstance(topic, KafkaTopic):
        return replace(topic, start_at=start_at, from_start=from_start).read_stream(
            spark
        )
    if from_start:
        start_at = datetime(1970, 1, 1)
    start_at = start_at or utc_now()
    positions_table = _start_positions_table(spark, progress)
    if not positions_table.exists() and topic.is_indexed(spark, progress):
        return topic.follow(spark, progress, start_at)
    # Reading the topic lists all of its writes, so reuse the saved positions on restart.
    positions_df = (
        positions_table.read()
        if positions_table.exists()
        else resolve_start_positions(topic.read(spark), start_at, progress)
    )
    return skip_backlog(topic.follow(spark, progress), positions_df)


def summarize_partitions(
    topic: DataFrame, positions_df: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return each partition's start offset and its counts of skipped messages, read messages and written alerts."""
    counts = (
        _join_start_positions(topic, _broadcast_if_small(positions_df))
        .groupBy("partition_no", "start_offset")
        .agg(
            F.count_if(~F.col("is_read")).alias("n_skipped"),
            F.count_if("is_read").alias("n_read"),
        )
    )
    return counts.join(count_by(alerts, "partition_no"), "partition_no", "left").fillna(
        {"n_alerts": 0}
    )
