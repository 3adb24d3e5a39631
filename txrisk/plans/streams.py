"""Plans that run the streaming jobs to completion over stored tables.

Stateful jobs replay their input table in several increments and are restarted between them.
Stateless jobs stream directly from the table.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import timestamp_ntz_literal
from txrisk.models.forest import train_forest
from txrisk.operators.frames import union_all
from txrisk.schema import POSITION_FIELDS, ALERT_WITH_POSITION
from txrisk.session import new_scratch_path
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.alert_folder import (
    archive_to_segments,
    read_alerts_tolerant,
    restore_files,
    stream_alert_files,
)
from txrisk.sources.tables import read_table, read_tables, stream_table
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming import (
    bursts,
    cases,
    confirmation,
    dashboard,
    deduplication,
    enrichment,
    landing,
    live,
    model_scores,
    notifications,
    scoring,
)
from txrisk.streaming.replay import TableReplay, run_replays
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries

FIRST_START_TIME = datetime(2025, 4, 8)
LATE_FILES_CUTOFF = datetime(2024, 9, 16)

_ARRIVAL_TIME_COLUMNS = {
    "tx_messages": "appended_at",
    "tx_history": "received_at",
    "chargebacks": "reported_at",
    "alerts": "processed_at",
    "alert_files": "modified_at",
}


class _Folders(NamedTuple):
    """Output and checkpoint directories for one run, ordered to match the jobs' positional arguments."""

    output: str
    progress: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "_Folders":
        run_dir = new_scratch_path(spark, "stream")
        return cls(f"{run_dir}/output", f"{run_dir}/progress")


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, *columns: str, deliveries: int = 2
) -> TableReplay:
    """Create a replay of a table's arrival time column and ``columns``, or of all columns if none are given."""
    df = read_table(spark, data_dir, table)
    return TableReplay(
        df.select(_ARRIVAL_TIME_COLUMNS[table], *columns) if columns else df,
        _ARRIVAL_TIME_COLUMNS[table],
        deliveries,
    )


def _run_replay_job(start_job, *replays: TableReplay) -> str:
    """Run the replays through ``start_job(*streams, output, progress, trigger)`` and return the output path."""
    dirs = _Folders.fresh(replays[0].spark)
    run_replays(
        lambda *streams: start_job(*streams, *dirs, AVAILABLE_NOW_TRIGGER), *replays
    )
    return dirs.output


def _split_archive_at_cutoff(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    archive = read_table(spark, data_dir, "alert_files")
    is_late = F.col("modified_at") >= timestamp_ntz_literal(LATE_FILES_CUTOFF)
    return [archive.filter(~is_late), archive.filter(is_late)]


def stream_alerts_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the topic and return the alerts written to its CSV sink."""
    dirs = _Folders.fresh(spark)
    await_queries(
        scoring.start_scoring(
            stream_table(spark, data_dir, "tx_messages"), *dirs, AVAILABLE_NOW_TRIGGER
        )
    )
    return read_alerts(spark, dirs.output)


def stream_alerts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring job halfway and resume it from its checkpoint. Each alert is written exactly once."""

    def start_job(messages: DataFrame, *job_args):
        return scoring.start_csv_output(
            scoring.stream_alerts(messages, keep=POSITION_FIELDS), *job_args
        )

    output_dir = _run_replay_job(
        start_job, _create_replay(spark, data_dir, "tx_messages")
    )
    return read_alerts(spark, output_dir, ALERT_WITH_POSITION).select(
        *POSITION_FIELDS, "tx_id", "risk_score"
    )


def stream_alerts_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start scoring from the latest offsets as of 8 April 2025 and count skipped and read messages per partition."""
    dirs = _Folders.fresh(spark)
    topic = read_table(spark, data_dir, "tx_messages")
    start_offsets = scoring.resolve_start_positions(
        topic, FIRST_START_TIME, dirs.progress
    )
    new_messages = scoring.skip_backlog(
        stream_table(spark, data_dir, "tx_messages"), start_offsets
    )
    await_queries(
        scoring.start_csv_output(
            scoring.stream_alerts(new_messages, keep=POSITION_FIELDS),
            *dirs,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return scoring.summarize_partitions(
        topic, start_offsets, read_alerts(spark, dirs.output, ALERT_WITH_POSITION)
    )


def stream_alerts_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts to independent console and CSV sinks and count the alerts delivered to each."""
    dirs = _Folders.fresh(spark)
    receipts_dir = new_scratch_path(spark, "receipts")
    messages = stream_table(spark, data_dir, "tx_messages")
    await_queries(
        scoring.start_scoring(
            messages, *dirs, AVAILABLE_NOW_TRIGGER, receipts=receipts_dir
        )
    )
    return scoring.count_delivered_alerts(spark, dirs.output, receipts_dir)


def take_over_alert_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts into a non-empty directory, copy in more files between runs, and count alerts by origin."""
    dirs = _Folders.fresh(spark)
    replay = _create_replay(spark, data_dir, "tx_messages", "value")
    files_by_origin = dict(
        zip(("existing", "copied"), _split_archive_at_cutoff(spark, data_dir))
    )
    for index, files in enumerate(files_by_origin.values()):
        restore_files(files, dirs.output)
        replay.deliver(index)
        await_queries(
            scoring.start_csv_output(
                scoring.stream_alerts(replay.stream()), *dirs, AVAILABLE_NOW_TRIGGER
            )
        )
    origins = union_all(
        files.select("file_path", F.lit(origin).alias("origin"))
        for origin, files in files_by_origin.items()
    )
    counts = (
        read_alerts_tolerant(spark, dirs.output)
        .groupBy("file_path", "risk_level")
        .count()
    )
    counts = counts.join(origins, "file_path", "left").fillna({"origin": "stream"})
    return counts.groupBy("origin", "risk_level").agg(F.sum("count").alias("n_alerts"))


def land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid transactions into one table, quarantine invalid ones, and return the rows of both tables."""
    dirs = _Folders.fresh(spark)
    messages = stream_table(spark, data_dir, "tx_messages")
    table_paths = f"{dirs.output}/accepted", f"{dirs.output}/quarantine"
    await_queries(
        landing.start_landing(
            messages, *table_paths, dirs.progress, AVAILABLE_NOW_TRIGGER
        )
    )
    return landing.read_landed_messages(spark, *table_paths)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all live dashboard panels for an alert directory, before and after a restart that picks up new files."""
    dirs = _Folders.fresh(spark)
    alerts_dir = new_scratch_path(spark, "alerts")
    refreshes = []
    for refresh_no, files in enumerate(
        _split_archive_at_cutoff(spark, data_dir), start=1
    ):
        restore_files(files, alerts_dir)
        await_queries(
            dashboard.start_live_dashboard(
                stream_alert_files(spark, alerts_dir), *dirs, AVAILABLE_NOW_TRIGGER
            )
        )
        snapshot = dashboard.read_live_dashboard(spark, dirs.output)
        timeline = snapshot.timeline.selectExpr(
            "'timeline' AS panel", "string(row_no) AS item", "amount AS figure"
        )
        refreshes.append(
            snapshot.panels.union(timeline).select(
                F.lit(refresh_no).alias("refresh_no"), "*"
            )
        )
    return union_all(refreshes)


def live_alert_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs, updated incrementally as alerts arrive."""
    alerts = _create_replay(
        spark, data_dir, "alerts", "amount", "risk_level", deliveries=3
    )
    return VersionedTable(
        spark, _run_replay_job(live.start_live_figures, alerts)
    ).read()


def live_alert_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store, category and risk level panels, updated incrementally as alert files arrive."""
    files = _create_replay(spark, data_dir, "alert_files", deliveries=3)
    table_path = _run_replay_job(
        lambda archive, *job_args: live.start_live_breakdowns(
            archive_to_segments(archive), *job_args
        ),
        files,
    )
    return VersionedTable(spark, table_path).read()


def live_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently processed alerts, updated incrementally as alerts arrive."""
    alerts = _create_replay(spark, data_dir, "alerts", deliveries=3)
    return VersionedTable(spark, _run_replay_job(live.start_live_feed, alerts)).read()


def live_amount_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount by event time for the 300 most recently processed alerts, updated incrementally."""
    alerts = _create_replay(spark, data_dir, "alerts", deliveries=3)
    return VersionedTable(
        spark, _run_replay_job(live.start_live_timeline, alerts)
    ).read()


def stream_hourly_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and alerts per event-time hour, updating the counts when late data arrives."""
    messages = _create_replay(spark, data_dir, "tx_messages", "value")
    return VersionedTable(
        spark, _run_replay_job(live.start_hourly_alert_rate, messages)
    ).read()


def stream_store_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which three or more users trigger alerts in the same store."""
    alerts = _create_replay(spark, data_dir, "alerts", "store", "user_id", "timestamp")
    return bursts.read_store_bursts(
        spark, _run_replay_job(bursts.start_store_bursts, alerts)
    )


def stream_deduplicated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts, including those whose message is resent days later or after a restart."""
    messages = _create_replay(spark, data_dir, "tx_messages", "value")
    return deduplication.read_deduplicated_alerts(
        spark, _run_replay_job(deduplication.start_deduplicated_alerts, messages)
    )


def stream_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into cases. Late alerts can merge existing cases."""
    alerts = _create_replay(
        spark, data_dir, "alerts", "user_id", "timestamp", "risk_score", "amount"
    )
    return cases.read_alert_cases(
        spark, _run_replay_job(cases.start_alert_cases, alerts)
    )


def stream_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox of critical alert notifications, throttled to one per user per hour."""
    alerts = _create_replay(
        spark, data_dir, "alerts", "user_id", "risk_level", "amount"
    )
    return notifications.read_notifications(
        spark, _run_replay_job(notifications.start_notifications, alerts)
    )


def stream_history_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert from the topic with the user's stored spending history."""
    dirs = _Folders.fresh(spark)
    messages = stream_table(spark, data_dir, "tx_messages")
    history = read_table(spark, data_dir, "tx_history")
    await_queries(
        enrichment.start_history_enrichment(
            messages, history, *dirs, AVAILABLE_NOW_TRIGGER
        )
    )
    return VersionedTable(spark, dirs.output).read()


def stream_chargeback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join alerts to the chargebacks that confirm them within 30 days."""
    transactions = _create_replay(
        spark, data_dir, "tx_history", "record_id", "amount", "category", "hour"
    )
    chargebacks = _create_replay(
        spark, data_dir, "chargebacks", "chargeback_id", "record_id"
    )
    return confirmation.read_chargeback_matches(
        spark,
        _run_replay_job(confirmation.start_chargeback_match, transactions, chargebacks),
    )


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the history and save it, then load it and score every message in the topic."""
    dirs = _Folders.fresh(spark)
    model_path = new_scratch_path(spark, "forest")
    train_forest(*read_tables(spark, data_dir, "tx_history", "chargebacks")).save(
        model_path
    )
    messages = stream_table(spark, data_dir, "tx_messages")
    await_queries(
        model_scores.start_model_scores(
            messages, model_path, *dirs, AVAILABLE_NOW_TRIGGER
        )
    )
    return model_scores.read_model_scores(spark, dirs.output)
