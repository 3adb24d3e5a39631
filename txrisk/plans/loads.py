"""Batch jobs that publish transactions or keep a stored table up to date."""

import logging
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import (
    backfill,
    monitoring,
    publishing,
    recovery,
    retention,
    store_directory,
    totals,
    upsert,
)
from txrisk.session import new_scratch_path
from txrisk.sources.tables import read_table
from txrisk.sources.topics import FolderTopic
from txrisk.streaming.replay import compute_arrival_boundaries, split_by_arrival
from txrisk.streaming.scoring import subscribe

log = logging.getLogger(__name__)

EXPIRY_CUTOFFS = (date(2024, 11, 1), date(2024, 12, 1))


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transaction history as JSON messages and read them back from the topic."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    sent_counts = publishing.publish_transactions(
        read_table(spark, data_dir, "tx_history"), topic
    )
    log.info("Sent %d messages, %d of them suspicious.", *sent_counts)
    return publishing.describe_messages(topic.read(spark))


def end_to_end_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history, score it as a stream, write alert files and build a report from those files."""
    return monitoring.run_monitoring(
        read_table(spark, data_dir, "tx_history"), new_scratch_path(spark, "monitoring")
    )


def scoring_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages, write alert CSV files, refresh the dashboard and analysis, and return the panels."""
    run_dir = new_scratch_path(spark, "main-path")
    topic = FolderTopic(f"{run_dir}/topic")
    checkpoint_dir = f"{run_dir}/progress"
    # Subscribe before writing to the topic so that no messages are skipped as backlog.
    subscribe(spark, topic, checkpoint_dir)
    topic.write(read_table(spark, data_dir, "tx_messages"))
    return monitoring.score_and_report(
        spark, topic, f"{run_dir}/alerts", checkpoint_dir, f"{run_dir}/reports"
    ).panels


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history and write the alerts to a table partitioned by arrival date."""
    return backfill.backfill_alerts(
        read_table(spark, data_dir, "tx_history"), new_scratch_path(spark, "backfill")
    )


def upsert_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert log in two batches into a table with one row per alert."""
    table_path = new_scratch_path(spark, "alert-table")
    for batch in split_by_arrival(
        read_table(spark, data_dir, "alerts"), "processed_at", 2
    ):
        upsert.upsert_alerts(batch, table_path)
    return upsert.read_alert_table(spark, table_path)


def merge_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history into totals per event date and store, in two incremental loads split by arrival time."""
    history = read_table(spark, data_dir, "tx_history")
    table_path = new_scratch_path(spark, "daily-totals")
    for start, end in pairwise(
        [
            datetime.min,
            *compute_arrival_boundaries(history, "received_at", 2),
            datetime.max,
        ]
    ):
        totals.load_increment(history, table_path, start, end)
    return totals.read_daily_totals(spark, table_path)


def recover_missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed amounts and hours, write the recovered alerts and return every repaired message."""
    messages = read_table(spark, data_dir, "tx_messages")
    return recovery.recover_missed_alerts(
        messages, new_scratch_path(spark, "recovered-alerts")
    )


def expire_old_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive alerts older than each expiry cutoff in turn, and return daily totals of active and archived alerts."""
    alert_store = retention.AlertStore(spark, new_scratch_path(spark, "alert-store"))
    alert_store.load(read_table(spark, data_dir, "alerts"))
    for cutoff in EXPIRY_CUTOFFS:
        alert_store.expire(cutoff)
    return alert_store.all_time_totals()


def consolidate_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table that maps each store spelling to its canonical name, with counts for both."""
    history = read_table(spark, data_dir, "tx_history")
    return store_directory.write_store_directory(
        history, new_scratch_path(spark, "store-directory")
    )
