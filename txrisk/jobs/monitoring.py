"""End-to-end pipeline: score the stream, write alert files and build reports from them."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.analysis import write_analysis
from txrisk.jobs.dashboard import Dashboard, build_dashboard, publish_dashboard
from txrisk.jobs.publishing import publish_transactions
from txrisk.operators import reports
from txrisk.operators.alert_files import snapshot_folder
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.session import run_in_parallel
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.alert_folder import read_alert_files
from txrisk.sources.topics import FolderTopic, Topic
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries
from txrisk.streaming.scoring import start_csv_output, stream_alerts, subscribe


def run_monitoring(
    transactions: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run all stages under ``folder`` and return metrics of the written alerts by store and risk level.

    A later run in the same folder appends its transactions to the topic and scores only those.
    """
    spark = transactions.sparkSession
    topic = FolderTopic(f"{folder}/topic")
    alert_folder = f"{folder}/alerts"
    checkpoint_dir = f"{folder}/progress"
    publish_transactions(transactions, topic)
    alerts = stream_alerts(topic.follow(spark, checkpoint_dir), policy)
    await_queries(
        start_csv_output(alerts, alert_folder, checkpoint_dir, AVAILABLE_NOW_TRIGGER)
    )
    aggregates = reports.alert_count(), reports.mean_amount(), reports.max_amount()
    return (
        read_alerts(spark, alert_folder).groupBy("store", "risk_level").agg(*aggregates)
    )


def score_and_report(
    spark: SparkSession,
    topic: Topic,
    alert_folder: str,
    checkpoint_dir: str,
    output: str,
    from_start: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> Dashboard:
    """Append alerts for all new messages to ``alert_folder``, then build the reports from a single snapshot of it.

    The dashboard tables under ``output`` are overwritten, and the analysis is written to a new
    timestamped folder in ``output/analysis``. The first run skips the topic's backlog unless
    ``from_start`` is set.
    """
    alerts = stream_alerts(
        subscribe(spark, topic, checkpoint_dir, from_start=from_start), policy
    )
    await_queries(
        start_csv_output(alerts, alert_folder, checkpoint_dir, AVAILABLE_NOW_TRIGGER)
    )
    snapshot = snapshot_folder(read_alert_files(spark, alert_folder))
    jobs = [
        lambda: publish_dashboard(build_dashboard(snapshot), output),
        lambda: write_analysis(
            snapshot, f"{output}/analysis/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        ),
    ]
    dashboard, _ = run_in_parallel(spark, lambda job: job(), jobs)
    return dashboard
