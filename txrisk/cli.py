"""Command-line interface with one subcommand per job. It only parses arguments and delegates to the library."""

import argparse
import inspect
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk import schema
from txrisk.functions.times import timestamp_ntz_literal
from txrisk.jobs import (
    analysis,
    backfill,
    compaction,
    dashboard,
    monitoring,
    publishing,
    recovery,
    retention,
    store_directory,
    totals,
    upsert,
)
from txrisk.models import explanation, forest, selection
from txrisk.operators.alert_files import (
    alert_file_count,
    audit_files,
    load_stored_alerts,
)
from txrisk.plans import catalog
from txrisk.session import STREAMING_SETTINGS, create_session
from txrisk.sources import synthetic
from txrisk.sources.alert_folder import (
    list_alert_files,
    read_alert_files,
    restore_files,
    stream_alert_files,
)
from txrisk.sources.feeds import Stream
from txrisk.sources.tables import stream_parquet
from txrisk.sources.topics import DEFAULT_TOPIC, open_topic
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming import (
    bursts,
    cases,
    confirmation,
    deduplication,
    enrichment,
    landing,
    live,
    model_scores,
    notifications,
    scoring,
)
from txrisk.streaming.dashboard import read_live_dashboard, start_live_dashboard
from txrisk.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    await_queries,
    processing_time_trigger,
)

Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: list[tuple[Command, tuple[str, ...]]] = []


def _options() -> dict[str, dict]:
    """Return the argparse settings for every option, by name. Options without a default are required."""
    bootstrap_servers = os.environ.get("KAFKA_BOOTSTRAP_SERVERS", "broker:9092")
    alerts_default = (
        {"default": os.environ["ALERTS_CSV_PATH"]}
        if "ALERTS_CSV_PATH" in os.environ
        else {}
    )
    return {
        "topic": {
            "type": open_topic,
            "default": f"kafka://{bootstrap_servers}/{DEFAULT_TOPIC}",
            "help": "Kafka URL or folder",
        },
        "alerts": {"help": "folder of alert CSV files", **alerts_default},
        "transactions": {"help": "Parquet table of landed transactions"},
        "chargebacks": {"help": "Parquet table of chargebacks"},
        "archive": {
            "help": "Parquet table with the path and the text of each file of an alert folder"
        },
        "data": {"help": "folder of the Parquet tables"},
        "model": {"help": "folder of a saved model"},
        "output": {"help": "folder to write to"},
        "table": {"help": "folder of a table that a job updates in place"},
        "progress": {"help": "folder in which a stream saves its progress"},
        "interval": {"type": float, "default": None, "help": "seconds between batches"},
        "drain": {
            "action": "store_true",
            "default": False,
            "help": "process what has arrived, then stop",
        },
        "batch-limit": {
            "type": int,
            "default": None,
            "help": "most Kafka messages, or files, in one batch",
        },
        "start-at": {
            "type": datetime.fromisoformat,
            "default": None,
            "help": "skip earlier messages (UTC)",
        },
        "from-start": {
            "action": "store_true",
            "default": False,
            "help": "on a first start, read the backlog too",
        },
        "select": {
            "action": "store_true",
            "default": False,
            "help": "choose size and depth by validation",
        },
        "before": {
            "type": date.fromisoformat,
            "help": "first day of processing that stays active",
        },
        "first-day": {
            "type": date.fromisoformat,
            "default": None,
            "help": "first day of arrival to run",
        },
        "last-day": {
            "type": date.fromisoformat,
            "default": None,
            "help": "last day of arrival to run",
        },
        "start": {
            "type": datetime.fromisoformat,
            "help": "first arrival time of the increment",
        },
        "end": {
            "type": datetime.fromisoformat,
            "help": "first arrival time after the increment",
        },
        "cutoff": {
            "type": date.fromisoformat,
            "help": "first day that is held out of training",
        },
        "count": {"type": int, "help": "number of transactions"},
        "rate": {"type": int, "default": 1, "help": "transactions per second"},
        "seed": {
            "type": int,
            "default": 0,
            "help": "the same seed gives the same rows",
        },
        "fraud-ratio": {
            "type": float,
            "default": synthetic.DEFAULT_SHOP_CONFIG.fraud_ratio,
            "help": "share of frauds",
        },
        "name": {
            "choices": sorted(catalog()),
            "metavar": "NAME",
            "help": "see the command `queries`",
        },
        "view": {
            "choices": dashboard.Dashboard._fields,
            "default": "panels",
            "help": "part of the dashboard",
        },
        "save-to": {
            "default": None,
            "help": "write the result here as Parquet instead of printing its head",
        },
    }


def _command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _stream_command(*options: str) -> Callable[[Command], Command]:
    return _command(*options, "progress", "interval", "drain", "batch-limit")


def _resolve_trigger(args: Namespace, default_seconds: float = 0) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER
        if args.drain
        else processing_time_trigger(
            default_seconds if args.interval is None else args.interval
        )
    )


def _run_stream(start_job: Callable, args: Namespace, *job_args) -> None:
    await_queries(
        start_job(*job_args, args.progress, _resolve_trigger(args)),
        _resolve_trigger(args),
    )


def _read_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schema.LANDED_TRANSACTION).parquet(args.transactions)


def _read_message_stream(spark: SparkSession, args: Namespace) -> Stream:
    return replace(args.topic, batch_limit=args.batch_limit).follow(
        spark, args.progress
    )


def _read_file_stream(spark: SparkSession, args: Namespace) -> Stream:
    return stream_alert_files(spark, args.alerts, args.batch_limit)


def _read_alert_stream(spark: SparkSession, args: Namespace) -> Stream:
    return _read_file_stream(spark, args).transform(load_stored_alerts)


def _build_shop_config(args: Namespace) -> synthetic.Shop:
    return replace(synthetic.DEFAULT_SHOP_CONFIG, fraud_ratio=args.fraud_ratio)


def _print_publish_summary(summary: publishing.Sent) -> None:
    print(
        f"Sent {summary.n_messages} messages, {summary.n_suspicious} of them suspicious."
    )


@_command("topic", "count", "seed", "fraud-ratio")
def generate(spark: SparkSession, args: Namespace) -> None:
    """Publish a fixed number of synthetic transactions."""
    synthetic_df = synthetic.synthetic_transactions(
        spark, args.count, seed=args.seed, shop=_build_shop_config(args)
    )
    _print_publish_summary(publishing.publish_transactions(synthetic_df, args.topic))


@_command("topic", "rate", "seed", "fraud-ratio", "progress", "interval", "drain")
def generate_stream(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic transactions at a fixed rate."""
    synthetic_stream = synthetic.synthetic_transaction_stream(
        spark, args.rate, args.seed, _build_shop_config(args)
    )
    _run_stream(publishing.start_publishing, args, synthetic_stream, args.topic)


@_command("transactions", "topic")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored transactions."""
    _print_publish_summary(
        publishing.publish_transactions(_read_transactions(spark, args), args.topic)
    )


@_stream_command("topic", "alerts", "start-at", "from-start")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the topic, append the alerts to a CSV folder and show them on the console."""
    topic = replace(args.topic, batch_limit=args.batch_limit)
    messages = scoring.subscribe(
        spark, topic, args.progress, args.start_at, args.from_start
    )
    _run_stream(scoring.start_scoring, args, messages, args.alerts)


@_command("topic", "alerts", "progress", "output", "from-start")
def score_and_report(spark: SparkSession, args: Namespace) -> None:
    """Score new messages, write alerts to the alert folder, then refresh the dashboard and analysis from it."""
    dashboard_tables = monitoring.score_and_report(
        spark, args.topic, args.alerts, args.progress, args.output, args.from_start
    )
    dashboard_tables.panels.filter("panel = 'kpi'").show()


@_command("transactions", "output")
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline end to end: publish, score, write alert files and build reports."""
    monitoring.run_monitoring(_read_transactions(spark, args), args.output).show(
        truncate=False
    )


@_command("alerts", "output")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the tables behind all dashboard panels."""
    dashboard.refresh_dashboard(spark, args.alerts, args.output).panels.filter(
        "panel = 'kpi'"
    ).show()


@_stream_command("alerts", "output")
def live_panels(spark: SparkSession, args: Namespace) -> None:
    """Continuously update all dashboard panels in one table, by default every five seconds."""
    trigger = _resolve_trigger(args, live.REFRESH_SECONDS)
    await_queries(
        start_live_dashboard(
            _read_file_stream(spark, args), args.output, args.progress, trigger
        ),
        trigger,
    )


@_command("alerts", "output")
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the exploratory analysis report for an alert folder."""
    analysis.analyse_alert_folder(spark, args.alerts, args.output).show(
        100, truncate=False
    )


@_command("alerts")
def count_files(spark: SparkSession, args: Namespace) -> None:
    """Count the data files in an alert folder without reading them."""
    alert_file_count(list_alert_files(spark, args.alerts)).show()


@_command("archive", "alerts")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore an alert folder from an archive without overwriting existing files."""
    restore_files(
        spark.read.schema(schema.ARCHIVED_FILE).parquet(args.archive), args.alerts
    )


@_command("alerts")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Count the valid, empty, corrupt and ignored files in an alert folder."""
    audit_files(read_alert_files(spark, args.alerts)).groupBy("status").count().show()


@_command("alerts", "output")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an alert folder into a few large files per day."""
    result = compaction.compact_alert_files(
        read_alert_files(spark, args.alerts), args.output
    )
    result.skipped_files.show(truncate=False)


@_command("transactions", "output", "first-day", "last-day")
def backfill_days(spark: SparkSession, args: Namespace) -> None:
    """Backfill an alert table from stored transactions, overwriting the given days."""
    backfill.backfill_alerts(
        _read_transactions(spark, args), args.output, args.first_day, args.last_day
    )


@_command("alerts", "output")
def merge_alerts(spark: SparkSession, args: Namespace) -> None:
    """Upsert an alert folder into a table with one row per alert."""
    upsert.upsert_alerts(
        load_stored_alerts(read_alert_files(spark, args.alerts)), args.output
    )


@_command("transactions", "output", "start", "end")
def merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load transactions into the daily totals per store."""
    is_new = totals.load_increment(
        _read_transactions(spark, args), args.output, args.start, args.end
    )
    print("Loaded." if is_new else "This increment was loaded before.")


@_command("topic", "output", "start-at")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover alerts missed because of malformed amounts or hours and add them to a table."""
    messages_df = args.topic.read(spark, args.start_at)
    recovery.recover_missed_alerts(messages_df, args.output).groupBy(
        "is_recovered"
    ).count().show()


@_command("alerts", "output")
def store_alerts(spark: SparkSession, args: Namespace) -> None:
    """Load an alert folder into the active table of an alert store with retention support."""
    retention.AlertStore(spark, args.output).load(
        load_stored_alerts(read_alert_files(spark, args.alerts))
    )


@_command("output", "before")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Archive the expired alerts in an alert store and retain their daily totals."""
    retention.AlertStore(spark, args.output).expire(args.before)


@_command("transactions", "output")
def name_stores(spark: SparkSession, args: Namespace) -> None:
    """Write a lookup table that maps each store name variant to its canonical name."""
    store_directory.write_store_directory(_read_transactions(spark, args), args.output)


@_command("transactions", "chargebacks", "cutoff", "output", "select")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a random forest fraud model, save it to OUTPUT/model and backtest it against the rules."""
    chargebacks_df = spark.read.schema(schema.CHARGEBACK).parquet(args.chargebacks)
    transactions_df = _read_transactions(spark, args)
    hyperparams = forest.DEFAULT_FOREST
    if args.select:
        train_df = transactions_df.filter(
            transactions_df.received_at < timestamp_ntz_literal(args.cutoff)
        )
        hyperparams = selection.get_best_settings(
            selection.select_forest(train_df, chargebacks_df)
        )
    _, auc_scores = forest.train_and_backtest(
        transactions_df, chargebacks_df, args.cutoff, args.output, hyperparams
    )
    print(
        f"Area under the ROC curve: model {auc_scores['model']}, rules {auc_scores['rules']}."
    )


@_command("transactions", "model", "cutoff", "save-to")
def explain(spark: SparkSession, args: Namespace) -> None:
    """Compute feature contributions to a saved model's score for each transaction on or after the cutoff."""
    model = forest.FraudForest.load(spark, args.model)
    _save_or_show(
        explanation.explain_scores_since(
            model, _read_transactions(spark, args), args.cutoff
        ),
        args,
    )


@_stream_command("topic", "model", "output")
def apply_model(spark: SparkSession, args: Namespace) -> None:
    """Score the topic with a saved model."""
    _run_stream(
        model_scores.start_model_scores,
        args,
        _read_message_stream(spark, args),
        args.model,
        args.output,
    )


@_stream_command("topic", "output")
def land(spark: SparkSession, args: Namespace) -> None:
    """Append valid messages to OUTPUT/accepted and invalid ones to OUTPUT/quarantine."""
    table_paths = f"{args.output}/accepted", f"{args.output}/quarantine"
    _run_stream(
        landing.start_landing, args, _read_message_stream(spark, args), *table_paths
    )


@_stream_command("topic", "output")
def hourly_rate(spark: SparkSession, args: Namespace) -> None:
    """Continuously update message and alert counts per event-time hour."""
    _run_stream(
        live.start_hourly_alert_rate,
        args,
        _read_message_stream(spark, args),
        args.output,
    )


@_stream_command("topic", "output")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated alerts from the topic."""
    _run_stream(
        deduplication.start_deduplicated_alerts,
        args,
        _read_message_stream(spark, args),
        args.output,
    )


@_stream_command("topic", "transactions", "output")
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich alerts with each user's spending history."""
    messages = _read_message_stream(spark, args)
    _run_stream(
        enrichment.start_history_enrichment,
        args,
        messages,
        _read_transactions(spark, args),
        args.output,
    )


@_stream_command("alerts", "output")
def store_bursts(spark: SparkSession, args: Namespace) -> None:
    """Track the distinct users with alerts per store and hour."""
    _run_stream(
        bursts.start_store_bursts, args, _read_alert_stream(spark, args), args.output
    )


@_stream_command("alerts", "output")
def alert_cases(spark: SparkSession, args: Namespace) -> None:
    """Group each user's alerts into cases."""
    _run_stream(
        cases.start_alert_cases, args, _read_alert_stream(spark, args), args.output
    )


@_stream_command("alerts", "output")
def notify(spark: SparkSession, args: Namespace) -> None:
    """Write critical alerts to an outbox, rate-limited to one per user per hour."""
    _run_stream(
        notifications.start_notifications,
        args,
        _read_alert_stream(spark, args),
        args.output,
    )


@_stream_command("transactions", "chargebacks", "output")
def confirm(spark: SparkSession, args: Namespace) -> None:
    """Join alerts with chargebacks as new files arrive in either folder."""
    transactions = stream_parquet(
        spark, args.transactions, schema.LANDED_TRANSACTION, args.batch_limit
    )
    chargebacks = stream_parquet(
        spark, args.chargebacks, schema.CHARGEBACK, args.batch_limit
    )
    _run_stream(
        confirmation.start_chargeback_match,
        args,
        transactions,
        chargebacks,
        args.output,
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(truncate=False)


@_command("table", "save-to")
def read(spark: SparkSession, args: Namespace) -> None:
    """Show or export the latest snapshot of a versioned table."""
    _save_or_show(VersionedTable(spark, args.table).read(), args)


@_command("table", "save-to")
def read_deduplicated(spark: SparkSession, args: Namespace) -> None:
    """Show or export the distinct alerts from the deduplicate output table."""
    _save_or_show(deduplication.read_deduplicated_alerts(spark, args.table), args)


@_command("table", "save-to")
def read_cases(spark: SparkSession, args: Namespace) -> None:
    """Show or export the merged cases from the alert-cases output table."""
    _save_or_show(cases.read_alert_cases(spark, args.table), args)


@_command("table", "save-to")
def read_bursts(spark: SparkSession, args: Namespace) -> None:
    """Show or export the spans with three or more users in the table that store-bursts keeps."""
    _save_or_show(bursts.read_store_bursts(spark, args.table), args)


@_command("table", "save-to")
def read_notifications(spark: SparkSession, args: Namespace) -> None:
    """Show or export the notifications from the outbox written by notify."""
    _save_or_show(notifications.read_notifications(spark, args.table), args)


@_command("table", "view", "save-to")
def read_panels(spark: SparkSession, args: Namespace) -> None:
    """Show or export the metrics, timeline or latest alerts from the live-panels output table."""
    _save_or_show(getattr(read_live_dashboard(spark, args.table), args.view), args)


@_command("table")
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders that a versioned table no longer references. Nothing is deleted."""
    for path in VersionedTable(spark, args.table).unused_paths():
        print(path)


@_command("name", "data", "save-to")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    _save_or_show(catalog()[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Fraud screening for shop transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    option_specs = _options()
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in options:
            subparser.add_argument(
                f"--{name}",
                required="default" not in option_specs[name],
                **option_specs[name],
            )
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, plan in catalog().items():
            print(f"{name:31}{inspect.getdoc(plan)}")
        return
    args.run(spark or create_session(settings=STREAMING_SETTINGS), args)
