"""Maintain the live dashboard in a single job that parses each new alert file once for all panels.

One table holds both the panel aggregates and the most recent alerts. It is the job's only state and
also serves readers. Updates are atomic, so all panels are consistent within a refresh.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.jobs.dashboard import (
    RECENT_ALERTS_LIMIT,
    Dashboard,
    to_metric_rows,
    assemble_dashboard,
)
from txrisk.operators import reports
from txrisk.operators.alert_files import load_stored_alerts
from txrisk.operators.frames import explode_rows, create_empty_df, union_all
from txrisk.operators.ordered import top_n_rows
from txrisk.schema import ALERT_FIELDS, STORED_ALERT
from txrisk.sources.feeds import Stream
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.live import REFRESH_TRIGGER
from txrisk.streaming.runner import Trigger, start_foreach_batch

# Break ties in processing time by amount, largest first.
_RECENCY_COLUMNS = ("processed_at", "amount")
_METRIC_COLUMNS = ("n_alerts", "n_critical", "n_high", "n_amounts", "total_amount")
_KPI_ROW_KEY = {"panel": "kpi", "item": "alerts"}


def _aggregate_panel_metrics(alerts: DataFrame) -> DataFrame:
    panel_items = explode_rows(
        [
            _KPI_ROW_KEY,
            *({"panel": name, "item": F.col(name)} for name in reports.PANEL_COLUMNS),
        ]
    )
    agg_exprs = (
        reports.alert_count(),
        *reports.severity_counts(),
        F.count("amount"),
        F.sum("amount"),
    )
    metrics = (
        alerts.select("amount", "risk_level", panel_items)
        .dropna(subset="item")
        .groupBy("panel", "item")
        .agg(*agg_exprs)
    )
    return metrics.toDF("panel", "item", *_METRIC_COLUMNS)


def _compact_dashboard_rows(rows: DataFrame) -> DataFrame:
    """Sum the metric rows by panel and item, and keep only the most recent alert rows."""
    metrics = (
        rows.filter("panel IS NOT NULL")
        .groupBy("panel", "item")
        .agg(*(F.sum(c).alias(c) for c in _METRIC_COLUMNS))
    )
    alerts = rows.filter("panel IS NULL").select(*ALERT_FIELDS)
    return union_all(
        [metrics, top_n_rows(alerts, _RECENCY_COLUMNS, RECENT_ALERTS_LIMIT, "row_no")]
    )


def start_live_dashboard(
    files: Stream, table: str, progress: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Incrementally update ``table`` from a stream of alert files. Each refresh reads only the new files and the table."""

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        VersionedTable(batch_df.sparkSession, table).merge(
            union_all([_aggregate_panel_metrics(batch_df), batch_df]),
            _compact_dashboard_rows,
            load_id,
        )

    alerts = files.transform(lambda df: load_stored_alerts(df).drop("file_path"))
    return start_foreach_batch(alerts, merge_batch, "live-dashboard", progress, trigger)


def read_live_dashboard(spark: SparkSession, table: str) -> Dashboard:
    """Return a snapshot of all panels as of the latest refresh. Panels are empty before the first refresh."""
    dashboard_table = VersionedTable(spark, table)
    empty_alerts = create_empty_df(spark, STORED_ALERT)
    rows = (
        dashboard_table.read()
        if dashboard_table.exists()
        else _compact_dashboard_rows(
            union_all([_aggregate_panel_metrics(empty_alerts), empty_alerts])
        )
    )
    is_total = F.col("panel") == _KPI_ROW_KEY["panel"]
    totals = rows.filter(is_total).withColumn(
        "mean_amount", F.try_divide("total_amount", "n_amounts")
    )
    return assemble_dashboard(
        to_metric_rows(totals, rows.filter(~is_total)), rows.filter("panel IS NULL")
    )
