"""Dashboard job: build the tables behind each dashboard panel from an alert folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import reports
from txrisk.operators.alert_files import FolderSnapshot, snapshot_folder
from txrisk.operators.frames import explode_rows
from txrisk.session import checkpoint, run_in_parallel
from txrisk.sources.alert_folder import read_alert_files
from txrisk.sources.versioned import VersionedTable

TIMELINE_POINTS = 300
LATEST_ROWS = 100
RECENT_ALERTS_LIMIT = max(TIMELINE_POINTS, LATEST_ROWS)


class Dashboard(NamedTuple):
    panels: DataFrame
    timeline: DataFrame
    latest: DataFrame


def to_metric_rows(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Combine the single-row KPI ``totals`` and the breakdown ``counts`` into ``(panel, item, figure)`` rows."""
    kpi_columns = {
        "alerts": "n_alerts",
        "mean_amount": "mean_amount",
        "CRITICAL": "n_critical",
        "HIGH": "n_high",
    }
    kpi_rows = (
        {"panel": "kpi", "item": item, "figure": F.col(column).cast("double")}
        for item, column in kpi_columns.items()
    )
    breakdowns = counts.selectExpr("panel", "item", "double(n_alerts) AS figure")
    return (
        totals.filter("n_alerts > 0")
        .select(explode_rows(kpi_rows))
        .unionByName(breakdowns)
    )


def compute_panel_metrics(alerts: DataFrame) -> DataFrame:
    """Compute the KPIs and the three breakdowns."""
    totals = alerts.agg(
        reports.alert_count(), reports.mean_amount(), *reports.severity_counts()
    )
    return to_metric_rows(totals, reports.count_by_panel(alerts))


def assemble_dashboard(panels: DataFrame, recent_alerts: DataFrame) -> Dashboard:
    """Combine the panel metrics with a timeline and a latest-alerts table from ``recent_alerts``, ranked by ``row_no``."""
    return Dashboard(
        panels=panels,
        timeline=reports.select_display_columns(
            recent_alerts.filter(F.col("row_no") <= TIMELINE_POINTS),
            reports.TIMELINE_COLUMNS,
        ),
        latest=reports.select_display_columns(
            recent_alerts.filter(F.col("row_no") <= LATEST_ROWS)
        ),
    )


def build_dashboard(snapshot: FolderSnapshot) -> Dashboard:
    """Build all panels from a single snapshot of the alert folder."""
    return assemble_dashboard(
        compute_panel_metrics(snapshot.alerts),
        checkpoint(reports.newest(snapshot.alerts, RECENT_ALERTS_LIMIT)),
    )


def publish_dashboard(dashboard: Dashboard, output: str) -> Dashboard:
    """Write each dashboard DataFrame to a versioned table under ``output`` and return the stored tables."""
    spark = dashboard.panels.sparkSession

    def publish_table(name: str) -> DataFrame:
        table = VersionedTable(spark, f"{output}/{name}")
        table.replace(getattr(dashboard, name))
        return table.read()

    return Dashboard(*run_in_parallel(spark, publish_table, Dashboard._fields))


def refresh_dashboard(spark: SparkSession, alert_folder: str, output: str) -> Dashboard:
    """Run the dashboard job. The panels are empty if the folder is missing or has no valid files."""
    return publish_dashboard(
        build_dashboard(snapshot_folder(read_alert_files(spark, alert_folder))), output
    )
