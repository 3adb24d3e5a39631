"""Plans that read, audit, report on and compact folders of alert CSV files."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import analysis, compaction, dashboard
from txrisk.operators import alert_files
from txrisk.schema import STORED_ALERT
from txrisk.session import new_scratch_path
from txrisk.sources import alert_csv
from txrisk.sources.alert_folder import archive_to_segments
from txrisk.sources.tables import read_table


def _read_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_to_segments(read_table(spark, data_dir, "alert_files"))


def load_alert_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a typed alert table from a folder that may contain mixed schemas and malformed files."""
    return alert_files.load_alerts(_read_alert_files(spark, data_dir))


def alert_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the folder as ok, empty, damaged or ignored (not a data file)."""
    return alert_files.audit_files(_read_alert_files(spark, data_dir))


def alert_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data files in the folder, based on file names only."""
    return alert_files.alert_file_count(_read_alert_files(spark, data_dir))


def union_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the alert log and the alert folder into one typed table. ``file_path`` is null for log rows."""
    return alert_files.union_alerts(
        read_table(spark, data_dir, "alerts"), load_alert_folder(spark, data_dir)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard panels from a single snapshot of the folder and return their metrics."""
    dashboard_data = dashboard.build_dashboard(
        alert_files.snapshot_folder(_read_alert_files(spark, data_dir))
    )
    return dashboard.publish_dashboard(
        dashboard_data, new_scratch_path(spark, "panels")
    ).panels


def alert_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory analysis report for the folder and return its metrics table."""
    snapshot = alert_files.snapshot_folder(
        _read_alert_files(spark, data_dir), analysis.ANALYSED_COLUMNS
    )
    return analysis.write_analysis(snapshot, new_scratch_path(spark, "report"))


def compact_alert_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the folder into a few large files per day and return daily totals of the output."""
    compacted = compaction.compact_alert_files(
        _read_alert_files(spark, data_dir), new_scratch_path(spark, "compacted")
    )
    return compaction.summarize_compacted_by_day(compacted.alerts)


def alert_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the alert log as standard CSV files and read it back."""
    export_dir = new_scratch_path(spark, "export")
    alert_csv.write_alerts_csv(read_table(spark, data_dir, "alerts"), export_dir)
    return alert_csv.read_alerts(spark, export_dir, STORED_ALERT)
