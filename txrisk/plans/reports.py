"""Summary metrics, breakdowns and feeds built from the alert log."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import reports
from txrisk.sources.tables import read_table


def alert_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts by severity, and the mean, exact median and maximum amount."""
    return reports.headline_figures(read_table(spark, data_dir, "alerts"))


def alerts_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by alert count."""
    return reports.alerts_by_store(read_table(spark, data_dir, "alerts"))


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored risk levels by alert count."""
    return reports.alerts_by_level(read_table(spark, data_dir, "alerts"))


def alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of alerts per category."""
    return reports.alerts_by_category(read_table(spark, data_dir, "alerts"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per stored risk score."""
    return reports.score_distribution(read_table(spark, data_dir, "alerts"))


def alerts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per hour of day and flag the night hours."""
    return reports.alerts_by_hour(read_table(spark, data_dir, "alerts"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts in 30 equal-width bins between the minimum and maximum amount."""
    return reports.amount_histogram(read_table(spark, data_dir, "alerts"))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of amount, hour and risk score in long format (nine rows)."""
    return reports.feature_correlation(read_table(spark, data_dir, "alerts"))


def format_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amount statistics and category percentages as display strings."""
    return reports.format_report(read_table(spark, data_dir, "alerts"))


def alerts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts in descending order of processing time, with row numbers for pagination."""
    return reports.sort_newest_first(read_table(spark, data_dir, "alerts"))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently processed alerts for the dashboard table."""
    return reports.latest_alerts(read_table(spark, data_dir, "alerts"))


def amount_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and event time of the 300 most recently processed alerts."""
    return reports.amount_timeline(read_table(spark, data_dir, "alerts"))
