"""Plans for alert and amount trends, using exact aggregations and approximate sketches."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import limits, sketches, trends
from txrisk.sources.tables import read_table


def alert_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts and rates by store, category and payment method, with all subtotals."""
    return trends.alert_rate_cube(read_table(spark, data_dir, "tx_history"))


def daily_store_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily alert count with its trailing 7-day average and flag spikes."""
    return trends.daily_store_alert_trend(read_table(spark, data_dir, "alerts"))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of alert latency, from event time to processing time."""
    return trends.alert_latency(read_table(spark, data_dir, "alerts"))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each category's amounts, which can make fixed thresholds stale."""
    return trends.amount_drift(read_table(spark, data_dir, "tx_history"))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often rules fire together in stored alerts, to identify potentially redundant rules."""
    return trends.rule_cooccurrence(read_table(spark, data_dir, "alerts"))


def robust_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's normal amount range by iteratively removing outliers (sigma clipping)."""
    return limits.robust_amount_limits(read_table(spark, data_dir, "tx_history"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each category's amounts."""
    return sketches.approx_amount_quantiles(read_table(spark, data_dir, "tx_history"))


def approx_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with alerts per day and over the trailing week."""
    return sketches.approx_alerted_users(read_table(spark, data_dir, "alerts"))


def frequent_alert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: users who each account for at least 0.5% of all alerts."""
    return sketches.frequent_alert_users(read_table(spark, data_dir, "alerts"))
