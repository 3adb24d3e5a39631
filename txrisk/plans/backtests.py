"""Plans that backtest the scoring rules against chargebacks."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import backtests, labels, rule_tables
from txrisk.sources.tables import read_tables


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at every possible alert threshold."""
    return backtests.threshold_sweep(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches, its true positives and the alerts that depend on it."""
    return backtests.rule_effectiveness(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def screen_versus_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate transactions and fraud by the publisher's pre-screening flag and the scored alert flag."""
    return backtests.screen_versus_score(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def amount_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amount limit that maximizes the fraud detection F1 score in each category."""
    return backtests.amount_limit_tuning(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def candidate_rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank simple candidate rules by how well they detect the fraud that the current rules miss."""
    return backtests.candidate_rule_search(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def behaviour_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the additional fraud each behaviour rule would detect and the additional alerts to review."""
    return backtests.behaviour_rule_backtest(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions and frauds that each candidate policy would move between risk levels."""
    return rule_tables.policy_change_impact(
        *read_tables(spark, data_dir, "tx_history", "risk_rules", "chargebacks")
    )


def chargeback_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum chargeback amounts by month, category and whether the rules raised an alert."""
    return labels.chargeback_losses(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def chargeback_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure chargeback reporting lag per transaction month, showing how long fraud labels take to mature."""
    return labels.chargeback_maturity(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )
