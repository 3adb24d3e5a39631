"""Data quality checks and cleaning for transactions, messages and stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import messages, quality
from txrisk.sources.tables import read_table


def transaction_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and distinct values of each transaction field."""
    return quality.transaction_quality_profile(
        read_table(spark, data_dir, "tx_history")
    )


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop resent duplicates from the history. Distinct transactions that share a ``tx_id`` are all kept."""
    return quality.deduplicate_transactions(read_table(spark, data_dir, "tx_history"))


def normalise_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised categories and amounts, with risk scores before and after normalisation."""
    return quality.normalise_transactions(read_table(spark, data_dir, "tx_history"))


def night_rule_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between ``hour`` and the timestamp per store, and the resulting missed or spurious alerts."""
    return quality.night_rule_clock_check(read_table(spark, data_dir, "tx_history"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic, which the scoring job silently skips."""
    return quality.topic_offset_gaps(read_table(spark, data_dir, "tx_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types that producers send, and when each was first and last seen."""
    return messages.detect_schema_drift(read_table(spark, data_dir, "tx_messages"))


def stored_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored alerts whose score, level or triggered rules change when rescored with the current rules."""
    return quality.stored_alert_audit(read_table(spark, data_dir, "alerts"))
