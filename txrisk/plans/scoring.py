"""Plans that parse and score transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import messages, rule_tables, scoring
from txrisk.schema import POSITION_FIELDS
from txrisk.sources import shop_events
from txrisk.sources.tables import read_table, read_tables


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into a transaction row. Malformed input yields nulls instead of raising."""
    return messages.parse_transactions(
        read_table(spark, data_dir, "tx_messages"), POSITION_FIELDS
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-rule points, risk score, level and triggered rules for every transaction, including non-alerts."""
    rule_columns = [rule.name for rule in scoring.DEFAULT_POLICY.rules]
    scored = scoring.score_transactions(read_table(spark, data_dir, "tx_history"))
    return scored.select(
        "record_id",
        *rule_columns,
        "risk_score",
        "risk_level",
        "triggered_rules",
        "is_alert"
    )


def transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alerts with risk level and triggered rules, using ``received_at`` as the processing time."""
    return scoring.build_alerts(
        read_table(spark, data_dir, "tx_history"), clock=F.col("received_at")
    )


def score_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map web shop events to transactions, score them and return the alerts."""
    transactions = shop_events.events_to_transactions(
        read_table(spark, data_dir, "events")
    )
    return scoring.score_and_filter_alerts(transactions).select(
        *transactions.columns, "risk_score", "risk_level"
    )


def score_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every policy in the rule table in a single pass and return the alerts."""
    return rule_tables.score_with_rule_table(
        *read_tables(spark, data_dir, "tx_history", "risk_rules")
    )
