"""Plans for user behaviour rules, fraud ring detection and investigator review queues."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import behaviour, queues, rings
from txrisk.sources.tables import read_table, read_tables


def velocity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that bring a user's count to five or more within a ten-minute window."""
    return behaviour.velocity_rule(read_table(spark, data_dir, "tx_history"))


def unusual_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount is far above the user's historical spending."""
    return behaviour.unusual_amount_rule(read_table(spark, data_dir, "tx_history"))


def split_payment_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who split a large purchase into several payments to stay under the amount limit."""
    return behaviour.split_payment_rule(read_table(spark, data_dir, "tx_history"))


def store_hopping_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made within a minute of the user's previous one, but in a different store."""
    return behaviour.store_hopping_rule(read_table(spark, data_dir, "tx_history"))


def new_store_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases above 1000 in a store that is new to a user with five or more prior transactions."""
    return behaviour.new_store_rule(read_table(spark, data_dir, "tx_history"))


def repeat_offender_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the user's point-in-time fraud history."""
    return behaviour.repeat_offender_rule(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the user's activity in the day before and the day after each alert."""
    return behaviour.alert_context(read_table(spark, data_dir, "tx_history"))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, alerts, maximum risk score, median amount and most frequent store."""
    return behaviour.user_risk_profile(read_table(spark, data_dir, "tx_history"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by identical large purchases."""
    return rings.fraud_rings(read_table(spark, data_dir, "tx_history"))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop count in the fraud ring graph to the nearest account with a chargeback."""
    return rings.fraud_link_distance(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def top_alerts_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk alerts for each store."""
    return queues.top_alerts_per_store(read_table(spark, data_dir, "tx_history"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 100 transactions per risk level, with sampling weights."""
    return queues.review_sample(read_table(spark, data_dir, "tx_history"))
