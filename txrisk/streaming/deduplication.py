"""Deduplicate alerts, regardless of how often or how late their messages are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.messages import parse_transactions
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, score_and_filter_alerts
from txrisk.schema import TRANSACTION_FIELDS
from txrisk.session import checkpoint
from txrisk.sources.feeds import Stream
from txrisk.sources.keyed import KeyedLog
from txrisk.sources.versioned import LoadId
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_foreach_batch


def start_deduplicated_alerts(
    messages: Stream,
    table: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append each distinct alert to ``table`` once, deduplicating on all eight transaction fields.

    Duplicates can arrive arbitrarily far apart, so a state store could never evict an alert. The output table
    serves as the state instead, and each batch looks up only its own keys. The job can therefore be rescaled,
    or replay its topic with a new checkpoint, without writing duplicates.
    """

    def score_messages(df: DataFrame) -> DataFrame:
        return score_and_filter_alerts(parse_transactions(df), policy).select(
            *TRANSACTION_FIELDS, "risk_score"
        )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        alert_log = KeyedLog(batch_df.sparkSession, table, TRANSACTION_FIELDS)
        alert_log.append(
            checkpoint(alert_log.without_known(batch_df.distinct())), load_id
        )

    return start_foreach_batch(
        messages.transform(score_messages),
        write_batch,
        "deduplicated-alerts",
        progress,
        trigger,
    )


def read_deduplicated_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Return the transaction fields and risk score of every alert written so far."""
    return KeyedLog(spark, table, TRANSACTION_FIELDS).read()
