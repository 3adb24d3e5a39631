"""Publishing job: write transactions to the topic as keyless JSON messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.messages import (
    decode_payload,
    encode_transactions,
    parse_transactions,
)
from txrisk.operators.scoring import flag_suspicious
from txrisk.sources.topics import Topic
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start


class Sent(NamedTuple):
    n_messages: int
    n_suspicious: int


def publish_transactions(transactions: DataFrame, topic: Topic) -> Sent:
    """Publish one message per row. The counts are observed during the write to avoid a second pass."""
    observation = Observation()
    flagged = flag_suspicious(transactions).observe(
        observation,
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("is_suspicious").alias("n_suspicious"),
    )
    topic.write(encode_transactions(flagged))
    return Sent(**observation.get)


def start_publishing(
    transactions: DataFrame,
    topic: Topic,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query that publishes transactions as they arrive."""
    return start(
        topic.stream_writer(encode_transactions(transactions)),
        "publishing",
        progress,
        trigger,
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's decoded payload, parsed transaction fields and ``is_suspicious`` flag."""
    return flag_suspicious(
        parse_transactions(
            messages.withColumn("message", decode_payload()), ["message"]
        )
    )
