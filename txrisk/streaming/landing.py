"""Ingest messages: write valid transactions to a Parquet table and quarantine the rest with a rejection reason.

The tables are written by two independent queries that apply the same validation to each message.
Each has its own checkpoint and commit log, so every message is written exactly once to exactly one
table, regardless of which query is ahead when the job fails.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txrisk.operators.frames import pushdown_barrier, union_all
from txrisk.operators.messages import first_validation_error, parse_transactions
from txrisk.schema import (
    ACCEPTED_MESSAGE,
    MESSAGE,
    POSITION_FIELDS,
    QUARANTINED_MESSAGE,
    TRANSACTION_FIELDS,
)
from txrisk.sources.feeds import Stream
from txrisk.streaming.runner import (
    IMMEDIATE_TRIGGER,
    Trigger,
    start_queries,
    start_parquet_sink,
)


def _validate_and_filter(
    messages: DataFrame, condition: Column, output_schema: StructType
) -> DataFrame:
    validated = parse_transactions(messages, MESSAGE.fieldNames()).withColumn(
        "problem", pushdown_barrier(first_validation_error())
    )
    return validated.filter(condition).select(*output_schema.fieldNames())


def start_accepted_sink(
    messages: Stream, folder: str, progress: str, trigger: Trigger = IMMEDIATE_TRIGGER
) -> StreamingQuery:
    """Append valid transactions with their partition, offset and arrival time."""
    valid = messages.transform(
        lambda df: _validate_and_filter(df, F.col("problem").isNull(), ACCEPTED_MESSAGE)
    )
    return start_parquet_sink(valid, "accepted", folder, progress, trigger)


def start_quarantine(
    messages: Stream, folder: str, progress: str, trigger: Trigger = IMMEDIATE_TRIGGER
) -> StreamingQuery:
    """Append invalid messages with their raw ``value`` and the validation error in ``problem``."""
    invalid = messages.transform(
        lambda df: _validate_and_filter(
            df, F.col("problem").isNotNull(), QUARANTINED_MESSAGE
        )
    )
    return start_parquet_sink(invalid, "quarantine", folder, progress, trigger)


def start_landing(
    messages: Stream,
    accepted: str,
    quarantine: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> list[StreamingQuery]:
    """Start the accepted and quarantine sinks."""
    return start_queries(
        [
            lambda: start_accepted_sink(messages, accepted, progress, trigger),
            lambda: start_quarantine(messages, quarantine, progress, trigger),
        ]
    )


def read_landed_messages(
    spark: SparkSession, accepted: str, quarantine: str
) -> DataFrame:
    """Return the union of accepted and quarantined messages, with ``problem`` and ``destination`` columns."""
    tables = {
        "accepted": spark.read.schema(ACCEPTED_MESSAGE).parquet(accepted),
        "quarantine": spark.read.schema(QUARANTINED_MESSAGE).parquet(quarantine),
    }
    all_messages = union_all(
        df.withColumn("destination", F.lit(name)) for name, df in tables.items()
    )
    return all_messages.select(
        *POSITION_FIELDS, *TRANSACTION_FIELDS, "problem", "destination"
    )
