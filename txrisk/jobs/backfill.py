"""Backfill job: batch-score stored transactions into an alert table in which any day can be reprocessed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import truncate_to_day, timestamp_ntz_literal
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, build_alerts
from txrisk.schema import TRANSACTION_FIELDS, RISK_ASSESSMENT_FIELDS
from txrisk.sources.versioned import VersionedTable

_OUTPUT_COLUMNS = (
    "record_id",
    *TRANSACTION_FIELDS,
    *RISK_ASSESSMENT_FIELDS,
    "received_day",
    "processed_at",
)


def backfill_alerts(
    transactions: DataFrame,
    table_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the alerts received from ``first_day`` to ``last_day`` inclusive and return the full table.

    Partitions outside the range are unchanged. A day in the range that no longer has alerts is
    cleared, which a dynamic partition overwrite would not do.
    """
    # Filter on the raw column so the predicates are pushed down to the Parquet scan; filters on its date would not be.
    if first_day:
        transactions = transactions.filter(
            F.col("received_at") >= timestamp_ntz_literal(first_day)
        )
    if last_day:
        transactions = transactions.filter(
            F.col("received_at") < timestamp_ntz_literal(last_day + timedelta(days=1))
        )
    transactions_with_day = transactions.withColumn(
        "received_day", truncate_to_day("received_at")
    )
    alerts = build_alerts(
        transactions_with_day, policy, keep=["record_id", "received_day"]
    )
    table = VersionedTable(
        transactions.sparkSession, table_path, partition_by="received_day"
    )
    first_partition = (first_day or date.min).isoformat()
    last_partition = (last_day or date.max).isoformat()
    table.replace(
        alerts.select(*_OUTPUT_COLUMNS),
        lambda day: first_partition <= day <= last_partition,
    )
    return table.read()
