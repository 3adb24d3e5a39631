"""Confirm alerts by matching them to subsequent chargebacks.

The job's only state is its table, which stores each alert, chargeback and match once. An entry is an
alert if ``chargeback_id`` is null, a chargeback (dispute) if ``risk_score`` is null, and otherwise a match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import DAY, seconds
from txrisk.operators.frames import union_all
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, score_and_filter_alerts
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint
from txrisk.sources.keyed import KeyedLog
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_foreach_batch

_ALERT_COLUMNS = ("record_id", "risk_score", "received_at")
_CHARGEBACK_COLUMNS = ("record_id", "chargeback_id", "reported_at")
_IS_ALERT = "chargeback_id IS NULL"
_IS_DISPUTE = "risk_score IS NULL"


def _build_new_log_entries(
    batch_df: DataFrame, log: KeyedLog, window: int
) -> DataFrame:
    """Return the batch's alerts and chargebacks that are not yet logged, plus any new matches they produce."""
    existing = (log.fetch(batch_df) if log.exists() else batch_df.limit(0)).withColumn(
        "is_new", F.lit(False)
    )
    entries = union_all([existing, batch_df.withColumn("is_new", F.lit(True))])
    # Map-side aggregation deduplicates chargebacks, so a heavily duplicated one shuffles only one row per task.
    entries = checkpoint(
        entries.groupBy(*batch_df.columns).agg(F.bool_and("is_new").alias("is_new"))
    )
    alerts = entries.filter(_IS_ALERT).select(
        *_ALERT_COLUMNS, F.col("is_new").alias("is_new_alert")
    )
    chargebacks = entries.filter(_IS_DISPUTE).select(*_CHARGEBACK_COLUMNS, "is_new")
    is_within_window = F.col("reported_at").between(
        F.col("received_at"), F.col("received_at") + seconds(window)
    )
    matches = lookup(
        chargebacks, alerts, ["record_id"], ["chargeback_id"], "inner"
    ).filter(is_within_window)
    return union_all(
        [entries.filter("is_new"), matches.filter("is_new OR is_new_alert")]
    ).select(*batch_df.columns)


def start_chargeback_match(
    transactions: DataFrame,
    chargebacks: DataFrame,
    table: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    window: int = 30 * DAY,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Log every alert, plus a match for each chargeback reported within ``window`` seconds after it.

    Either side can arrive first and arbitrarily late, so state can never be evicted. A stream-stream join
    would have unbounded state; instead, each batch looks up only its own record IDs in the table.
    """
    alerts = score_and_filter_alerts(transactions, policy).select(*_ALERT_COLUMNS)
    valid_chargebacks = chargebacks.dropna(
        subset=["record_id", "chargeback_id"]
    ).select(*_CHARGEBACK_COLUMNS)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        log = KeyedLog(batch_df.sparkSession, table, ["record_id"])
        log.append(_build_new_log_entries(batch_df, log, window), load_id)

    return start_foreach_batch(
        union_all([alerts, valid_chargebacks]),
        write_batch,
        "chargeback-match",
        progress,
        trigger,
    )


def read_chargeback_matches(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per alert and matching chargeback. Unconfirmed alerts get one row with null chargeback columns."""
    entries = (
        VersionedTable(spark, table)
        .read()
        .select("record_id", "chargeback_id", "risk_score", "reported_at")
    )
    confirmed = entries.filter(f"NOT ({_IS_ALERT} OR {_IS_DISPUTE})")
    unconfirmed = entries.filter(_IS_ALERT).join(
        confirmed.select("record_id").distinct(), "record_id", "anti"
    )
    return confirmed.unionByName(unconfirmed)
