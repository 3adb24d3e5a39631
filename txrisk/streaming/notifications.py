"""Write critical alerts to a notification outbox table, throttled to one per user per hour. Nothing is sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.numbers import finite_or_null
from txrisk.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from txrisk.operators.frames import union_all
from txrisk.operators.throttle import MAX_SEQUENTIAL_ROWS, throttle_alerts
from txrisk.sources.feeds import Stream
from txrisk.sources.keyed import KeyedLog
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_foreach_batch

_KEYS = ["user_id", "period_no"]


def _aggregate_notifications(entries: DataFrame) -> DataFrame:
    agg_exprs = F.sum("n_alerts").alias("n_alerts"), F.max("max_amount").alias(
        "max_amount"
    )
    return entries.groupBy(*_KEYS, "notified_at").agg(*agg_exprs)


def start_notifications(
    alerts: Stream,
    table: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    period: int = HOUR,
    max_walk: int = MAX_SEQUENTIAL_ROWS,
) -> StreamingQuery:
    """Update the outbox incrementally. Batches must arrive in ``processed_at`` order, as the scoring job's do.

    The outbox is the only state, and is keyed by user and period. Each batch looks up only its own users'
    notifications whose throttle window may still be open, then appends deltas for those along with any new
    notifications. The append is idempotent, so a restart creates no duplicates.
    """
    period_micros = period * MICROS_PER_SECOND
    period_no = F.expr(f"(at - pmod(at, {period_micros})) div {period_micros}")

    def select_critical_alerts(df: DataFrame) -> DataFrame:
        df = df.filter(F.col("risk_level") == "CRITICAL").dropna(
            subset=["user_id", "processed_at"]
        )
        df = df.select(
            "user_id", epoch_micros("processed_at"), F.lit(1), finite_or_null("amount")
        )
        return df.toDF("user_id", "at", "n_alerts", "max_amount")

    def update_outbox(batch_df: DataFrame, load_id: LoadId) -> None:
        outbox = KeyedLog(batch_df.sparkSession, table, _KEYS)
        if outbox.exists():
            existing_df = outbox.fetch(
                batch_df.withColumn(
                    "period_no", F.explode(F.array(period_no - 1, period_no))
                )
            )
            # Seed existing notifications with a zero count, so their totals include only this batch's alerts.
            seed_df = existing_df.select(
                "user_id",
                epoch_micros("notified_at").alias("at"),
                F.lit(0).alias("n_alerts"),
            )
            batch_df = union_all([batch_df, seed_df])
        delta_df = throttle_alerts(batch_df, period_micros, max_walk).filter(
            "n_alerts > 0"
        )
        delta_df = delta_df.withColumns(
            {"period_no": period_no, "notified_at": from_epoch_micros(F.col("at"))}
        )
        outbox.append(delta_df.drop("at"), load_id, _aggregate_notifications)

    return start_foreach_batch(
        alerts.transform(select_critical_alerts),
        update_outbox,
        "notifications",
        progress,
        trigger,
    )


def read_notifications(spark: SparkSession, table: str) -> DataFrame:
    """Return each notification with its alert count and maximum amount so far."""
    return _aggregate_notifications(VersionedTable(spark, table).read()).drop(
        "period_no"
    )
