"""Fraud labels: a transaction is fraud if any chargeback references its ``record_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import finite_or_null, sum_or_zero
from txrisk.functions.times import DAY, truncate_to_month, seconds
from txrisk.operators.frames import explode_rows
from txrisk.operators.scoring import DEFAULT_POLICY, Policy

MATURITY_DAYS = (7, 14, 30, 60, 90)


def get_known_frauds(chargebacks: DataFrame) -> DataFrame:
    """Return one row per disputed ``record_id``, with the time of its first dispute as ``known_at``."""
    valid_df = chargebacks.filter(F.col("record_id").isNotNull())
    return valid_df.groupBy("record_id").agg(F.min("reported_at").alias("known_at"))


def with_fraud_label(transactions: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add the ``is_fraud`` label column.

    Both sides of the join are unique on ``record_id``, so there is no hot key. Chargebacks grow
    with the data, so Spark is left to decide from their size whether to broadcast them.
    """
    fraud_labels = get_known_frauds(chargebacks).select(
        "record_id", F.lit(True).alias("is_fraud")
    )
    return transactions.join(fraud_labels, "record_id", "left").withColumn(
        "is_fraud", F.col("is_fraud").isNotNull()
    )


def chargeback_losses(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate claims by reported month, category and outcome (``alerted``, ``missed`` or ``unmatched``).

    Duplicate chargebacks are counted once. Claims are pre-aggregated per transaction and month,
    so a heavily disputed transaction or a null ``record_id`` cannot skew the join.
    """
    claims = (
        chargebacks.withColumn("reported_month", truncate_to_month("reported_at"))
        .select("chargeback_id", "record_id", "reported_month", "claimed_amount")
        .distinct()
        .groupBy("record_id", "reported_month")
        .agg(
            F.count("*").alias("n_chargebacks"),
            F.sum(finite_or_null("claimed_amount")).alias("claimed"),
        )
    )
    alert_status_df = transactions.select(
        "record_id", "category", policy.is_alert().alias("is_alert")
    )
    outcome = F.expr(
        "CASE WHEN is_alert THEN 'alerted' WHEN NOT is_alert THEN 'missed' ELSE 'unmatched' END"
    )
    return (
        claims.join(alert_status_df, "record_id", "left")
        .groupBy("reported_month", "category", outcome.alias("outcome"))
        .agg(
            F.sum("n_chargebacks").alias("n_chargebacks"),
            F.count("is_alert").alias("n_transactions"),
            sum_or_zero("claimed").alias("claimed_total"),
        )
    )


def chargeback_maturity(
    transactions: DataFrame,
    chargebacks: DataFrame,
    maturity_days: Sequence[int] = MATURITY_DAYS,
) -> DataFrame:
    """For each received month and number of ``days``, count the frauds disputed within that time.

    This shows how long a month's labels take to become reliable for training or backtests.
    Frauds not yet reported are unknown, so recent months look more complete than they are.
    """
    frauds = transactions.select("record_id", "received_at").join(
        get_known_frauds(chargebacks), "record_id"
    )
    known_counts = {
        days: F.count_if(
            F.col("known_at") <= F.col("received_at") + seconds(days * DAY)
        )
        for days in maturity_days
    }
    return (
        frauds.groupBy(truncate_to_month("received_at").alias("received_month"))
        .agg(
            F.count("*").alias("n_fraud"),
            *(count.alias(f"within_{days}") for days, count in known_counts.items()),
        )
        .select(
            "*",
            explode_rows(
                {"days": days, "n_known": F.col(f"within_{days}")}
                for days in maturity_days
            ),
        )
        .selectExpr(
            "received_month",
            "days",
            "n_fraud",
            "n_known",
            "n_known / n_fraud AS known_share",
        )
    )
