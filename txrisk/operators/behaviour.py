"""Behavioural rules that evaluate a transaction against its user's other activity.

The rules cover every user, including the guest account, so no window is partitioned by user
alone, which would cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import finite_or_null, is_finite
from txrisk.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    truncate_to_day,
    epoch_micros,
    epoch_seconds,
    event_time,
    from_epoch_micros,
)
from txrisk.operators.frames import pushdown_barrier, union_all
from txrisk.operators.labels import get_known_frauds
from txrisk.operators.ordered import with_prior_aggregates, with_prior_moments
from txrisk.operators.reports import median_amount
from txrisk.operators.scoring import (
    DEFAULT_POLICY,
    HIGH_AMOUNT,
    ELEVATED_AMOUNT,
    Policy,
    score_and_filter_alerts,
)
from txrisk.operators.skew import Spread, lookup
from txrisk.schema import TRANSACTION_FIELDS
from txrisk.session import checkpoint


def _drop_null_users(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("user_id").isNotNull())


def _with_epoch_seconds(transactions: DataFrame) -> DataFrame:
    """Add ``second``, the event time in epoch seconds, and drop rows without an event time."""
    return transactions.withColumn(
        "second", pushdown_barrier(epoch_seconds(event_time()))
    ).filter(F.col("second").isNotNull())


def _time_bucket(epoch_second: Column, span: int) -> Column:
    """Bucket time into intervals of a few hours, so that no window partition holds a user's full history."""
    return F.floor(epoch_second / max(6 * HOUR, span))


def _detect_bursts(
    df: DataFrame, weight: Column, min_count: int, span: int
) -> DataFrame:
    """Keep rows whose trailing window of ``span`` seconds holds at least ``min_count`` transactions.

    ``df`` needs ``user_id``, ``block``, ``second`` and ``largest``, and each row represents ``weight``
    transactions. Overlap rows copied from the previous time bucket are counted but not returned.
    """
    trailing_window = (
        Window.partitionBy("user_id", "block").orderBy("second").rangeBetween(-span, 0)
    )
    windowed_df = df.withColumns(
        {
            "n_recent": F.sum(weight).over(trailing_window),
            "max_recent_amount": F.max("largest").over(trailing_window),
        }
    )
    is_in_bucket = F.col("block") == _time_bucket(F.col("second"), span)
    return windowed_df.filter(is_in_bucket & (F.col("n_recent") >= min_count)).drop(
        "largest"
    )


def velocity_rule(
    transactions: DataFrame, min_count: int = 5, span: int = 10 * MINUTE
) -> DataFrame:
    """Flag transactions that are at least their user's ``min_count``-th within ``span`` seconds.

    The window is partitioned by user and time bucket, and each bucket overlaps the end of the previous
    one. This needs one shuffle and spreads even a hot user across many tasks. Only buckets that are still
    too large for one task are pre-aggregated per second, which caps their windows at one row per second.
    """
    timestamped_df = _with_epoch_seconds(_drop_null_users(transactions))
    timeline = checkpoint(
        timestamped_df.select(
            "user_id", "record_id", finite_or_null("amount").alias("largest"), "second"
        )
    )
    buckets = F.sequence(
        _time_bucket(F.col("second"), span), _time_bucket(F.col("second") + span, span)
    )
    timeline = timeline.withColumn("block", F.explode(buckets))
    unskewed_df, skewed_df = Spread.of(timeline, ["user_id", "block"]).split(timeline)
    group_keys = ["user_id", "block", "second"]
    per_second = skewed_df.groupBy(*group_keys).agg(
        F.count("*").alias("n"), F.max("largest").alias("largest")
    )
    burst_seconds = _detect_bursts(per_second, F.col("n"), min_count, span).drop("n")
    return (
        _detect_bursts(unskewed_df, F.lit(1), min_count, span)
        .unionByName(
            lookup(
                skewed_df.drop("largest"),
                burst_seconds,
                group_keys,
                ["record_id"],
                "inner",
            )
        )
        .withColumn(
            "event_time", from_epoch_micros(F.col("second") * MICROS_PER_SECOND)
        )
        .select("record_id", "user_id", "event_time", "n_recent", "max_recent_amount")
    )


def unusual_amount_rule(
    transactions: DataFrame, min_history: int = 5, max_z: float = 3.0
) -> DataFrame:
    """Flag amounts more than ``max_z`` sample standard deviations above the user's prior mean.

    Only rows with a strictly earlier ``received_at`` count as prior, so later rows never change a result.
    """
    valid_df = _drop_null_users(transactions).filter(is_finite("amount"))
    valid_df = valid_df.select(
        "record_id", "user_id", "amount", epoch_micros("received_at").alias("at")
    )
    return (
        with_prior_moments(valid_df, ["user_id"], "at", "record_id", "amount")
        .selectExpr(
            "record_id",
            "user_id",
            "amount",
            "n_before AS n_prior",
            "mean_before AS prior_mean",
            "try_divide(amount - mean_before, stddev_before) AS z_score",
        )
        .filter((F.col("n_prior") >= min_history) & (F.col("z_score") > max_z))
    )


def _filter_split_payment_candidates(
    transactions: DataFrame, min_amount: float, limit: float
) -> DataFrame:
    """Keep rows that could be part of a split payment and add their ``event_time``."""
    return (
        transactions.filter((F.col("amount") > min_amount) & (F.col("amount") <= limit))
        .dropna(subset=["tx_id", "user_id", "store"])
        .withColumn("event_time", pushdown_barrier(event_time()))
        .filter(F.col("event_time").isNotNull())
    )


def split_payment_rule(
    transactions: DataFrame,
    min_amount: float = ELEVATED_AMOUNT,
    limit: float = HIGH_AMOUNT,
) -> DataFrame:
    """Find days on which a user paid one store more than ``limit`` in payments that each stay within it.

    Resent transactions are deduplicated. The total is compared in integer hundredths to avoid
    floating-point error.
    """
    payments = (
        _filter_split_payment_candidates(transactions, min_amount, limit)
        .select(*TRANSACTION_FIELDS, "event_time")
        .distinct()
    )
    return (
        payments.groupBy(
            "user_id", "store", truncate_to_day("event_time").alias("event_day")
        )
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("amount").alias("total_amount"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.sum(F.round(F.col("amount") * 100).cast("bigint")).alias("hundredths"),
        )
        .filter((F.col("n_payments") >= 2) & (F.col("hundredths") > round(limit * 100)))
        .drop("hundredths")
    )


def find_split_payment_transactions(
    transactions: DataFrame,
    min_amount: float = ELEVATED_AMOUNT,
    limit: float = HIGH_AMOUNT,
) -> DataFrame:
    """Return the transactions behind each :func:`split_payment_rule` result, including duplicates."""
    candidates = checkpoint(
        _filter_split_payment_candidates(
            transactions.select("record_id", *TRANSACTION_FIELDS), min_amount, limit
        )
    )
    join_keys = ["user_id", "store", "event_day"]
    dated_df = candidates.select(
        "record_id",
        "user_id",
        "store",
        truncate_to_day("event_time").alias("event_day"),
    )
    return lookup(
        dated_df,
        split_payment_rule(candidates, min_amount, limit).select(*join_keys),
        join_keys,
        ["record_id"],
        "inner",
    )


def store_hopping_rule(transactions: DataFrame, span: int = MINUTE) -> DataFrame:
    """Flag transactions made within ``span`` seconds of the user's previous one, but in a different store.

    Rows without a store or event time are ignored. The previous transaction is the latest strictly
    earlier one, with ties broken by the highest ``record_id``.
    """
    visits = _with_epoch_seconds(transactions.dropna(subset=["user_id", "store"]))
    visits = visits.selectExpr(
        "record_id",
        "user_id",
        "store",
        "second",
        "struct(second, record_id, store) AS visit",
    )
    return (
        with_prior_aggregates(
            visits, ["user_id"], "second", "record_id", maxima=["visit"]
        )
        .selectExpr(
            "record_id",
            "user_id",
            "store",
            "visit_before.record_id AS previous_record_id",
            "visit_before.store AS previous_store",
            "second - visit_before.second AS seconds_apart",
        )
        .filter(
            (F.col("store") != F.col("previous_store"))
            & (F.col("seconds_apart") <= span)
        )
    )


def new_store_rule(
    transactions: DataFrame, min_amount: float = ELEVATED_AMOUNT, min_history: int = 5
) -> DataFrame:
    """Flag large purchases at a store that an established user has never used, a sign of account takeover.

    ``n_prior`` counts the user's transactions received strictly earlier, none of which were at that store.
    """
    user_transactions = _drop_null_users(transactions).withColumns(
        {"at": epoch_micros("received_at"), "seen": F.lit(1)}
    )
    large_purchase = F.when(
        F.col("amount") > min_amount, F.struct("store", "amount")
    ).alias("large")
    timeline = user_transactions.select(
        "record_id", "user_id", "at", "seen", large_purchase
    )
    candidates = checkpoint(
        with_prior_aggregates(timeline, ["user_id"], "at", "record_id", sums=["seen"])
        .filter(F.col("large").isNotNull() & (F.col("seen_before") >= min_history))
        .selectExpr("record_id", "user_id", "at", "large.*", "seen_before AS n_prior")
    )
    first_visits = user_transactions.groupBy("user_id", "store").agg(
        F.min("at").alias("at")
    )
    first_purchases = lookup(
        candidates, first_visits, ["user_id", "store", "at"], ["record_id"], "inner"
    )
    return first_purchases.select("record_id", "user_id", "store", "amount", "n_prior")


def repeat_offender_rule(
    transactions: DataFrame, chargebacks: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each alert with its user's known fraud history as of the time the transaction arrived.

    Alerts and first disputes are unioned into one timeline per user to avoid a range join.
    """
    user_transactions = _drop_null_users(transactions)
    frauds = user_transactions.join(get_known_frauds(chargebacks), "record_id").select(
        "record_id",
        "user_id",
        epoch_micros("known_at").alias("at"),
        F.lit(1).alias("frauds"),
        "known_at",
    )
    alerts = score_and_filter_alerts(user_transactions, policy).select(
        "record_id", "user_id", epoch_micros("received_at").alias("at"), "risk_score"
    )
    timeline = union_all([frauds, alerts])
    return (
        with_prior_aggregates(
            timeline,
            ["user_id"],
            "at",
            "record_id",
            sums=["frauds"],
            maxima=["known_at"],
        )
        .filter(F.col("risk_score").isNotNull())
        .withColumnsRenamed(
            {"frauds_before": "n_known_frauds", "known_at_before": "last_known_at"}
        )
        .select("record_id", "user_id", "risk_score", "n_known_frauds", "last_known_at")
    )


def alert_context(
    transactions: DataFrame, span: int = DAY, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each alert with its user's previous transaction and activity ``span`` seconds before and after.

    A range count is the difference of two running counts, so each alert samples its user's
    running count at four offsets, which avoids a self-join.
    """
    span_micros = span * MICROS_PER_SECOND
    offsets_sql = (
        f"if(is_alert, array({-span_micros}L, 0L, 1L, {span_micros + 1}L), array(0L))"
    )
    timeline = (
        _drop_null_users(transactions)
        .withColumns(
            {"own": epoch_micros("received_at"), "is_alert": policy.is_alert()}
        )
        .withColumn("shift", F.explode(F.expr(offsets_sql)))
        .selectExpr(
            "record_id",
            "user_id",
            "is_alert",
            "shift",
            "own + shift AS at",
            "if(shift = 0, 1, 0) AS seen",
            "if(shift = 0, struct(own, record_id, store), NULL) AS latest",
        )
    )

    def count_between(start: int, end: int) -> str:
        return f"sum(CASE shift WHEN {end} THEN seen_before WHEN {start} THEN -seen_before END)"

    return (
        with_prior_aggregates(
            timeline, ["user_id"], "at", "record_id", sums=["seen"], maxima=["latest"]
        )
        .filter("is_alert")
        .groupBy("record_id", "user_id")
        .agg(
            F.expr(f"{count_between(-span_micros, 0)} AS n_before"),
            F.expr(f"{count_between(1, span_micros + 1)} AS n_after"),
            F.expr(
                "max(latest_before.record_id) FILTER (WHERE shift = 0) AS previous_record_id"
            ),
            F.expr(
                "max(latest_before.store) FILTER (WHERE shift = 0) AS previous_store"
            ),
        )
    )


def user_risk_profile(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise each user's activity, alerts, maximum risk score, exact median amount and most frequent store."""
    user_transactions = _drop_null_users(transactions)
    per_store = (
        user_transactions.withColumns(
            {"risk_score": policy.risk_score(), "is_alert": policy.is_alert()}
        )
        .groupBy("user_id", "store")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_alert").alias("n_alerts"),
            F.max("risk_score").alias("max_score"),
            F.expr("max(received_at) FILTER (WHERE is_alert) AS last_alert_at"),
        )
    )
    profiles = per_store.groupBy("user_id").agg(
        F.sum("n").alias("n_transactions"),
        F.sum("n_alerts").alias("n_alerts"),
        F.max("max_score").alias("max_score"),
        F.count("store").alias("n_stores"),
        F.expr(
            "min_by(store, struct(-n, store)) FILTER (WHERE store IS NOT NULL) AS usual_store"
        ),
        F.max("last_alert_at").alias("last_alert_at"),
    )
    columns = [
        "n_transactions",
        "n_alerts",
        "max_score",
        "median_amount",
        "n_stores",
        "usual_store",
        "last_alert_at",
    ]
    return profiles.join(
        median_amount(user_transactions, ["user_id"]), "user_id", "left"
    ).select("user_id", *columns)
