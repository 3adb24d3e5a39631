"""Throttle alerts to at most one notification per user and period.

A user's first alert opens a notification, which covers their alerts for one period. The first
alert after that period opens the next. Each start time depends on the previous one, so this
requires a sequential scan of the user's alerts rather than a tumbling window.

The functions take and return rows of ``user_id``, ``at`` (microseconds), ``n_alerts`` and
``max_amount``. Throttling is idempotent, so a stream can resume by passing earlier notifications back in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.frames import union_all
from txrisk.operators.ordered import with_prior_aggregates
from txrisk.operators.skew import lookup, size_aware_lookup
from txrisk.session import checkpoint

MAX_SEQUENTIAL_ROWS = 100_000


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    aggregates = F.sum("n_alerts").alias("n_alerts"), F.max("max_amount").alias(
        "max_amount"
    )
    return alerts.groupBy("user_id", "at").agg(*aggregates)


def _throttle_sequentially(alert_totals: DataFrame, period: int) -> DataFrame:
    """Build notifications by folding over each user's alerts in timestamp order."""
    merge_sql = """named_struct('at', walk.open.at, 'n_alerts', walk.open.n_alerts + next.n_alerts,
                              'max_amount', greatest(walk.open.max_amount, next.max_amount))"""
    notifications_sql = f"""
        aggregate(
            slice(instants, 2, size(instants)),
            named_struct('closed', slice(instants, 1, 0), 'open', instants[0]),
            (walk, next) -> if(next.at < walk.open.at + {period},
                               named_struct('closed', walk.closed, 'open', {merge_sql}),
                               named_struct('closed', array_append(walk.closed, walk.open), 'open', next)),
            walk -> array_append(walk.closed, walk.open))"""
    sorted_alerts = F.sort_array(
        F.collect_list(F.struct("at", "n_alerts", "max_amount"))
    )
    alerts_by_user = alert_totals.groupBy("user_id").agg(
        sorted_alerts.alias("instants")
    )
    return alerts_by_user.select("user_id", F.inline(F.expr(notifications_sql)))


def _throttle_by_pointer_jumping(alert_totals: DataFrame, period: int) -> DataFrame:
    """Build notifications with joins that double the jump length each iteration, for users too large for one task."""
    # Negate timestamps so that finding the first alert at or after a time becomes a max over strictly prior rows.
    reversed_timeline = union_all(
        [
            alert_totals.selectExpr("user_id", "-at AS position", "-at AS target"),
            alert_totals.selectExpr("user_id", f"1 - at - {period} AS position", "at"),
        ]
    )
    pointers = checkpoint(
        with_prior_aggregates(
            reversed_timeline, ["user_id"], "position", "at", maxima=["target"]
        )
        .dropna(subset=["at", "target_before"])
        .selectExpr("user_id", "at", "-target_before AS to")
    )
    window_starts = alert_totals.groupBy("user_id").agg(F.min("at").alias("at"))
    while True:
        new_starts = checkpoint(
            window_starts.join(pointers, ["user_id", "at"]).selectExpr(
                "user_id", "to AS at"
            )
        )
        if new_starts.isEmpty():
            break
        window_starts = checkpoint(window_starts.unionByName(new_starts))
        two_hop_pointers = lookup(
            pointers,
            pointers.toDF("user_id", "to", "beyond"),
            ["user_id", "to"],
            ["at"],
            "inner",
        )
        pointers = checkpoint(
            two_hop_pointers.selectExpr("user_id", "at", "beyond AS to")
        )
    timeline = union_all(
        [
            alert_totals,
            window_starts.selectExpr("user_id", "at - 1 AS at", "at AS opened"),
        ]
    )
    windowed_alerts = with_prior_aggregates(
        timeline, ["user_id"], "at", "at", maxima=["opened"]
    ).filter("opened IS NULL")
    return _aggregate_alerts(windowed_alerts.withColumn("at", F.col("opened_before")))


def throttle_alerts(
    alerts: DataFrame, period: int, max_sequential_rows: int = MAX_SEQUENTIAL_ROWS
) -> DataFrame:
    """Return one row per notification, given a throttling ``period`` in microseconds.

    Alerts are pre-aggregated by user and timestamp. Users with more than ``max_sequential_rows``
    distinct timestamps are handled by distributed pointer jumping, which gives the same result.
    """
    alert_totals = checkpoint(_aggregate_alerts(alerts))
    skewed_users = (
        alert_totals.groupBy("user_id")
        .agg((F.count("*") > max_sequential_rows).alias("is_busy"))
        .filter("is_busy")
    )
    n_skewed_users = skewed_users.count()
    if not n_skewed_users:
        return _throttle_sequentially(alert_totals, period)
    alert_totals = checkpoint(
        size_aware_lookup(
            alert_totals, skewed_users, n_skewed_users, ["user_id"], ["at"]
        )
    )
    regular_df, skewed_df = (
        alert_totals.filter(condition).drop("is_busy")
        for condition in ("is_busy IS NULL", "is_busy")
    )
    return _throttle_sequentially(regular_df, period).unionByName(
        _throttle_by_pointer_jumping(skewed_df, period)
    )
