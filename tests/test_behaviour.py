import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.datasets import (
    BASE_TIMESTAMP,
    make_critical_transaction,
    history,
    make_transaction,
)
from txrisk.operators import behaviour, limits, quality
from txrisk.operators.throttle import MAX_SEQUENTIAL_ROWS, throttle_alerts


@pytest.mark.parametrize("bystanders", [0, 600])
def test_velocity_window_spans_midnight_with_inclusive_bounds(spark, bystanders):
    start = datetime(2025, 1, 1, 23, 55)
    amount_by_offset = {
        0: 900.0,
        1: math.nan,
        299: 1.0,
        300: 2.0,
        600: 3.0,
        601: 4.0,
        602: 5.0,
    }
    rows = [
        make_transaction(timestamp=(start + timedelta(seconds=s)).isoformat(), amount=a)
        for s, a in amount_by_offset.items()
    ]
    rows += [make_transaction(user_id=f"other{n}") for n in range(bystanders)]
    result_df = behaviour.velocity_rule(history(spark, rows)).select(
        "record_id", "n_recent", "max_recent_amount"
    )
    assert_same_rows(result_df.collect(), [(4, 5, 900.0), (5, 5, 4.0), (6, 5, 5.0)])


def test_velocity_rule_shuffles_once_for_hot_user_spread_over_time(spark):
    timestamps = [
        BASE_TIMESTAMP + timedelta(days=day, minutes=minute)
        for day in range(100)
        for minute in range(5)
    ]
    result_df = behaviour.velocity_rule(
        history(
            spark, [make_transaction(timestamp=ts.isoformat()) for ts in timestamps]
        )
    )
    assert (
        len(
            re.findall(
                r"\bExchange\b",
                result_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        == 1
    )
    assert sorted(row.record_id for row in result_df.collect()) == list(
        range(4, 500, 5)
    )


@pytest.mark.parametrize("span", [600, 30_000])
def test_velocity_rule_matches_brute_force_with_skewed_buckets_and_invalid_rows(
    spark, span
):
    rng = random.Random(3)
    # Noon is a time bucket boundary. Each user's rows are skewed on one side of it, both sides, or neither.
    row_counts_by_user = {
        "before": (300, 6),
        "after": (6, 300),
        "both": (200, 200),
        "": (6, 6),
        None: (6, 6),
    }
    events = [
        (
            rng.choice([None, *range(50)]),
            user,
            BASE_TIMESTAMP + timedelta(seconds=start + 10 * rng.randrange(70)),
            amount,
        )
        for user, counts in row_counts_by_user.items()
        for start, count in zip((-700, 0), counts)
        for amount in rng.choices(
            [None, math.nan, math.inf, -1.0, *map(float, range(9))], k=count
        )
    ]
    events += events[::7]
    rows = [
        (record_id, user, ts.isoformat(), amount)
        for record_id, user, ts, amount in events
    ]
    rows += [
        (99, "both", invalid_ts, 1e6)
        for invalid_ts in (None, "", "2025-02-30T12:00:00")
    ]
    expected = []
    for record_id, user, ts, _ in events:
        window_amounts = [
            row[3]
            for row in events
            if row[1] == user and 0 <= (ts - row[2]).total_seconds() <= span
        ]
        if user is not None and len(window_amounts) >= 5:
            finite_amounts = [
                amount
                for amount in window_amounts
                if amount is not None and math.isfinite(amount)
            ]
            expected.append(
                (
                    record_id,
                    user,
                    ts,
                    len(window_amounts),
                    max(finite_amounts, default=None),
                )
            )
    transactions_df = spark.createDataFrame(
        rows, "record_id long, user_id string, timestamp string, amount double"
    )
    result_df = behaviour.velocity_rule(transactions_df, span=span)
    assert "Join" in result_df._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_unusual_amount_rule_does_not_fire_on_zero_variance_history(spark):
    amounts = [0.1] * 7 + [9.0, 9000.0]
    rows = [
        make_transaction(
            amount=amount, received_at=BASE_TIMESTAMP + timedelta(seconds=n)
        )
        for n, amount in enumerate(amounts)
    ]
    assert [
        row.record_id
        for row in behaviour.unusual_amount_rule(history(spark, rows)).collect()
    ] == [8]


def test_store_hopping_rule_requires_previous_row_strictly_earlier_and_within_one_minute(
    spark,
):
    visits = [
        (0, "A"),
        (0, "B"),
        (60, "A"),
        (121, "B"),
        (122, None),
        (123, "B"),
        (124, "C"),
    ]
    rows = [
        make_transaction(
            timestamp=(BASE_TIMESTAMP + timedelta(seconds=offset)).isoformat(),
            store=store,
        )
        for offset, store in visits
    ]
    expected = [(2, "u001", "A", 1, "B", 60), (6, "u001", "C", 5, "B", 1)]
    assert_same_rows(
        behaviour.store_hopping_rule(history(spark, rows)).collect(), expected
    )


def test_new_store_rule_flags_only_first_visit_by_established_user(spark):
    visits = [
        *[("A", 9.0)] * 4,
        ("early", 2000.0),
        ("B", 2000.0),
        ("B", 2000.0),
        ("C", 1000.0),
        (None, 2000.0),
    ]
    rows = [
        make_transaction(
            store=store,
            amount=amount,
            received_at=BASE_TIMESTAMP + timedelta(seconds=n),
        )
        for n, (store, amount) in enumerate(visits)
    ]
    assert_same_rows(
        behaviour.new_store_rule(history(spark, rows)).collect(),
        [(5, "u001", "B", 2000.0, 5)],
    )


def test_alert_context_includes_window_bounds_and_excludes_alert_timestamp(spark):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    offsets = [
        -day - microsecond,
        -day,
        -microsecond,
        -microsecond,
        0 * microsecond,
        microsecond,
        day,
        day + microsecond,
    ]
    rows = [
        make_transaction(
            received_at=BASE_TIMESTAMP + offset, store=None if n == 3 else "Gdańsk"
        )
        for n, offset in enumerate(offsets)
    ]
    context_df = behaviour.alert_context(
        history(spark, [*rows, make_critical_transaction()])
    )
    assert_same_rows(context_df.collect(), [(8, "u001", 3, 2, 3, None)])


def test_split_payment_rule_sums_minor_units_and_ignores_duplicates(spark):
    payments = {
        "exact": [1500.1, 1499.9],
        "resent": [1600.0, 1600.0],
        "over": [1500.0, 1500.01],
    }
    rows = [
        make_transaction(user_id=user, amount=amount)
        for user, amounts in payments.items()
        for amount in amounts
    ]
    assert [
        row.user_id
        for row in behaviour.split_payment_rule(history(spark, rows)).collect()
    ] == ["over"]


def test_deduplication_handles_skewed_tx_id(spark):
    rows = [make_transaction(tx_id="flood")] * 50 + [
        make_transaction(tx_id="shared", amount=float(n % 25)) for n in range(50)
    ]
    result_df = quality.deduplicate_transactions(history(spark, rows)).select(
        "record_id", "n_copies", "id_reused"
    )
    assert_same_rows(
        result_df.collect(), [(0, 50, False), *((50 + n, 2, True) for n in range(25))]
    )


def test_sigma_clipping_matches_numpy_reference(spark):
    rng = np.random.default_rng(4)
    groups = {
        "heavy": np.exp(rng.standard_t(2, 1500)),
        "flat": np.full(9, 0.1),
        "nearly": np.array([7.0] * 30 + [8.0]),
    }
    expected = []
    for category, amounts in groups.items():
        inliers, n_iterations = np.log(amounts), 0
        while (
            np.ptp(inliers)
            and (np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers, n_iterations = (
                inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std()],
                n_iterations + 1,
            )
        bounds = (
            math.exp(inliers.mean() + sign * 3 * inliers.std()) for sign in (-1, 1)
        )
        expected.append((category, len(amounts), len(inliers), n_iterations, *bounds))
    rows = [
        make_transaction(category=category, amount=float(amount))
        for category, amounts in groups.items()
        for amount in amounts
    ]
    assert_same_rows(
        limits.robust_amount_limits(history(spark, rows)).collect(), expected
    )


@pytest.mark.parametrize("max_walk", [MAX_SEQUENTIAL_ROWS, 20])
def test_fold_and_pointer_jumping_throttling_match_sequential_reference(
    spark, max_walk
):
    rng, period = random.Random(9), 100
    users = ["busy"] * 20 + list("abcd")
    alerts = [
        (
            rng.choice(users),
            10 * rng.randrange(-90, 90),
            1,
            rng.choice([None, 1.0, 2.0]),
        )
        for _ in range(300)
    ]
    expected = []
    for user, ts, _, amount in sorted(alerts, key=lambda row: row[:2]):
        if not expected or expected[-1][0] != user or ts >= expected[-1][1] + period:
            expected.append([user, ts, 0, None])
        expected[-1][2] += 1
        expected[-1][3] = max(filter(None, (expected[-1][3], amount)), default=None)
    alerts_df = spark.createDataFrame(
        alerts, "user_id string, at bigint, n_alerts int, max_amount double"
    )
    assert_same_rows(throttle_alerts(alerts_df, period, max_walk).collect(), expected)
