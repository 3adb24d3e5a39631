import math
import random

import numpy as np
import pytest

from tests.datasets import BASE_TIMESTAMP, make_alert, make_alerts_df
from txrisk.operators import reports


def make_alerts_with_amounts(spark, amounts):
    return make_alerts_df(spark, [make_alert(amount=amount) for amount in amounts])


def test_headline_figures_skip_missing_amounts_but_count_their_rows(spark):
    figures = reports.headline_figures(
        make_alerts_with_amounts(spark, [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf])
    )
    assert tuple(figures.first()) == (7, 7, 0, 4.0, 2.5, 10.0)


@pytest.mark.parametrize(
    "amounts",
    [
        [float(n) for n in range(31)],
        [5.0, 5.0],
        [0.1 * n for n in range(-7, 84)],
        [random.Random(3).uniform(0, 9)] * 3,
    ],
)
def test_histogram_matches_numpy(spark, amounts):
    bins = (
        reports.amount_histogram(
            make_alerts_with_amounts(spark, [*amounts, None, math.nan])
        )
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(amounts, bins=30)
    assert [row.n_alerts for row in bins] == counts.tolist()
    assert [row.lo for row in bins] + [bins[-1].hi] == edges.tolist()


def test_correlation_uses_pairwise_complete_rows(spark):
    pairs = [(1.0, 2), (2.0, None), (3.0, 5), (None, 1), (7.0, 6)]
    matrix = reports.feature_correlation(
        make_alerts_df(spark, [make_alert(amount=a, hour=h) for a, h in pairs])
    )
    actual = {(row.x, row.y): (row.n_pairs, row.r) for row in matrix.collect()}
    assert (
        actual["amount", "hour"]
        == actual["hour", "amount"]
        == (3, pytest.approx(0.891042, abs=1e-6))
    )
    assert actual["amount", "amount"] == (4, 1.0)
    assert actual["risk_score", "risk_score"] == (5, None)


def test_constant_column_has_null_correlation_across_partitions(spark):
    alerts_df = make_alerts_df(
        spark, [make_alert(amount=0.1, hour=hour) for hour in range(23)]
    ).repartition(7)
    assert (
        reports.feature_correlation(alerts_df)
        .filter("x = 'amount' AND r IS NOT NULL")
        .isEmpty()
    )


def test_ranks_break_ties_by_code_point_and_shares_exclude_nulls(spark):
    alerts_df = make_alerts_df(
        spark, [make_alert(category=name) for name in ["😀", "～", "a", "Z", "Z", None]]
    )
    ranked = reports.alerts_by_category(alerts_df).orderBy("rank_no").collect()
    assert [tuple(row) for row in ranked] == [
        ("Z", 2, 40, 1),
        ("a", 1, 20, 2),
        ("～", 1, 20, 3),
        ("😀", 1, 20, 4),
    ]


def test_latest_alerts_sorts_before_cleaning_values(spark):
    rows = [
        make_alert(tx_id="unprocessed", processed_at=None),
        make_alert(tx_id="valid"),
        make_alert(timestamp="soon", amount=math.nan),
    ]
    feed = reports.latest_alerts(make_alerts_df(spark, rows)).collect()
    assert [(row.row_no, row.tx_id, row.timestamp, row.amount) for row in feed] == [
        (1, "TX1", None, None),
        (2, "valid", BASE_TIMESTAMP, 4000.0),
        (3, "unprocessed", BASE_TIMESTAMP, 4000.0),
    ]


def test_latest_alerts_selects_available_display_columns(spark):
    subset_df = make_alerts_df(spark, [make_alert()]).select(
        "store", "processed_at", "timestamp", "tx_id"
    )
    assert reports.latest_alerts(subset_df).columns == [
        "row_no",
        "tx_id",
        "store",
        "timestamp",
    ]
