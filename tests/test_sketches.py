"""Compare approximate and sampled results with exact results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from txrisk.operators import queues, sketches
from txrisk.operators.scoring import with_score
from txrisk.sources.tables import read_table


@pytest.fixture(params=["shop_data", "awkward_data"])
def table(spark, request):
    return lambda name: read_table(spark, request.getfixturevalue(request.param), name)


def test_quantiles_are_observed_amounts_within_rank_error(table):
    transactions_pdf = table("tx_history").select("category", "amount").toPandas()
    amounts = {
        name: np.sort(group.amount)
        for name, group in transactions_pdf[
            np.isfinite(transactions_pdf.amount)
        ].groupby("category")
    }
    actual = sketches.approx_amount_quantiles(
        table("tx_history").repartition(6)
    ).collect()
    assert len(actual) == 3 * len(amounts)
    for category, percentile, n, amount in actual:
        min_rank = np.searchsorted(amounts[category], amount) + 1
        max_rank = np.searchsorted(amounts[category], amount, "right")
        assert n == len(amounts[category]) and min_rank <= max_rank
        assert (
            min_rank - (0.001 * n + 1)
            <= percentile / 100 * n
            <= max_rank + (0.001 * n + 1)
        )


def test_quantiles_stay_accurate_when_partition_sketches_exceed_capacity(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1, 10**6 + 1, numPartitions=20).selectExpr(
        "'hot' AS category", "double(id) AS amount"
    )
    actual = {
        row.percentile: row.amount
        for row in sketches.approx_amount_quantiles(df).collect()
    }
    assert actual == pytest.approx({50: 500_000, 90: 900_000, 99: 990_000}, abs=1000)


def test_distinct_users_per_day_and_week(table):
    alerts_pdf = table("alerts").select("user_id", "processed_at").toPandas().dropna()
    days = alerts_pdf.processed_at.dt.date
    actual = sketches.approx_alerted_users(table("alerts")).collect()
    assert sorted(row.processed_day for row in actual) == sorted(set(days))
    for day, n_alerts, daily_users, weekly_users in actual:
        assert n_alerts == (days == day).sum()
        assert daily_users == pytest.approx(
            alerts_pdf.user_id[days == day].nunique(), rel=0.02
        )
        assert weekly_users == pytest.approx(
            alerts_pdf.user_id[days.between(day - timedelta(days=6), day)].nunique(),
            rel=0.02,
        )


def assert_frequent_users(actual, counts: pd.Series):
    total = counts.sum()
    required, allowed = (
        set(counts.index[counts >= share * total]) for share in (0.005, 0.004)
    )
    assert required <= {row.user_id for row in actual} <= allowed
    assert all(
        row.n_total == total
        and abs(row.est_alerts - counts[row.user_id]) <= 0.001 * total
        for row in actual
    )


def test_frequent_users(table):
    counts = table("alerts").select("user_id").toPandas().user_id.value_counts()
    assert_frequent_users(
        sketches.frequent_alert_users(table("alerts")).collect(), counts
    )


def test_frequent_users_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    user_id_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out' ELSE string(id) END AS user_id"
    alerts = spark.range(200_000, numPartitions=20).selectExpr(user_id_expr)
    assert_frequent_users(
        sketches.frequent_alert_users(alerts).collect(),
        alerts.toPandas().user_id.value_counts(),
    )


def test_review_sample_is_uniform_weighted_and_deterministic(table):
    transactions = table("tx_history")
    sample_pdf = (
        queues.review_sample(transactions)
        .toPandas()
        .sort_values(["risk_level", "draw_no"], ignore_index=True)
    )
    rerun_pdf = queues.review_sample(
        transactions.orderBy("amount").repartition(5)
    ).toPandas()
    assert sample_pdf.equals(
        rerun_pdf.sort_values(["risk_level", "draw_no"], ignore_index=True)
    )
    ids_by_level = (
        with_score(transactions)
        .select("risk_level", "record_id")
        .toPandas()
        .groupby("risk_level")
        .record_id
    )
    for level, record_ids in ids_by_level:
        level_sample = sample_pdf[sample_pdf.risk_level == level]
        assert level_sample.draw_no.tolist() == list(
            range(1, min(100, len(record_ids)) + 1)
        )
        assert record_ids.isin(level_sample.record_id).sum() == len(level_sample)
        assert set(level_sample.n_level) == {
            len(record_ids)
        } and level_sample.weight.sum() == pytest.approx(len(record_ids))
        assert (
            0.35
            < record_ids.rank(pct=True)[record_ids.isin(level_sample.record_id)].mean()
            < 0.65
        )
