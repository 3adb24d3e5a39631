"""Compare the range-bucketed operators with brute-force results on data skewed to one key and one ordering value."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txrisk.operators import ordered
from txrisk.operators.skew import SALT_COLUMN, Spread, lookup, size_aware_lookup


@pytest.fixture(scope="module")
def points():
    rng = random.Random(5)
    return [
        (
            row_id,
            "hot" if rng.random() < 0.5 else f"k{rng.randrange(80)}",
            77 if rng.random() < 0.4 else rng.randrange(-200, 200),
            rng.choice([1.5, rng.uniform(-9, 9)]),
        )
        for row_id in range(1500)
    ]


@pytest.fixture
def rows(spark, points, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.createDataFrame(points, "id int, key string, at bigint, x double")


def get_preceding_values(points, key, order_value):
    return [
        x
        for _, row_key, row_order_value, x in points
        if row_key == key and row_order_value < order_value
    ]


def test_spread_detects_hot_key_and_skewed_order_value(rows):
    spread = Spread.of(rows, ["key"], "at")
    assert {row.key for row in spread.split(rows)[1].collect()} == {"hot"}
    assert spread.cuts.count(77) > 5


def test_bucket_sizes_are_bounded_under_skew(rows):
    bucketed = ordered._BucketedWindow(rows, ["key"], "at", "id")
    max_bucket_size = (
        bucketed.rows.groupBy("key", ordered.RANGE_BUCKET_COLUMN, SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < rows.count() / 16


def test_prior_aggregates_include_only_strictly_preceding_rows(rows, points):
    result_df = ordered.with_prior_aggregates(
        rows.withColumn("y", F.col("x")), ["key"], "at", "id", sums=["x"], maxima=["y"]
    )
    preceding = [
        (row_id, get_preceding_values(points, key, order_value))
        for row_id, key, order_value, _ in points
    ]
    expected = [
        (row_id, float(sum(values)), max(values, default=None))
        for row_id, values in preceding
    ]
    assert_same_rows(result_df.select("id", "x_before", "y_before").collect(), expected)


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_prior_moments_are_numerically_stable(rows, points, offset):
    result_df = ordered.with_prior_moments(
        rows.withColumn("x", F.col("x") + offset), ["key"], "at", "id", "x"
    )
    for row in result_df.collect():
        values = get_preceding_values(points, row.key, row.at)
        assert row.n_before == len(values)
        assert row.mean_before == (
            pytest.approx(statistics.fmean(values) + offset, abs=1e-5)
            if values
            else None
        )
        assert row.stddev_before == (
            pytest.approx(np.std(values, ddof=1), abs=1e-5)
            if len(set(values)) > 1
            else None
        )


def test_running_totals(rows, points):
    counts_df = rows.groupBy("key", "at").agg(F.count("*").alias("n"))
    for row in ordered.running_totals(
        counts_df, ["key"], "at", ["n"], ordered.compute_range_bounds(rows, "at")
    ).collect():
        assert row.n_upto == len(get_preceding_values(points, row.key, row.at + 1))
        assert row.n_total == len(get_preceding_values(points, row.key, 999))


def test_exact_quantiles_of_large_and_small_groups_match_numpy(rows, points):
    probabilities = {"lowest": 0.0, "median": 0.5, "high": 0.95, "highest": 1.0}

    def compute_quantiles(values):
        return np.quantile(values, list(probabilities.values())).tolist()

    expected = [
        (key, *compute_quantiles(get_preceding_values(points, key, 999)))
        for key in {point[1] for point in points}
    ]
    assert_same_rows(
        ordered.exact_quantiles(rows, ["key"], "x", probabilities).collect(), expected
    )
    expected_global = compute_quantiles([point[3] for point in points])
    assert_same_rows(
        ordered.exact_quantiles(rows, [], "x", probabilities).collect(),
        [expected_global],
    )


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(rows, points):
    numbered_df = ordered.with_row_number(
        rows.select("at"), [F.desc("at")], "row_no", has_copies=True
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted((p[2] for p in points), reverse=True), 1)
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(points) / 4
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k3", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    rows = rows.withColumn("key", F.nullif("key", F.lit("k5")))
    expected = rows.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup(rows, lookup_df, ["key"], ["id"], how).collect(), expected)
    for size_hint in (4, 10**9):
        assert_same_rows(
            size_aware_lookup(
                rows, lookup_df, size_hint, ["key"], ["id"], how
            ).collect(),
            expected,
        )


def test_top_n_rows_runs_one_task_per_partition_and_matches_full_sort(spark):
    edge_case_col = F.element_at(
        F.array(*map(F.lit, (None, float("nan"), 1.5, -1.0))),
        (F.col("id") % 4 + 1).cast("int"),
    )
    df = spark.range(6000, numPartitions=60).select(
        (F.col("id") % 7).alias("a"), edge_case_col.alias("b")
    )
    spark.sparkContext.setJobGroup("greatest", "")
    actual = ordered.top_n_rows(df, ["b"], 5000, "row_no").collect()
    spark.sparkContext.setJobGroup("", "")
    expected = df.orderBy(F.desc_nulls_last("b"), F.desc("a")).take(5000)
    assert [repr(row[:]) for row in actual] == [
        repr((n, *row)) for n, row in enumerate(expected, 1)
    ]
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("greatest")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) == 60
