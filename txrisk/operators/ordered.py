"""Exact running aggregates, quantiles and row numbers that tolerate skewed groups.

A window partitioned by user or category puts the whole group into one task, and one guest
account can hold a third of the table. The ordering column is therefore split into *range buckets*
that each hold a small fraction of all rows. One window runs within each group and bucket; a second
runs over one summary row per bucket and supplies the aggregate of the preceding buckets.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from txrisk.operators.skew import (
    SALT_COLUMN,
    Spread,
    tree_aggregation_key,
    compute_salt,
)
from txrisk.session import checkpoint

RANGE_BUCKET_COLUMN = "_slice"

_LARGEST_EXACT_DOUBLE = 2**53
# monotonically_increasing_id stores the row index in these low bits and the partition ID above them.
_INDEX_BITS = 33


def compute_range_bounds(
    df: DataFrame, position: str, n_buckets: int | None = None
) -> Sequence[float]:
    """Return ascending bounds that split a numeric column into buckets of roughly equal size."""
    return Spread.of(df, position=position, n_parts=n_buckets).cuts


def with_range_bucket(
    df: DataFrame, position: str, bounds: Sequence[float]
) -> DataFrame:
    """Add each row's range bucket index, which is non-decreasing in ``position``."""
    splits = sorted({-math.inf, *(bounds or [0.0]), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=position, outputCol=RANGE_BUCKET_COLUMN
    ).transform(df)
    return bucketed.withColumn(
        RANGE_BUCKET_COLUMN, F.col(RANGE_BUCKET_COLUMN).cast("int")
    )


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    position: str,
    weight_cols: Sequence[str],
    bounds: Sequence[float],
    bucket_filter: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_upto`` (inclusive cumulative sum) and ``<weight>_total`` within each group.

    ``counts`` must have one row per non-null key and position. ``bucket_filter`` selects the buckets
    to keep; it may reference ``<weight>_below``, ``<weight>_inside`` and ``<weight>_total``.
    """
    bucketed = with_range_bucket(counts, position, bounds)
    bucket_keys = [*keys, RANGE_BUCKET_COLUMN]
    bucket_window = Window.partitionBy(*keys).orderBy(RANGE_BUCKET_COLUMN)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(w).alias(f"{w}_inside") for w in weight_cols)
    )
    bucket_totals = bucket_totals.select(
        "*",
        *(
            (F.sum(f"{w}_inside").over(bucket_window) - F.col(f"{w}_inside")).alias(
                f"{w}_below"
            )
            for w in weight_cols
        ),
        *(
            F.sum(f"{w}_inside").over(group_window).alias(f"{w}_total")
            for w in weight_cols
        ),
    )
    if bucket_filter is not None:
        bucket_totals = bucket_totals.filter(bucket_filter)
    row_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bucketed.join(bucket_totals, bucket_keys).select(
        *counts.columns,
        *(
            (F.col(f"{w}_below") + F.sum(w).over(row_window)).alias(f"{w}_upto")
            for w in weight_cols
        ),
        *(f"{w}_total" for w in weight_cols),
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, with one row per group and one column per quantile.

    Nulls are ignored, and all other values must be finite. ``df`` is scanned once to count each value.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    return quantiles_from_counts(checkpoint(counts), keys, value_col, quantiles)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute :func:`exact_quantiles` from each value's count ``n``. ``counts`` should be materialized.

    Spark's ``percentile`` holds every distinct value of a group in one buffer, so it is used only
    for groups that are known to be small.
    """
    distribution = Spread.of(counts, keys, value_col)
    small_df, large_df = distribution.split(counts)
    if not keys:
        return _bucketed_quantiles(
            large_df, keys, value_col, quantiles, distribution.cuts
        )
    small_quantiles = small_df.groupBy(*keys).agg(
        F.percentile(value_col, list(quantiles.values()), F.col("n")).alias("found")
    )
    small_quantiles = small_quantiles.select(
        *keys, *(F.col("found")[i].alias(name) for i, name in enumerate(quantiles))
    )
    if not distribution.large_groups:
        return small_quantiles
    return small_quantiles.unionByName(
        _bucketed_quantiles(large_df, keys, value_col, quantiles, distribution.cuts)
    )


def _bucketed_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bounds: Sequence[float],
) -> DataFrame:
    """Compute quantiles by sorting only the buckets that contain a target rank."""
    ranks = {name: f"{q!r}D * (n_total - 1)" for name, q in quantiles.items()}
    has_target_rank = " OR ".join(
        f"(ceil({r}) >= n_below AND floor({r}) < n_below + n_inside)"
        for r in ranks.values()
    )
    cumulative_counts = running_totals(
        counts, keys, value_col, ["n"], bounds, F.expr(has_target_rank)
    )

    def interpolate(rank: str) -> Column:
        lower = f"min(`{value_col}`) FILTER (WHERE n_upto > floor({rank}))"
        upper = f"min(`{value_col}`) FILTER (WHERE n_upto > ceil({rank}))"
        fraction = f"max({rank} - floor({rank}))"
        return F.expr(
            f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
        )

    return cumulative_counts.groupBy(*keys).agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )


class _BucketedWindow:
    """Rows range-bucketed by an integer position, with windows over strictly preceding rows and buckets.

    Only large groups are bucketed, so only they need cross-bucket aggregates. A hot position (one shared
    by many rows) gets its own bucket; tied rows are outside each other's frames, so they are safe to salt.
    The input is checkpointed first so that its source is read only once.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], position: str, id_col: str):
        df = checkpoint(df)
        distribution = Spread.of(df, keys, position)
        hot_positions = [
            int(bound)
            for bound, n in Counter(distribution.cuts).items()
            if n > 1 and abs(bound) < _LARGEST_EXACT_DOUBLE
        ]
        bucketed = with_range_bucket(
            df,
            position,
            [*distribution.cuts, *(bound + 1.0 for bound in hot_positions)],
        )
        bucketed = bucketed.withColumn(
            SALT_COLUMN,
            F.when(
                F.col(position).isin(hot_positions), compute_salt(df, [id_col])
            ).otherwise(0),
        )
        is_large = distribution.is_large()
        self.large_rows = bucketed.filter(is_large)
        self.rows = bucketed.withColumns(
            {
                name: F.when(is_large, F.col(name)).otherwise(0)
                for name in (RANGE_BUCKET_COLUMN, SALT_COLUMN)
            }
        )
        self.group = [*keys, RANGE_BUCKET_COLUMN, SALT_COLUMN]
        self.earlier_rows = self._looking_back(self.group, position)
        self.earlier_slices = self._looking_back(keys, RANGE_BUCKET_COLUMN)

    @staticmethod
    def _looking_back(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )


def with_prior_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    id_col: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: the sum or maximum over the group's strictly preceding rows.

    ``position`` must be an integer column, such as a timestamp in microseconds. With no preceding
    row, a sum is 0 and a maximum is null. Keys and positions must not be null.
    """
    window = _BucketedWindow(df, keys, position, id_col)
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    prior_buckets = (
        window.large_rows.groupBy(*window.group)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            *window.group,
            *(
                f(c).over(window.earlier_slices).alias(f"_far_{c}")
                for c, f in agg_funcs.items()
            ),
        )
    )
    within_bucket = window.rows.select(
        "*",
        *(
            f(c).over(window.earlier_rows).alias(f"_near_{c}")
            for c, f in agg_funcs.items()
        ),
    )
    return within_bucket.join(prior_buckets, window.group, "left").selectExpr(
        *df.columns,
        *(
            f"coalesce(_far_{name}, 0) + coalesce(_near_{name}, 0) AS {name}_before"
            for name in sums
        ),
        *(f"greatest(_far_{name}, _near_{name}) AS {name}_before" for name in maxima),
    )


def with_prior_moments(
    df: DataFrame, keys: Sequence[str], position: str, id_col: str, value_col: str
) -> DataFrame:
    """Add ``n_before``, ``mean_before`` and ``stddev_before`` over strictly preceding rows.

    The sample standard deviation is null unless the preceding values differ. Buckets are merged
    from their means and squared deviations (Chan et al.), which avoids the catastrophic
    cancellation of a naive sum of squares.
    """
    window = _BucketedWindow(df, keys, position, id_col)
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "var": F.var_pop,
        "min": F.min,
        "max": F.max,
    }
    bucket_window = window.earlier_slices
    bucket_stats = window.large_rows.groupBy(*window.group).agg(
        *(f(value_col).alias(stat) for stat, f in agg_funcs.items())
    )
    # Center on the mean of the group's first bucket, which is close to the other bucket means.
    reference_mean = F.first("mean").over(
        Window.partitionBy(*keys).orderBy(RANGE_BUCKET_COLUMN, SALT_COLUMN)
    )
    prior_buckets = (
        bucket_stats.withColumn("origin", reference_mean)
        .select(
            *window.group,
            "origin",
            F.sum("n").over(bucket_window).alias("n"),
            F.sum(F.expr("n * (mean - origin)")).over(bucket_window).alias("shift"),
            F.sum(F.expr("n * (var + pow(mean - origin, 2))"))
            .over(bucket_window)
            .alias("squares"),
            F.min("min").over(bucket_window).alias("_far_min"),
            F.max("max").over(bucket_window).alias("_far_max"),
        )
        .selectExpr(
            *window.group,
            "n AS _far_n",
            "origin + shift / n AS _far_mean",
            "squares - shift * shift / n AS _far_squares",
            "_far_min",
            "_far_max",
        )
    )
    within_bucket = window.rows.withColumns(
        {
            f"_near_{stat}": f(value_col).over(window.earlier_rows)
            for stat, f in agg_funcs.items()
        }
    )
    n = "(coalesce(_far_n, 0) + _near_n)"
    bucket_weight = f"try_divide(_near_n, {n})"
    sum_squared_deviations = (
        "coalesce(_far_squares, 0) + coalesce(_near_n * _near_var, 0)"
        f" + coalesce(pow(_near_mean - _far_mean, 2) * _far_n * {bucket_weight}, 0)"
    )
    has_variance = "least(_far_min, _near_min) < greatest(_far_max, _near_max)"
    return within_bucket.join(prior_buckets, window.group, "left").selectExpr(
        *df.columns,
        f"{n} AS n_before",
        f"coalesce(_far_mean + (_near_mean - _far_mean) * {bucket_weight}, _far_mean, _near_mean) AS mean_before",
        f"CASE WHEN {has_variance} THEN sqrt(greatest({sum_squared_deviations}, 0) / ({n} - 1)) END AS stddev_before",
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    has_copies: bool = False,
) -> DataFrame:
    """Prepend a global 1-based row number as ``output_col``, without a single-partition sort.

    Rows are range-partitioned, sorted and checkpointed, then offset by the row count of the preceding
    partitions. With ``has_copies``, ties on the full sort key are broken by input position to avoid
    skew, so the input must be materialized or read directly from files.
    """
    columns = df.columns
    if has_copies:
        df = df.withColumn("_place", F.monotonically_increasing_id())
        order_by = [*order_by, "_place"]
    sorted_df = checkpoint(
        df.orderBy(*order_by).select(
            *columns, F.monotonically_increasing_id().alias("_id")
        )
    )
    sorted_df = sorted_df.withColumn("_partition", F.shiftright("_id", _INDEX_BITS))
    # One row per partition, so both the window and the broadcast are bounded.
    partition_offsets = (
        sorted_df.groupBy("_partition")
        .agg(F.count("*").alias("_size"))
        .select(
            "_partition",
            (F.sum("_size").over(Window.orderBy("_partition")) - F.col("_size")).alias(
                "_start"
            ),
        )
    )
    row_number = F.col("_start") + F.col("_id").bitwiseAND(2**_INDEX_BITS - 1) + 1
    return sorted_df.join(F.broadcast(partition_offsets), "_partition").select(
        row_number.alias(output_col), *columns
    )


def top_n_rows(
    df: DataFrame, sort_cols: Sequence[str], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1, sorted descending by ``sort_cols`` and then all other columns.

    Nulls sort last. Each input split builds its own top-k heap in a separate task, so losing an executor
    only recomputes its splits. Spark would send all those heaps to one task. Here a tree aggregation first
    merges them into one group per cluster core, so the final task receives only one heap per group.
    """
    columns = [
        *sort_cols,
        *(column for column in df.columns if column not in sort_cols),
    ]
    heap = InternalFunction.collect_top_k(F.struct(*columns), limit, False).alias(
        "heap"
    )
    order_by = [F.desc_nulls_last(column) for column in columns]
    top_rows = (
        df.groupBy(tree_aggregation_key(df))
        .agg(heap)
        .select(F.inline("heap"))
        .orderBy(*order_by)
        .limit(limit)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), *df.columns
    )
