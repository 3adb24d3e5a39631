"""Data skew utilities that keep tasks balanced when a hot key holds a large share of the rows."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.session import parallelism, get_shuffle_partitions

SALT_COLUMN = "_salt"
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 * 2**20

_PARTS_PER_PARTITION = 4
_ROWS_PER_PART = 2_000_000
_SAMPLES_PER_PART = 64
_MIN_SAMPLES = 1024
_ROW_OVERHEAD_BYTES = 48


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class Spread:
    """The distribution of rows across group keys and an ordering column, in buckets (*parts*) of similar size.

    ``large_groups`` holds the hashes of the skewed groups, which exceed one bucket. ``cuts`` holds the
    bucket boundaries in ascending order; a frequent value may repeat. Like the bounds of Spark's
    range partitioning, both are estimated from a sample, here 64 rows per bucket. They only affect how
    rows are assigned to tasks, and every row is still processed, so results never depend on them. A bucket
    has at most about two million rows. The input is scanned twice, so it should be materialized.
    """

    keys: tuple[str, ...]
    large_groups: tuple[int, ...]
    cuts: tuple[float, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        position: str | None = None,
        n_parts: int | None = None,
    ) -> "Spread":
        n_rows = df.count()
        default_n_parts = max(
            _PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            n_rows // _ROWS_PER_PART,
        )
        n_parts = n_parts or default_n_parts
        fraction = min(
            1.0, max(_SAMPLES_PER_PART * n_parts, _MIN_SAMPLES) / max(n_rows, 1)
        )
        order_col = F.col(position).cast("double") if position else F.lit(math.nan)
        sample = (
            df.sample(fraction=fraction, seed=0)
            .select(_group_hash(keys).alias("group"), order_col.alias("at"))
            .toArrow()
        )
        group_sizes = Counter(sample["group"].to_pylist())
        positions = sample["at"].to_numpy()
        positions = np.sort(positions[np.isfinite(positions)]) + 0.0
        boundaries = (
            positions[np.arange(1, n_parts) * len(positions) // n_parts]
            if len(positions)
            else positions
        )
        skewed_groups = sorted(
            group for group, size in group_sizes.items() if size * n_parts > len(sample)
        )
        return cls(tuple(keys), tuple(skewed_groups), tuple(boundaries.tolist()))

    def is_large(self) -> Column:
        """Return whether a row belongs to a skewed group. Without keys, all rows form one skewed group."""
        return (
            _group_hash(self.keys).isin(*self.large_groups)
            if self.keys
            else F.lit(True)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of groups that fit in one task and the rows of skewed groups."""
        return df.filter(~self.is_large()), df.filter(self.is_large())


def tree_aggregation_key(df: DataFrame) -> Column:
    """Return an extra grouping key that merges partial aggregates in two levels rather than in a single task.

    Each input split keeps its own task, so losing an executor only recomputes its splits. The second
    level receives one partial aggregate per core, regardless of data size.
    """
    return (F.spark_partition_id() % parallelism(df.sparkSession)).alias("merger")


def compute_salt(df: DataFrame, salt_cols: Sequence[Column | str]) -> Column:
    """Return a deterministic salt that distributes the rows of one key across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df.sparkSession))
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``table``, which has at most one row per key, using salting to avoid hot partitions.

    The salt is derived from ``salt_cols``. Each lookup row is replicated only for the salts that
    occur with its key, so rare keys add no overhead and neither side has to be small.
    ``df`` is scanned twice, so it should be materialized or cheap to recompute.
    """
    salted_df = df.withColumn(SALT_COLUMN, compute_salt(df, salt_cols))
    salted_table = (
        salted_df.select(*join_keys, SALT_COLUMN)
        .distinct()
        .join(table, list(join_keys))
    )
    return salted_df.join(salted_table, [*join_keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def size_aware_lookup(
    df: DataFrame,
    table: DataFrame,
    n_table_rows: int,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a narrow table with a known row count: broadcast it if small, otherwise use :func:`lookup`."""
    if n_table_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(join_keys), how)
    return lookup(df, table, join_keys, salt_cols, how)


def estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated broadcast size in bytes of a materialized table."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    n_rows, n_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows, n_bytes or 0


def weighed_lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a materialized, possibly wide table: broadcast it if small in bytes, otherwise use :func:`lookup`."""
    if estimate_table_size(table)[1] <= BROADCAST_BYTES:
        return df.join(F.broadcast(table), list(join_keys), how)
    return lookup(df, table, join_keys, salt_cols, how)
