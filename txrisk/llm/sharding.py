"""Shards by jump consistent hashing (Lamping and Veach, 2014), with built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.frames import bind_once, unique_column_name
from txrisk.session import get_shuffle_partitions

# The multiplier of the paper's generator, as signed halves whose products with 32 bits cannot overflow.
_LCG_MULTIPLIER = 2862933555777941757
_HIGH = (_LCG_MULTIPLIER >> 32) + 1
_LOW = (_LCG_MULTIPLIER & 0xFFFFFFFF) - 2**32
_LOW_32_BITS_MASK = 0xFFFFFFFF
# A key jumps about ln(shards) times. The chance of more than this is below 1e-30, and would raise an error.
_MAX_JUMPS = 96
_SLICES_PER_PARTITION = 4


def _advance_lcg(state: Column) -> Column:
    """``state * multiplier + 1`` modulo 2**64, which plain multiplication refuses in ANSI mode."""
    high = F.shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    product = low * _LOW + 1
    carried = (
        F.shiftright(product, 32)
        + (high * _LOW).bitwiseAND(_LOW_32_BITS_MASK)
        + (low * _HIGH).bitwiseAND(_LOW_32_BITS_MASK)
    )
    return F.shiftleft(carried, 32).bitwiseOR(product.bitwiseAND(_LOW_32_BITS_MASK))


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard of a non-null 64-bit ``key``, equal to what the published algorithm gives."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def position(state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(at: Column, _: Column) -> Column:
        def land(state: Column) -> Column:
            stretch = F.lit(float(2**31)) / (F.shiftrightunsigned(state, 33) + 1)
            return position(state, at.target, F.floor((at.target + 1) * stretch))

        return F.when(
            at.target < n_shards, bind_once(_advance_lcg(at.state), land)
        ).otherwise(at)

    def settle(at: Column) -> Column:
        return F.when(at.target >= n_shards, at.shard).otherwise(
            F.raise_error("A key jumped too often.")
        )

    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(
        jumps, position(key.cast("long"), F.lit(-1), F.lit(0)), jump, settle
    ).cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """The shard of a key of any type; null is a key like any other.

    With one shard more, a key either stays or moves to the new shard, and 1/(n+1) of the keys move.
    """
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(
    rows: DataFrame, key: str, n_shards: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there, gapless from 0.

    Slots follow a hash of the ``order_by`` columns, by default the key, and so do not depend on how
    the input is partitioned. Name columns that tell rows apart if a key can be frequent. Every shard
    is numbered in many hash ranges side by side, and only their counts meet in one task.

    Repeated rows get different slots in the same shard. Other columns are kept, except that
    ``shard`` and ``slot`` are replaced. An empty table stays empty.
    """
    order, part, before = (
        unique_column_name(rows, name) for name in ("order", "part", "before")
    )
    order_by = order_by or [key]
    n_parts = -(
        -_SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession) // n_shards
    )
    placed = rows.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            order: F.xxhash64(F.lit("slot"), *order_by),
        }
    )
    placed = placed.withColumn(part, F.shiftright(order, 63 - n_parts.bit_length()))

    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy(part)) - F.col(
        "count"
    )
    offsets = (
        placed.groupBy("shard", part)
        .count()
        .select("shard", part, earlier.alias(before))
    )
    inside = F.row_number().over(
        Window.partitionBy("shard", part).orderBy(order, *order_by)
    )
    numbered = placed.join(offsets, ["shard", part]).withColumn(
        "slot", F.col(before) + inside - 1
    )
    return numbered.drop(order, part, before)


def write_shards(
    sharded: DataFrame, folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the result of :func:`assign_shards` to a new folder, as Parquet files of consecutive slots.

    Every row is written with all its columns. A shard without rows gets no subfolder.
    """
    files = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    files.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
