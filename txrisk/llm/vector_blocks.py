"""Storage of integer vectors in Parquet blocks, ordered by Hilbert index and summarised by zone maps.

The Hilbert curve preserves locality, so a block's *zone map*, the minimum and maximum of each dimension,
is a tight bounding box. Interval arithmetic over that box bounds the inner product of any vector with
every vector in the block, without reading the block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import register_pickle_by_value, snapshot

register_pickle_by_value(__name__)

_KEY_BITS = 63
_MAX_AXIS_BITS = 16
# Each dtype represents every integer below its limit, so sums that stay below it are exact.
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**24, np.float64: 2.0**53}
_ZONE_MAP_SCHEMA = (
    "shelf int, block int, low array<long>, high array<long>, labels array<long>"
)


def to_padded_matrix(codes: pa.ListArray) -> np.ndarray:
    """Convert vectors to the rows of a matrix, right-padding shorter ones with zeros."""
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = codes.flatten().to_numpy()
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products between the rows of two matrices.

    Uses the narrowest float dtype that avoids rounding, and falls back to slower int64 arithmetic.
    """
    dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :dims], right[:, :dims]
    max_magnitude = (
        dims * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    )
    for dtype, limit in _EXACT_INTEGER_LIMITS.items():
        if max_magnitude < limit:
            return left.astype(dtype) @ right.astype(dtype).T
    return left @ right.T


def score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each vector's inner product with any point in each box, rounded outwards."""
    dims = min(vectors.shape[1], low.shape[1])
    vectors, low, high = (
        values[:, :dims].astype(np.float64) for values in (vectors, low, high)
    )
    midpoint = (low + high) / 2
    radius = (high - low) / 2
    centre = vectors @ midpoint.T
    margin = np.abs(vectors) @ (radius + 1e-9 * (radius + np.abs(midpoint))).T
    return centre - margin, centre + margin


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros(len(coordinates), np.int64)
    parity = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve over the highest-variance ``axes`` of the vectors, each ranging from ``low`` to ``high``."""

    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, n_axes: int) -> "Curve":
        by_axis = vectors.select(F.posexplode("code").alias("axis", "value")).groupBy(
            "axis"
        )
        axis_stats = by_axis.agg(
            F.min("value"), F.max("value"), F.var_pop("value").alias("variance")
        )
        top_axes = (
            axis_stats.orderBy(F.desc("variance"), "axis")
            .drop("variance")
            .take(min(n_axes, _KEY_BITS))
        )
        return cls(*np.array(top_axes, np.int64).reshape(-1, 3).T)

    def place(self, codes: pa.ListArray) -> pa.Array:
        bits = min(_MAX_AXIS_BITS, _KEY_BITS // max(1, len(self.axes)))
        matrix = to_padded_matrix(codes)
        values = np.pad(matrix, ((0, 0), (0, 1)))[
            :, np.minimum(self.axes, matrix.shape[1])
        ].clip(self.low, self.high)
        return pa.array(
            hilbert_index(
                ((values - self.low) << bits) // (self.high - self.low + 1), bits
            )
        )


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``block_rows`` rows, regardless of the input batch sizes. The last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= block_rows:
            yield buffer.slice(0, block_rows)
            buffer = buffer.slice(block_rows)
    if buffer:
        yield buffer


def write_blocks(
    vectors: DataFrame,
    n_partitions: int,
    block_rows: int,
    curve_axes: int,
    find_anchors: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Write rows of ``vec_id``, ``label``, ``is_anchor`` and ``code`` as one Parquet row per block.

    ``shelf`` identifies a range partition of the Hilbert curve, within which blocks are numbered from 0. The zone
    map (``low`` and ``high``) and the distinct ``labels`` are separate columns, so they can be read without
    ``members``. So is ``anchors``: the ``floor``, ``vec_id``, ``label`` and ``code`` that ``find_anchors`` returns
    for a block. Ties on the Hilbert index are broken by ``vec_id``, which avoids skew by spreading heavily
    duplicated vectors across partitions. ``vectors`` is scanned three times.
    """
    curve = Curve.fit(vectors, curve_axes)

    @F.arrow_udf("long")
    def hilbert_key(codes: pa.Array) -> pa.Array:
        return curve.place(codes)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in enumerate(_rebatch_into_blocks(batches, block_rows)):
            matrix = to_padded_matrix(rows["code"])
            members = rows.sort_by("vec_id").to_struct_array()
            id_cols = {"shelf": TaskContext.get().partitionId(), "block": block_id}
            zone_map = {
                "low": pa.array(matrix.min(axis=0)),
                "high": pa.array(matrix.max(axis=0)),
            }
            anchors = find_anchors(rows).to_struct_array()
            list_cols = {
                **zone_map,
                "labels": rows["label"].unique(),
                "members": members,
                "anchors": anchors,
            }
            yield pa.record_batch(
                {name: pa.array([value], pa.int32()) for name, value in id_cols.items()}
                | {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in list_cols.items()
                }
            )

    keyed = vectors.select(
        "vec_id", "label", "is_anchor", "code", hilbert_key("code").alias("place")
    )
    ordered = keyed.repartitionByRange(
        n_partitions, "place", "vec_id"
    ).sortWithinPartitions("place", "vec_id")
    anchor_type = f"struct<floor long, vec_id long, label long, code {vectors.schema['code'].dataType.simpleString()}>"
    schema = f"{_ZONE_MAP_SCHEMA}, members array<{ordered.drop('place').schema.simpleString()}>, anchors array<{anchor_type}>"
    return snapshot(
        ordered.drop("place").mapInArrow(pack_blocks, schema),
        "blocks",
        **{"parquet.block.size": 8 * 2**20},
    )
