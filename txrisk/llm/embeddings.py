"""Near-duplicate vector detection using an exact subspace similarity join.

Unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. Rotation
preserves this distance, and by the pigeonhole principle, at least one of m equal coordinate blocks
contributes no more than 1/m of it. A range join in each low-dimensional block therefore finds every
matching pair, and each pair is counted only in the first block that finds it. The joins run on int8
quantized codes. Full vectors are fetched only for rows with a candidate match, for exact verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.llm.components import SpanningForest, with_component_id
from txrisk.llm.corpus import to_binary_array, get_bytes_and_offsets
from txrisk.operators.skew import lookup, size_aware_lookup
from txrisk.session import checkpoint, parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

# Rotated coordinates are quantized to this many steps per standard deviation, so all tasks compute identical
# distances. Clipping rare outliers to the int8 range can only reduce distances, so no match is lost.
_QUANTIZATION_STEPS = 32
_MAX_AXES = 8
_AXIS_BITS = 7
_ROW_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 2048
_BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 96

_CELL_KEYS = ["label", "dims", "block", "cell"]
_LOCATION_SCHEMA = (
    "code binary, cells array<struct<block: int, cell: long, home: boolean>>"
)


def _l2_normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest absolute component first so that squaring cannot overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two code matrices. Integers this small are exact in float64."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    distances = (-2 * left) @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _drop_unmatched(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left_matched = mask.any(axis=1)
    right_matched = mask.any(axis=0)
    return (
        left[left_matched],
        right[right_matched],
        mask[left_matched][:, right_matched],
    )


def _iter_neighbourhoods(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Split the ``left`` row indices into k-d tree leaves.

    Yield each leaf with the ``right`` row indices that are within ``radius`` of its bounding box.
    """
    left_points = points[left]
    right_points = points[right]
    gaps = right_points - right_points.clip(
        left_points.min(axis=0), left_points.max(axis=0)
    )
    right = right[(gaps**2).sum(axis=1) <= radius**2]
    if len(left) <= _ROW_BATCH_SIZE:
        yield left, right
    elif len(right):
        for half in np.array_split(
            left[np.argsort(left_points[:, left_points.var(axis=0).argmax()])], 2
        ):
            yield from _iter_neighbourhoods(points, half, right, radius)


@dataclass(frozen=True)
class SubspaceJoin:
    """Settings and task logic for the join. Only ``threshold`` affects the result; the rest control partitioning.

    Each code is shuffled at least once per block, so blocks are widened beyond ``block_dims`` coordinates when
    needed to stay within ``max_blocks``. The grid targets ``cell_size`` vectors per cell. Larger cells replicate
    fewer codes across cell boundaries without adding comparisons, because each task subdivides them further.
    A task holds at most two tiles of about ``tile_size`` rows each.
    """

    threshold: float = 0.98
    block_dims: int = 8
    max_blocks: int = 8
    cell_size: int = 32_768
    tile_size: int = 65_536
    seed: int = 0

    def _radius(self, n_coordinates: int) -> int:
        """Return the search radius for ``n_coordinates`` in quantization steps, including worst-case rounding error."""
        return (
            math.floor(
                math.sqrt(n_coordinates)
                * (_QUANTIZATION_STEPS * math.sqrt(2 - 2 * self.threshold) + 1)
            )
            + 1
        )

    def _width(self, dims: int) -> int:
        """Return the number of coordinates per block for a vector or code of length ``dims``."""
        return max(self.block_dims, -(-dims // self.max_blocks))

    def _rotation(self, dims: int) -> np.ndarray:
        """Return a random rotation that pads vectors to whole blocks and spreads their variance evenly across them."""
        padded_dims = -(-dims // self._width(dims)) * self._width(dims)
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(padded_dims, dims))
        )[0].T

    def _cells(self, codes: np.ndarray, group_sizes: np.ndarray) -> pa.ListArray:
        """Assign each vector to grid cells per block: its home cell and any lower-numbered cells within the radius.

        Each pair within range is therefore compared exactly once, in the lower of its two home cells.
        Grid resolution scales with the size of the vector's group, but cells are always wider than twice the radius.
        """
        n_vectors, n_blocks, block_dims = codes.shape
        radius = self._radius(block_dims)
        max_axes = min(_MAX_AXES, block_dims)
        n_cells = np.maximum(
            1, np.repeat(group_sizes, n_blocks)[:, None] / self.cell_size
        )
        n_axes = np.minimum(np.ceil(np.log2(n_cells)), max_axes)
        width = np.maximum(
            2 * radius + 1,
            4 * _QUANTIZATION_STEPS / n_cells ** (1 / np.maximum(n_axes, 1)),
        ).astype(np.int64)

        is_used = np.arange(max_axes) < n_axes
        stride = 2 ** (_AXIS_BITS * np.arange(max_axes))
        grid_index, cell_offset = np.divmod(
            codes.reshape(-1, block_dims)[:, :max_axes], width
        )
        home_cell = ((grid_index + 2 ** (_AXIS_BITS - 1)) * stride * is_used).sum(
            axis=1
        )
        boundary_dist = np.where(
            is_used, np.minimum(cell_offset + 1, width - cell_offset), radius + 1
        )
        step = np.where(cell_offset + 1 < width - cell_offset, -stride, stride)

        row = np.arange(len(home_cell))
        cell = home_cell
        sq_dist = np.zeros(len(home_cell), np.int64)
        for axis in range(max_axes):
            next_sq_dist = sq_dist + boundary_dist[row, axis] ** 2
            in_range = next_sq_dist <= radius**2
            cell = np.append(cell, cell[in_range] + step[row[in_range], axis])
            sq_dist = np.append(sq_dist, next_sq_dist[in_range])
            row = np.append(row, row[in_range])
        selected = np.flatnonzero(cell <= home_cell[row])
        selected = selected[np.argsort(row[selected], kind="stable")]
        row, cell = row[selected], cell[selected]
        fields = [(row % n_blocks).astype(np.int32), cell, cell == home_cell[row]]
        offsets = np.searchsorted(row, np.arange(n_vectors + 1) * n_blocks)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["block", "cell", "home"])
        )

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each ``vector`` with its rotated, quantized ``code`` and its grid ``cells``."""
        for batch in batches:
            for dims in pc.unique(batch["dims"]).to_pylist():
                dims_batch = batch.filter(pc.equal(batch["dims"], dims))
                rotation = self._rotation(dims)
                for start in range(0, len(dims_batch), _VECTOR_BATCH_SIZE):
                    chunk = dims_batch.slice(start, _VECTOR_BATCH_SIZE)
                    rotated = (
                        _l2_normalize_rows(chunk["vector"])
                        @ rotation
                        * (_QUANTIZATION_STEPS * math.sqrt(rotation.shape[1]))
                    )
                    codes = np.rint(rotated).clip(-127, 127).astype(np.int8)
                    cells = self._cells(
                        codes.reshape(len(chunk), -1, self._width(dims)),
                        chunk["count"].to_numpy(),
                    )
                    packed = to_binary_array(
                        codes.ravel(), np.arange(len(chunk) + 1) * codes.shape[1]
                    )
                    yield chunk.drop_columns("vector").append_column(
                        "code", packed
                    ).append_column("cells", cells)

    def _candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range join one or two tiles of a cell, yielding left indices, right indices and a candidate pair mask."""
        block = batch["block"][0].as_py()
        tile_ids = batch["part"].to_numpy()
        is_home = batch["home"].to_numpy(zero_copy_only=False)
        full_codes = (
            get_bytes_and_offsets(batch["code"])[0]
            .view(np.int8)
            .reshape(len(batch), -1)
        )
        width = self._width(full_codes.shape[1])
        codes = full_codes.reshape(len(batch), -1, width)
        radius = self._radius(width)
        left_tile, right_tile = (
            np.flatnonzero(tile_ids == batch[side][0].as_py())
            for side in ("low", "high")
        )
        if not len(left_tile):
            return
        # Number rows in visit order and compare each only with later rows to avoid duplicate pairs.
        visit_order = np.full(len(batch), len(batch))
        n_visited = 0
        for leaf, neighbours in _iter_neighbourhoods(
            codes[:, block].astype(np.int32), left_tile, right_tile, radius
        ):
            visit_order[leaf] = np.arange(n_visited, n_visited + len(leaf))
            neighbours = neighbours[visit_order[neighbours] > n_visited]
            n_visited = n_visited + len(leaf)
            for start in range(0, len(neighbours), _VECTOR_BATCH_SIZE):
                left = leaf
                right = neighbours[start : start + _VECTOR_BATCH_SIZE]
                mask = (
                    _squared_distances(codes[left, block], codes[right, block])
                    <= radius**2
                )
                mask &= (visit_order[left, None] < visit_order[right]) & (
                    is_home[left, None] | is_home[right]
                )
                for prev_block in range(block):
                    left, right, mask = _drop_unmatched(left, right, mask)
                    mask &= (
                        _squared_distances(
                            codes[left, prev_block], codes[right, prev_block]
                        )
                        > radius**2
                    )
                left, right, mask = _drop_unmatched(left, right, mask)
                mask &= (
                    _squared_distances(full_codes[left], full_codes[right])
                    <= self._radius(full_codes.shape[1]) ** 2
                )
                if mask.any():
                    yield _drop_unmatched(left, right, mask)

    def screen(self, tiles: pa.Table) -> pa.Table:
        """Filter one or two tiles to the rows that have a candidate match within them."""
        has_candidate = np.zeros(len(tiles), bool)
        for left, right, _ in self._candidates(tiles.combine_chunks().to_batches()[0]):
            has_candidate[left] = has_candidate[right] = True
        return tiles.filter(has_candidate)

    def verify(self, tiles: pa.Table) -> pa.Table:
        """Verify the candidates in screened tiles against their full vectors.

        Return each linked ``node`` with its ``degree`` and spanning forest ``root`` within these tiles.
        """
        batch = tiles.combine_chunks().to_batches()[0]
        unit_vectors = _l2_normalize_rows(batch["vector"])
        copy_counts = batch["copies"].to_numpy()
        degree = np.zeros(len(batch), np.int64)
        forest = SpanningForest(len(batch))
        for left, right, mask in self._candidates(batch):
            mask &= unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            degree[left] += mask @ copy_counts[right]
            degree[right] += copy_counts[left] @ mask
            row, column = np.nonzero(mask)
            forest.link(left[row], right[column])
        result = pa.table(
            {
                "node": batch["node"],
                "degree": degree,
                "root": batch["node"].take(forest.roots()),
            }
        )
        return result.filter(degree > 0)


def _attach_counts(
    df: DataFrame, keys: list[str], limit: int
) -> tuple[DataFrame, bool]:
    """Add a ``count`` column holding the group size for keys with more than ``limit`` rows, and 1 otherwise.

    Also return whether any key exceeds the limit.
    """
    hot_keys_df = checkpoint(df.groupBy(*keys).count().filter(F.col("count") > limit))
    if not (n_hot_keys := hot_keys_df.count()):
        return df.withColumn("count", F.lit(1).cast("long")), False
    return (
        size_aware_lookup(df, hot_keys_df, n_hot_keys, keys, ["node"]).fillna(
            {"count": 1}
        ),
        True,
    )


def _group_by_tile_pair(df: DataFrame) -> GroupedData:
    return df.repartition(
        parallelism(df.sparkSession), *_CELL_KEYS, "low", "high"
    ).groupBy(*_CELL_KEYS, "low", "high")


def _find_candidates(nodes_df: DataFrame, join: SubspaceJoin) -> DataFrame:
    """Run the range joins, splitting oversized cells into tiles and processing each tile pair as a separate group."""
    vectors_df = nodes_df.select("label", "dims", "node", "vector")
    counted_df, has_large_group = _attach_counts(
        vectors_df, ["label", "dims"], min(join.cell_size, join.tile_size)
    )
    schema = StructType(
        [*counted_df.drop("vector").schema, *StructType.fromDDL(_LOCATION_SCHEMA)]
    )
    encoded_df = counted_df.mapInArrow(join.locate, schema)
    # A cell is never larger than its group, so cell counts are only needed if some group is large.
    cells_df = (checkpoint(encoded_df) if has_large_group else encoded_df).select(
        "label", "dims", "node", "code", "count", F.inline_outer("cells")
    )
    if has_large_group:
        cells_df, _ = _attach_counts(cells_df.drop("count"), _CELL_KEYS, join.tile_size)
    n_tiles = F.ceil(F.col("count") / join.tile_size)
    partner_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    tiled_df = cells_df.withColumn(
        "part", F.pmod(F.xxhash64("node"), n_tiles)
    ).withColumn("partner", partner_tiles)
    tiled_df = tiled_df.withColumns(
        {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
    )
    tiled_df = tiled_df.drop("count", "partner")
    return _group_by_tile_pair(tiled_df).applyInArrow(
        lambda tiles: join.screen(tiles), tiled_df.schema
    )


def _verify_candidates(nodes_df: DataFrame, join: SubspaceJoin) -> DataFrame:
    """Join the full vectors to the candidate rows and verify the matches within each tile pair."""
    candidates_df = checkpoint(_find_candidates(nodes_df, join))
    estimated_bytes = F.sum(F.length("code") + _ROW_OVERHEAD_BYTES)
    can_broadcast = (
        candidates_df.agg(estimated_bytes).first()[0] or 0
    ) <= _BROADCAST_BYTES
    joined_df = nodes_df.select("node", "copies", "vector").join(
        F.broadcast(candidates_df) if can_broadcast else candidates_df, "node"
    )
    return _group_by_tile_pair(joined_df).applyInArrow(
        lambda tiles: join.verify(tiles), "node long, degree long, root long"
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that the row has a label and a finite, non-zero vector with no null components.

    Avoids higher-order functions, which Spark interprets instead of compiling. Relies on NaN sorting
    above infinity, and on ``array_contains`` returning null if there is no match and an element is null.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        F.col("label").isNotNull()
        & ~F.array_contains(vector, math.inf)
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def group_near_duplicate_vectors(
    embeddings: DataFrame, join: SubspaceJoin = SubspaceJoin()
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Takes rows with ``vec_id``, ``embedding`` and ``label``, and returns ``vec_id``, ``n_links``,
    ``component_id`` and ``kept`` for each of them.

    Vectors with the same label and length are linked if their double-precision cosine similarity is at
    least the threshold. ``component_id`` is the smallest id in the component, and that vector is marked
    ``kept``. The result is exact, but the edge list is never materialized: tasks emit only counts and
    spanning forests.

    Rows with a null label, or a null, empty, zero or non-finite vector, have no links. Duplicate rows
    link to each other, and identical vectors are deduplicated before comparison. A null id is kept only
    if its component has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding")
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), "label", vector)) for salt in range(2))
    )
    digest = F.when(_is_valid_vector(vector), digest).alias("digest")
    hashed_df = embeddings.select("vec_id", "label", vector.alias("vector"), digest)
    deduped = hashed_df.dropna(subset="digest").groupBy("digest", "label")
    deduped = deduped.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    nodes_df = checkpoint(
        deduped.withColumns(
            {"dims": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )

    verified_df = checkpoint(_verify_candidates(nodes_df, join))
    degrees_df = verified_df.groupBy("node").agg(F.sum("degree").alias("degree"))
    n_links = (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links")
    edges_df = verified_df.filter(F.col("node") != F.col("root")).selectExpr(
        "node AS a", "root AS b"
    )
    components_df = with_component_id(
        nodes_df.select("node", "digest", "copies", "first_id"), edges_df
    )
    components_df = components_df.join(degrees_df, "node", "left").select(
        "digest", n_links, "component_id"
    )

    result_df = lookup(
        checkpoint(hashed_df.select("vec_id", "digest")),
        components_df,
        ["digest"],
        ["vec_id"],
    )
    component_id = F.coalesce("component_id", "vec_id")
    return result_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
