"""Hard negative mining for contrastive training: find rows of other labels that score nearly as high as a positive.

Positives and negatives are both found by a top-k search over rows whose score against an anchor falls
in a range, called a *window*. The zone maps from :mod:`txrisk.llm.vector_blocks` bound each block's scores,
so a block is sent to an anchor's task only if its bounds overlap a window and it contains an eligible label.
Within the task, each window's lower bound rises as matches are found, pruning more blocks. The result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.vector_blocks import (
    to_padded_matrix,
    inner_products,
    score_bounds,
    write_blocks,
)
from txrisk.operators.skew import BROADCAST_ROWS
from txrisk.session import checkpoint, parallelism, register_pickle_by_value, snapshot

register_pickle_by_value(__name__)

# A score is bounded by the larger squared norm of its two vectors, so this limit ensures every score fits in a long.
_MAX_SQUARED_LENGTH = 9e18
_NOTHING, _UNBOUNDED = -(2**63), 2**63 - 1
_SHARDS_PER_PLAN = 64
_MAX_PUSHDOWN_RANGES = 32
_SCORE_BATCH_SIZE = 2**18

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_BLOCK_LOCATION_SCHEMA = "shelf int, block int"
_MATCH_SCHEMA = "anchor long, window int, vec_id long, score long"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. None of them affects the result.

    Each task searches one shard (``shelf``) of about ``shelf_values`` vector components for one anchor
    batch of about ``batch_values`` components, so its memory use is independent of both the number of
    vectors and their length. Smaller blocks have tighter zone maps but add pruning overhead.
    """

    block_rows: int = 512
    shelf_values: int = 2**25
    batch_values: int = 2**21
    curve_axes: int = 15


def _quantise(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["embedding"]
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(
                    scale
                    * vectors.flatten()
                    .to_numpy(zero_copy_only=False)
                    .astype(np.float64)
                )
                sq_norms = np.bincount(
                    pc.list_parent_indices(vectors).to_numpy(), values**2, len(batch)
                )
                offsets = np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
                codes = pa.ListArray.from_arrays(offsets, values.astype(np.int64))
            # Null components become NaN, so this filter drops vectors with null as well as infinite components.
            yield batch.drop_columns("embedding").append_column("code", codes).filter(
                sq_norms < _MAX_SQUARED_LENGTH
            )

    long_cols = (F.col(name).cast("long") for name in ("vec_id", "label"))
    df = embeddings.select(
        *long_cols, F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), "embedding"
    ).dropna()
    return df.mapInArrow(
        encode, "vec_id long, label long, is_anchor boolean, code array<long>"
    )


class _ScoreWindows:
    """A batch of anchors with the lower (``floors``) and upper (``ceilings``) bounds of their score windows.

    Missing windows are padded with empty ranges. Each anchor searches rows with its own label if
    ``same_label`` is true, and rows with any other label otherwise.
    """

    def __init__(self, anchors: pa.Table, same_label: bool):
        batch = anchors.combine_chunks().to_batches()[0]
        self.same_label = same_label
        self.numbers, self.ids, self.labels = (
            batch[name].to_numpy() for name in ("anchor", "vec_id", "label")
        )
        self.codes, self.floors, self.ceilings = (
            to_padded_matrix(batch[name]) for name in ("code", "floors", "ceilings")
        )
        self.floors[
            np.arange(self.floors.shape[1])
            >= batch["floors"].value_lengths().to_numpy()[:, None]
        ] = 1

    def reaching(self, block: pa.RecordBatch) -> np.ndarray:
        """Return the indices of anchors that may have a match in the block, based on its labels and zone map."""
        block_labels = block["labels"].flatten().to_numpy()
        has_label = np.isin(self.labels, block_labels)
        rows = np.flatnonzero(
            has_label if self.same_label else ~has_label | (len(block_labels) > 1)
        )
        min_scores, max_scores = score_bounds(
            self.codes[rows],
            to_padded_matrix(block["low"]),
            to_padded_matrix(block["high"]),
        )
        floors = self.floors[rows]
        ceilings = self.ceilings[rows]
        return rows[
            (
                (floors <= ceilings) & (floors <= max_scores) & (min_scores <= ceilings)
            ).any(axis=1)
        ]


def _iter_blocks(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row, 1)
        for batch in blocks.to_batches()
        for row in range(len(batch))
    )


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the top ``count`` scores in each row, breaking ties in favour of the leftmost column."""
    cutoff = np.partition(scores, -count, axis=1)[:, [-count]]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    n_remaining = count - is_above.sum(axis=1, keepdims=True)
    has_excess_ties = is_tied.sum(axis=1) > n_remaining[:, 0]
    is_tied[has_excess_ties] &= (
        is_tied[has_excess_ties].cumsum(axis=1) <= n_remaining[has_excess_ties]
    )
    return is_above | is_tied


def _gather_masked_columns(
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows with any true entry, a padded matrix of their true column indices in order, and its validity mask."""
    rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
    rows, counts = np.unique(rows, return_counts=True)
    is_valid = np.arange(counts.max(initial=0)) < counts[:, None]
    padded_columns = np.zeros(is_valid.shape, np.int64)
    padded_columns[is_valid] = columns
    return rows, padded_columns, is_valid


class _TopKSearch(_ScoreWindows):
    """Tracks the running top ``count`` rows for each anchor and window."""

    def __init__(self, anchors: pa.Table, count: int, same_label: bool):
        super().__init__(anchors, same_label)
        self.count = count
        self.best_scores = np.full((*self.floors.shape, count), _NOTHING)
        self.best_ids = np.zeros_like(self.best_scores)

    def visit(self, block: pa.RecordBatch) -> None:
        if not len(active_rows := self.reaching(block)):
            return
        members = block["members"].flatten()
        ids = members.field("vec_id").to_numpy()
        labels = members.field("label").to_numpy()
        codes = to_padded_matrix(members.field("code"))
        for rows in np.array_split(
            active_rows, math.ceil(len(active_rows) * len(ids) / _SCORE_BATCH_SIZE)
        ):
            is_same_label = self.labels[rows, None] == labels
            is_eligible = (
                is_same_label & (self.ids[rows, None] != ids)
                if self.same_label
                else ~is_same_label
            )
            scores = inner_products(self.codes[rows], codes)
            matched_rows, columns, is_valid = _gather_masked_columns(
                self._shortlist(rows, scores, is_eligible)
            )
            rows = rows[matched_rows]
            scores = scores[matched_rows[:, None], columns].astype(np.int64)
            for window in range(self.floors.shape[1]):
                in_window = (scores >= self.floors[rows, window, None]) & (
                    scores <= self.ceilings[rows, window, None]
                )
                is_hit = in_window & is_valid
                if (has_hit := is_hit.any(axis=1)).any():
                    hit_scores = np.where(is_hit, scores, _NOTHING)[has_hit]
                    self._admit(
                        rows[has_hit], window, hit_scores, ids[columns[has_hit]]
                    )

    def _shortlist(
        self, rows: np.ndarray, scores: np.ndarray, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask of scores that could qualify for any of their anchor's windows, so the rest are checked only once.

        A score below every ceiling can be in a window's top k only if it is in the top k of all such scores.
        Casting bounds to the score dtype changes no comparison, because the scores are within its exact range.
        """
        floors = self.floors[rows]
        ceilings = self.ceilings[rows]
        reduce_kwargs = {"axis": 1, "keepdims": True, "where": floors <= ceilings}
        is_candidate = is_eligible & (
            scores
            >= floors.min(initial=_UNBOUNDED, **reduce_kwargs).astype(scores.dtype)
        )
        is_below_all = scores <= ceilings.min(
            initial=_UNBOUNDED, **reduce_kwargs
        ).astype(scores.dtype)
        is_below_any = scores <= ceilings.max(initial=_NOTHING, **reduce_kwargs).astype(
            scores.dtype
        )
        return self._hits(scores, is_candidate & is_below_all) | (
            is_candidate & is_below_any & ~is_below_all
        )

    def _hits(self, scores: np.ndarray, is_hit: np.ndarray) -> np.ndarray:
        """Prune the hit mask to the top ``count`` per row if it is dense. Hits become sparse once the floors rise.

        Block members are sorted by id, so pruning breaks ties in favour of the smaller id.
        """
        if np.count_nonzero(is_hit) > self.count * len(scores):
            return is_hit & _highest(np.where(is_hit, scores, _NOTHING), self.count)
        return is_hit

    def _admit(
        self, rows: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new hits into the running top k of each anchor in ``rows``. The top k is stored unsorted."""
        scores = np.hstack([self.best_scores[rows, window], scores])
        ids = np.hstack([self.best_ids[rows, window], ids])
        top_indices = np.argpartition(scores, -self.count, axis=1)[:, -self.count :]
        cutoff = np.take_along_axis(scores, top_indices[:, :1], axis=1)
        is_tied = np.count_nonzero(scores >= cutoff, axis=1) > self.count
        top_indices[is_tied] = np.lexsort((ids[is_tied], ~scores[is_tied]))[
            :, : self.count
        ]
        self.best_scores[rows, window] = np.take_along_axis(scores, top_indices, axis=1)
        self.best_ids[rows, window] = np.take_along_axis(ids, top_indices, axis=1)
        self.floors[rows, window] = np.maximum(self.floors[rows, window], cutoff[:, 0])

    def found(self) -> pa.Table:
        rows, windows, _ = indices = np.nonzero(self.best_scores != _NOTHING)
        key_columns = {"anchor": self.numbers[rows], "window": windows.astype(np.int32)}
        return pa.table(
            {
                **key_columns,
                "vec_id": self.best_ids[indices],
                "score": self.best_scores[indices],
            }
        )


def _compute_local_anchor_bounds(
    members: pa.RecordBatch, n_positives: int
) -> pa.RecordBatch:
    """Return a block's anchors with a ``floor``: the k-th best same-label score in that block, for k = ``n_positives``."""
    anchors = members.filter(members["is_anchor"])
    is_same_label, is_self = (
        np.equal.outer(anchors[name], members[name]) for name in ("label", "vec_id")
    )
    scores = inner_products(
        to_padded_matrix(anchors["code"]), to_padded_matrix(members["code"])
    )
    scores = np.where(is_same_label & ~is_self, scores.astype(np.int64), -_UNBOUNDED)
    floors = np.sort(
        np.pad(scores, ((0, 0), (0, n_positives)), constant_values=-_UNBOUNDED)
    )[:, -n_positives]
    return anchors.drop_columns("is_anchor").add_column(0, "floor", pa.array(floors))


@dataclass(frozen=True)
class Index:
    """Stored vector ``blocks`` (at most ``max_blocks``) and their ``anchors``, batched along the space-filling curve."""

    blocks: DataFrame
    anchors: DataFrame
    n_shelves: int
    n_batches: int
    max_blocks: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        is_anchor: Column,
        n_positives: int,
        scale: int,
        layout: PartitionLayout,
    ) -> "Index":
        # Store per-row statistics as separate columns so the aggregation does not have to read the codes.
        stat_cols = {
            "size": F.size("code") + 1,
            "extreme": F.greatest(F.array_max("code"), -F.array_min("code")),
        }
        vectors_df = snapshot(
            _quantise(embeddings, is_anchor, scale).withColumns(stat_cols), "codes"
        )
        anchor_size = F.when(F.col("is_anchor"), F.col("size"))
        stats_df = vectors_df.agg(
            F.count("*"), F.sum("size"), F.sum(anchor_size), F.max("extreme")
        )
        n_rows, n_values, n_anchor_values, max_abs = (
            stat or 1 for stat in stats_df.first()
        )
        narrowest_type = next(
            int_type
            for int_type, bits in _INTEGER_BITS.items()
            if max_abs.bit_length() < bits
        )
        vectors_df = vectors_df.withColumn(
            "code", F.col("code").cast(f"array<{narrowest_type}>")
        )
        n_batches = math.ceil(n_anchor_values / layout.batch_values)
        min_shards = min(
            parallelism(vectors_df.sparkSession) // n_batches,
            n_rows // layout.block_rows,
        )
        n_shards = max(math.ceil(n_values / layout.shelf_values), min_shards)
        extract_anchors = partial(_compute_local_anchor_bounds, n_positives=n_positives)
        stored_df = write_blocks(
            vectors_df, n_shards, layout.block_rows, layout.curve_axes, extract_anchors
        )

        blocks_df = stored_df.drop("anchors")
        anchors_df = stored_df.select("shelf", "block", F.inline("anchors"))
        id_cols = {
            "batch": F.spark_partition_id(),
            "anchor": F.monotonically_increasing_id(),
        }
        anchors_df = anchors_df.repartitionByRange(
            n_batches, "shelf", "block", "vec_id"
        ).withColumns(id_cols)
        max_blocks = n_rows // layout.block_rows + n_shards
        return cls(
            blocks_df,
            checkpoint(anchors_df.drop("shelf", "block")),
            n_shards,
            n_batches,
            max_blocks,
        )

    def plan_reads(self, windows_df: DataFrame, same_label: bool = False) -> DataFrame:
        """Return the blocks each anchor batch must read, checking ``floors`` and ``ceilings`` against zone maps only."""

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        def prune_blocks(anchors: pa.Table, zone_maps: pa.Table) -> pa.Table:
            batch = _ScoreWindows(anchors, same_label) if len(anchors) else None
            is_needed = [
                batch is not None and len(batch.reaching(block)) > 0
                for block in _iter_blocks(zone_maps)
            ]
            return zone_maps.select(["batch", "shelf", "block"]).filter(
                pa.array(is_needed, pa.bool_())
            )

        zone_maps_df = self.blocks.drop("members").withColumn(
            "plan", F.expr(f"int(shelf div {_SHARDS_PER_PLAN})")
        )
        n_plans = math.ceil(self.n_shelves / _SHARDS_PER_PLAN)
        windows_df = windows_df.withColumn("plan", explode_range(n_plans))
        zone_maps_df = zone_maps_df.withColumn("batch", explode_range(self.n_batches))
        cogrouped = _cogroup(
            windows_df, zone_maps_df, ["batch", "plan"], self.n_batches * n_plans
        )
        return checkpoint(
            cogrouped.applyInArrow(prune_blocks, f"batch int, {_BLOCK_LOCATION_SCHEMA}")
        )

    def scan(self, reads_df: DataFrame) -> DataFrame:
        """Return the blocks in a few curve ranges covering ``reads_df``. Parquet predicate pushdown skips the rest."""
        bound_cols = (
            agg_fn(name) for name in ("shelf", "block") for agg_fn in (F.min, F.max)
        )
        ranges = (
            reads_df.groupBy(
                F.expr(f"shelf * {_MAX_PUSHDOWN_RANGES}L div {self.n_shelves}")
            )
            .agg(*bound_cols)
            .collect()
        )
        predicates = (
            F.col("shelf").between(*bounds[:2]) & F.col("block").between(*bounds[2:])
            for _, *bounds in ranges
        )
        return self.blocks.filter(reduce(or_, predicates, F.lit(False)))

    def search(self, windows_df: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Search the planned blocks and return the top ``count`` rows per ``anchor`` and ``window``, with a ``rank``."""

        def search_shard(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
            top_k = _TopKSearch(anchors, count, same_label)
            for block in _iter_blocks(blocks):
                top_k.visit(block)
            return top_k.found()

        reads_df = self.plan_reads(windows_df, same_label)
        blocks_df = self.scan(reads_df)
        shards_df = reads_df.select("batch", "shelf").distinct()
        # Spark cannot tell that the read plan is small, so broadcast it to avoid an extra shuffle of all blocks.
        if self.n_batches * self.max_blocks <= BROADCAST_ROWS:
            reads_df = F.broadcast(reads_df)
            shards_df = F.broadcast(shards_df)
        anchors_df = windows_df.join(shards_df, "batch")
        blocks_df = blocks_df.join(reads_df, ["shelf", "block"])
        cogrouped = _cogroup(
            anchors_df, blocks_df, ["batch", "shelf"], self.n_batches * self.n_shelves
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        )
        return (
            cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= count)
        )


def _cogroup(left: DataFrame, right: DataFrame, keys: list[str], n_groups: int):
    """Cogroup two DataFrames by ``keys``, repartitioning explicitly because the groups are small but CPU-intensive."""
    n_partitions = min(parallelism(left.sparkSession), n_groups)
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right)


def _find_positives(index: Index, count: int) -> DataFrame:
    """Return each anchor with its top ``positives``, using the ``floor`` from its own block as the lower bound."""
    windows_df = index.anchors.withColumns(
        {"floors": F.array("floor"), "ceilings": F.array(F.lit(_UNBOUNDED))}
    )
    matches_df = index.search(windows_df, count, same_label=True)
    positives = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
        "positives"
    )
    return index.anchors.join(matches_df.groupBy("anchor").agg(positives), "anchor")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Build training triplets from rows with integer ``vec_id`` and ``label`` columns and an ``embedding``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are the top
    ``n_positives`` rows with the same label and a different id. Each positive's negatives are the top
    ``n_negatives`` rows with other labels whose score is within ``percent_range`` of the positive's, so a
    positive that scores below zero has none. The output columns are ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Every anchor is searched against all rows. Vectors are never explicitly broadcast or grouped by label,
    so the search scales to any number of anchors and tolerates heavily skewed labels or vectors.

    A row is dropped if its id, label, vector or any component is null, a component is not finite, or the
    vector is large enough that a score could overflow 64 bits. Shorter vectors are zero-padded.
    Duplicate rows are counted separately, other columns are ignored, and empty input returns no rows.
    """
    index = Index.build(embeddings, is_anchor, n_positives, scale, layout)

    def compute_bounds(round_fn, percent: int) -> Column:
        return F.transform(
            "positives.score",
            lambda score: round_fn(score.cast("decimal(19)") * percent / 100),
        )

    floors, ceilings = (
        compute_bounds(*args).cast("array<long>")
        for args in zip((F.ceil, F.floor), percent_range)
    )
    anchors_df = checkpoint(
        _find_positives(index, n_positives).withColumns(
            {"floors": floors, "ceilings": ceilings}
        )
    )
    negatives_df = index.search(
        anchors_df.drop("positives"), n_negatives, same_label=False
    )
    positive = F.posexplode("positives").alias("window", "positive")
    pairs_df = anchors_df.select("anchor", F.col("vec_id").alias("anchor_id"), positive)
    return pairs_df.join(negatives_df, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive.vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive.score AS positive_score",
        "score AS negative_score",
    )
