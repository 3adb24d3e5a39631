"""Packing documents into fixed-size sequences with a grouping genetic algorithm (Falkenauer, 1996).

A *packing* is an array mapping each piece to its bin. Pieces are sorted by descending length, and
bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.llm.corpus import to_binary_array, chunk_by_bytes, valid_text
from txrisk.llm.tokenizer import SLICE_BYTES, Tokenizer, flatten_with_eos
from txrisk.operators.frames import unique_column_name
from txrisk.session import checkpoint, parallelism, register_pickle_by_value, snapshot

register_pickle_by_value(__name__)

_INDIVIDUAL_SCHEMA = "pool long, island int, lengths array<int>, packing array<int>, n_bins int, slack double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool of about ``pool_pieces`` pieces is solved on its own set of islands."""

    pool_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    injected_bins: int = 24
    seed: int = 0


class Island:
    """A population of candidate packings for the same set of pieces."""

    def __init__(
        self,
        lengths: np.ndarray,
        capacity: int,
        config: EvolutionConfig,
        rng: np.random.Generator,
    ):
        self.lengths = lengths
        self.capacity = capacity
        self.search = config
        self.random = rng

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        is_assigned = packing >= 0
        return np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return ``(n_bins, slack)``. Slack is lower when free space is concentrated in a few easily eliminated bins."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios), float(len(fill_ratios) - (fill_ratios**2).sum())

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unassigned piece (bin -1), roughly longest first, to the fullest bin that can hold it."""
        loads = self._loads(packing)
        unassigned = np.flatnonzero(packing < 0)
        unassigned = unassigned[
            np.argsort(
                -self.lengths[unassigned]
                * self.random.normal(1, noise, len(unassigned)),
                kind="stable",
            )
        ]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_list = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        n_bins = len(loads)
        assignments = []
        # Each entry packs a bin's free space into the high 32 bits and its index into the low 32 bits.
        for required_space in (
            self.lengths[unassigned].astype(np.int64) << 32
        ).tolist():
            idx = bisect_left(free_list, required_space)
            if idx == len(free_list):
                entry = self.capacity << 32 | n_bins
                n_bins = n_bins + 1
            else:
                entry = free_list.pop(idx)
            assignments.append(entry & 0xFFFFFFFF)
            if (entry - required_space) >> 32:
                insort(free_list, entry - required_space)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover: inject well-filled donor bins intact and remove the parent bins that share their pieces.

        The injected bins contain pieces from under-filled bins of the parent. As a mutation, a few of
        the parent's emptiest bins are also removed. All displaced pieces are then reinserted by best fit.
        """
        parent_loads = self._loads(parent)
        donor_loads = self._loads(donor)
        fuller_bins = np.unique(donor[donor_loads[donor] > parent_loads[parent]])
        well_filled = fuller_bins[donor_loads[fuller_bins] >= np.median(donor_loads)]
        n_injected, n_mutated = (
            self.random.integers(self.search.injected_bins, size=2) + 1
        )
        is_injected = np.isin(donor, self.random.permutation(well_filled)[:n_injected])
        emptiest = np.argsort(
            parent_loads
            + self.random.exponential(self.capacity / 50, len(parent_loads))
        )
        is_displaced = np.isin(parent, [*parent[is_injected], *emptiest[:n_mutated]])
        # Add more noise when the child inherits few bins (e.g. in a small pool), or it would just repeat best-fit decreasing.
        noise = 0.01 + is_displaced.mean() ** 4
        return self.best_fit(
            np.where(
                is_injected,
                len(parent_loads) + donor,
                np.where(is_displaced, -1, parent),
            ),
            noise,
        )

    def evolve(self, packings: list[np.ndarray]) -> list[np.ndarray]:
        """Run one epoch and return packings best first. An empty island starts from best-fit decreasing and noisy variants."""
        population_size = self.search.population
        unassigned = np.full(len(self.lengths), -1)
        packings = packings or [
            self.best_fit(unassigned.copy(), noise=0.01 * i)
            for i in range(population_size)
        ]
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings),
            key=lambda pair: pair[0],
        )[:population_size]
        lower_bound = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(self.search.children):
            if ranked[0][0][0] == lower_bound:
                break
            parent_idx = self.random.integers(len(ranked), size=2).min()
            donor_idx = self.random.integers(len(ranked))
            child = self.cross(ranked[parent_idx][1], ranked[donor_idx][1])
            # A child replaces only its parent, which preserves diversity and never discards the best solution.
            if (cost := self.cost(child)) < ranked[parent_idx][0]:
                ranked[parent_idx] = cost, child
                ranked.sort(key=lambda pair: pair[0])
        return [packing for _, packing in ranked]


def _run_epoch(
    individuals: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island within one task, then migrate a copy of its best packing to the next island in the ring."""

    def evolve_island(pdf: pd.DataFrame) -> pd.DataFrame:
        pool = pdf.pool.iloc[0]
        island_id = pdf.island.iloc[0]
        lengths = pdf.lengths.iloc[0]
        island = Island(
            lengths,
            capacity,
            config,
            np.random.default_rng([config.seed, pool, island_id, epoch]),
        )
        # Sort so that task retries are deterministic regardless of shuffle order.
        packings = island.evolve(sorted(pdf.packing.dropna(), key=np.ndarray.tobytes))
        assignments = [
            *((island_id, packing) for packing in packings),
            ((island_id + 1) % config.islands, packings[0]),
        ]
        return pd.DataFrame(
            [
                (pool, target, lengths, packing, *island.cost(packing))
                for target, packing in assignments
            ]
        )

    islands = individuals.repartition(
        parallelism(individuals.sparkSession), "pool", "island"
    )
    return islands.groupBy("pool", "island").applyInPandas(
        evolve_island, _INDIVIDUAL_SCHEMA
    )


def _place(best: pd.DataFrame) -> pd.DataFrame:
    """Use the ID of each bin's longest piece as its ``sequence_id``, and assign contiguous offsets to its pieces."""
    pieces = pd.DataFrame(
        {name: best[name].iloc[0] for name in ("numbers", "lengths", "packing")}
    )
    bins = pieces.groupby("packing")
    offsets = bins.lengths.cumsum() - pieces.lengths
    return pd.DataFrame(
        {
            "number": pieces.numbers,
            "sequence_id": bins.numbers.transform("first"),
            "offset": offsets,
        }
    )


def _search_packing(
    pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic search and return the ``sequence_id`` and ``offset`` for each piece ``number``."""
    n_pools = max(1, -(-pieces.count() // config.pool_pieces))
    # Round-robin by length gives every pool the same distribution, so the result is nearly as good as a global packing.
    by_length = pieces.repartitionByRange("length", "number").sortWithinPartitions(
        "length", "number"
    )
    round_robin_idx = F.monotonically_increasing_id() + F.spark_partition_id()
    pooled_pieces = checkpoint(by_length.withColumn("pool", round_robin_idx % n_pools))
    members = F.sort_array(F.collect_list(F.struct("length", "number")), asc=False)
    pools = pooled_pieces.groupBy("pool").agg(members.alias("members"))
    pools = pools.select(
        "pool",
        F.col("members.length").alias("lengths"),
        F.col("members.number").alias("numbers"),
    )

    islands = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island")
    individuals = pools.select(
        "pool", islands, "lengths", F.lit(None).cast("array<int>").alias("packing")
    )
    for epoch in range(config.epochs):
        individuals = _run_epoch(individuals, capacity, config, epoch)
    best = individuals.groupBy("pool").agg(
        F.min(F.struct("n_bins", "slack", "packing"))["packing"].alias("packing")
    )
    return (
        pools.join(best, "pool")
        .groupBy("pool")
        .applyInPandas(_place, "number long, sequence_id long, offset long")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as it can, adding a ``sequence_id`` and contiguous ``offset``.

    Full-length pieces get their own sequence. The rest are split into pools of bounded size, each packed
    at least as well as by best-fit decreasing. The search shuffles only lengths and row IDs, not payloads.

    Every row is assigned, including duplicates, but both new columns are null where ``length`` is not between
    1 and ``capacity``. Equal-length pieces are interchangeable and are assigned in input order. Other columns
    are preserved, but existing columns with the two output names are overwritten. Empty input produces empty output.
    """
    id_col = unique_column_name(pieces, "number")
    length = F.col("length")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    materialized = snapshot(indexed, "pieces", **{"parquet.block.size": 16 * 2**20})
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    short_pieces = materialized.where(is_short)
    placements = _search_packing(
        short_pieces.select(F.col(id_col).alias("number"), length.cast("int")),
        capacity,
        config,
    )
    placements = (
        checkpoint(placements).withColumnRenamed("number", id_col).hint("shuffle_hash")
    )
    is_full = length == capacity
    full_piece_columns = {
        "sequence_id": F.when(is_full, F.col(id_col)),
        "offset": F.when(is_full, 0).cast("long"),
    }
    other_pieces = materialized.where(~is_short).withColumns(full_piece_columns)
    return short_pieces.join(placements, id_col).unionByName(other_pieces).drop(id_col)


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``eos_id`` is appended to each document, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split; the first piece may be shorter and the rest are full. Null and duplicate ``doc_id``
    values pass through unchanged, and other columns are dropped. Empty input produces empty output.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in chunk_by_bytes(batches, SLICE_BYTES):
            encoder = encoder or tokenizer.encoder()
            ids, doc_offsets = flatten_with_eos(encoder.encode(batch["text"]), eos_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx))
                - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
            )
            offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                offsets[:-1] - doc_offsets[doc_idx],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(ids.astype("<u4"), offsets)], schema.names
            )

    texts = docs.select("doc_id", valid_text(F.col("text")).alias("text"))
    schema = StructType(
        [
            texts.schema["doc_id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return texts.mapInArrow(tokenize_and_split, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' ``ids`` concatenated and their ``doc_ids`` and ``offsets`` listed.

    Unassigned pieces are dropped, and null document IDs are preserved. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("ids")
    sequences = (
        packed_df.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
