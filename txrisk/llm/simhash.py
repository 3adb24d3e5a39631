"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison of fingerprints."""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import SpanningForest, with_component_id
from txrisk.llm.corpus import document_key, join_documents
from txrisk.operators.skew import lookup, size_aware_lookup
from txrisk.session import checkpoint, parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

TILE_SIZE = 16_384
LSH_BUCKET_SIZE = 1_000_000

_SEED = 42
_VOTE_BATCH_SIZE = 65_535
# Comparisons per batch, sized so that the results fit in the CPU cache.
_MAX_CELLS_PER_BATCH = 65_536


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in the XXH64 of over half of the word shingles.

    A text shorter than ``shingle_words`` is treated as a single shingle. Null and blank texts hash to zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> pa.RecordBatch:
    """Compare all fingerprint pairs across two tiles and return a spanning forest of the pairs within ``radius``."""
    is_same_tile = left[0] == right[0]
    nodes = left if is_same_tile else np.concatenate([left, right])
    bits = nodes.view(np.uint64)
    forest = SpanningForest(len(nodes))
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        rows = bits[start : min(start + batch_size, len(left))]
        right_start = start if is_same_tile else len(left)
        distances = np.bitwise_count(rows[:, None] ^ bits[right_start:])
        if distances.min() <= radius:
            row_idx, col_idx = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            forest.link(start + row_idx, right_start + col_idx)
    roots = nodes[forest.roots()]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _lsh_bucket_keys(n_nodes: int, radius: int, lane_size: int) -> Column:
    """Return the LSH bucket keys for ``node``. Fingerprints within ``radius`` always share at least one bucket.

    Tile comparison within a bucket is quadratic but cheap for up to ``lane_size`` fingerprints, so small inputs
    use one bucket. Larger inputs are bucketed on a few bits from each of radius + 1 bands, one of which must match.
    """
    band_width = 64 // (radius + 1)
    n_bits = min(band_width, 32, math.ceil(math.log2(max(1, n_nodes / lane_size))))
    if 2**n_bits <= radius + 1:
        return F.array(F.lit(0))
    values = (
        F.shiftrightunsigned("node", band * band_width).bitwiseAND(2**n_bits - 1)
        for band in range(radius + 1)
    )
    return F.array(*(value + (band << n_bits) for band, value in enumerate(values)))


def build_similarity_edges(
    nodes: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    lane_size: int = LSH_BUCKET_SIZE,
) -> DataFrame:
    """Build edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges yield the same connected components as linking every pair within Hamming distance ``radius``.
    A tile holds about ``tile_size`` fingerprints with the same popcount. Each flipped bit changes
    the popcount by one, so tile pairs whose popcounts differ by more than ``radius`` are skipped.
    """
    bucket_key = F.explode(_lsh_bucket_keys(nodes.count(), radius, lane_size)).alias(
        "lane"
    )
    bucketed = nodes.select("node", bucket_key, F.bit_count("node").alias("ones"))
    large_groups = checkpoint(
        bucketed.groupBy("lane", "ones").count().filter(F.col("count") > tile_size)
    )
    bucketed = size_aware_lookup(
        bucketed, large_groups, large_groups.count(), ["lane", "ones"], ["node"]
    )
    salt = F.pmod(
        F.xxhash64("node"), F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    ).alias("part")
    tiles = checkpoint(
        bucketed.groupBy("lane", "ones", salt).agg(F.collect_list("node").alias("tile"))
    )

    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "ones"
    )
    left_tiles = tiles.select(
        "lane",
        F.struct("ones", "part").alias("lower"),
        F.col("tile").alias("left"),
        candidate_popcount,
    )
    pairs = left_tiles.join(tiles, ["lane", "ones"]).filter(
        F.col("lower") <= F.struct("ones", "part")
    )
    pairs = pairs.repartition(
        parallelism(nodes.sparkSession), "lane", "lower", "ones", "part"
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["tile"]):
                yield _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    return pairs.select("left", "tile").mapInArrow(compare_batches, "a long, b long")


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, **size_options: int
) -> DataFrame:
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint(F.col("text"), shingle_words).alias("node"),
    )
    fingerprints = checkpoint(fingerprints)
    nodes = checkpoint(
        fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
    )
    return lookup(
        fingerprints,
        with_component_id(nodes, build_similarity_edges(nodes, radius, **size_options)),
        ["node"],
        ["key"],
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, **size_options: int
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    id in the connected component. Fingerprints are deduplicated before comparison.
    ``size_options`` is forwarded to :func:`build_similarity_edges`.

    Null and blank texts have fingerprint zero and are clustered normally. Duplicate rows are preserved,
    ``component_id`` is null only if all ids in the component are null, other columns are ignored,
    and empty input produces empty output. Texts are hashed without truncation.
    """
    clustered = _assign_components(docs, shingle_words, radius, **size_options)
    return clustered.select(
        "key.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, **size_options: int
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows that share an id within a cluster count as one document and are kept or dropped together.
    """
    clustered = _assign_components(docs, shingle_words, radius, **size_options)
    duplicates = clustered.filter(
        ~F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    )
    return join_documents(docs, duplicates.select("key"), "anti")
