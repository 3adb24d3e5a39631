import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import to_multiset, with_clashing_columns
from txrisk.llm import hard_negatives
from txrisk.llm.hard_negatives import Index, PartitionLayout, mine_hard_negatives
from txrisk.llm.vector_blocks import hilbert_index, inner_products, score_bounds

EMBEDDING_SCHEMA = "vec_id long, label int, embedding array<double>"
SMALL_LAYOUT = PartitionLayout(block_rows=16, shelf_values=300, batch_values=60)

EDGE_CASE_VECTORS = [
    (2000, None, [1.0, 0.0, 0.0]),
    (2010, 1, None),
    (2020, 1, [None, 1.0, 0.0]),
    (2030, 1, [math.nan, 1.0, 0.0]),
    (2040, 1, [-math.inf, 1.0, 0.0]),
    (2050, 1, [1e300, 1.0, 0.0]),
    (2060, 1, [0.0, 0.0, 0.0]),
    (2070, 2, []),
    (2080, 2, [0.5]),
    (2090, 2, [0.5, -0.5, 0.5, 0.5, 0.5]),
    (2100, 99, [0.3, 0.3, 0.3]),
    (2110, 0, [0.1, 0.9, 0.1]),
    (2110, 0, [0.1, 0.9, 0.1]),
    (None, 0, [0.1, 0.9, 0.1]),
    (-10, 50, [5e6 + 0.01, 3.0, 0.0]),
    (-11, 50, [5e6 + 0.03, 1.0, 0.0]),
    (-12, 51, [4e6 + 0.07, 1.0, 0.0]),
    (-20, 60, [1.0, 0.0, 0.0]),
    (-21, 60, [-1.0, 0.0, 0.0]),
]


def make_random_vectors(count: int, dims: int = 3) -> list[tuple]:
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, dims))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(
        zip(
            range(count),
            rng.choice(3, count, p=[0.6, 0.3, 0.1]).tolist(),
            vectors.tolist(),
        )
    )


def reference_triples(rows: list[tuple], anchor_modulus: int) -> Counter:
    quantized = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and abs(x) < 1e100 for x in vector)
    ]
    triples = Counter()
    for anchor_id, anchor_label, code in (
        row for row in quantized if row[0] % anchor_modulus == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(code, other)), vec_id, label)
            for vec_id, label, other in quantized
        )
        positives = [
            (-score, vec_id)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        candidates = [
            (-score, vec_id) for score, vec_id, label in ranked if label != anchor_label
        ]
        for pos_score, pos_id in positives[:5]:
            negatives = [
                (neg_score, vec_id)
                for neg_score, vec_id in candidates
                if 30 * pos_score <= 100 * neg_score <= 90 * pos_score
            ][:10]
            triples.update(
                (anchor_id, pos_id, rank, vec_id, pos_score, neg_score)
                for rank, (neg_score, vec_id) in enumerate(negatives, 1)
            )
    return triples


def run_top_k_search_1d(
    windows: list[list[tuple]], blocks: list[list[tuple]]
) -> Counter:
    """Return the top 3 matches per anchor and score window from blocks of (id, score). Every anchor is the vector [1]."""
    anchors = [
        {
            "anchor": n,
            "vec_id": -1,
            "label": 0,
            "code": [1],
            "floors": floors,
            "ceilings": ceilings,
        }
        for n, (floors, ceilings) in enumerate(
            zip(*anchor_windows) for anchor_windows in windows
        )
    ]
    search = hard_negatives._TopKSearch(
        pa.Table.from_pylist(anchors), 3, same_label=False
    )
    for block in blocks:
        members = [
            {"vec_id": vec_id, "label": 1, "code": [score]}
            for vec_id, score in sorted(block)
        ]
        scores = [score for _, score in block]
        zone_map = {"low": [min(scores)], "high": [max(scores)], "labels": [1]}
        search.visit(pa.RecordBatch.from_pylist([{**zone_map, "members": members}]))
    return Counter(tuple(row.values()) for row in search.found().to_pylist())


@pytest.mark.parametrize(("dims", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2), (8, 1)])
def test_hilbert_index_is_bijective_and_consecutive_cells_are_adjacent(dims, bits):
    cells = np.array(list(product(range(2**bits), repeat=dims)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("size", [100, 10**9])
def test_score_bounds_match_bounding_box_corners_and_inner_products_are_exact(size):
    rng = np.random.default_rng(size)
    vectors, (low, high) = rng.integers(-size, size, (30, 4)), np.sort(
        rng.integers(-size, size, (2, 1, 4)), axis=0
    )
    corners = np.array(list(product(*zip(low[0], high[0]))))
    scores = inner_products(vectors, corners)
    assert (
        scores.tolist() == (vectors.astype(object) @ corners.astype(object).T).tolist()
    )
    lower_bound, upper_bound = (
        bound[:, 0] for bound in score_bounds(vectors, low, high)
    )
    assert (lower_bound <= scores.min(axis=1)).all() and (
        scores.max(axis=1) <= upper_bound
    ).all()
    assert upper_bound - lower_bound == pytest.approx(np.ptp(scores, axis=1), rel=1e-6)


@pytest.mark.parametrize(
    ("size", "kind"),
    [
        (2**12 - 1, np.float32),
        (2**12 + 1, np.float64),
        (2**26 + 1, np.float64),
        (2**27 + 1, np.int64),
    ],
)
def test_inner_products_use_narrowest_exact_dtype(size, kind):
    scores = inner_products(np.array([[size]]), np.array([[-size]]))
    assert scores.dtype == kind and int(scores[0, 0]) == -size * size


def test_block_candidates_are_pruned_once_for_all_windows(monkeypatch):
    input_sizes = []
    original_highest = hard_negatives._highest
    monkeypatch.setattr(
        hard_negatives,
        "_highest",
        lambda scores, n: input_sizes.append(scores.size)
        or original_highest(scores, n),
    )
    actual = run_top_k_search_1d(
        [[(0, ceiling) for ceiling in range(490, 495)]], [[(n, n) for n in range(500)]]
    )
    assert actual == Counter(
        (0, window, 490 + window - n, 490 + window - n)
        for window in range(5)
        for n in range(3)
    )
    assert input_sizes == [500]


@pytest.mark.parametrize("base", [0, -50, 2**24 - 20, -(2**24) - 20, 2**53 - 20])
def test_top_k_across_blocks_handles_ties_duplicate_ids_and_float_precision_limits(
    base,
):
    rng = np.random.default_rng(7)
    blocks = [
        (rng.integers(0, (60, score_limit), (40, 2)) + (0, base)).tolist()
        for score_limit in (5, 19, 40, 19, 40, 2)
    ]
    # Each anchor has one to five windows. Some are empty, and some extend beyond the score range.
    windows = [
        (rng.integers(-5, 45, (1 + n % 5, 2)) + base).tolist() for n in range(60)
    ]
    expected = Counter()
    for anchor, anchor_windows in enumerate(windows):
        for window, (floor, ceiling) in enumerate(anchor_windows):
            in_window = [
                (-score, vec_id)
                for block in blocks
                for vec_id, score in block
                if floor <= score <= ceiling
            ]
            expected.update(
                (anchor, window, vec_id, -score)
                for score, vec_id in sorted(in_window)[:3]
            )
    assert run_top_k_search_1d(windows, blocks) == expected != Counter()


@pytest.mark.parametrize("layout", [PartitionLayout(), SMALL_LAYOUT])
def test_triples_match_brute_force_with_edge_cases_and_many_ties(spark, layout):
    rows = (
        make_random_vectors(600)
        + [(n, n % 2, [0.5, 0.5, 0.25]) for n in range(1000, 1300)]
        + EDGE_CASE_VECTORS
    )
    embeddings = with_clashing_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    expected = reference_triples(rows, 10)
    assert (
        to_multiset(
            mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0, layout=layout)
        )
        == expected
    )
    assert max(triple[-1] for triple in expected) > 2**53


def test_read_plan_above_broadcast_threshold_gives_same_triples(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(hard_negatives, "BROADCAST_ROWS", 10)
    rows = make_random_vectors(300) + EDGE_CASE_VECTORS
    triples = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA),
        F.col("vec_id") % 10 == 0,
        layout=PartitionLayout(16),
    )
    assert "Broadcast" not in triples._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(triples) == reference_triples(rows, 10)


def test_small_read_plan_uses_one_partition_and_broadcast_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = Index.build(
        spark.createDataFrame(make_random_vectors(300), EMBEDDING_SCHEMA),
        F.col("vec_id") < 9,
        5,
        256,
        PartitionLayout(16),
    )
    uncapped_anchors = index.anchors.withColumns(
        {"floors": F.array("floor"), "ceilings": F.array(F.lit(2**62))}
    )
    assert index.blocks.count() <= index.max_blocks
    assert index.plan_reads(uncapped_anchors).rdd.getNumPartitions() == 1
    plan = (
        index.search(uncapped_anchors, 5, same_label=True)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning(shelf" not in plan


def test_anchors_and_score_floors_load_without_reading_block_members(
    spark, monkeypatch
):
    plans = []
    original_checkpoint = hard_negatives.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(hard_negatives, "checkpoint", checkpoint_spy)
    embeddings = spark.createDataFrame(
        make_random_vectors(200) + EDGE_CASE_VECTORS, EMBEDDING_SCHEMA
    )
    index = Index.build(embeddings, F.col("vec_id") % 10 == 0, 2, 256, SMALL_LAYOUT)
    assert plans and not [
        plan for plan in plans if "members" in plan or "MapInArrow" in plan
    ]
    expected = Counter()
    for block in index.blocks.collect():
        for anchor in (row for row in block.members if row.is_anchor):
            same_label_codes = (
                row.code
                for row in block.members
                if row.label == anchor.label and row.vec_id != anchor.vec_id
            )
            scores = [
                sum(a * b for a, b in zip(anchor.code, code))
                for code in same_label_codes
            ]
            expected[anchor.vec_id, sorted([1 - 2**63] * 2 + scores)[-2]] += 1
    assert to_multiset(index.anchors, "vec_id", "floor") == expected != Counter()


def test_zone_maps_are_tight_and_prune_most_blocks(spark):
    embeddings = spark.createDataFrame(make_random_vectors(8000), EMBEDDING_SCHEMA)
    index = Index.build(
        embeddings,
        F.col("vec_id") % 50 == 0,
        5,
        256,
        PartitionLayout(block_rows=16, batch_values=40),
    )
    blocks = index.blocks.collect()
    for block in blocks:
        codes = np.array([member.code for member in block.members])
        assert (block.low, block.high) == (
            codes.min(axis=0).tolist(),
            codes.max(axis=0).tolist(),
        )
    assert np.mean([np.subtract(block.high, block.low) for block in blocks]) < 512 / 5
    high_score_window = {
        "floors": F.array(F.lit(62_000)),
        "ceilings": F.array(F.lit(64_000)),
    }
    assert (
        0
        < index.plan_reads(index.anchors.withColumns(high_score_window)).count()
        < 0.3 * len(blocks) * index.n_batches
    )


def test_rare_labels_read_only_matching_blocks_in_high_dimensions(spark):
    rows = [
        (vec_id, vec_id // 3, vector)
        for vec_id, _, vector in make_random_vectors(1500, 64)
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    is_anchor = F.col("vec_id") % 300 == 0
    layout = PartitionLayout(16)
    index = Index.build(embeddings, is_anchor, 5, 256, layout)
    uncapped_anchors = index.anchors.withColumns(
        {"floors": F.array("floor"), "ceilings": F.array(F.lit(2**62))}
    )
    blocks = index.blocks.collect()
    anchor_labels = {label for vec_id, label, _ in rows if vec_id % 300 == 0}
    matching_blocks = {
        (block.shelf, block.block)
        for block in blocks
        if anchor_labels & {row.label for row in block.members}
    }
    assert (
        set(
            to_multiset(
                index.plan_reads(uncapped_anchors, same_label=True), "shelf", "block"
            )
        )
        == matching_blocks
    )
    assert len(matching_blocks) < len(blocks) / 6
    assert (
        to_multiset(mine_hard_negatives(embeddings, is_anchor, layout=layout))
        == reference_triples(rows, 300)
        != Counter()
    )


def test_negative_search_skips_blocks_with_only_the_anchor_label(spark):
    rows = [
        (vec_id, int(vec_id % 100 == 1), vector)
        for vec_id, _, vector in make_random_vectors(800)
    ]
    index = Index.build(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA),
        F.col("vec_id") == 0,
        5,
        256,
        PartitionLayout(16),
    )
    unbounded_anchors = index.anchors.withColumns(
        {"floors": F.array(F.lit(-(2**62))), "ceilings": F.array(F.lit(2**62))}
    )
    mixed_label_blocks = index.blocks.filter(F.array_contains("members.label", 1))
    assert to_multiset(
        index.plan_reads(unbounded_anchors), "shelf", "block"
    ) == to_multiset(mixed_label_blocks, "shelf", "block")


def test_scan_skips_hilbert_ranges_outside_all_score_windows(spark, bytes_moved):
    embeddings = spark.createDataFrame(make_random_vectors(60_000), EMBEDDING_SCHEMA)
    index = Index.build(
        embeddings,
        F.col("vec_id") == 0,
        5,
        256,
        PartitionLayout(block_rows=256, shelf_values=15_000),
    )
    high_score_window = {
        "floors": F.array(F.lit(64_000)),
        "ceilings": F.array(F.lit(66_000)),
    }
    read_plan = index.plan_reads(index.anchors.withColumns(high_score_window))
    scanned = index.scan(read_plan)
    assert (
        set()
        < set(to_multiset(read_plan, "shelf", "block"))
        <= set(to_multiset(scanned, "shelf", "block"))
    )
    assert bytes_moved(scanned.toArrow)[0] < 0.5 * bytes_moved(index.blocks.toArrow)[0]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_VECTORS[:6], [(1, 0, [1.0]), (2, 1, [0.5])], [(0, 0, [])]]
)
def test_returns_no_triples_without_valid_rows_or_anchors(spark, rows):
    triples = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), F.col("vec_id") % 10 == 0
    )
    assert [dtype for _, dtype in triples.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert triples.isEmpty()
