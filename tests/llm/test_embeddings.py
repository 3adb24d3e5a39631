import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    reference_component_ids,
    with_clashing_columns,
)
from txrisk.llm import queries
from txrisk.llm.embeddings import SubspaceJoin, group_near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_vector_groups(rows, threshold: float = 0.98) -> Counter:
    indices_by_label_and_dims = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            indices_by_label_and_dims.setdefault((label, len(vector)), []).append(index)
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for indices in indices_by_label_and_dims.values():
        unit_vectors = np.array(
            [
                np.array(rows[index][1]) / math.hypot(*rows[index][1])
                for index in indices
            ]
        )
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    component_ids = reference_component_ids(ids, lambda a, b: adjacency[a, b])
    return Counter(
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(axis=1).tolist(), component_ids
        )
    )


def make_clustered_vectors(dims: int, threshold: float) -> list[tuple]:
    """Generate clusters with pairwise cosine similarity near ``threshold``. One cluster holds about a third of the rows."""
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(40, dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = np.where(rng.random(600) < 1 / 3, 0, rng.integers(40, size=600))
    vectors = centroids[cluster_ids] + rng.normal(size=(600, dims)) * math.sqrt(
        (1 - threshold) / dims
    )
    return [
        (n, (vector * rng.uniform(0.1, 9)).tolist(), int(rng.random() < 0.2))
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "dims, join",
    [
        (64, SubspaceJoin()),
        (64, SubspaceJoin(cell_size=40, tile_size=40)),
        (10, SubspaceJoin(threshold=0.999, block_dims=4, cell_size=1, tile_size=24)),
        (3, SubspaceJoin(threshold=0.8, block_dims=2, cell_size=16, tile_size=64)),
    ],
)
def test_pairs_near_similarity_threshold_match_brute_force(spark, dims, join):
    rows = make_clustered_vectors(dims, join.threshold)
    assert to_multiset(
        group_near_duplicate_vectors(documents(spark, rows, EMBEDDING_SCHEMA), join)
    ) == reference_vector_groups(rows, join.threshold)


@pytest.mark.parametrize("dims", [65, 768])
def test_high_dimensional_vectors_match_brute_force_with_bounded_code_size(spark, dims):
    rows = make_clustered_vectors(dims, 0.98)
    assert to_multiset(
        group_near_duplicate_vectors(documents(spark, rows, EMBEDDING_SCHEMA))
    ) == reference_vector_groups(rows)
    (encoded_batch,) = SubspaceJoin().locate(
        [pa.record_batch({"dims": [dims], "count": [1], "vector": [[1.0] * dims]})]
    )
    assert (
        len(encoded_batch["cells"][0]) * len(encoded_batch["code"][0].as_py())
        < 2.25 * 4 * dims
    )


def test_finds_all_pairs_when_cell_is_split_within_task(spark):
    rng = np.random.default_rng(7)
    originals = rng.normal(size=(700, 16))
    vectors = np.vstack([originals, originals + rng.normal(size=originals.shape) * 0.2])
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    assert to_multiset(
        group_near_duplicate_vectors(documents(spark, rows, EMBEDDING_SCHEMA))
    ) == reference_vector_groups(rows)


def test_finds_all_pairs_when_coordinates_exceed_quantization_range(spark, monkeypatch):
    monkeypatch.setattr("txrisk.llm.embeddings._BROADCAST_BYTES", 0)
    join = SubspaceJoin(cell_size=20)
    rng = np.random.default_rng(3)
    axes = join._rotation(64).T[rng.integers(4, size=200)] * rng.choice(
        [-1, 1], size=(200, 1)
    )
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(axes + rng.normal(size=axes.shape) * 0.018)
    ]
    assert to_multiset(
        group_near_duplicate_vectors(documents(spark, rows, EMBEDDING_SCHEMA), join)
    ) == reference_vector_groups(rows)


def test_handles_edge_case_vectors_duplicate_rows_and_empty_tables(spark):
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    ones = [1.0, 1.0]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors * 2)]
    rows += [
        (14, [-math.inf, 1.0], 1),
        (15, [-math.inf, 1.0], 1),
        (16, [-1.0, 0.0], 1),
        (17, [-1.0, -0.0], 1),
    ]
    rows += [
        (20, ones, None),
        (21, ones, None),
        (22, ones, 1),
        (22, ones, 1),
        (23, ones, 2),
        (26, [*ones, 0.0], 1),
    ]
    rows += [
        (None, [1e300, 1e300], 1),
        (24, [1e-300, 1.1e-300], 1),
        (25, [-1.0, -1.0], 1),
        (None, None, None),
    ]
    assert to_multiset(
        group_near_duplicate_vectors(
            with_clashing_columns(documents(spark, rows, EMBEDDING_SCHEMA))
        )
    ) == reference_vector_groups(rows)
    assert group_near_duplicate_vectors(
        documents(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


def test_embedding_groups_query_matches_brute_force(spark, shop_data):
    rows = (
        queries.read_corpus_table(spark, shop_data, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert to_multiset(
        queries.embedding_groups(spark, shop_data)
    ) == reference_vector_groups(rows)
