import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_random_text,
    reference_component_ids,
    with_clashing_columns,
)
from txrisk.llm import queries
from txrisk.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    build_similarity_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_simhash_groups(rows) -> Counter:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return Counter(
        zip(
            ids,
            fingerprints,
            reference_component_ids(
                ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
            ),
        )
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, make_random_text(7, 29_990)),
        (21, make_random_text(1, 70_000)),
    ]
    actual = cluster_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_simhash_groups(rows)
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "sizing", [{}, {"tile_size": 8}, {"tile_size": 16, "lane_size": 50}]
)
def test_tiling_preserves_connected_components_of_chains_and_dense_clusters(
    spark, sizing
):
    rng = random.Random(0)

    def flip_random_bits(fingerprint: int, n_flips: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    fingerprints = [0, 7, 2**64 - 1, 2**63 - 1]
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(25):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.choice([1, 2, 3, 3, 3, 4]))
            )
    fingerprints += [
        flip_random_bits(fingerprints[10], rng.randint(1, 3)) for _ in range(150)
    ]
    fingerprints = sorted(set(fingerprints))
    nodes = spark.createDataFrame(
        [(n,) for n in np.array(fingerprints, np.uint64).view(np.int64).tolist()],
        "node long",
    )
    edges = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in build_similarity_edges(nodes, 3, **sizing).collect()
    }
    expected = reference_component_ids(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert (
        reference_component_ids(
            fingerprints,
            lambda a, b: frozenset((fingerprints[a], fingerprints[b])) in edges,
        )
        == expected
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [(n, make_random_text(0, 50)) for n in range(5, 300)] + [
        (1, make_random_text(1, 50)),
        (None, make_random_text(1, 50)),
        (None, make_random_text(2, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "key") == {
        (5, "key"): 1,
        (1, "key"): 1,
        (None, "key"): 1,
    }


def test_query_matches_brute_force(spark, shop_data):
    expected = reference_simhash_groups(
        list(to_multiset(queries.read_corpus_table(spark, shop_data), "doc_id", "text"))
    )
    assert to_multiset(queries.simhash_groups(spark, shop_data)) == Counter(
        (i, f"{fingerprint:016x}", c) for i, fingerprint, c in expected
    )
