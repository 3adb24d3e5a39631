import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_random_text,
    with_clashing_columns,
)
from txrisk.llm import decontamination, queries
from txrisk.llm.decontamination import drop_contaminated, find_overlaps

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlaps(docs, items) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = Counter()
    for doc_id, text in set(docs):
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for start in range(len(words)):
            for ngram in {
                tuple(words[start : start + length]) for length in ngram_lengths
            } & item_ids_by_ngram.keys():
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        item_ids_csv = ",".join(
            sorted(
                str(matched_id) for matched_id in matched_ids if matched_id is not None
            )
        )
        result[
            doc_id,
            len(words),
            len(hit_positions),
            item_ids_csv,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return result


def overlaps(spark, docs, items, **settings) -> Counter:
    input_dfs = documents(spark, docs), documents(spark, items, BENCHMARK_SCHEMA)
    rows = find_overlaps(*map(with_clashing_columns, input_dfs), **settings).collect()
    assert all(
        sum(span.last - span.first + 1 for span in row.hit_spans) == row.n_hit
        for row in rows
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, ",".join(row.item_ids), row.contaminated)
        for row in rows
    )


@pytest.mark.parametrize(
    "settings", [{}, {"fingerprint_bits": 7, "broadcast_bytes": 0}]
)
def test_overlaps_match_brute_force_across_item_lengths_with_small_vocabulary(
    spark, settings
):
    rng = random.Random(0)
    items = [
        (length, " ".join(rng.choices(["a", "B", "é"], k=length)))
        for length in range(2, 30)
    ]
    items += [
        (100, "rare"),
        (101, "a " * 20),
        (101, items[-1][1]),
        (None, "b b b b b b"),
        (102, None),
        (103, "?!"),
    ]

    def make_fragment() -> str:
        words = rng.choice(items[:30])[1].split()
        return ", ".join(words[rng.choice([0, 0, 1, 3]) :]).replace(
            "a", "A"
        ) + rng.choice(["", " x", " É"])

    docs = [
        (n, " ".join(make_fragment() for _ in range(rng.randint(0, 4))))
        for n in range(100, 300)
    ] + EDGE_CASE_DOCUMENTS[:6]
    assert overlaps(spark, docs, items, **settings) == reference_overlaps(docs, items)


@pytest.mark.parametrize("settings", [{}, {"broadcast_bytes": 0}])
def test_instruction_shared_by_all_items_does_not_cause_join_fanout(
    spark, monkeypatch, settings
):
    instruction = make_random_text(0, 32, "xyz")
    join_row_counts = []
    items = [(n, f"{instruction} {make_random_text(n, 2)}") for n in range(2000)]
    docs = [
        (n, f"{make_random_text(n, 50, 'klm')} {instruction} {make_random_text(n, 50)}")
        for n in range(200)
    ]

    def record_row_counts(join_fn):
        return (
            lambda *args: join_row_counts.append((joined_df := join_fn(*args)).count())
            or joined_df
        )

    for name in ("lookup", "weighed_lookup"):
        monkeypatch.setattr(
            decontamination, name, record_row_counts(getattr(decontamination, name))
        )
    assert overlaps(spark, docs, items, **settings) == reference_overlaps(docs, items)
    assert 0 < max(join_row_counts) < 32 * len(docs)


def test_drop_contaminated_applies_overlap_threshold_and_preserves_columns(spark):
    leaked_text = make_random_text(0, 13, "xyz")
    docs = [
        (1, f"{make_random_text(1, 247)} {leaked_text}"),
        (2, f"{leaked_text} {make_random_text(2, 248)}"),
        (3, leaked_text.rpartition(" ")[0]),
        (None, leaked_text),
    ]
    docs_df = with_clashing_columns(documents(spark, docs))
    clean_df = drop_contaminated(
        docs_df, documents(spark, [(1, leaked_text)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "key") == {(2, "key"): 1, (3, "key"): 1}


def test_handles_edge_case_rows_and_empty_tables(spark):
    items = [
        (1, "again " * 13),
        (2, make_random_text(7, 200)),
        (3, make_random_text(9, 40)),
    ]
    assert overlaps(spark, EDGE_CASE_DOCUMENTS, items) == reference_overlaps(
        EDGE_CASE_DOCUMENTS, items
    )
    assert overlaps(spark, EDGE_CASE_DOCUMENTS, []) == reference_overlaps(
        EDGE_CASE_DOCUMENTS, []
    )
    assert not overlaps(spark, [], items)


def test_benchmark_overlaps_query_matches_brute_force(spark, shop_data):
    docs = to_multiset(queries.read_corpus_table(spark, shop_data), "doc_id", "text")
    items = to_multiset(
        queries.read_corpus_table(spark, shop_data, "benchmark"), "item_id", "text"
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids.split(",")) if ids else 0,
            hashlib.sha256(ids.encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids, is_contaminated in reference_overlaps(
            docs, items
        )
    )
    assert to_multiset(queries.benchmark_overlaps(spark, shop_data)) == expected
