from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_clashing_columns,
)
from txrisk.llm import corpus

ROWS = [*EDGE_CASE_DOCUMENTS, *((n, f"text {n}") for n in range(100, 400))]


def select_sample_keys(docs):
    return (
        docs.filter("doc_id IS NULL OR doc_id % 9 = 0")
        .select(corpus.document_key().alias("key"))
        .distinct()
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "bloom_words"), [(2**20, 1), (0, 5), (0, 1)]
)
def test_broadcast_bloom_filter_and_shuffle_joins_return_same_rows(
    spark, monkeypatch, broadcast_bytes, bloom_words
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(corpus, "MAX_BLOOM_WORDS", bloom_words)
    docs = with_clashing_columns(documents(spark, ROWS)).withColumns(
        {"word": F.lit(1), "bits": F.lit(2)}
    )
    lookup_df = select_sample_keys(docs).withColumn("found", F.lit(True))
    semi_df, anti_df, left_df = (
        corpus.join_documents(docs, lookup_df, how) for how in ("semi", "anti", "left")
    )
    expected = Counter(row for row in ROWS if row[0] is None or row[0] % 9 == 0)
    assert semi_df.columns == anti_df.columns == left_df.columns[:-1] == docs.columns
    assert (
        to_multiset(semi_df, "doc_id", "text") == expected
        and to_multiset(anti_df, "doc_id", "text") == Counter(ROWS) - expected
    )
    assert to_multiset(left_df, "doc_id", "text", "found") == Counter(
        (*row, row in expected or None) for row in ROWS
    )


def test_bloom_filter_at_capacity_has_low_false_positive_rate(spark):
    docs = spark.range(36_000).selectExpr("id AS doc_id", "string(id) AS text")
    candidates_df, unmatched_df = corpus._split_by_bloom_filter(
        docs, select_sample_keys(docs), 500
    )
    assert 36_000 - unmatched_df.count() == candidates_df.count() < 4000 + 32_000 / 20
