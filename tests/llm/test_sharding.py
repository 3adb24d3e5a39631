import random
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_clashing_columns,
)
from txrisk.llm import queries
from txrisk.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(shard_sizes) for n in range(shard_sizes[s])
    ]


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 8, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = keys_df.select(
        "key", *(jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts)
    )
    assert to_multiset(actual) == Counter(
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    )
    with pytest.raises(ValueError):
        jump_hash(F.col("key"), 0)


def test_adding_a_shard_rebalances_evenly_and_moves_keys_only_to_it(spark):
    assignments = (
        spark.range(18_000)
        .select(
            shard_for_key("id", 8).alias("old"), shard_for_key("id", 9).alias("new")
        )
        .collect()
    )
    assert all(row.new in (row.old, 8) for row in assignments)
    assert all(
        1800 < size < 2200 for size in Counter(row.new for row in assignments).values()
    )


def test_slots_are_contiguous_for_edge_cases_and_input_columns_are_preserved(spark):
    rows = assign_shards(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), "doc_id", 3
    ).collect()
    assert_contiguous_slots(rows)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert {(row.order, row.part, row.before) for row in rows} == {
        ("order", "part", "before")
    }
    assert assign_shards(documents(spark, []), "doc_id", 3).isEmpty()


def test_skewed_key_slots_are_stable_across_write_and_repartitioning(
    spark, configure, tmp_path
):
    skewed_df = spark.range(3000).withColumn(
        "source", F.expr("if(id % 3 = 0, 'hot', string(id))")
    )
    sharded = assign_shards(skewed_df, "source", 4, ["id"])
    expected = to_multiset(sharded, "id", "shard", "slot")
    assert_contiguous_slots(sharded.collect())
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=200)
    assert (
        to_multiset(spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot")
        == expected
    )
    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        to_multiset(
            assign_shards(skewed_df.repartition(5), "source", 4, ["id"]),
            "id",
            "shard",
            "slot",
        )
        == expected
    )


def test_query_assigns_expected_shard_and_slot_to_every_document(spark, shop_data):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_corpus_table(spark, shop_data).collect()
    }
    rows = queries.document_shards(spark, shop_data).collect()
    assert_contiguous_slots(rows)
    assert Counter(row[:3] for row in rows) == Counter(
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts.items()
    )

    def hash_doc_id(doc_id: int, seed: int = 42) -> int:
        return xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed)

    next_slot = Counter()
    slot_seed = xxhash.xxh64_intdigest(b"slot", 42)
    for row in sorted(rows, key=lambda row: hash_doc_id(row.doc_id, slot_seed) ^ 2**63):
        shard, shard_after_resize = (
            reference_jump_hash(hash_doc_id(row.doc_id), n_shards)
            for n_shards in (8, 9)
        )
        assert (row.shard, row.slot, row.grown_shard) == (
            shard,
            next_slot[shard],
            shard_after_resize,
        )
        next_slot[shard] += 1
