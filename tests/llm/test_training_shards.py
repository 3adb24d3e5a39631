import hashlib
import zlib
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyarrow import fs

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from txrisk.llm import queries
from txrisk.llm import training_shards as shards_module
from txrisk.llm.training_shards import (
    compute_num_streams,
    permute,
    read_sequences,
    write_training_shards,
)


def reference_feistel(index: int, size: int, key: str) -> int:
    half_bits = next(bits for bits in range(1, 33) if 4**bits >= size)
    round_keys = hashlib.shake_128(key.encode()).digest(48)
    left, right = divmod(index, 2**half_bits)
    for offset in range(0, len(round_keys), 8):
        mixed = (
            right + int.from_bytes(round_keys[offset : offset + 8], "little")
        ) % 2**64
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
        left, right = right, left ^ (mixed ^ mixed >> 31) % 2**half_bits
    slot = left * 2**half_bits + right
    return slot if slot < size else reference_feistel(slot, size, key)


def test_num_streams_scales_with_input_bytes():
    assert [compute_num_streams(n_bytes) for n_bytes in (0, 2 * 10**7, 10**9)] == [
        1,
        2,
        32,
    ]
    assert 10**14 / compute_num_streams(10**14) == pytest.approx(256 * 2**20, rel=0.01)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    first, second = (permute(np.arange(10_000), 10_000, key) for key in ("a", "b"))
    assert (first == second).mean() < 0.01
    assert abs(np.corrcoef(first[:-1], first[1:])[0, 1]) < 0.05
    assert permute(np.array([0, 2**40 - 2]), 2**40 - 1, "a").max() < 2**40 - 1


@pytest.mark.parametrize("end_id, width", [(70_000, 4), (60_000, 2)])
def test_shards_round_trip_and_resume(
    spark, tokenizer, library_ids, tmp_path, monkeypatch, end_id, width
):
    monkeypatch.setattr(shards_module, "SLICE_BYTES", 100)
    monkeypatch.setattr(shards_module, "_LEAST_STREAM_BYTES", 45_000)
    output_dir = str(tmp_path / "shards")
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    index = (
        write_training_shards(docs_df, tokenizer, output_dir, "key", end_id, 64, 300)
        .orderBy("slot")
        .collect()
    )
    sequences = list(read_sequences(output_dir))
    assert [row.slot for row in index] == list(range(len(sequences)))
    assert all(
        row.slot == reference_feistel(row.sequence, len(index), "key") for row in index
    )
    assert [row.ids_crc32 for row in index] == [
        zlib.crc32(token_ids) for token_ids in sequences
    ]
    assert all(
        (row.shard, row.byte_offset) == (row.slot // 300, row.slot % 300 * 64 * width)
        for row in index
    )

    actual, token_ids = Counter(), []
    for row in sorted(index, key=lambda row: row.sequence):
        doc_ids = iter(row.doc_ids)
        for token in sequences[row.slot][: row.n_tokens].tolist():
            if token == end_id:
                actual[next(doc_ids), tuple(token_ids)] += 1
                token_ids = []
            else:
                token_ids.append(token)
    assert actual == Counter(
        (doc_id, tuple(library_ids(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    )

    for slot in (299, 300, len(sequences) - 1, len(sequences) + 5):
        assert np.array_equal(
            list(islice(read_sequences(output_dir, slot), 3)),
            sequences[slot : slot + 3],
        )


def test_empty_input_writes_manifest_and_existing_output_is_rejected(
    spark, tokenizer, tmp_path
):
    output_dir = str(tmp_path / "shards")
    assert write_training_shards(
        documents(spark, []), tokenizer, output_dir, "key", 0
    ).isEmpty()
    assert list(read_sequences(output_dir)) == []
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, []), tokenizer, output_dir, "key", 0)


def test_writes_to_mounted_path_and_rejects_mismatched_storage_before_reading_text(
    spark, tokenizer, library_ids, mounted, tmp_path
):
    docs_df = documents(spark, [(1, "one")])
    write_training_shards(
        docs_df, tokenizer, f"{mounted}/shards", "key", 0, sequence_length=2
    )
    assert [
        token_ids.tolist() for token_ids in read_sequences(str(tmp_path / "shards"))
    ] == [[*library_ids("one"), 0]]
    unreadable_df = docs_df.selectExpr("doc_id", "raise_error('read') AS text")
    wrong_storage = (fs.LocalFileSystem(), tmp_path)
    with pytest.raises(ValueError, match="is not Spark's"):
        write_training_shards(
            unreadable_df,
            tokenizer,
            f"{mounted}/other",
            "key",
            0,
            storage=wrong_storage,
        )


def test_training_shards_query_writes_all_tokens_and_is_partitioning_invariant(
    spark, shop_data, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards_module, "_LEAST_STREAM_BYTES", 500_000)
    docs_df = queries.read_corpus_table(spark, shop_data)
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    docs = docs_df.collect()
    first, second = (
        sorted(queries.training_shards(spark, data_dir).collect())
        for data_dir in (shop_data, str(tmp_path))
    )
    assert first == second
    assert sum(row.n_tokens for row in first) == sum(
        len(library_ids(row.text)) + 1 for row in docs
    )
    assert {doc_id for row in first for doc_id in row.doc_ids} == {
        row.doc_id for row in docs
    }
