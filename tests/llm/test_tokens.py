import os
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_random_text,
    with_clashing_columns,
)
from txrisk.llm import queries, token_counts
from txrisk.llm import tokenizer as tokenizer_module
from txrisk.llm.corpus import chunk_by_bytes, valid_text
from txrisk.llm.token_counts import count_tokens
from txrisk.llm.tokenizer import Tokenizer

SPACES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
FRAGMENTS = st.sampled_from(
    [
        *SPACES,
        "'s",
        "'",
        "<",
        "<|endoftext|>",
        "a",
        "The",
        "é",
        "中",
        "😀",
        "12",
        "!?",
        "\x00",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.just(" ") | st.text(max_size=3), max_size=12).map("".join),
    max_size=6,
)


def count_cache_entries(spark, cache_dir: Path) -> int:
    return spark.read.parquet(str(cache_dir), recursiveFileLookup=True).count()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.encoder()


@settings(max_examples=1500, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_pretokenization_matches_library_on_all_short_combinations(
    encoder, library_ids
):
    texts = list(
        map(
            "".join,
            product(
                ["l", "s", "'", ".", "|", "1", " ", "\n", "<|endoftext|>"], repeat=5
            ),
        )
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_word_cache_resets_when_full(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_MEMO_WORDS", 50)
    encoder = tokenizer.encoder()
    for text in (make_random_text(seed % 2, 5000) for seed in range(3)):
        assert encoder.encode(pa.array(["skipped", text])[1:]).to_pylist() == [
            library_ids(text)
        ]


def test_chunk_by_bytes_yields_each_text_once_without_splitting():
    texts = pa.array(["", "a" * 50, "b", "", "c" * 9, "d" * 9, ""])
    chunks = list(chunk_by_bytes([texts, texts[:0]], 10))
    assert len(chunks) > 1 and pa.concat_arrays(chunks) == texts


def test_counts_match_library_and_rerun_encodes_only_cache_misses(
    spark, tokenizer, library_ids, tmp_path
):
    def expected_counts(rows, cached_texts):
        return Counter(
            (i, len((t or "").encode()), len(library_ids(t)), (t or "") in cached_texts)
            for i, t in rows
        )

    first_run_df = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        tokenizer,
        str(tmp_path),
    )
    assert to_multiset(first_run_df) == expected_counts(EDGE_CASE_DOCUMENTS, set())
    n_entries = count_cache_entries(spark, tmp_path)

    extended_rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, "a text with many copies") for n in range(300)),
    ]
    second_run_df = count_tokens(
        documents(spark, extended_rows), tokenizer, str(tmp_path)
    )
    assert to_multiset(second_run_df) == expected_counts(
        extended_rows, {text or "" for _, text in EDGE_CASE_DOCUMENTS}
    )
    assert count_cache_entries(spark, tmp_path) == n_entries + 1


def test_text_is_not_shuffled_with_cold_or_warm_cache(
    spark, tokenizer, monkeypatch, tmp_path
):
    encode_misses = token_counts._encode_misses
    miss_dfs = []
    monkeypatch.setattr(
        token_counts,
        "_encode_misses",
        lambda df, model: miss_dfs.append(df) or encode_misses(df, model),
    )
    for n_docs in (50, 51):
        count_tokens(
            documents(
                spark, [(n, make_random_text(n // 2, 5)) for n in range(1, n_docs)]
            ),
            tokenizer,
            str(tmp_path),
        )
    assert [df.count() for df in miss_dfs] == [25, 1]
    assert not any(
        "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()
        for df in miss_dfs
    )


def test_shared_cache_isolates_counts_per_tokenizer(spark, tmp_path):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    rows = EDGE_CASE_DOCUMENTS[:6]
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    )
    for name, encode in (
        ("piece_bpe_32k.model", sp_tokenizer.encode),
        (
            "word_bpe_49k.json",
            lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids,
        ),
    ):
        counts_df = count_tokens(
            documents(spark, rows), Tokenizer.load(spark, name), str(tmp_path)
        )
        assert to_multiset(counts_df, "doc_id", "n_tokens") == Counter(
            (i, len(encode(text or ""))) for i, text in rows
        )


def test_texts_equal_after_normalisation_share_cache_entry(
    spark, tokenizer, library_ids, tmp_path
):
    docs_df = documents(spark, [(1, "Shouted WORDS"), (2, "shouted words")])
    counts_df = count_tokens(
        docs_df, tokenizer, str(tmp_path), lambda text: F.lower(valid_text(text))
    )
    assert to_multiset(counts_df, "n_tokens") == {
        (len(library_ids("shouted words")),): 2
    }
    assert count_cache_entries(spark, tmp_path) == 1


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer, library_ids, tmp_path):
    assert count_tokens(documents(spark, []), tokenizer, str(tmp_path)).isEmpty()
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    n_tokens = len(library_ids("a\N{REPLACEMENT CHARACTER}b"))
    assert to_multiset(
        count_tokens(invalid_df, tokenizer, str(tmp_path)), "n_tokens"
    ) == {(n_tokens,): 1}


def test_token_counts_query_covers_all_documents(spark, shop_data, library_ids):
    docs = queries.read_corpus_table(spark, shop_data).collect()
    sizes = [
        (row.doc_id, len(row.text.encode()), len(library_ids(row.text))) for row in docs
    ]
    assert to_multiset(queries.token_counts(spark, shop_data)) == Counter(
        (*size, size[2] > 512) for size in sizes
    )
