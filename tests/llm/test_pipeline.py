import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_random_text,
    with_clashing_columns,
)
from txrisk.session import snapshot


def make_multiline_text(*seeds: int) -> str:
    return "\n".join(make_random_text(seed, 20) for seed in seeds)


def write_corpus_tables(spark, data_dir, doc_rows, benchmark_rows) -> str:
    docs = documents(spark, doc_rows).withColumns(
        {"lang": F.lit("aa"), "n_chars": F.length("text").cast("long")}
    )
    with_clashing_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    documents(spark, benchmark_rows, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, library_ids, tmp_path
):
    benchmark_text = make_random_text(99, 30)
    rows = [
        (100, make_multiline_text(21, 22, 23, 24)),
        (101, "12345 !!!"),
        (102, make_multiline_text(25, 21, 22, 23)),
        (103, make_multiline_text(22, 23, 24)),
        (104, make_random_text(26, 900)),
        (105, make_random_text(26, 900).upper() + " abc"),
        (106, f"{make_random_text(27, 100)} {benchmark_text}"),
    ]
    data_dir = write_corpus_tables(
        spark, tmp_path, rows + EDGE_CASE_DOCUMENTS, [(1, benchmark_text)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, (101, 103, 105, 106)):
        docs = snapshot(stage(spark, docs, data_dir), name)
        remaining_ids.remove(dropped_id)
        assert docs.dtypes == expected_dtypes
        assert {
            doc_id
            for (doc_id,) in to_multiset(
                docs.filter("doc_id BETWEEN 100 AND 199"), "doc_id"
            )
        } == remaining_ids
    assert to_multiset(docs.filter("doc_id = 102"), "text", "n_chars", "score") == {
        (make_multiline_text(25), len(make_multiline_text(25)), "score"): 1
    }

    corpus_pipeline.write_sequences(spark, data_dir, str(tmp_path / "sequences"))
    written_pieces = [
        (doc_id, ids.tolist())
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    tokenized_docs = [
        (row.doc_id, [*library_ids(row.text), 0]) for row in docs.collect()
    ]
    expected_pieces = [
        (doc_id, ids[max(0, end - 2048) : end])
        for doc_id, ids in tokenized_docs
        for end in range(len(ids), 0, -2048)
    ]
    assert sorted(written_pieces, key=repr) == sorted(expected_pieces, key=repr)


def test_unlabelled_corpus_keeps_documents_containing_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert to_multiset(corpus_pipeline.keep_identified(spark, docs, "")) == {
        (1, "words", None): 1
    }
    assert to_multiset(
        corpus_pipeline.keep_identified(spark, docs.drop("lang"), "")
    ) == {(1, "words"): 1}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [])
    ).isEmpty()
