"""Build packed training sequences from raw documents: language ID, deduplication, decontamination and packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``OUTPUT`` receives one Parquet row per sequence, with its token ids and the documents it contains.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet
tables. All but the last return the retained rows and preserve the input columns, regardless of their
names. Every stage handles texts of any length without truncation and returns an empty result for empty input.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.decontamination import drop_contaminated
from txrisk.llm.language import LanguageModel, identify_languages, is_identified
from txrisk.llm.line_dedup import is_empty_after_dedup, remove_repeated_lines
from txrisk.llm.packing import assemble_sequences
from txrisk.llm.queries import pack_documents, read_corpus_table
from txrisk.llm.simhash import drop_near_duplicates
from txrisk.session import create_session, snapshot


def _apply_with_passthrough_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``doc_id`` and ``text``, nesting the other columns in a struct to avoid name conflicts."""
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    transformed_df = transform(docs.select("doc_id", "text", passthrough))
    return transformed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents, then drop documents with no letters or no dominant language.

    Null text counts as having no letters, and duplicate rows are kept or dropped together. If no document is
    labelled or the ``lang`` column is missing, languages cannot be identified, so only documents with no
    letters are dropped.
    """
    if "lang" not in docs.columns or (model := LanguageModel.fit(docs)).is_blank:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _apply_with_passthrough_columns(
        docs, lambda df: identify_languages(df, model).filter(is_identified())
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that become empty.

    Null texts are kept, rows with the same id and text are cleaned identically, and ``n_chars`` is recomputed.
    """
    deduped_df = _apply_with_passthrough_columns(
        docs, lambda df: remove_repeated_lines(df).filter(~is_empty_after_dedup())
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash of 3-word shingles, Hamming distance <= 3).

    Null and blank texts form one group, and all rows that share a group's smallest id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap a benchmark passage.

    Null and empty texts count as uncontaminated, and rows with the same id and text are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every remaining document to a sequence of at most 2048 tokens.

    Each chunk includes its token ``ids`` as little-endian 32-bit integers, because line dedup may have changed the
    source text. Null text becomes a single end-of-text token, and duplicate rows are packed once per occurrence.
    """
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_repeated_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir), name)
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run all stages and write ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets`` to a new ``output_dir``."""
    assemble_sequences(run(spark, sf_dir)).write.parquet(output_dir)


if __name__ == "__main__":
    write_sequences(create_session("corpus-pipeline"), *sys.argv[1:])
