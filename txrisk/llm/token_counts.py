"""Token counting with a persistent cache, so each text is encoded once per tokenizer version."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import document_key, join_documents, chunk_by_bytes, valid_text
from txrisk.llm.tokenizer import SLICE_BYTES, Tokenizer
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint, register_pickle_by_value
from txrisk.sources.folders import HadoopFileSystem

register_pickle_by_value(__name__)

_CACHE_SCHEMA = "digest binary, n_tokens long"


def _read_cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read cached token counts, deduplicating by digest because concurrent runs may write the same entry."""
    HadoopFileSystem(spark).make(folder)
    entries = (
        spark.read.schema(_CACHE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode_misses(misses: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in chunk_by_bytes(batches, SLICE_BYTES):
            encoder = encoder or tokenizer.encoder()
            counts = encoder.encode(batch["text"]).value_lengths().cast(pa.int64())
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return misses.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: str,
    normalise: Callable[[Column], Column] = valid_text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for every row of ``docs``.

    The ``cache`` directory stores counts keyed by the digests of the tokenizer and the normalised text.
    One document is encoded per missing digest and its count is appended, so duplicate texts are
    encoded once and later runs encode only new texts. Each run writes to its own subdirectory.

    ``normalise`` must not return null. Its output is both hashed and encoded, so the cache is correct
    for any normaliser; the default leaves valid text unchanged. Null text is treated as empty, ids may
    be null or duplicated, other columns are ignored, and empty input adds nothing to the cache. Texts
    are encoded without truncation.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer.digest}"
    content = normalise(F.col("text"))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    digests = checkpoint(docs.select(document_key().alias("key"), digest, n_bytes))

    distinct_digests = digests.groupBy("digest").agg(F.min("key").alias("key"))
    cache_lookup = checkpoint(
        distinct_digests.join(_read_cached_counts(spark, folder), "digest", "left")
    )
    counts = cache_lookup.dropna(subset="n_tokens").select(
        "digest", "n_tokens", F.lit(True).alias("was_cached")
    )
    missing_keys = cache_lookup.filter(F.col("n_tokens").isNull()).select("key")
    if n_missing := missing_keys.count():
        # Join against the smaller key set (documents to encode or to skip) to avoid shuffling the texts.
        skipped_keys = (
            digests.select("key").distinct().join(missing_keys, "key", "anti")
        )
        join_args = (
            (missing_keys, "semi")
            if 2 * n_missing <= digests.count()
            else (skipped_keys, "anti")
        )
        misses = join_documents(docs.select("doc_id", "text"), *join_args).select(
            digest, content.alias("text")
        )
        run_dir = f"{folder}/{uuid.uuid4().hex}"
        _encode_misses(misses, tokenizer).write.parquet(run_dir)
        counts = counts.unionByName(
            _read_cached_counts(spark, run_dir).withColumn("was_cached", F.lit(False))
        )
    return lookup(digests, counts, ["digest"], ["key"]).select(
        "key.doc_id", "n_bytes", "n_tokens", "was_cached"
    )
