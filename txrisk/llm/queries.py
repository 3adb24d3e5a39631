"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id,
embedding, label), ``pages`` (page_id, url), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality). Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.decontamination import find_overlaps
from txrisk.llm.embeddings import group_near_duplicate_vectors
from txrisk.llm.language import LanguageModel, identify_languages
from txrisk.llm.line_dedup import remove_repeated_lines
from txrisk.llm.packing import split_into_pieces, pack_pieces
from txrisk.llm.quality import QualityModel, attach_labels, compute_document_statistics
from txrisk.llm.sharding import assign_shards, shard_for_key
from txrisk.llm.simhash import cluster_near_duplicates
from txrisk.llm.token_counts import count_tokens
from txrisk.llm.tokenizer import Tokenizer
from txrisk.llm.training_shards import write_training_shards
from txrisk.llm.url_filter import filter_urls
from txrisk.session import new_scratch_path
from txrisk.sources.tables import get_table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50_256
CONTEXT_TOKENS = 2048
SHORT_CONTEXT_TOKENS = 512
N_SHARDS = 8
MIN_QUALITY = 0.3

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece's position, token checksum and, optionally, token ``ids``."""
    pieces = split_into_pieces(
        docs, Tokenizer.load(docs.sparkSession, VOCABULARY_FILE), CONTEXT_TOKENS
    )
    base_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(*base_cols, *token_cols),
        CONTEXT_TOKENS,
    )
    return packed.select(*base_cols, "sequence_id", "offset", *token_cols)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and return each text and its removed spans."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A third of the documents are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "text", "lang"
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 2048-token sequences and return each piece's sequence and offset."""
    return pack_documents(read_corpus_table(spark, data_dir), with_ids=False)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate cluster (Hamming distance <= 3)."""
    clustered = cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, radius=3
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of same-label neighbours with cosine similarity >= 0.98."""
    return group_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens and flag those over 512 tokens, starting from an empty cache."""
    cache_dir = new_scratch_path(spark, "token-counts")
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        Tokenizer.load(spark, VOCABULARY_FILE),
        cache_dir,
    )
    return counts.drop("was_cached").withColumn(
        "over_limit", F.col("n_tokens") > SHORT_CONTEXT_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Pages that match no rule are allowed."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))).alias(
            "verdict", "host", "path"
        )
    )
    verdicts = filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards and return the sequence index."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = new_scratch_path(spark, "training-shards")
    tokenizer = Tokenizer.load(spark, VOCABULARY_FILE)
    return write_training_shards(
        docs, tokenizer, output_dir, "epoch-0", END_OF_TEXT_ID, CONTEXT_TOKENS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    strategy = F.lit("key").alias("law")
    new_shard = shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard")
    return assign_shards(sizes, "doc_id", N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", new_shard
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams, summarise the matched items and flag contamination."""
    overlaps = find_overlaps(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth of the labels are held out for evaluation."""
    features = compute_document_statistics(read_corpus_table(spark, data_dir))
    held_out = _is_held_out(5, 0)
    model = QualityModel.fit(
        attach_labels(
            features, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    scored = features.select(
        "doc_id",
        held_out.alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
