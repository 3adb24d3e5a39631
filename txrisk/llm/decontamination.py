"""Finding benchmark passages by winnowing (Schleimer et al., 2003), with built-in functions only.

Every run of ``span`` words keeps the least hash of its k-grams as its fingerprint. Equal runs keep
the same one, so no shared run is missed, while neighbouring runs mostly share theirs, so there are
several times fewer fingerprints than words. Hits are extended to whole windows and compared as text.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import (
    covered_positions,
    document_key,
    join_documents,
    lower_ascii,
    merge_into_spans,
    sliding_reduce,
    window_starts,
)
from txrisk.operators.frames import explode_rows, pushdown_barrier
from txrisk.operators.skew import lookup, weighed_lookup
from txrisk.session import checkpoint

BROADCAST_BYTES = 32 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ROW_OVERHEAD_BYTES = 64


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _choose_winnowing_span(n_words: int, window: int) -> int:
    """The run length to winnow with for windows of ``n_words``. Short items share a few, each a pass over the words."""
    return window if n_words == window else 2 ** (n_words.bit_length() - 1)


def _compute_min_hashes(words: Column, span: Column, spans: Collection[int]) -> Column:
    """The least k-gram hash of each run of ``span`` words, which is one of ``spans``. A span of 13 has six 8-grams."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def winnow(width: int) -> Column:
        k = math.ceil(width * 3 / 5)
        return sliding_reduce(
            sliding_reduce(hashes, k, F.xxhash64), width - k + 1, F.least
        )

    return F.coalesce(*(F.when(span == width, winnow(width)) for width in spans))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``passage`` with its ``length`` in words, once per ``item`` that has it."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        pushdown_barrier(_words()).alias("words"),
    )
    length = F.least(F.size("words"), F.lit(window))
    starts = items.filter(length > 0).withColumn(
        "start", F.explode(window_starts(F.col("words"), length))
    )
    passage = F.array_join(F.slice("words", F.col("start"), length), " ")
    return starts.select(
        "item", length.alias("length"), passage.alias("passage")
    ).distinct()


def _deduplicate_passages(windows: DataFrame) -> DataFrame:
    """One row per ``passage``, with a 128-bit digest of its items that passages of the same ``item_set`` share.

    Items often share an instruction. With a row per item, each of its occurrences would be multiplied by them all.
    """
    halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(f"half_{half}")
        for half in range(2)
    )
    return windows.groupBy("passage", "length").agg(F.struct(*halves).alias("item_set"))


def _resolve_item_sets(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """The ``items`` of each ``item_set``, taken from one of its passages."""
    examples = passages.groupBy("item_set").agg(F.min("passage").alias("passage"))
    return (
        examples.join(windows, "passage")
        .groupBy("item_set")
        .agg(F.collect_list("item").alias("items"))
    )


def _bucket_and_bit(fingerprint: Column, n_bits: int) -> tuple[Column, Column]:
    """The low ``n_bits`` of a fingerprint, as one of 64 bits in a bucket. Taking minima skews the high bits."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), fingerprint.bitwiseAND(63).cast("int")
    )
    return F.shiftright(fingerprint.bitwiseAND(2**n_bits - 1), 6), bit


def _build_benchmark_fingerprints(
    windows: DataFrame, spans: dict[int, int], n_bits: int
) -> DataFrame:
    """The fingerprints of all windows, packed into at most 2**(n_bits - 6) rows whatever the benchmark's size."""
    span = F.create_map(
        *(F.lit(number) for entry in spans.items() for number in entry)
    )[F.col("length")]
    minima = _compute_min_hashes(F.split("passage", " "), span, set(spans.values()))
    fingerprints = windows.select(pushdown_barrier(minima[0]).alias("fingerprint"))
    bucket, bit = _bucket_and_bit(F.col("fingerprint"), n_bits)
    return fingerprints.groupBy(bucket.alias("bucket")).agg(F.bit_or(bit).alias("bits"))


def _candidates(
    docs: DataFrame, fingerprints: DataFrame, spans: dict[int, int], n_bits: int
) -> DataFrame:
    """Each ``passage`` at which a fingerprint hit, and a row without one that carries a document's ``n_words``."""
    widths = sorted(set(spans.values()))
    passes = explode_rows(
        {"span": width, "lengths": [n for n in spans if spans[n] == width]}
        for width in widths
    )
    minima = F.col("minima")
    changes = F.filter(
        window_starts(minima, 1),
        lambda at: ~minima[at - 1].eqNullSafe(F.get(minima, at - 2)),
    )
    winnowed = (
        docs.select(
            document_key().alias("key"), pushdown_barrier(_words()).alias("words")
        )
        .select("*", passes)
        .withColumn(
            "minima",
            pushdown_barrier(
                _compute_min_hashes(F.col("words"), F.col("span"), widths)
            ),
        )
        .withColumn("changes", pushdown_barrier(changes))
        .select("*", F.posexplode_outer("changes").alias("index", "first"))
    )
    # From here on the operators run as one generated loop, which reads the arrays without copying them per row.
    bucket, bit = _bucket_and_bit(F.get(minima, F.col("first") - 1), n_bits)
    is_hit = F.col("bits").bitwiseAND(bit) != 0
    joined = winnowed.join(F.broadcast(fingerprints), bucket == F.col("bucket"), "left")
    last = F.coalesce(F.get("changes", F.col("index") + 1) - 1, F.size(minima))
    extended = (
        joined.filter(is_hit | (F.coalesce("index", F.lit(0)) == 0))
        .withColumn("start", F.explode_outer(F.when(is_hit, F.sequence("first", last))))
        .withColumn("wanted", F.explode_outer(F.when(is_hit, F.col("lengths"))))
    )
    passage = F.array_join(F.slice("words", F.col("start"), F.col("wanted")), " ")
    return extended.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        "start",
        passage.alias("passage"),
    )


def _compute_overlap_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_in: int = 20,
    fingerprint_bits: int = 26,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """The hits of each document with the ``item_sets`` that they come from, and the items of those sets."""
    windows = _build_benchmark_windows(benchmark, window)
    passages = checkpoint(_deduplicate_passages(windows))
    row_bytes = F.octet_length("passage") + _ROW_OVERHEAD_BYTES
    lengths, n_bytes = passages.agg(F.collect_set("length"), F.sum(row_bytes)).first()
    spans = {
        length: _choose_winnowing_span(length, window)
        for length in sorted(lengths) or [window]
    }
    fingerprints = _build_benchmark_fingerprints(passages, spans, fingerprint_bits)
    candidates = _candidates(docs, fingerprints, spans, fingerprint_bits)
    if (n_bytes or 0) <= broadcast_bytes:
        matches = candidates.join(F.broadcast(passages), "passage", "left")
    else:
        matches = lookup(checkpoint(candidates), passages, ["passage"], ["key"])

    end = F.col("start") + F.col("length") - 1
    hit = F.when(
        F.col("length").isNotNull(),
        F.struct(F.col("start").alias("first"), end.alias("last")),
    )
    gathered = F.collect_set(hit).alias("hits"), F.collect_set("item_set").alias(
        "item_sets"
    )
    found = matches.groupBy("key", "n_words").agg(*gathered)
    n_hit = F.size("covered").cast("long")
    judged = found.withColumn(
        "covered", pushdown_barrier(covered_positions(F.col("hits")))
    ).select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        merge_into_spans(F.col("covered")).alias("hit_spans"),
        "item_sets",
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
    return judged, _resolve_item_sets(windows, passages)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, **settings: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` of every document.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Any ``window``
    (13) consecutive words of an item are a window, and so is a whole shorter item. A word is hit if
    it lies in an occurrence of a window; spans count words from 1, and ids are sorted as text. A
    document is contaminated if it has hits and they are at least ``one_in`` (20) of its words.

    Texts are read once and not shuffled. ``fingerprint_bits`` (26) bounds the broadcast fingerprints;
    too few cost time but change no result. Windows beyond ``broadcast_bytes`` are joined with salt.

    Null has no words. Rows with the same id and text, null ids included, are one document. An item
    without an id hits words but is not listed, and a repeated id is listed once. Other columns are
    ignored, a text of any length is searched whole, no documents give no rows, and with an empty
    benchmark every document is clean.
    """
    judged, item_sets = map(
        checkpoint, _compute_overlap_hits(docs, benchmark, **settings)
    )
    quoted = judged.select("key", F.explode("item_sets").alias("item_set"))
    items = weighed_lookup(quoted, item_sets, ["item_set"], ["key"], "inner").select(
        "key", F.explode("items")
    )
    listed = items.groupBy("key").agg(
        F.sort_array(F.collect_set("col")).alias("item_ids")
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    columns = "key.doc_id", "n_words", "n_hit", "hit_spans", item_ids, "contaminated"
    return judged.join(listed, "key", "left").select(*columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`find_overlaps` does not find contaminated."""
    judged, _ = _compute_overlap_hits(docs, benchmark, **settings)
    return join_documents(docs, judged.filter("contaminated").select("key"), "anti")
