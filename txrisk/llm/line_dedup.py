"""Boilerplate removal by deduplicating runs of lines across the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import (
    covered_positions,
    document_key,
    join_documents,
    merge_into_spans,
    sliding_reduce,
    window_starts,
)
from txrisk.operators.frames import bind_once, pushdown_barrier, unique_column_name

_WHITESPACE = " \t\r"


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _digest(value: Column) -> Column:
    """Return a 128-bit hash. A 64-bit hash would collide on a large corpus."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def _window_hashes(width: int) -> Column:
    """Hash each sliding window of ``width`` non-blank lines."""

    def combine_hashes(a: Column, b: Column) -> Column:
        return F.struct(
            *(F.xxhash64(a[field], b[field]).alias(field) for field in ("high", "low"))
        )

    lines = F.filter(F.transform(_split_lines(), _trim_line), lambda line: line != "")
    return sliding_reduce(F.transform(lines, _digest), width, combine_hashes)


def _find_first_occurrences(docs: DataFrame, width: int) -> DataFrame:
    """Return the ``key`` of each document with duplicate windows, and the indices of its first-occurrence ``windows``.

    Windows are aggregated map-side and never used as a join key, so a window that appears in every
    document does not cause skew.
    """
    # Project the key separately. In the same select as the generator, it would be recomputed from the text per window.
    keyed = docs.select(document_key().alias("key"), "text").select(
        "key", pushdown_barrier(_window_hashes(width)).alias("hashes")
    )
    # Window 0 is a per-document sentinel and always a first occurrence, so fully duplicated documents are still listed.
    hashes = F.concat(F.array(_digest(F.col("key"))), "hashes")
    windows = keyed.select(
        "key",
        F.size("hashes").alias("n_windows"),
        F.posexplode(hashes).alias("window", "hash"),
    )
    first_position = F.min(F.struct("key", "window", "n_windows")).alias("place")
    first_occurrences = (
        windows.groupBy("hash.high", "hash.low").agg(first_position).select("place.*")
    )
    windows_by_doc = first_occurrences.groupBy("key", "n_windows").agg(
        F.collect_list("window").alias("windows")
    )
    return windows_by_doc.filter(F.size("windows") <= F.col("n_windows")).drop(
        "n_windows"
    )


def _remove_duplicate_windows(
    lines: Column, first_windows: Column, width: int
) -> Column:
    line_numbers = F.sequence(F.lit(1), F.size(lines))

    def find_duplicate_ranges(non_blank: Column) -> Column:
        duplicates = F.array_except(window_starts(non_blank, width), first_windows)
        return F.transform(
            duplicates,
            lambda n: F.struct(
                non_blank[n - 1].alias("first"), non_blank[n + width - 2].alias("last")
            ),
        )

    def build_result(removed: Column) -> Column:
        remaining = F.array_join(
            F.transform(F.array_except(line_numbers, removed), lambda n: lines[n - 1]),
            "\n",
        )
        return F.struct(
            F.when(F.size(removed) > 0, remaining)
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(removed).alias("n_removed"),
            merge_into_spans(removed).alias("removed_spans"),
        )

    non_blank = F.filter(line_numbers, lambda n: _trim_line(lines[n - 1]) != "")
    return bind_once(
        covered_positions(bind_once(non_blank, find_duplicate_ranges)), build_result
    )


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove from each ``text`` all lines in any ``width``-line window that occurred earlier in the corpus.

    Windows overlap, skip blank lines and ignore leading and trailing whitespace. Occurrences are ordered by
    ``doc_id``, then by position in the text. Blank lines inside a removed window are also removed. Adds
    ``n_removed`` and ``removed_spans`` (merged, one-based ``first`` to ``last`` line ranges), and preserves
    all rows and other columns. Each text is processed in a single task, without truncation.

    Null texts and texts with too few lines are unchanged. Null IDs sort first, ties on ID are broken by
    text hash, and rows with the same ID and text get the same result. Existing columns with the two
    added names are overwritten. Empty input produces empty output.
    """
    windows_col = unique_column_name(docs, "windows")
    result_col = unique_column_name(docs, "result")
    joined = join_documents(
        docs,
        _find_first_occurrences(docs, width).withColumnRenamed("windows", windows_col),
        "left",
    )
    deduplicated = bind_once(
        _split_lines(),
        lambda lines: _remove_duplicate_windows(lines, F.col(windows_col), width),
    )
    cleaned = joined.withColumn(
        result_col,
        pushdown_barrier(F.when(F.col(windows_col).isNotNull(), deduplicated)),
    )
    defaults = {
        "text": F.col("text"),
        "n_removed": F.lit(0),
        "removed_spans": F.array(),
    }
    outputs = {
        name: F.coalesce(F.col(result_col)[name], value)
        for name, value in defaults.items()
    }
    return cleaned.withColumns(outputs).drop(windows_col, result_col)


def is_empty_after_dedup() -> Column:
    """Whether :func:`remove_repeated_lines` removed every non-blank line from a row."""
    return (F.col("n_removed") > 0) & (F.btrim("text", F.lit(_WHITESPACE + "\n")) == "")
