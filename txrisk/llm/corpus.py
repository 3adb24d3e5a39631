"""Shared utilities for corpus operators: document keys and joins, and size-bounded text chunking."""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.frames import bind_once, unique_column_name
from txrisk.operators.skew import estimate_table_size
from txrisk.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

BROADCAST_BYTES = 32 * 2**20
MAX_BLOOM_WORDS = 2**21

# Setting three bits per key in a 64-bit word gives a false positive rate of up to 5%.
_BLOOM_KEYS_PER_WORD = 8
_BLOOM_BITS_PER_KEY = 3


def document_key() -> Column:
    """Build a key from ``doc_id`` and a text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    return F.pmod(key_hash, F.lit(n_words)), mask


def _split_by_bloom_filter(
    docs: DataFrame, table: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose key might be in ``table`` and those whose key definitely is not."""
    word, mask = _bloom_word_and_mask(F.col("key"), n_words)
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    bloom = checkpoint(
        table.groupBy(word.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    word, mask = _bloom_word_and_mask(document_key(), n_words)
    might_contain = (F.col(word_col) == word) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return docs.join(F.broadcast(bloom), might_contain, "semi"), docs.join(
        F.broadcast(bloom), might_contain, "anti"
    )


def join_documents(docs: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a narrow ``table`` on ``key`` (a :func:`document_key`) as a ``left``, ``semi`` or ``anti`` join.

    To avoid shuffling unmatched texts, the table is checkpointed and its size estimated. A small table is broadcast.
    For a larger one, a Bloom filter is broadcast and only the texts that pass it are shuffled. All texts are shuffled
    only if the filter would also be too large. Shuffled texts stream through a hash join without sorting or spilling.
    """
    table = checkpoint(table)
    key = unique_column_name(docs, "key")
    (n_keys, n_bytes), renamed_table = estimate_table_size(
        table
    ), table.withColumnRenamed("key", key)

    def join_with_hint(df: DataFrame, strategy: str) -> DataFrame:
        return df.join(
            renamed_table.hint(strategy), document_key() == F.col(key), how
        ).drop(key)

    if n_bytes <= BROADCAST_BYTES:
        return join_with_hint(docs, "broadcast")
    if n_keys > _BLOOM_KEYS_PER_WORD * MAX_BLOOM_WORDS:
        return join_with_hint(docs, "shuffle_hash")
    candidate_docs, unmatched_docs = _split_by_bloom_filter(
        docs, table, min(n_keys, MAX_BLOOM_WORDS)
    )
    joined_docs = join_with_hint(candidate_docs, "shuffle_hash")
    return (
        joined_docs
        if how == "semi"
        else joined_docs.unionByName(unmatched_docs, allowMissingColumns=True)
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def valid_text(text: Column) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the 1-based start position of each sliding window of ``width`` array elements."""
    last_start = F.size(items) - width + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def sliding_reduce(
    items: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements by combining two smaller, possibly overlapping windows.

    This takes log2(width) passes. Calling ``slice`` per window inside a lambda would copy the whole array each time.
    """
    if width == 1:
        return items
    shift = width // 2

    def combine_windows(windows: Column) -> Column:
        length = F.greatest(F.size(windows) - shift, F.lit(0))
        return F.zip_with(
            F.slice(windows, 1, length),
            F.slice(windows, 1 + shift, length),
            lambda a, b: combine(a, b),
        )

    return bind_once(sliding_reduce(items, width - shift, combine), combine_windows)


def covered_positions(ranges: Column) -> Column:
    """Return the sorted, distinct positions covered by an array of inclusive ``first`` to ``last`` ranges."""
    positions = F.flatten(
        F.transform(ranges, lambda span: F.sequence(span.first, span.last))
    )
    return F.sort_array(F.array_distinct(positions))


def merge_into_spans(positions: Column) -> Column:
    """Merge sorted positions into maximal contiguous ``first`` to ``last`` spans."""
    starts = F.array_except(
        positions, F.transform(positions, lambda position: position + 1)
    )
    ends = F.array_except(
        positions, F.transform(positions, lambda position: position - 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_by_bytes(
    batches: Iterable[pa.Array | pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split text arrays, or batches with a ``text`` column, into chunks of about ``n_bytes``, keeping texts whole."""
    for batch in batches:
        if len(batch):
            _, offsets = get_bytes_and_offsets(
                batch["text"] if isinstance(batch, pa.RecordBatch) else batch
            )
            starts = np.flatnonzero(
                np.diff(offsets[:-1] // n_bytes, prepend=-1)
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield batch.slice(start, end - start)
                # Otherwise Arrow's pool retains this chunk's memory for the worker's lifetime, across later jobs.
                pa.default_memory_pool().release_unused()
