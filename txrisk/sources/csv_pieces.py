"""Parallel reader for large CSV files with multiline records.

Spark's text source splits a file at line boundaries, but a task cannot know whether its *split* starts inside
a quoted field. Each task therefore tracks the quote state for both cases, and groups its lines into *chunks*
at the record boundaries of either case. A prefix scan over one row per split then resolves the actual state.
Nearly all chunks contain only complete records and are never shuffled; the few fragments are merged.

The files are read once, and the chunks are materialized in the shared directory. Memory usage depends on
the longest record, not on the file size.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.csv_text import (
    UNCLOSED_QUOTE_PATTERNS,
    first_record,
    max_cell_count,
)
from txrisk.operators.frames import union_all
from txrisk.operators.skew import weighed_lookup
from txrisk.session import checkpoint, register_pickle_by_value, snapshot
from txrisk.sources.file_tree import FILE_URI_COLUMN, FileTree

register_pickle_by_value(__name__)

SEGMENT_BYTES = 2**20

# The last two columns have one element per split start state: outside quotes, then inside quotes.
_CHUNK_SCHEMA = "uri string, split long, number long, content binary, opens array<boolean>, closes array<boolean>"
_ROW_GROUP_BYTES = 16 * 2**20


def scan_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside quotes, with one row for each of the ``initial_states``.

    ``from_outside`` and ``from_inside`` give the end state of each line in isolation. A line either resets,
    preserves or toggles the state, so the result is the state at the last reset, flipped once per later toggle.
    """
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_parity)), -1)
    )
    return (
        np.where(
            last_reset >= 0,
            (from_outside ^ toggle_parity)[last_reset],
            initial_states[:, None],
        )
        ^ toggle_parity
    )


def _find_chunk_boundaries(
    in_quotes: np.ndarray, offsets: np.ndarray, piece_bytes: int
) -> np.ndarray:
    """Return a line boundary every ``piece_bytes``, plus the nearest record ends for each start state and for both."""
    size_boundaries = np.append(
        np.flatnonzero(np.diff(offsets // piece_bytes, prepend=-1)), len(offsets) - 1
    )
    boundaries = [size_boundaries]
    for record_ends in filter(
        len, map(np.flatnonzero, [*~in_quotes, ~in_quotes.any(axis=0)])
    ):
        indices = np.append(
            np.searchsorted(record_ends, size_boundaries, "right") - 1,
            np.searchsorted(record_ends, size_boundaries),
        )
        boundaries.append(record_ends[indices.clip(0, len(record_ends) - 1)])
    return np.unique(np.concatenate(boundaries))


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    for batch in filter(len, batches):
        uri, split = batch["uri"], batch["split"]
        is_new_split = pc.or_(
            pc.not_equal(uri[1:], uri[:-1]), pc.not_equal(split[1:], split[:-1])
        )
        for start, end in pairwise(
            [0, *(pc.indices_nonzero(is_new_split).to_numpy() + 1).tolist(), len(batch)]
        ):
            yield (uri[start].as_py(), split[start].as_py()), batch["line"][start:end]


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group lines into chunks. ``opens`` and ``closes`` flag whether a chunk starts and ends outside quotes."""

    def to_state_pairs(flags: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, flags.size + 1, 2), flags.T.ravel()
        )

    for (uri, split), line_batches in groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        states, n_chunks = np.array([False, True]), 0
        for _, lines in line_batches:
            transitions = (
                np.asarray(pc.match_substring_regex(lines, pattern))
                for pattern in UNCLOSED_QUOTE_PATTERNS
            )
            in_quotes = np.column_stack(
                [states, scan_quote_states(*transitions, states)]
            )
            lines = pc.binary_join_element_wise(lines, b"", b"\n")
            boundaries = _find_chunk_boundaries(
                in_quotes,
                np.append(0, np.cumsum(pc.binary_length(lines).to_numpy())),
                piece_bytes,
            )
            chunks = pc.binary_join(pa.ListArray.from_arrays(boundaries, lines), b"")
            split_columns = {
                "uri": pa.repeat(uri, len(chunks)),
                "split": pa.repeat(split, len(chunks)),
            }
            flag_columns = {
                "opens": to_state_pairs(~in_quotes[:, boundaries[:-1]]),
                "closes": to_state_pairs(~in_quotes[:, boundaries[1:]]),
            }
            yield pa.record_batch(
                {
                    **split_columns,
                    "number": n_chunks + np.arange(len(chunks)),
                    "content": chunks,
                    **flag_columns,
                }
            )
            states = in_quotes[:, -1]
            n_chunks = n_chunks + len(chunks)


def _add_validation_stats(segments: DataFrame, count_cells: bool) -> DataFrame:
    """Add the ``header`` and ``n_cells`` columns for file validation, assuming ``text`` holds complete records."""
    n_cells = max_cell_count("text") if count_cells else F.lit(0)
    return segments.withColumns(
        {"header": first_record(F.col("text")), "n_cells": n_cells}
    )


def _build_chunks(tree: FileTree, lines: DataFrame, piece_bytes: int) -> DataFrame:
    lines = lines.select(
        FILE_URI_COLUMN, "_metadata.file_block_start", F.col("value").cast("binary")
    )
    chunks = lines.toDF("uri", "split", "line").mapInArrow(
        lambda batches: _split_into_chunks(batches, piece_bytes), _CHUNK_SCHEMA
    )
    text = F.make_valid_utf8(F.col("content").cast("string")).alias("text")
    position = F.struct("split", "number").alias("place")
    return chunks.select(
        tree.path_of("uri"), "split", position, text, "opens", "closes"
    )


def _compute_split_start_states(chunks: DataFrame) -> DataFrame:
    """Prefix-scan the splits to find each start ``state`` (1 = inside quotes) and whether the file ends inside quotes."""
    last_closes = F.max_by("closes", "place")
    end_states = [
        (~last_closes[state]).cast("int").alias(name)
        for state, name in enumerate(("from_outside", "from_inside"))
    ]
    running_window = Window.partitionBy("file_path").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_reset = F.last(
        F.expr("if(from_outside = from_inside, from_outside + n_turns, NULL)"),
        ignorenulls=True,
    )
    return (
        chunks.groupBy("file_path", "split")
        .agg(*end_states)
        .withColumn(
            "n_turns",
            F.count_if(F.expr("from_outside > from_inside")).over(running_window),
        )
        .withColumn(
            "exit",
            (
                (
                    F.coalesce(last_reset.over(running_window), F.lit(0))
                    + F.col("n_turns")
                )
                % 2
            ).cast("int"),
        )
        .select(
            "file_path",
            "split",
            F.lag("exit", default=0).over(running_window).alias("state"),
            (F.last("exit").over(file_window) == 1).alias("is_unclosed"),
        )
    )


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    record_id = F.count_if("opens").over(
        Window.partitionBy("file_path").orderBy("place")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
    ).alias("text")
    records = fragments.withColumn("record", record_id).groupBy("file_path", "record")
    return records.agg(F.min("place").alias("place"), text).drop("record")


def read_csv_segments(
    tree: FileTree,
    name_glob: str,
    file_filter: Column,
    piece_bytes: int = SEGMENT_BYTES,
    listed_files: DataFrame | None = None,
    count_cells: bool = True,
) -> DataFrame:
    """Read the files matching a ``_metadata`` filter as segments of complete records, each starting with the header.

    The output columns are ``file_path``, ``is_damaged`` and ``file_text``. A file with an unclosed quote yields a
    single damaged segment with empty text. With ``count_cells``, so does a file in which a row has more cells than
    the header. If ``listed_files`` is given, files that arrived after that listing are excluded.
    """
    # A file deleted during the read is an error, because its remaining splits would be parsed incorrectly.
    lines = tree.scan(tree.spark.read.format("text").option("lineSep", "\n"), name_glob)
    # Cap the row count: Parquet buffers 100 rows before checking their size, and readers load a whole row group at once.
    write_options = {
        "parquet.block.row.count.limit": _ROW_GROUP_BYTES // piece_bytes + 1,
        "compression": "zstd",
    }
    chunks = snapshot(
        _add_validation_stats(
            _build_chunks(tree, lines.filter(file_filter), piece_bytes), count_cells
        ),
        "chunks",
        **write_options
    )
    splits = _compute_split_start_states(chunks)
    splits = checkpoint(
        splits
        if listed_files is None
        else splits.join(listed_files, "file_path", "semi")
    )
    # An unclosed quote would turn the rest of the file into one record, so drop such files before merging fragments.
    resolved_chunks = weighed_lookup(
        chunks,
        splits.filter("NOT is_unclosed"),
        ["file_path", "split"],
        ["place"],
        "inner",
    )
    resolved_chunks = resolved_chunks.withColumns(
        {name: F.get(name, F.col("state")) for name in ("opens", "closes")}
    )
    merged_records = checkpoint(
        _add_validation_stats(
            _merge_record_fragments(resolved_chunks.filter("NOT (opens AND closes)")),
            count_cells,
        )
    )
    segments = (
        resolved_chunks.filter("opens AND closes")
        .select(*merged_records.columns)
        .union(merged_records)
    )

    first_header = F.min(
        F.when(F.col("header").isNotNull(), F.struct("place", "header"))
    ).alias("first")
    files = (
        segments.groupBy("file_path")
        .agg(first_header, F.max("n_cells").alias("n_cells"))
        .dropna()
    )
    files = checkpoint(
        files.withColumn(
            "is_damaged", F.col("n_cells") > max_cell_count("first.header")
        ).drop("n_cells")
    )
    header = F.when(
        F.expr("place > first.place"), F.concat("first.header", F.lit("\r\n"))
    ).otherwise("")
    valid_segments = weighed_lookup(
        segments, files.filter("NOT is_damaged"), ["file_path"], ["place"], "inner"
    )
    damaged_dfs = files.filter("is_damaged"), splits.filter("is_unclosed AND split = 0")
    damaged_markers = (
        df.selectExpr("file_path", "true AS is_damaged", "'' AS file_text")
        for df in damaged_dfs
    )
    return union_all(
        [
            valid_segments.select(
                "file_path", "is_damaged", F.concat(header, "text").alias("file_text")
            ),
            *damaged_markers,
        ]
    )
