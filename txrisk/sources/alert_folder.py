"""Tolerant readers for alert directories with nesting, mixed schemas, and corrupt, very large or unrelated files.

Every ``part-*.csv`` at any depth is a data file, regardless of its writer. The readers return *segments*:
consecutive complete records prefixed with their file's header. A small file is read as one segment, and a large
one is split by :mod:`txrisk.sources.csv_pieces`, so memory use is independent of file size. Each file has exactly
one segment with ``is_first`` set. :mod:`txrisk.operators.alert_files` parses segments into alerts.
"""

import uuid
from collections.abc import Iterator
from functools import cache, cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.operators.alert_files import load_alerts
from txrisk.operators.frames import create_empty_df, pushdown_barrier
from txrisk.operators.ordered import with_row_number
from txrisk.session import checkpoint, register_pickle_by_value
from txrisk.sources.alert_csv import DATA_FILE_GLOB
from txrisk.sources.csv_pieces import SEGMENT_BYTES, read_csv_segments
from txrisk.sources.feeds import Feed, FeedSnapshot
from txrisk.sources.file_tree import (
    FILE_SIZE_COLUMN,
    FileSelection,
    FileTree,
    create_small_file_session,
)
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.task_files import TaskFiles
from txrisk.sources.versioned import LoadId, VersionedTable

register_pickle_by_value(__name__)

MAX_FILES_PER_BATCH = 20_000

# Above this file count, planning a scan on the driver is slower than launching tasks that open the files by path.
_MAX_PLANNED_FILES = 2_000
# Cap how far the batch size scales with the cluster, since the driver still holds the paths of a batch's large files.
_MAX_BATCH_SHARDS = 16
_BYTE_ORDER_MARK = "\ufeff"
_DATA_FILE_PATTERN = r"(?:\A|/)part-[^/]*\.csv\z"
_SEGMENT_SCHEMA = "file_path string, is_damaged boolean, file_text string, is_data_file boolean, is_first boolean"
_BATCHES_DIR = "batches"


def _is_data_file(path_col: str = "file_path") -> Column:
    return F.col(path_col).rlike(_DATA_FILE_PATTERN)


def archive_to_segments(archive: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of file paths and contents to segments, one per file."""
    flags = {
        "is_data_file": _is_data_file(),
        "is_first": F.lit(True),
        "is_damaged": F.lit(False),
    }
    return archive.select("file_path", "file_text").withColumns(flags)


def _decode_file_text() -> Column:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return (
        F.when(text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2)))
        .otherwise(text)
        .alias("file_text")
    )


class _FileListing:
    """A point-in-time listing of an existing path. ``files`` holds each ``file_path`` and its ``is_data_file`` flag."""

    def __init__(self, tree: FileTree):
        self.tree = tree
        self._is_single = F.lit(tree.is_single_file)
        self._scanned = tree.scan(
            tree.spark.read.format("binaryFile").option("ignoreMissingFiles", True)
        )
        self._contents = self._scanned.filter(
            self._is_single | _is_data_file("_metadata.file_name")
        )

    @cached_property
    def files(self) -> DataFrame:
        return self.tree.listing(self._scanned).withColumn(
            "is_data_file", self._is_single | _is_data_file()
        )

    def ages(self) -> DataFrame:
        # Block predicate pushdown: the driver would evaluate filters, such as a join's null check, on every file.
        path = pushdown_barrier(self.tree.path_of()).alias("file_path")
        return self._scanned.select(
            path, F.col("modificationTime").alias("modified_at")
        )

    def pieces(self, files: DataFrame, piece_bytes: int) -> DataFrame:
        """Return an empty marker segment for each of ``files``, plus the segments of the listed data files."""
        is_small = F.col(FILE_SIZE_COLUMN) <= piece_bytes
        segments = self._contents.filter(is_small).select(
            self.tree.path_of(), F.lit(False), _decode_file_text()
        )
        if not self._contents.filter(~is_small).isEmpty():
            segments = segments.union(
                read_csv_segments(
                    self.tree, DATA_FILE_GLOB, ~is_small, piece_bytes, files
                )
            )
        return _add_file_marker_rows(files, segments)


def _add_file_marker_rows(files: DataFrame, segments: DataFrame) -> DataFrame:
    markers = files.select(
        "file_path", F.lit(False), F.lit(""), "is_data_file", F.lit(True)
    )
    return markers.union(segments.select("*", F.lit(True), F.lit(False))).toDF(
        *StructType.fromDDL(_SEGMENT_SCHEMA).names
    )


def _empty_segments(spark: SparkSession) -> DataFrame:
    return create_empty_df(spark, StructType.fromDDL(_SEGMENT_SCHEMA))


def read_alert_files(
    spark: SparkSession, path: str, piece_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Read segments recursively from a directory, or from a single file, which need not be named ``part-*.csv``.

    The directory is listed eagerly, so everything derived from the result sees the same files. Non-data
    files are reported but never opened. Large files are also read eagerly, while a small file that is
    deleted later is treated as empty. A missing path returns an empty DataFrame.
    """
    tree = FileTree(spark, path)
    if not tree.exists:
        return _empty_segments(spark)
    listing = _FileListing(tree)
    return listing.pieces(listing.files, piece_bytes)


def list_alert_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path``, ``is_data_file`` and ``is_first`` like :func:`read_alert_files`, without opening files."""
    tree = FileTree(spark, path)
    files = _FileListing(tree).files if tree.exists else _empty_segments(spark)
    return files.selectExpr("file_path", "is_data_file", "true AS is_first")


def read_alerts_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """Read all parseable alerts at a path into one typed DataFrame, which is empty if there are none."""
    return load_alerts(read_alert_files(spark, path))


def _read_batch_segments(
    source_dir: str, files: DataFrame, task_files: TaskFiles | None, piece_bytes: int
) -> DataFrame:
    """Read a batch's segments. With many files, Spark scans only the large ones and those that tasks cannot find."""

    def scan_segments(selected_files: DataFrame) -> DataFrame:
        return _FileListing(
            FileSelection(selected_files.sparkSession, source_dir, selected_files)
        ).pieces(selected_files, piece_bytes)

    if task_files is None or files.count() <= _MAX_PLANNED_FILES:
        return scan_segments(files)
    files = checkpoint(task_files.statuses(files)).withColumn(
        "is_data_file", F.lit(True)
    )
    is_small = F.coalesce(F.col("size") <= piece_bytes, F.lit(False))
    small_files = files.filter(is_small)
    remaining_files = files.filter(~is_small)
    segments = _add_file_marker_rows(
        small_files,
        task_files.contents(small_files).select(
            "file_path", F.lit(False), _decode_file_text()
        ),
    )
    return (
        segments
        if remaining_files.isEmpty()
        else segments.union(scan_segments(remaining_files))
    )


def _register_new_files(
    listing: _FileListing,
    task_files: TaskFiles | None,
    file_log: VersionedTable,
    batch_limit: int,
) -> int:
    """Assign a ``batch`` to each data file not yet in the file log, oldest first. Return the total batch count."""
    n_batches = file_log.last_sequence(_BATCHES_DIR) + 1
    new_files = listing.files.filter("is_data_file").select("file_path")
    if n_batches:
        new_files = new_files.join(file_log.read(), "file_path", "anti")
    if not (n_new_files := new_files.count()):
        return n_batches
    if n_new_files > batch_limit:
        if task_files is None or n_new_files <= _MAX_PLANNED_FILES:
            files_with_mtime = new_files.join(listing.ages(), "file_path", "left")
        else:
            files_with_mtime = checkpoint(task_files.statuses(new_files))
        new_files = with_row_number(
            files_with_mtime, ["modified_at", "file_path"], "rank"
        )
    else:
        new_files = new_files.withColumn("rank", F.lit(1)).repartition(1)
    last_batch_id = n_batches + (n_new_files - 1) // batch_limit
    entries = new_files.selectExpr(
        "file_path", f"{n_batches} + (rank - 1) div {batch_limit} AS batch"
    )
    file_log.append(entries, LoadId(_BATCHES_DIR, last_batch_id))
    return last_batch_id + 1


def stream_alert_files(
    spark: SparkSession,
    source_dir: str,
    batch_limit: int | None = None,
    piece_bytes: int = SEGMENT_BYTES,
) -> Feed:
    """Stream the segments of data files as they arrive, reading each file once and at most ``batch_limit`` per batch.

    Discovers the same files as :func:`read_alert_files`, regardless of modification time, and the directory need
    not exist yet. New files are found by anti-joining the listing with a log of known files, so no process has
    to hold every path in memory. A file must be complete when it gets its final name; later changes are ignored.
    The directory is listed once per trigger, and each batch accesses only its own files.

    The cluster is idle while a batch is planned and committed. The default limit is therefore
    ``MAX_FILES_PER_BATCH`` per core if tasks can open files by path, and that many in total otherwise.
    """
    session = create_small_file_session(spark)

    def poll(metadata_dir: str) -> FeedSnapshot:
        tree = FileTree(session, source_dir)
        file_log = VersionedTable(session, f"{metadata_dir}/ledger")
        if not tree.exists:
            return FeedSnapshot(0, 1, lambda _: _empty_segments(spark))
        task_files = (
            None if tree.is_single_file else TaskFiles.reach(session, source_dir)
        )
        n_shards = (
            min(spark.sparkContext.defaultParallelism, _MAX_BATCH_SHARDS)
            if task_files
            else 1
        )

        def read_batch(offsets: range) -> DataFrame:
            files = (
                file_log.read()
                .filter(F.col("batch") == offsets.start)
                .withColumn("is_data_file", F.lit(True))
            )
            return _read_batch_segments(source_dir, files, task_files, piece_bytes)

        return FeedSnapshot(
            _register_new_files(
                _FileListing(tree),
                task_files,
                file_log,
                batch_limit or n_shards * MAX_FILES_PER_BATCH,
            ),
            1,
            read_batch,
        )

    return Feed(spark, poll)


def restore_files(archive: DataFrame, output_dir: str) -> None:
    """Write each archived ``file_text`` to its ``file_path`` under ``output_dir``.

    Each file is written atomically, and existing files are skipped. Tasks write through PyArrow
    because Spark's writers generate their own file names.
    """
    hadoop_fs = HadoopFileSystem(archive.sparkSession)
    hadoop_fs.make(output_dir)
    arrow_fs, base_path = hadoop_fs.for_executors(output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensure_dir = cache(arrow_fs.create_dir)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} would lie outside the folder.")
                if (
                    arrow_fs.get_file_info(f"{base_path}/{path}").type
                    == fs.FileType.NotFound
                ):
                    parent_dir = f"{base_path}/{path}".rpartition("/")[0]
                    ensure_dir(parent_dir)
                    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
                    with arrow_fs.open_output_stream(
                        temp_path, compression=None
                    ) as file:
                        file.write(text.as_buffer())
                    arrow_fs.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["file_path"])

    archive.select("file_path", "file_text").mapInArrow(
        write_files, "file_path string"
    ).count()
