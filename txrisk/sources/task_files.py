"""Look up and read files by name on the executors, for large backlogs of small files.

Spark's file sources check and plan each file sequentially on the driver, which for a small file takes
longer than reading it. Here the paths are DataFrame rows, so that work is distributed across the cluster.
"""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from txrisk.session import register_pickle_by_value
from txrisk.sources.folders import HadoopFileSystem

register_pickle_by_value(__name__)

_BATCH_BYTES = 8 * 2**20
_FILE_STATUS_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size": pa.int64(), "modified_at": pa.int64()}
)


@dataclass(frozen=True)
class TaskFiles:
    """Executor-side access to the files in a directory, addressed by a ``file_path`` column."""

    system: fs.FileSystem
    base: str

    @classmethod
    def reach(cls, spark: SparkSession, directory: str) -> "TaskFiles | None":
        """Create an instance for ``directory``, or return None if PyArrow cannot access it directly."""
        with suppress(OSError, pa.ArrowException):
            arrow_fs, base_dir = HadoopFileSystem(spark).for_executors(directory)
            if arrow_fs.get_file_info(base_dir).type == fs.FileType.Directory:
                return cls(arrow_fs, base_dir)
        return None

    def statuses(self, files: DataFrame) -> DataFrame:
        """Return ``file_path``, ``size`` and ``modified_at`` (epoch milliseconds). The last two are null for missing files."""
        arrow_fs, base_dir = self.system, self.base

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = batch["file_path"].to_pylist()
                file_infos = arrow_fs.get_file_info(
                    [f"{base_dir}/{path}" for path in paths]
                )
                mtimes_ms = [
                    info.mtime_ns and info.mtime_ns // 10**6 for info in file_infos
                ]
                yield pa.record_batch(
                    [paths, [info.size for info in file_infos], mtimes_ms],
                    schema=_FILE_STATUS_SCHEMA,
                )

        paths_df = files.select("file_path").repartition(
            2 * files.sparkSession.sparkContext.defaultParallelism
        )
        return paths_df.mapInArrow(
            stat_files, "file_path string, size long, modified_at long"
        )

    def contents(self, files: DataFrame) -> DataFrame:
        """Return the ``file_path`` and full ``content`` of small files, skipping any that no longer exist."""
        arrow_fs, base_dir = self.system, self.base

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            paths, contents, n_bytes = [], [], 0
            for path in (
                path for batch in batches for path in batch["file_path"].to_pylist()
            ):
                with suppress(FileNotFoundError), arrow_fs.open_input_file(
                    f"{base_dir}/{path}"
                ) as file:
                    contents.append(file.read())
                    paths.append(path)
                    n_bytes += len(path) + len(contents[-1])
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"file_path": paths, "content": contents})
                    paths, contents, n_bytes = [], [], 0
            if paths:
                yield pa.record_batch({"file_path": paths, "content": contents})

        return files.select("file_path").mapInArrow(
            read_files, "file_path string, content binary"
        )
