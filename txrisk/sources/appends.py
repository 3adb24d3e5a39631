"""Append files to a directory without requiring a commit log for its readers or other writers.

Data is written to a hidden staging directory, and the files are moved to the target only after the write succeeds.
Unlike Spark's file sink, which rewrites a log of all its files every few batches, the cost per batch
does not grow with the number of previous batches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txrisk.sources.folders import HadoopFileSystem, DurableValue
from txrisk.sources.versioned import LoadId


@dataclass(frozen=True)
class FileAppender:
    """Appender for one file format: ``write`` stages rows in a new directory, and ``final_name`` names each output file."""

    write: Callable[[DataFrame, str], None]
    final_name: Callable[[str], str] = str

    def append(self, df: DataFrame, target_dir: str) -> None:
        """Append rows to a directory, regardless of its existing contents."""
        file_system = HadoopFileSystem(df.sparkSession)
        self._publish(file_system, self._draft(file_system, df, target_dir), target_dir)

    def append_once(
        self, df: DataFrame, target_dir: str, load_id: LoadId, commit_log_path: str
    ) -> None:
        """Append a micro-batch to a directory exactly once, even if the job fails at any point.

        The batch is committed by recording its completed staging directory at ``commit_log_path``. Replaying a
        committed batch only moves the remaining staged files. Files staged by an uncommitted batch are ignored.
        """
        file_system = HadoopFileSystem(df.sparkSession)
        commit = DurableValue(file_system, commit_log_path)
        if not commit.value or LoadId(*commit.value["load"]) != load_id:
            commit.write(
                {"load": load_id, "draft": self._draft(file_system, df, target_dir)}
            )
        self._publish(file_system, commit.value["draft"], target_dir)

    def _draft(
        self, file_system: HadoopFileSystem, df: DataFrame, target_dir: str
    ) -> str:
        staging_dir = file_system.new_draft(target_dir)
        self.write(df, staging_dir)
        return staging_dir

    def _publish(
        self, file_system: HadoopFileSystem, staging_dir: str, target_dir: str
    ) -> None:
        """Move the remaining staged files to the target. Spark includes a random ID in each file name."""
        for name in file_system.names(staging_dir):
            # Object stores rename by copying, so after a crash a file can exist in both locations.
            if not file_system.exists(path := f"{target_dir}/{self.final_name(name)}"):
                file_system.publish(f"{staging_dir}/{name}", path)
        file_system.discard(staging_dir)


PARQUET_APPENDER = FileAppender(lambda df, staging_dir: df.write.parquet(staging_dir))
