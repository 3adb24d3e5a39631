"""File system operations for directories, markers and other small files, on any storage that Spark supports."""

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

# Subdirectory where files are staged before they are published to the target directory.
STAGING_DIR = "_txrisk_drafts"

_HIDDEN_PREFIXES = ("_", ".")
_LISTING_THREADS = 16


def _get_java_exception_name(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getSimpleName()


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._drafts: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.isFile(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")

    def for_executors(self, directory: str) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path of an existing directory, for tasks that access files by name.

        Mount points are resolved to the underlying storage, which PyArrow must be able to access directly.
        """
        hadoop_fs, hadoop_path = self._locate(directory)
        uri = hadoop_fs.resolvePath(hadoop_path).toUri().toASCIIString()
        return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))

    def has_commit_log(self, directory: str) -> bool:
        """Return whether the directory has a streaming file sink log. If so, Spark reads only the logged files."""
        return self.exists(f"{directory}/_spark_metadata")

    def make(self, directory: str) -> None:
        """Create a directory unless the path already exists."""
        hadoop_fs, hadoop_path = self._locate(directory)
        if not hadoop_fs.exists(hadoop_path):
            hadoop_fs.mkdirs(hadoop_path)

    def new_draft(self, directory: str) -> str:
        """Return a unique staging path inside ``directory`` that is hidden from readers."""
        staging_path = f"{directory}/{STAGING_DIR}/_{uuid.uuid4().hex}"
        self._drafts.add(staging_path)
        return staging_path

    def discard(self, staging_path: str) -> None:
        """Delete a staging path allocated by this instance. Any other path is ignored."""
        if staging_path in self._drafts:
            hadoop_fs, hadoop_path = self._locate(staging_path)
            hadoop_fs.delete(hadoop_path, True)

    def publish(self, staging_path: str, path: str) -> None:
        """Move staged output to ``path`` with a single rename. An existing path is never overwritten."""
        hadoop_fs, hadoop_path = self._locate(path)
        if hadoop_fs.exists(hadoop_path) or not hadoop_fs.rename(
            self._path_class(staging_path), hadoop_path
        ):
            raise FileExistsError(f"Another writer has created {path}.")

    def publish_folder(self, staging_path: str, path: str) -> None:
        """Like :meth:`publish`, for a directory. If a concurrent writer creates it first, the rename nests ours inside it."""
        self.make(path.rpartition("/")[0])
        self.publish(staging_path, path)
        if self.exists(f"{path}/{staging_path.rpartition('/')[2]}"):
            raise FileExistsError(f"Another writer has created {path}.")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        hadoop_fs, hadoop_path = self._locate(directory)
        if not hadoop_fs.exists(hadoop_path):
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths(hadoop_fs.listStatus(hadoop_path))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def hidden_subfolders(self, directory: str) -> list[str]:
        """Recursively list the hidden subdirectories that Spark skips, excluding this library's staging directories.

        Only directories are traversed. Files are filtered out in the JVM, so their names are never sent to Python.
        """
        invoke = self._jvm.java.lang.invoke
        scala = self._jvm.scala
        status_class = self._jvm.org.apache.hadoop.fs.FileStatus._java_lang_class
        signature = invoke.MethodType.methodType(self._jvm.java.lang.Boolean.TYPE)
        method_handle = invoke.MethodHandles.publicLookup().findVirtual(
            status_class, "isFile", signature
        )
        is_file = invoke.MethodHandleProxies.asInterfaceInstance(
            scala.Function1._java_lang_class, method_handle
        )
        to_scala_seq = scala.Predef.genericWrapArray
        status_class_tag = scala.reflect.ClassTag.apply(status_class)

        def list_subdirs(parent: str) -> list[str]:
            hadoop_fs, hadoop_path = self._locate(parent)
            try:
                entries = to_scala_seq(hadoop_fs.listStatus(hadoop_path))
            except Py4JJavaError as error:
                if _get_java_exception_name(error) != "FileNotFoundException":
                    raise
                return []
            paths = self._paths(entries.filterNot(is_file).toArray(status_class_tag))
            return [path for path in paths if not path.endswith(f"/{STAGING_DIR}")]

        hidden_dirs, current_level = [], list_subdirs(directory)
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while current_level:
                hidden_dirs += [
                    path
                    for path in current_level
                    if path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
                ]
                current_level = [
                    path
                    for subdirs in pool.map(list_subdirs, current_level)
                    for path in subdirs
                ]
        return hidden_dirs

    def _paths(self, statuses) -> list[str]:
        # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return list(
            filter(
                None,
                self._jvm.scala.Predef.genericWrapArray(paths)
                .mkString("\0")
                .split("\0"),
            )
        )

    def read_text(self, path: str) -> str:
        hadoop_fs, hadoop_path = self._locate(path)
        stream = hadoop_fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Parse a JSON file that is written non-atomically. Return None if it is missing or truncated."""
        if not self.exists(path):
            return None
        try:
            text = self.read_text(path)
        except Py4JJavaError as error:
            if _get_java_exception_name(error) not in (
                "ChecksumException",
                "EOFException",
            ):
                raise
            return None
        with suppress(ValueError):
            return json.loads(text)

    def write_text(self, path: str, text: str) -> None:
        """Write a file in place. The write is not atomic, so readers may see partial content."""
        hadoop_fs, hadoop_path = self._locate(path)
        stream = hadoop_fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(staging_path, text)
        self.publish(staging_path, path)


class DurableValue:
    """A small ``value``, initially None, that a single job updates repeatedly and recovers after a crash.

    Writes alternate between two files, so an interrupted write leaves the previous value intact.
    """

    def __init__(self, folders: HadoopFileSystem, path: str):
        self._folders, self._path = folders, path
        saved_entries = (
            folders.read_json(f"{path}.{slot}.json") or [0, None] for slot in range(2)
        )
        self._n_writes, self.value = max(saved_entries, key=lambda entry: entry[0])

    def write(self, value: Any) -> None:
        self._n_writes, self.value = self._n_writes + 1, value
        self._folders.write_text(
            f"{self._path}.{self._n_writes % 2}.json",
            json.dumps([self._n_writes, value]),
        )
