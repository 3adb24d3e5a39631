"""Recursive file listing and reading with Spark, on any storage that Spark supports.

By default, Spark skips subdirectories whose names start with ``_`` or a dot, and sees only the logged files
in a directory with a file sink commit log. Passing the hidden subdirectories as additional root paths
disables both behaviors. Files whose own names have those prefixes are marker files and stay hidden.
"""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from txrisk.session import clone_session
from txrisk.sources.folders import HadoopFileSystem

FILE_SIZE_COLUMN = "_metadata.file_size"
FILE_URI_COLUMN = "_metadata.file_path"

_GLOB_METACHAR_PATTERN = r"[][{}*?\\]"
_PATHS_PER_TASK = 100_000
_MIN_LISTING_TASKS = 16
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    # Hadoop's default local file system rejects files edited by other tools and files with a colon in their name.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with settings that let each task list and read hundreds of small files instead of a few."""
    n_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks),
        # Listings are never reused, so this cache would only waste driver memory.
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    return clone_session(spark, settings)


class FileTree:
    """A directory tree or a single file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folders = HadoopFileSystem(spark)
        self.exists, self.is_single_file = self._folders.exists(
            path
        ), self._folders.is_file(path)
        absolute_path = self._folders.absolute(path)
        self._top = (
            absolute_path.rpartition("/")[0] if self.is_single_file else absolute_path
        )
        self._roots = self._find_roots(path)

    def _find_roots(self, path: str) -> list[str]:
        return (
            [path]
            if self.is_single_file
            else [path, *self._folders.hidden_subfolders(path)]
        )

    def _configured(self, reader: DataFrameReader, name_glob: str) -> DataFrameReader:
        reader = reader.options(**_READ_OPTIONS)
        # Omit a match-all glob, which the driver would still evaluate several times per file name.
        return (
            reader
            if self.is_single_file or name_glob == "*"
            else reader.option("pathGlobFilter", name_glob)
        )

    def scan(self, reader: DataFrameReader, name_glob: str = "*") -> DataFrame:
        """List files eagerly and read them, filtering a directory by ``name_glob``. Many subdirectories are listed in parallel."""
        reader = self._configured(reader, name_glob)
        while True:
            try:
                return reader.load(
                    [
                        re.sub(_GLOB_METACHAR_PATTERN, r"\\\g<0>", root)
                        for root in self._roots
                    ]
                )
            except AnalysisException:
                # Concurrent writers may have deleted their temporary directories.
                existing_roots = list(filter(self._folders.exists, self._roots))
                if len(existing_roots) in (0, len(self._roots)):
                    raise
                self._roots = existing_roots

    def path_of(self, uri_column: str = FILE_URI_COLUMN) -> Column:
        """Convert a column of Spark file URIs to a ``file_path`` relative to the base directory."""
        encoded_path = F.replace(
            F.regexp_replace(uri_column, r"\A[^:/]+:(?://[^/]*)?", ""),
            F.lit("+"),
            F.lit("%2B"),
        )
        return F.substr(F.url_decode(encoded_path), F.lit(len(self._top) + 2)).alias(
            "file_path"
        )

    def listing(self, scan_df: DataFrame) -> DataFrame:
        """Return the ``file_path`` of every input file of a scan, including empty files, which produce no rows.

        The paths pass from Spark's file index to the tasks without leaving the JVM. No file is accessed.
        """
        jvm = self.spark.sparkContext._jvm
        session = self.spark._jsparkSession
        uris = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles())
        uris = jvm.scala.jdk.javaapi.CollectionConverters.asJava(uris)
        uri_rdd = self.spark.sparkContext._jsc.parallelize(
            uris, 1 + len(uris) // _PATHS_PER_TASK
        ).rdd()
        uri_df = DataFrame(
            session.createDataset(
                uri_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
            ).toDF(),
            self.spark,
        )
        return uri_df.select(self.path_of("value"))


class FileSelection(FileTree):
    """A subset of a file tree, selected by ``file_path``. The paths are collected, so their number must be bounded.

    Files are looked up by name, so the cost of a scan does not depend on how many other files the tree contains.
    """

    def __init__(self, spark: SparkSession, path: str, files: DataFrame):
        self._names = [name for (name,) in files.select("file_path").collect()]
        super().__init__(spark, path)

    def _find_roots(self, path: str) -> list[str]:
        base_dir = (
            re.sub(r"[^/]+/*\Z", "", path)
            if self.is_single_file
            else f"{path.removesuffix('/')}/"
        )
        return [base_dir + name for name in self._names]

    def scan(self, reader: DataFrameReader, name_glob: str = "*") -> DataFrame:
        """Resolve the selected paths eagerly and read the files that still exist."""
        # Treat paths as literals. Escaping is not enough, because Hadoop cannot glob a name that contains a colon.
        reader = self._configured(reader, name_glob).option("__globPaths__", False)
        while True:
            # Split the paths in the JVM, because passing a list costs one Py4J round trip per element.
            paths = self.spark._jvm.org.apache.commons.lang3.StringUtils.split(
                "\0".join(self._roots), "\0"
            )
            try:
                return DataFrame(reader._jreader.load(paths), self.spark)
            except AnalysisException:
                existing_roots = list(filter(self._folders.exists, self._roots))
                if len(existing_roots) == len(self._roots):
                    raise
                self._roots = existing_roots


def get_total_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files, according to its file listing."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
