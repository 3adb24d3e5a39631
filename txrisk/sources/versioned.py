"""A versioned Parquet table with atomic commits, for jobs that update their previous output.

    <path>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <path>/versions/0000000007.json
    <path>/_latest

Data files are never modified or deleted. A write adds new folders and then commits a version
file listing all active folders, so a job that fails mid-write leaves the previous version
readable. Each version also records its load IDs, which makes replaying a load or micro-batch
idempotent. ``_latest`` is only a hint that avoids listing the versions. Concurrent writers are
not supported.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.operators.frames import create_empty_df
from txrisk.sources.folders import HadoopFileSystem

# Partition values are strings, such as 2025-01-31, because Python's date range is narrower than Spark's.
PartitionPredicate = Callable[[str | None], bool]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_MERGE = 8


class LoadId(NamedTuple):
    """Idempotency key for a write: the name of an incremental load, or a stream name and micro-batch ID."""

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    def contains(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.name, -1) >= load_id.sequence
        )

    def small_tail(self) -> list[str]:
        """Return the newest folders to compact, once enough have accumulated and none dominates their total size."""
        candidates, total_bytes = [], 0
        for folder in reversed(self.folders):
            size = self.sizes.get(folder)
            if size is None or (len(candidates) > 1 and size > total_bytes):
                break
            candidates.append(folder)
            total_bytes += size
        is_skewed = (
            candidates and 2 * max(map(self.sizes.get, candidates)) > total_bytes
        )
        return (
            candidates
            if len(candidates) >= _FOLDERS_PER_MERGE and not is_skewed
            else []
        )


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def _all_partitions(_: str | None) -> bool:
    return True


def _prune_partitions(
    folders: list[str], partition_filter: PartitionPredicate
) -> list[str]:
    return [
        folder for folder in folders if partition_filter(_parse_partition_value(folder))
    ]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A table at ``path``, optionally partitioned by the date or numeric column ``partition_by``.

    ``options`` are passed to the Parquet writer and reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        **options: object,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._options = options
        self._folders = HadoopFileSystem(spark)

    def exists(self) -> bool:
        return self._current().schema is not None

    def loads(self) -> list[str]:
        """Return the names of all committed loads."""
        return list(self._current().loads)

    def last_sequence(self, name: str) -> int:
        """Return the last committed sequence number for the named load, or -1 if there is none."""
        return self._current().loads.get(name, -1)

    def read(self, partition_filter: PartitionPredicate = _all_partitions) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return self._scan(
            StructType.fromJson(version.schema),
            _prune_partitions(version.folders, partition_filter),
        )

    def folder_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each active folder of an unpartitioned table."""
        return {
            f"{self.path}/data/{folder}": size
            for folder, size in self._current().sizes.items()
        }

    def partitions(self) -> set[str | None]:
        """Return the values of all non-empty partitions."""
        return set(map(_parse_partition_value, self._current().folders))

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        combine: Callable[[DataFrame], DataFrame] = _identity,
    ) -> None:
        """Append ``combine(rows)``.

        In an unpartitioned table, small recent folders are periodically compacted together with the new
        rows. A folder is compacted only after at least as many bytes have been written after it, so a small
        batch never rewrites a large table and the folder count grows logarithmically with the batch count.
        """
        version = self._current()
        if version.contains(load_id):
            return
        folders_to_compact = version.small_tail()
        if folders_to_compact:
            rows = rows.unionByName(self._scan(rows.schema, folders_to_compact)).hint(
                "rebalance"
            )
        self._commit(version, combine(rows), folders_to_compact, load_id)

    def replace(
        self,
        rows: DataFrame,
        partition_filter: PartitionPredicate = _all_partitions,
        load_id: LoadId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the matching partitions with ``rows``. Overwrites the whole table by default.

        ``check`` receives the written rows, read back before they become visible to readers, and can
        abort the commit by raising.
        """
        version = self._current()
        if not version.contains(load_id):
            self._commit(
                version,
                rows,
                _prune_partitions(version.folders, partition_filter),
                load_id,
                check,
            )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Write ``combine(existing rows + rows)``, reading and rewriting only the partitions present in ``rows``.

        ``rows`` is evaluated twice, so it should be materialized or cheap to recompute.
        """
        version = self._current()
        if version.contains(load_id):
            return
        partition_filter = _all_partitions
        if self.partition_by:
            partition_values = rows.select(
                F.col(self.partition_by).cast("string")
            ).distinct()
            partition_filter = {
                value for (value,) in partition_values.collect()
            }.__contains__
        folders = _prune_partitions(version.folders, partition_filter)
        self._commit(
            version,
            combine(rows.unionByName(self._scan(rows.schema, folders))),
            folders,
            load_id,
        )

    def unused_paths(self) -> list[str]:
        """Return old version files and the data folders left behind by superseded or failed writes.

        They are safe to delete once no reader is using an older version and no write is in progress.
        """
        active_folders = set(self._current().folders)
        active_write_dirs = {folder.partition("/")[0] for folder in active_folders}
        unused = [
            f"versions/{name}"
            for name in self._folders.names(f"{self.path}/versions")[:-1]
        ]
        for write_dir in self._folders.names(f"{self.path}/data"):
            if write_dir not in active_write_dirs:
                unused.append(f"data/{write_dir}")
            elif write_dir not in active_folders:
                unused += [
                    f"data/{folder}"
                    for folder in self._partitions(write_dir)
                    if folder not in active_folders
                ]
        return [f"{self.path}/{path}" for path in unused]

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _hinted_number(self) -> int | None:
        try:
            version_number = int(self._folders.read_text(f"{self.path}/_latest"))
        except (Py4JJavaError, ValueError):
            return None
        return (
            version_number
            if self._folders.exists(self._version_path(version_number))
            else None
        )

    def _current(self) -> _TableVersion:
        version_number = self._hinted_number()
        if version_number is None:
            version_files = self._folders.names(f"{self.path}/versions")
            if not version_files:
                return _TableVersion()
            version_number = int(version_files[-1].removesuffix(".json"))
        while self._folders.exists(self._version_path(version_number + 1)):
            version_number += 1
        return _TableVersion(
            **json.loads(self._folders.read_text(self._version_path(version_number)))
        )

    def _partitions(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folders.names(f"{self.path}/data/{write_dir}")
        ]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            **self._options, basePath=f"{self.path}/data"
        )
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _commit(
        self,
        version: _TableVersion,
        rows: DataFrame,
        replaced_folders: list[str],
        load_id: LoadId | None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        write_dir = f"write={uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance so that a small partition gets one file and a large one is split across tasks.
            writer = rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        else:
            writer = rows.write
        writer.options(**self._options).parquet(f"{self.path}/data/{write_dir}")
        added = self._partitions(write_dir) if self.partition_by else [write_dir]
        if check:
            check(self._scan(rows.schema, added))
        removed = set(replaced_folders)
        added_sizes = (
            {}
            if self.partition_by
            else {write_dir: self._folders.size(f"{self.path}/data/{write_dir}")}
        )
        next_version = _TableVersion(
            number=version.number + 1,
            schema=rows.schema.jsonValue(),
            folders=[folder for folder in version.folders if folder not in removed]
            + added,
            loads={**version.loads, **dict([load_id] if load_id else [])},
            sizes={
                folder: size
                for folder, size in version.sizes.items()
                if folder not in removed
            }
            | added_sizes,
        )
        self._folders.create_text(
            self._version_path(next_version.number), json.dumps(asdict(next_version))
        )
        self._folders.write_text(f"{self.path}/_latest", str(next_version.number))
