"""An append-only table for point lookups from streaming jobs, at a cost that scales with the number of keys requested.

Each write is sorted by key hash and stored in small Parquet pages. A small index holds the min/max hash of each
file, and Parquet keeps the same statistics per row group and page, so a lookup opens one file per write and
reads one page. Small writes are compacted, so their number grows only logarithmically with the batch count.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.frames import union_all, unique_column_name
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.versioned import LoadId, VersionedTable

MAX_LOOKUPS = 4000

_HASH_COLUMN = "key_hash"
_INDEX_FILE = "_ranges.json"
_UNINDEXED_BYTES = 2**20
_PARQUET_LAYOUT_OPTIONS = {
    "parquet.page.row.count.limit": 256,
    "parquet.block.row.count.limit": 16_384,
    "maxRecordsPerFile": 2**20,
    # With dictionary encoding, reading one page would require loading the entire dictionary.
    "parquet.enable.dictionary": False,
    # The session's cached local file system would read 64 kB after every seek, which spans many pages.
    "io.file.buffer.size": 512,
    "fs.file.impl.disable.cache": True,
}
# Approximate size of one page from each column.
_BYTES_PER_LOOKUP = 8192
_LOOKUPS_PER_SCAN = 250
# Spark pushes IN lists up to this size down to Parquet value by value. Longer lists skip pages only by min/max range.
_MAX_IN_LIST_SIZE = 10


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return f"{_HASH_COLUMN} IN ({', '.join(f'{value}L' for value in hashes)})"
    return f"({_build_hash_predicate(hashes[: len(hashes) // 2])} OR {_build_hash_predicate(hashes[len(hashes) // 2 :])})"


class KeyedLog:
    """An append-only table at ``path`` that supports lookups by ``key_columns``."""

    def __init__(self, spark: SparkSession, path: str, key_columns: Sequence[str]):
        self.keys = list(key_columns)
        self._table = VersionedTable(spark, path, **_PARQUET_LAYOUT_OPTIONS)
        self._folders = HadoopFileSystem(spark)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().drop(_HASH_COLUMN)

    def append(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` once per ``load_id``. ``combine`` may aggregate the new rows and any rows compacted with them."""

        def cluster_by_key_hash(merged_df: DataFrame) -> DataFrame:
            hashed_df = (combine(merged_df) if combine else merged_df).withColumn(
                _HASH_COLUMN, F.xxhash64(*self.keys)
            )
            # The second hash acts as a salt that spreads a skewed key across several tasks.
            return hashed_df.repartitionByRange(
                _HASH_COLUMN, F.xxhash64(*hashed_df.columns)
            ).sortWithinPartitions(_HASH_COLUMN)

        self._table.append(df, load_id, cluster_by_key_hash)
        for directory, size in self._table.folder_sizes().items():
            if size > _UNINDEXED_BYTES and not self._folders.exists(
                f"{directory}/{_INDEX_FILE}"
            ):
                hash_ranges = (
                    self._scan([directory])
                    .groupBy("_metadata.file_name")
                    .agg(F.min(_HASH_COLUMN), F.max(_HASH_COLUMN))
                )
                self._folders.create_text(
                    f"{directory}/{_INDEX_FILE}", json.dumps(hash_ranges.collect())
                )

    def fetch(self, lookup_df: DataFrame, max_lookups: int = MAX_LOOKUPS) -> DataFrame:
        """Return the rows whose key appears in ``lookup_df``, which is evaluated twice. Keys containing nulls never match.

        Falls back to a full scan for more than ``max_lookups`` keys, or when the lookups would read every page.
        """
        keys_df = lookup_df.select(*self.keys).distinct()
        if (candidates := self._pages_of(keys_df, max_lookups)) is not None:
            return candidates.join(F.broadcast(keys_df), self.keys, "semi").drop(
                _HASH_COLUMN
            )
        return self.read().join(keys_df, self.keys, "semi")

    def without_known(self, df: DataFrame, max_lookups: int = MAX_LOOKUPS) -> DataFrame:
        """Return the rows of ``df`` whose key is not stored yet, using a null-safe anti join.

        ``df`` is evaluated up to three times, and the table is read as in :meth:`fetch`. Hashes only select
        candidate rows; the join compares the actual keys.
        """
        if not self.exists():
            return df
        keys_df = df.select(*self.keys).distinct()
        join_key = F.struct(*self.keys)
        stored_key_column = unique_column_name(df, "known")
        if (candidates := self._pages_of(keys_df, max_lookups)) is None:
            candidates = self._table.read().join(
                keys_df.select(F.xxhash64(*self.keys).alias(_HASH_COLUMN)),
                _HASH_COLUMN,
                "semi",
            )
        return df.join(
            candidates.select(join_key.alias(stored_key_column)),
            join_key == F.col(stored_key_column),
            "anti",
        )

    def _pages_of(self, keys_df: DataFrame, max_lookups: int) -> DataFrame | None:
        """Return the rows matching the hash of any distinct key in ``keys_df``, or None if a full scan is cheaper."""
        dir_sizes = self._table.folder_sizes()
        if lookup_limit := min(
            max_lookups, sum(dir_sizes.values()) // _BYTES_PER_LOOKUP
        ):
            hashes = sorted(
                value
                for (value,) in keys_df.select(F.xxhash64(*self.keys)).take(
                    lookup_limit + 1
                )
            )
            if len(hashes) <= lookup_limit:
                return self._look_up(dir_sizes, hashes)
        return None

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        empty_df = self._table.read(lambda _: False)
        return (
            self._table.spark.read.schema(empty_df.schema)
            .options(**_PARQUET_LAYOUT_OPTIONS)
            .parquet(*paths)
            if paths
            else empty_df
        )

    def _look_up(self, directories: Iterable[str], hashes: Sequence[int]) -> DataFrame:
        """Return the rows matching any of the sorted ``hashes``. Directories without an index cannot be pruned."""
        hash_ranges = [
            (f"{directory}/{name}", low, high)
            for directory in directories
            for name, low, high in self._folders.read_json(f"{directory}/{_INDEX_FILE}")
            or [("", -(2**63), 2**63)]
        ]
        scans = [self._scan([])]
        for hash_batch in (
            hashes[start : start + _LOOKUPS_PER_SCAN]
            for start in range(0, len(hashes), _LOOKUPS_PER_SCAN)
        ):
            paths = [
                path
                for path, low, high in hash_ranges
                if bisect_left(hash_batch, low) < bisect_right(hash_batch, high)
            ]
            scans.append(self._scan(paths).filter(_build_hash_predicate(hash_batch)))
        return union_all(scans)
