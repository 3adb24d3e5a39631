"""Spark session helpers and the shared directory for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation dominates planning time for short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streams that accept arbitrarily late data have unbounded state, which must be stored off-heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    app_name: str = "txrisk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``spark-submit`` sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as overrides, without affecting other threads that use ``spark``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException:
                # getOrCreate() on a running session leaves startup-only configs in it, which cannot be set at runtime.
                if key in settings:
                    raise
    return session


def with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a session created by :func:`clone_session` with ``settings``."""
    spark = rows.sparkSession
    view_name = f"txrisk_{uuid.uuid4().hex}"
    # A global temp view is the only way to pass a logical plan to another session.
    rows.createGlobalTempView(view_name)
    try:
        return clone_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines how many ways skewed keys are split."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster. Current cores underestimate it under dynamic allocation."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="txrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/txrisk/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet with ``options`` so that readers of wide rows can prune columns."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle code from the module's top-level package by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])


def run_in_parallel(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(inheritable_thread_target(spark)(action), items))
