import os
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import datasets
from txrisk.schema import STORED_ALERT
from txrisk.session import create_session
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create the shared SparkSession. Its time zone observes daylight saving time, which must not affect results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Warsaw",
        # Mimic a cluster, where Python workers cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = create_session("txrisk-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Return a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def shop_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folder sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def topic(spark, tmp_path):
    return datasets.ParquetStreamSource(spark, tmp_path / "topic")


@pytest.fixture
def alerts(spark, tmp_path):
    return datasets.ParquetStreamSource(spark, tmp_path / "alerts", STORED_ALERT)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def drain(output, progress):
    """Return a function that runs a streaming job until all available input is processed."""
    return lambda start_job, *inputs: await_queries(
        start_job(*inputs, output, progress, AVAILABLE_NOW_TRIGGER)
    )


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a function that makes the job fail after its next versioned table commit, before it checkpoints."""

    def inject_failure():
        original_commit = VersionedTable._commit

        def commit_then_fail(*args, **kwargs):
            monkeypatch.setattr(VersionedTable, "_commit", original_commit)
            original_commit(*args, **kwargs)
            raise RuntimeError("power cut")

        monkeypatch.setattr(VersionedTable, "_commit", commit_then_fail)
        return pytest.raises(StreamingQueryException, match="power cut")

    return inject_failure


@pytest.fixture
def mounted(configure, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only Spark's Hadoop file system layer can resolve."""
    cluster = f"cluster{uuid.uuid4().hex}"
    configure({f"fs.viewfs.mounttable.{cluster}.link./data": tmp_path.as_uri()})
    return f"viewfs://{cluster}/data"


@pytest.fixture
def bytes_moved(spark, configure):
    """Return a function that runs an action and reports the file bytes Spark read and wrote during it."""
    # Disable Parquet's vectored reads, which Hadoop's file system statistics do not count.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})

    def get_io_totals() -> list[int]:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return [
            sum(stats.getBytesRead() for stats in fs_stats),
            sum(stats.getBytesWritten() for stats in fs_stats),
        ]

    def measure_io(action) -> list[int]:
        before = get_io_totals()
        action()
        return [end - start for start, end in zip(before, get_io_totals())]

    return measure_io
