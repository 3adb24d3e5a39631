import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from txrisk import session
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.versioned import LoadId, VersionedTable

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "day date, n bigint")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), partition_by="day")


def add_up(both):
    return both.groupBy("day").agg(F.sum("n").alias("n"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.merge(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)), add_up)
    snapshot_df = table.read()
    table.merge(rows((TUESDAY, 10), (None, 10)), add_up)
    assert dict(table.read().collect()) == {MONDAY: 1, TUESDAY: 12, None: 13}
    assert dict(snapshot_df.collect()) == {MONDAY: 1, TUESDAY: 2, None: 3}
    unchanged_files = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert [Path(path).parent.name for path in unchanged_files] == [f"day={MONDAY}"]
    unused_names = sorted(Path(path).name for path in table.unused_paths())
    assert unused_names == [
        "0000000001.json",
        f"day={TUESDAY}",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_unused_paths_are_safe_to_delete(spark, table, rows):
    table.replace(rows((MONDAY, 1)))
    table.replace(rows((MONDAY, 2), (TUESDAY, 3)))
    table.merge(rows((TUESDAY, 10)), add_up)
    unused_paths = [
        Path(path) for path in VersionedTable(spark, table.path).unused_paths()
    ]
    assert len(unused_paths) == 4
    for path in unused_paths:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    table.merge(rows((MONDAY, 20)), add_up)
    assert dict(table.read().collect()) == {MONDAY: 22, TUESDAY: 13}


def test_supports_partition_dates_outside_python_date_range(spark, table):
    days_df = spark.sql(
        "SELECT day, 1L AS n FROM VALUES DATE'0000-12-31', DATE'+10000-01-01' AS days(day)"
    )
    for _ in range(2):
        table.merge(days_df, add_up)
    assert dict(table.read().selectExpr("string(day)", "n").collect()) == {
        "0000-12-31": 2,
        "+10000-01-01": 2,
    }


def test_small_appends_are_compacted_without_rewriting_large_file(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(100_000).coalesce(1))
    large_files = table.read().inputFiles()
    for _ in range(20):
        table.append(spark.range(1).coalesce(1))
    files = table.read().inputFiles()
    assert (
        table.read().count() == 100_020 and large_files[0] in files and len(files) <= 9
    )


def test_resolves_latest_version_without_listing_and_despite_bad_hint(
    table, rows, monkeypatch
):
    for n in range(3):
        table.replace(rows((MONDAY, n)))
    for hint in ("", "99", "1"):
        HadoopFileSystem(table.spark).write_text(f"{table.path}/_latest", hint)
        assert dict(table.read().collect()) == {MONDAY: 2}
    monkeypatch.delattr(HadoopFileSystem, "names")
    assert dict(table.read().collect()) == {MONDAY: 2}


def test_append_is_idempotent_per_load_id(table, rows):
    for load_id in (
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("b", 0),
    ):
        table.append(rows((MONDAY, 1)), load_id)
    assert table.read().count() == 3
    assert table.loads() == ["a", "b"]


def test_failed_or_rejected_write_leaves_table_unchanged(table, rows):
    def fail_merge(both):
        return both.withColumn("n", F.raise_error("executor lost").cast("bigint"))

    def reject_write(staged_df):
        raise RuntimeError(f"{staged_df.count()} rows are too few")

    table.replace(rows((MONDAY, 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.merge(rows((MONDAY, 1)), fail_merge, LoadId("x"))
    with pytest.raises(RuntimeError, match="1 rows"):
        table.replace(rows((TUESDAY, 2)), check=reject_write)
    assert dict(table.read().collect()) == {MONDAY: 1}
    assert table.loads() == []


def test_concurrent_write_conflict_raises_and_preserves_first_commit(table, rows):
    with pytest.raises(FileExistsError):
        table.replace(
            rows((MONDAY, 1)), check=lambda _: table.append(rows((TUESDAY, 2)))
        )
    assert dict(table.read().collect()) == {TUESDAY: 2}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "a" / "marker")
    fs.create_text(path, "żółw")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "other")
    assert (fs.read_text(path), fs.names(str(tmp_path / "a"))) == ("żółw", ["marker"])


def make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/txrisk/x-"
    )
    assert Path(session.get_shared_dir(make_stub_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_dir(make_stub_session(master, None))
