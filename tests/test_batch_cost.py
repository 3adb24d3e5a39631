"""Tests that the cost of a small micro-batch is independent of history size. All rows are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.datasets import (
    BASE_TIMESTAMP,
    ParquetStreamSource,
    make_alert,
    make_critical_transaction,
    make_df,
    message,
)
from txrisk.functions.times import timestamp_ntz_literal
from txrisk.schema import (
    CHARGEBACK,
    LANDED_TRANSACTION,
    MESSAGE,
    STORED_ALERT,
    TRANSACTION_FIELDS,
)
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.keyed import KeyedLog
from txrisk.sources.topics import FolderTopic
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming import (
    confirmation,
    deduplication,
    enrichment,
    notifications,
    scoring,
)
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries

BATCH_USER_IDS = range(0, 200_000, 2000)


def make_history_df(spark, n_rows: int):
    """Return one critical transaction for each of `n_rows` users."""
    return spark.range(n_rows).select(
        F.col("id").alias("record_id"),
        F.concat(F.lit("u"), "id").alias("user_id"),
        (3001 + F.pmod(F.xxhash64("id"), F.lit(10**6)) / 100).alias("amount"),
        F.lit(3).alias("hour"),
        *(
            F.lit(value).alias(name)
            for name, value in (
                ("category", "x"),
                ("store", "y"),
                ("risk_level", "CRITICAL"),
            )
        ),
        *(
            timestamp_ntz_literal(BASE_TIMESTAMP).alias(name)
            for name in ("received_at", "processed_at")
        ),
    )


def enriching(spark, folder: Path, n_rows: int, settings: tuple):
    topic = ParquetStreamSource(spark, folder / "topic")
    yield lambda: enrichment.start_history_enrichment(
        topic.stream(), make_history_df(spark, n_rows), *settings
    )
    topic.add(
        *(
            message(n, make_critical_transaction(user_id=f"u{n}", store="y"))
            for n in BATCH_USER_IDS
        )
    )
    yield
    yield VersionedTable(spark, settings[0]).read().filter(
        "n_history = 1 AND known_store"
    )


def confirming(spark, folder: Path, n_rows: int, settings: tuple):
    transactions = ParquetStreamSource(spark, folder / "landed", LANDED_TRANSACTION)
    chargebacks = ParquetStreamSource(spark, folder / "disputes", CHARGEBACK)
    make_history_df(spark, n_rows).write.mode("append").parquet(
        str(transactions.folder)
    )
    yield lambda: confirmation.start_chargeback_match(
        transactions.stream(), chargebacks.stream(), *settings
    )
    record_ids = (n * n_rows // BATCH_USER_IDS.stop for n in BATCH_USER_IDS)
    chargebacks.add(
        *(
            {"chargeback_id": n, "record_id": n, "reported_at": BASE_TIMESTAMP}
            for n in record_ids
        )
    )
    yield
    yield confirmation.read_chargeback_matches(spark, settings[0]).filter(
        "chargeback_id = record_id"
    )


def notifying(spark, folder: Path, n_rows: int, settings: tuple):
    alerts = ParquetStreamSource(spark, folder / "alerts", STORED_ALERT)
    make_history_df(spark, n_rows).write.mode("append").parquet(str(alerts.folder))
    yield lambda: notifications.start_notifications(alerts.stream(), *settings)
    alerts.add(
        *(
            make_alert(
                user_id=f"u{n}", processed_at=BASE_TIMESTAMP + timedelta(minutes=1)
            )
            for n in BATCH_USER_IDS
        )
    )
    yield
    yield notifications.read_notifications(spark, settings[0]).filter("n_alerts = 2")


def deduplicating(spark, folder: Path, n_rows: int, settings: tuple):
    topic = ParquetStreamSource(spark, folder / "topic")
    literal_cols = {
        name: F.lit(value) for name, value in make_critical_transaction().items()
    }
    existing_alerts_df = make_history_df(spark, n_rows).withColumns(
        {**literal_cols, "user_id": F.col("user_id"), "risk_score": F.lit(6)}
    )
    KeyedLog(spark, settings[0], TRANSACTION_FIELDS).append(
        existing_alerts_df.select(*TRANSACTION_FIELDS, "risk_score")
    )
    yield lambda: deduplication.start_deduplicated_alerts(topic.stream(), *settings)
    topic.add(
        *(
            message(
                n, make_critical_transaction(user_id=f"u{n}" if n % 4000 else f"v{n}")
            )
            for n in BATCH_USER_IDS
        )
    )
    yield
    user_ids = [f"u{n}" if n % 4000 else f"v{n}" for n in BATCH_USER_IDS]
    yield deduplication.read_deduplicated_alerts(spark, settings[0]).filter(
        F.col("user_id").isin(user_ids)
    )


@pytest.mark.parametrize("job", [enriching, confirming, notifying, deduplicating])
def test_small_batch_io_stays_bounded_with_10x_history(
    spark, bytes_moved, tmp_path, job
):
    def measure_batch_io(n_rows: int) -> list[int]:
        """Return the bytes read and written by one batch, given `n_rows` rows of history.

        `job` yields three times: its start function once the history is set up, None once the batch is added,
        and finally its result DataFrame.
        """
        folder = tmp_path / str(n_rows)
        steps = job(
            spark,
            folder,
            n_rows,
            (str(folder / "table"), str(folder / "progress"), AVAILABLE_NOW_TRIGGER),
        )
        start_query = next(steps)
        await_queries(start_query())
        next(steps)
        io_bytes = bytes_moved(lambda: await_queries(start_query()))
        assert next(steps).count() == len(BATCH_USER_IDS)
        return io_bytes

    (read_1x, written_1x), (read_10x, written_10x) = measure_batch_io(
        BATCH_USER_IDS.stop
    ), measure_batch_io(10 * BATCH_USER_IDS.stop)
    # In a small table, keys share Parquet footers and page indexes, so bytes read grow until each key hits its own file.
    assert 0 < read_10x < min(2.5 * read_1x, 40_000 * len(BATCH_USER_IDS))
    assert written_10x == pytest.approx(written_1x, rel=0.1)


@pytest.mark.parametrize("max_lookups", [0, 4000])
def test_point_lookups_and_scans_return_same_rows(
    spark, configure, monkeypatch, tmp_path, max_lookups
):
    monkeypatch.setattr("txrisk.sources.keyed._BYTES_PER_LOOKUP", 1)
    monkeypatch.setattr("txrisk.sources.keyed._UNINDEXED_BYTES", 0)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    log = KeyedLog(spark, str(tmp_path), ["key"])
    for start in (0, 3000):
        log.append(
            spark.range(start, start + 3000).selectExpr(
                "id", "nullif(if(id % 3 = 0, 0, id % 1000), 7) AS key"
            )
        )
    keys_df = spark.range(-5, 600).selectExpr("nullif(id, 7) AS key")
    expected = [
        n for n in range(6000) if n % 3 == 0 or n % 1000 < 600 and n % 1000 != 7
    ]
    assert (
        sorted(
            row.id for row in log.fetch(keys_df.union(keys_df), max_lookups).collect()
        )
        == expected
    )
    assert log.fetch(keys_df.limit(0), max_lookups).isEmpty()
    assert sorted(
        row.key for row in log.without_known(keys_df, max_lookups).collect()
    ) == list(range(-5, 0))


def test_topic_write_and_consume_cost_is_independent_of_prior_writes(
    spark, monkeypatch, tmp_path
):
    original_locate = HadoopFileSystem._locate
    original_paths = HadoopFileSystem._paths
    accessed_paths = []
    costs = []
    monkeypatch.setattr(
        HadoopFileSystem,
        "_locate",
        lambda self, path: accessed_paths.append(path) or original_locate(self, path),
    )
    monkeypatch.setattr(
        HadoopFileSystem,
        "_paths",
        lambda self, statuses: accessed_paths.extend(
            paths := original_paths(self, statuses)
        )
        or paths,
    )
    for n_writes in (10, 10_000):
        topic, checkpoint_dir, batches = (
            FolderTopic(str(tmp_path / f"topic{n_writes}")),
            str(tmp_path / f"at{n_writes}"),
            [],
        )
        for write_id in range(n_writes - 1):
            Path(topic.path, "writes", f"{write_id:010d}").mkdir(parents=True)
        topic.write(make_df(spark, [message(0, b"earlier")], MESSAGE))
        Path(checkpoint_dir).mkdir()
        Path(checkpoint_dir, "position.1.json").write_text(
            f"[1, [{n_writes}, {n_writes}]]"
        )
        accessed_paths.clear()
        topic.write(make_df(spark, [message(0, b"later")], MESSAGE), "named")
        topic.follow(spark, checkpoint_dir).drain(
            checkpoint_dir,
            lambda df, _: batches.append((df.inputFiles(), df.collect())),
        )
        ((input_files, (row,)),) = batches
        assert (row.value, row.offset_no >> 33) == (b"later", n_writes)
        costs.append((len(accessed_paths), len(input_files)))
    assert costs[0] == costs[1]


def test_writer_retries_with_next_sequence_number_on_conflict(
    spark, monkeypatch, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    original_publish = HadoopFileSystem.publish_folder

    def publish_after_concurrent_write(*args):
        monkeypatch.setattr(HadoopFileSystem, "publish_folder", original_publish)
        topic.write(make_df(spark, [message(0, b"fast")], MESSAGE))
        original_publish(*args)

    monkeypatch.setattr(
        HadoopFileSystem, "publish_folder", publish_after_concurrent_write
    )
    for _ in range(2):
        topic.write(make_df(spark, [message(0, b"slow")], MESSAGE), "replayed")
    assert [row.value for row in topic.read(spark).orderBy("offset_no").collect()] == [
        b"fast",
        b"slow",
    ]


def test_consumer_skips_expired_writes_and_rejects_files_without_offsets(
    spark, drain, output, progress, mounted, tmp_path
):
    topic = FolderTopic(f"{mounted}/topic", batch_limit=2)
    for hour in range(3):
        topic.write(
            make_df(spark, [message(0, make_critical_transaction(hour=hour))], MESSAGE)
        )
    (tmp_path / "topic" / "writes" / f"{1:010d}").rename(tmp_path / "expired")
    drain(
        scoring.start_csv_output,
        scoring.stream_alerts(
            scoring.subscribe(spark, topic, progress, from_start=True)
        ),
    )
    assert sorted(row.hour for row in read_alerts(spark, output).collect()) == [0, 2]
    (tmp_path / "expired").rename(tmp_path / "topic" / "dropped")
    with pytest.raises(StreamingQueryException, match="not published"):
        drain(
            scoring.start_csv_output,
            scoring.stream_alerts(scoring.subscribe(spark, topic, progress)),
        )
