"""Crash recovery and expiry tests for jobs that consume a folder topic via its index. All messages are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.datasets import (
    BASE_TIMESTAMP,
    make_critical_transaction,
    make_df,
    message,
    make_transaction,
)
from txrisk.schema import MESSAGE
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.topics import FolderTopic
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming import deduplication, landing, live, scoring
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries


@pytest.fixture
def indexed(tmp_path, monkeypatch):
    """Return a topic with ``read_stream`` removed, so it can only be streamed via its index."""
    monkeypatch.delattr(FolderTopic, "read_stream")
    return FolderTopic(str(tmp_path / "indexed"))


@pytest.fixture
def publish(spark, indexed):
    return lambda *values: indexed.write(
        make_df(spark, [message(0, value) for value in values], MESSAGE).repartition(2)
    )


@pytest.mark.parametrize(
    ("step", "marker"),
    [("write_text", "/committed."), ("publish", "/part-"), ("discard", "/output/")],
    ids=["after the commit", "between two files", "before the progress is saved"],
)
def test_messages_land_exactly_once_at_each_crash_point(
    spark,
    indexed,
    publish,
    drain,
    output,
    progress,
    tmp_path,
    monkeypatch,
    step,
    marker,
):
    accepted_path = str(tmp_path / "accepted")
    original_method = getattr(HadoopFileSystem, step)

    def call_then_crash(self, path, *args):
        original_method(self, path, *args)
        if marker in path:
            monkeypatch.setattr(HadoopFileSystem, step, original_method)
            raise RuntimeError("power cut")

    publish(make_transaction(), b"\xffjunk", b"", make_transaction(hour=24))
    monkeypatch.setattr(HadoopFileSystem, step, call_then_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        drain(landing.start_quarantine, indexed.follow(spark, progress))
    publish(make_critical_transaction())
    drain(landing.start_landing, indexed.follow(spark, progress), accepted_path)
    landed = landing.read_landed_messages(spark, accepted_path, output).collect()
    assert len({(row.partition_no, row.offset_no) for row in landed}) == 5
    expected = [(None, "accepted"), ("unreadable", "quarantine")] * 2 + [
        ("bad_hour", "quarantine")
    ]
    assert_same_rows([(row.problem, row.destination) for row in landed], expected)


def test_rejects_output_folder_with_file_sink_metadata_log(
    spark, indexed, output, progress
):
    Path(output, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"):
        landing.start_accepted_sink(indexed.follow(spark, progress), output, progress)


def test_late_message_updates_its_hourly_window_exactly_once(
    spark, indexed, publish, drain, output, progress, crash_after_write
):
    noon = BASE_TIMESTAMP.isoformat()
    next_hour = BASE_TIMESTAMP + timedelta(hours=1)
    publish(
        make_critical_transaction(timestamp=noon),
        make_transaction(timestamp=next_hour.isoformat()),
        b"junk",
    )
    with crash_after_write():
        drain(live.start_hourly_alert_rate, indexed.follow(spark, progress))
    publish(make_transaction(timestamp=noon))
    drain(live.start_hourly_alert_rate, indexed.follow(spark, progress))
    expected = [
        (BASE_TIMESTAMP, 2, 1, 0.5, 2),
        (next_hour, 1, 0, 0.0, 1),
        (None, 1, 0, 0.0, 0),
    ]
    assert_same_rows(VersionedTable(spark, output).read().collect(), expected)


def test_replay_with_new_checkpoint_does_not_duplicate_alerts(
    spark, indexed, publish, output, tmp_path
):
    # Spark's hash functions skip nulls, so these two transactions have the same hash.
    first_tx = make_critical_transaction(tx_id=None, user_id="x")
    second_tx = make_critical_transaction(tx_id="x", user_id=None)
    for attempt, values in enumerate([(first_tx, first_tx), (first_tx, second_tx)]):
        publish(*values)
        checkpoint_dir = str(tmp_path / f"progress{attempt}")
        messages = indexed.follow(spark, checkpoint_dir)
        await_queries(
            deduplication.start_deduplicated_alerts(
                messages, output, checkpoint_dir, AVAILABLE_NOW_TRIGGER
            )
        )
    alerts_df = deduplication.read_deduplicated_alerts(spark, output).select(
        "tx_id", "user_id"
    )
    assert_same_rows(alerts_df.collect(), [(None, "x"), ("x", None)])


def test_scoring_job_lists_topic_files_only_on_first_start(
    spark, indexed, publish, drain, output, progress, monkeypatch
):
    publish(make_critical_transaction(hour=1))
    scoring.subscribe(spark, indexed, progress)
    monkeypatch.delattr(FolderTopic, "read")
    publish(make_critical_transaction(hour=2))
    drain(
        scoring.start_csv_output,
        scoring.stream_alerts(scoring.subscribe(spark, indexed, progress)),
    )
    assert [row.hour for row in read_alerts(spark, output).collect()] == [2]
