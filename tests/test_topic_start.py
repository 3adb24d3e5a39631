"""Tests for resolving a job's starting offset in a folder topic. All messages are synthetic."""

import json
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from tests.datasets import BASE_TIMESTAMP, make_critical_transaction, make_df, message
from txrisk.schema import MESSAGE
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.topics import FolderTopic
from txrisk.streaming.scoring import start_csv_output, stream_alerts, subscribe


def at(minute: int):
    return BASE_TIMESTAMP + timedelta(minutes=minute)


def get_append_marker_path(topic: FolderTopic, write_no: int) -> Path:
    return Path(topic.path, "writes", f"{write_no:010d}", "_appended_at.json")


@pytest.fixture
def publish(spark, monkeypatch):
    """Publish one alert-triggering message with the clock mocked to ``minute`` minutes past noon."""

    def publish_message(topic: FolderTopic, tx_id: str, minute: int) -> None:
        monkeypatch.setattr("txrisk.sources.topics.utc_now", lambda: at(minute))
        topic.write(
            make_df(
                spark, [message(0, make_critical_transaction(tx_id=tx_id))], MESSAGE
            )
        )

    return publish_message


@pytest.fixture
def score(spark, drain, output, progress):
    """Run the scoring job and return the sorted transaction IDs of all alerts written so far."""

    def run_scoring(topic: FolderTopic, **start_options) -> list[str]:
        drain(
            start_csv_output,
            stream_alerts(subscribe(spark, topic, progress, **start_options)),
        )
        return sorted(row.tx_id for row in read_alerts(spark, output).collect())

    return run_scoring


def test_seek_is_exact_with_all_markers_and_never_skips_new_writes_with_missing_markers(
    monkeypatch,
):
    markers = []
    monkeypatch.setattr(FolderTopic, "_n_writes", lambda *_: len(markers))
    monkeypatch.setattr(
        FolderTopic, "_time_of", lambda self, fs, write_no: markers[write_no]
    )
    for n_writes, minute in product(range(10), range(9)):
        times = [at(n) for n in (1, 1, 2, 4, 4, 4, 5, 7, 7)[:n_writes]]
        n_older = sum(time < at(minute) for time in times)
        for presence_mask in product((True, False), repeat=n_writes):
            markers[:] = (
                time if is_present else None
                for time, is_present in zip(times, presence_mask)
            )
            start_index = FolderTopic("unused")._seek(None, at(minute))
            assert (
                start_index == n_older
                if all(presence_mask)
                else 0 <= start_index <= n_older
            )


def test_initial_start_cost_is_independent_of_backlog_size(
    spark, publish, monkeypatch, tmp_path
):
    original_locate = HadoopFileSystem._locate
    original_paths = HadoopFileSystem._paths
    accessed_paths = []
    access_counts = []
    monkeypatch.setattr(
        HadoopFileSystem,
        "_locate",
        lambda self, path: accessed_paths.append(path) or original_locate(self, path),
    )
    monkeypatch.setattr(
        HadoopFileSystem,
        "_paths",
        lambda self, entries: accessed_paths.extend(
            paths := original_paths(self, entries)
        )
        or paths,
    )
    for n_writes in (10, 10_000):
        topic, progress, batches = (
            FolderTopic(str(tmp_path / f"topic{n_writes}")),
            str(tmp_path / f"at{n_writes}"),
            [],
        )
        for marker_path in (
            get_append_marker_path(topic, write_no) for write_no in range(n_writes)
        ):
            marker_path.parent.mkdir(parents=True)
            marker_path.write_text(json.dumps(BASE_TIMESTAMP.isoformat()))
            marker_path.with_name("part-0.parquet").write_text(
                "Deliberately corrupt: reading the backlog would fail."
            )
        publish(topic, "fresh", 5)
        accessed_paths.clear()
        subscribe(spark, topic, progress, at(1)).drain(
            progress, lambda batch_df, _: batches.append(batch_df.collect())
        )
        ((row,),) = batches
        assert (row.appended_at, row.offset_no >> 33) == (at(5), n_writes)
        access_counts.append(len(accessed_paths))
    assert access_counts[0] == access_counts[1]


def test_restart_keeps_initial_start_position_even_if_nothing_was_read(
    publish, score, mounted
):
    topic = FolderTopic(f"{mounted}/topic")
    publish(topic, "backlog", 0)
    assert score(topic, start_at=at(5)) == []
    publish(topic, "early", 4)
    publish(topic, "on time", 5)
    assert score(topic, start_at=at(60)) == ["on time"]
    assert score(topic, from_start=True) == ["on time"]


def test_batch_read_from_timestamp_prunes_earlier_writes(spark, publish, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for minute in (1, 3, 3):
        publish(topic, "any", minute)
    for minute, expected in ((0, [1, 3, 3]), (3, [3, 3]), (4, [])):
        messages_df = topic.read(spark, at(minute))
        assert sorted(row.appended_at for row in messages_df.collect()) == list(
            map(at, expected)
        )
        assert len({Path(file).parent for file in messages_df.inputFiles()}) == len(
            expected
        )


def test_unindexed_folder_is_filtered_by_message_timestamp(spark, topic):
    topic.add(
        *(
            {**message(n, b"any"), "appended_at": time}
            for n, time in enumerate((at(0), at(5), None))
        )
    )
    assert sorted(
        row.offset_no
        for row in FolderTopic(str(topic.folder)).read(spark, at(5)).collect()
    ) == [1, 2]


def test_writer_clock_skew_does_not_skip_earlier_writes(publish, score, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for tx_id, minute in (("backlog", 0), ("fresh", 9), ("slow clock", 1)):
        publish(topic, tx_id, minute)
    assert score(topic, start_at=at(5)) == ["fresh", "slow clock"]
