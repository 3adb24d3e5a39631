"""Tests for streaming restarts, crash recovery and late data. All messages are synthetic."""

import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.datasets import (
    BASE_TIMESTAMP,
    ParquetStreamSource,
    make_alert,
    make_alerts_df,
    make_critical_transaction,
    to_csv_text,
    history,
    message,
    make_transaction,
)
from tests.test_alert_files import write_files
from txrisk.jobs import publishing
from txrisk.operators import reports
from txrisk.schema import (
    CHARGEBACK,
    LANDED_TRANSACTION,
    POSITION_FIELDS,
    ALERT_WITH_POSITION,
)
from txrisk.session import STREAMING_SETTINGS
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.alert_folder import read_alerts_tolerant, stream_alert_files
from txrisk.sources.topics import FolderTopic
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming import (
    bursts,
    cases,
    confirmation,
    deduplication,
    enrichment,
    landing,
    live,
    notifications,
    scoring,
)
from txrisk.streaming.runner import (
    IMMEDIATE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    await_queries,
    start_queries,
    start_foreach_batch,
)


def at(minutes: float) -> str:
    return (BASE_TIMESTAMP + timedelta(minutes=minutes)).isoformat()


def test_scoring_job_prints_fifty_untruncated_alerts_and_writes_all(
    spark, topic, drain, output, capsys
):
    store = "a very long store name " * 5 + "!"
    topic.add(
        *(message(n, make_critical_transaction(store=store)) for n in range(60)),
        message(60, b"junk"),
        message(61, make_transaction()),
    )
    drain(scoring.start_scoring, topic.stream())
    assert capsys.readouterr().out.count(store) == 50
    assert read_alerts(spark, output).count() == 60


def test_alerts_are_written_exactly_once_across_restarts(spark, topic, drain, output):
    def run_job():
        drain(
            scoring.start_csv_output,
            scoring.stream_alerts(topic.stream(), keep=POSITION_FIELDS),
        )
        return sorted(
            row.offset_no
            for row in read_alerts(spark, output, ALERT_WITH_POSITION).collect()
        )

    topic.add(message(0, make_critical_transaction()))
    assert run_job() == [0]
    # Corrupt the processed input file to verify that it is not read again.
    (topic.folder / "0.parquet").write_bytes(b"no longer readable")
    topic.add(message(5, make_critical_transaction()))
    assert run_job() == run_job() == [0, 5]
    assert read_alerts_tolerant(spark, output).count() == 2


def test_sink_failure_stops_other_query_and_raises(topic, output, progress):
    def fail_batch(batch_df, load):
        raise RuntimeError("disk full")

    topic.add(message(0, make_critical_transaction()))
    stream = scoring.stream_alerts(topic.stream())
    queries = start_queries(
        [
            lambda: scoring.start_csv_output(stream, output, progress),
            lambda: start_foreach_batch(
                stream, fail_batch, "x", progress, IMMEDIATE_TRIGGER
            ),
        ]
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries(queries, IMMEDIATE_TRIGGER)
    assert not any(query.isActive for query in queries)


def test_long_running_job_terminates_when_either_query_stops(topic, output, progress):
    console_query, csv_query = scoring.start_scoring(topic.stream(), output, progress)
    threading.Timer(0.5, console_query.stop).start()
    await_queries([console_query, csv_query], IMMEDIATE_TRIGGER)
    assert not csv_query.isActive


def test_saved_start_positions_override_later_start_time(
    spark, topic, drain, output, progress
):
    def run_job(start_at):
        positions = scoring.resolve_start_positions(
            FolderTopic(str(topic.folder)).read(spark), start_at, progress
        )
        new_messages = scoring.skip_backlog(topic.stream(), positions)
        drain(
            scoring.start_csv_output,
            scoring.stream_alerts(new_messages, keep=POSITION_FIELDS),
        )
        return sorted(
            map(
                tuple,
                read_alerts(spark, output, ALERT_WITH_POSITION)
                .select(*POSITION_FIELDS)
                .collect(),
            )
        )

    backlog_fields = {"appended_at": BASE_TIMESTAMP - timedelta(days=1)}
    topic.add(
        message(1, make_critical_transaction(), **backlog_fields),
        message(4, make_critical_transaction()),
        message(9, make_critical_transaction(), **backlog_fields),
    )
    topic.add(message(7, make_critical_transaction(), partition_no=1, **backlog_fields))
    assert run_job(BASE_TIMESTAMP) == [(0, 4), (0, 9)]
    topic.add(
        message(8, make_critical_transaction(), partition_no=1),
        message(0, make_critical_transaction(), partition_no=2),
    )
    assert run_job(BASE_TIMESTAMP + timedelta(days=9)) == [
        (0, 4),
        (0, 9),
        (1, 8),
        (2, 0),
    ]


def test_landing_recovers_from_crash_between_sink_commits(
    spark, topic, drain, output, progress, tmp_path
):
    accepted_path = str(tmp_path / "accepted")
    topic.add(message(0, make_transaction()), message(1, b"\xffjunk"))
    # Only one of the two sinks commits these messages before the job restarts.
    await_queries(
        landing.start_accepted_sink(
            topic.stream(), accepted_path, progress, AVAILABLE_NOW_TRIGGER
        )
    )
    topic.add(message(2, make_transaction(hour=24)))
    drain(landing.start_landing, topic.stream(), accepted_path)
    drain(landing.start_landing, topic.stream(), accepted_path)
    landed = landing.read_landed_messages(spark, accepted_path, output).select(
        "offset_no", "problem", "destination"
    )
    expected = [
        (0, None, "accepted"),
        (1, "unreadable", "quarantine"),
        (2, "bad_hour", "quarantine"),
    ]
    assert_same_rows(landed.collect(), expected)
    assert (
        spark.read.parquet(output).filter("offset_no = 1").first().value == b"\xffjunk"
    )


def test_panels_limit_state_partitions_without_changing_session_config(
    spark, topic, drain, progress, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    topic.add(message(0, make_transaction()))
    drain(live.start_hourly_alert_rate, topic.stream())
    assert len(list(Path(progress).glob("*/state/0/[0-9]*"))) == live.PANEL_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_live_figures_update_per_batch_without_double_counting(
    spark, alerts, drain, output, crash_after_write
):
    alerts.add(make_alert(amount=10.0))
    drain(live.start_live_figures, alerts.stream())
    assert tuple(VersionedTable(spark, output).read().first()) == (
        1,
        1,
        0,
        10.0,
        10.0,
        BASE_TIMESTAMP,
    )
    alerts.add(
        make_alert(
            amount=30.0,
            risk_level="HIGH",
            processed_at=BASE_TIMESTAMP - timedelta(days=99),
        )
    )
    with crash_after_write():
        drain(live.start_live_figures, alerts.stream())
    drain(live.start_live_figures, alerts.stream())
    assert tuple(VersionedTable(spark, output).read().first()) == (
        2,
        1,
        1,
        20.0,
        30.0,
        BASE_TIMESTAMP,
    )


def test_live_breakdowns_read_each_valid_part_file_once(spark, drain, output, tmp_path):
    folder = write_files(
        tmp_path / "files",
        {
            "part-0.csv": to_csv_text([make_alert()]),
            "other.csv": to_csv_text([make_alert()]),
        },
    )
    drain(live.start_live_breakdowns, stream_alert_files(spark, folder))
    new_files = {
        "a/part-1.csv": to_csv_text([make_alert(store="Łódź")]),
        "part-2.csv": to_csv_text([make_alert()]) + '"',
    }
    write_files(tmp_path / "files", new_files)
    drain(live.start_live_breakdowns, stream_alert_files(spark, folder))
    counts = {
        row.item: row.n_alerts for row in VersionedTable(spark, output).read().collect()
    }
    assert counts == {"Gdańsk": 1, "Łódź": 1, "elektronika": 2, "CRITICAL": 2}


def test_live_feed_orders_late_rows_without_duplicates(
    spark, alerts, drain, output, crash_after_write
):
    alerts.add(
        make_alert(tx_id="newest"), make_alert(tx_id="oldest", processed_at=None)
    )
    with crash_after_write():
        drain(live.start_live_feed, alerts.stream())
    alerts.add(
        make_alert(tx_id="late", processed_at=BASE_TIMESTAMP - timedelta(days=1))
    )
    drain(live.start_live_feed, alerts.stream())
    feed = VersionedTable(spark, output).read().orderBy("row_no")
    assert [row.tx_id for row in feed.collect()] == ["newest", "late", "oldest"]


def test_live_timeline_matches_batch_result_after_crash(
    spark, alerts, drain, output, crash_after_write
):
    rows = [
        make_alert(
            amount=float(n % 7),
            processed_at=BASE_TIMESTAMP + timedelta(minutes=n * 37 % 50),
        )
        for n in range(700)
    ]
    alerts.add(*rows[:400])
    with crash_after_write():
        drain(live.start_live_timeline, alerts.stream())
    alerts.add(*rows[400:])
    drain(live.start_live_timeline, alerts.stream())
    expected = reports.amount_timeline(make_alerts_df(spark, rows))
    assert_same_rows(VersionedTable(spark, output).read().collect(), expected.collect())


def test_stream_and_batch_publishing_assign_unique_increasing_positions(
    spark, progress, tmp_path
):
    topic = FolderTopic(str(tmp_path / "shared"))
    transaction_source = ParquetStreamSource(
        spark, tmp_path / "landed", LANDED_TRANSACTION
    )
    transaction_source.add(make_transaction(), make_transaction())
    for _ in range(2):
        await_queries(
            publishing.start_publishing(
                transaction_source.stream(), topic, progress, AVAILABLE_NOW_TRIGGER
            )
        )
    streamed = topic.read(spark).collect()
    publishing.publish_transactions(
        history(spark, [make_critical_transaction()] * 3), topic
    )
    positions = [
        (row.offset_no, row.partition_no) for row in topic.read(spark).collect()
    ]
    assert len(set(positions)) == len(positions) == 5
    assert sorted(positions)[:2] == sorted(
        (row.offset_no, row.partition_no) for row in streamed
    )


def test_late_message_updates_its_hourly_window(spark, topic, drain, output):
    topic.add(
        message(0, make_transaction(), appended_at=BASE_TIMESTAMP + timedelta(hours=1)),
        message(1, None),
    )
    drain(live.start_hourly_alert_rate, topic.stream())
    topic.add(
        message(
            2,
            make_critical_transaction(timestamp=at(59)),
            appended_at=BASE_TIMESTAMP + timedelta(days=400),
        )
    )
    drain(live.start_hourly_alert_rate, topic.stream())
    assert_same_rows(
        VersionedTable(spark, output).read().collect(),
        [(BASE_TIMESTAMP, 2, 1, 0.5, 1), (None, 1, 0, 0.0, 0)],
    )


def test_alerts_are_deduplicated_across_crash_with_disk_backed_state(
    spark, topic, drain, output, crash_after_write, configure
):
    configure(STREAMING_SETTINGS)
    zero_tx = make_critical_transaction(amount=0.0)
    nan_tx = make_critical_transaction(amount=float("nan"), store=None)
    topic.add(message(0, zero_tx), message(1, zero_tx), message(2, nan_tx))
    with crash_after_write():
        drain(deduplication.start_deduplicated_alerts, topic.stream())
    topic.add(
        message(3, {**zero_tx, "amount": -0.0}),
        message(4, {"extra": 1, **nan_tx}),
        message(5, make_critical_transaction()),
    )
    drain(deduplication.start_deduplicated_alerts, topic.stream())
    amounts = VersionedTable(spark, output).read().select("amount")
    assert_same_rows(amounts.collect(), [(0.0,), (float("nan"),), (4000.0,)])


def test_bursts_count_distinct_users_across_batches(
    spark, alerts, drain, output, crash_after_write
):
    alerts.add(
        make_alert(user_id="a"),
        make_alert(user_id="b", timestamp=at(59.5)),
        make_alert(user_id=None),
    )
    with crash_after_write():
        drain(bursts.start_store_bursts, alerts.stream())
    alerts.add(
        *(
            make_alert(user_id=user, timestamp=at(minutes))
            for user, minutes in [("a", 1), ("c", 2), ("d", 60)]
        )
    )
    drain(bursts.start_store_bursts, alerts.stream())
    assert_same_rows(
        bursts.read_store_bursts(spark, output).collect(),
        [("Gdańsk", BASE_TIMESTAMP, 3, 5)],
    )


def test_single_alert_batch_writes_only_its_windows_even_at_min_timestamp(
    spark, alerts, drain, output
):
    alerts.add(*(make_alert(timestamp=at(60 * n)) for n in range(200)))
    drain(bursts.start_store_bursts, alerts.stream())
    files_before = set(VersionedTable(spark, output).read().inputFiles())
    alerts.add(make_alert(timestamp="0001-01-01T00:00:00"))
    drain(bursts.start_store_bursts, alerts.stream())
    files_after = set(VersionedTable(spark, output).read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 4
    )


def test_late_alert_merges_two_cases_across_midnight(
    spark, alerts, drain, output, crash_after_write
):
    def collect_cases():
        rows = cases.read_alert_cases(spark, output).collect()
        return sorted(
            (row.case_start.isoformat(), row.case_end.isoformat(), row.n_alerts)
            for row in rows
        )

    alerts.add(
        *(make_alert(timestamp=at(minutes)) for minutes in (660, 690, 750, 780.5))
    )
    drain(cases.start_alert_cases, alerts.stream())
    assert collect_cases() == [
        (at(660), at(690), 2),
        (at(750), at(750), 1),
        (at(780.5), at(780.5), 1),
    ]
    alerts.add(make_alert(timestamp=at(720)))
    with crash_after_write():
        drain(cases.start_alert_cases, alerts.stream())
    drain(cases.start_alert_cases, alerts.stream())
    assert collect_cases() == [(at(660), at(750), 4), (at(780.5), at(780.5), 1)]


def test_single_alert_batch_does_not_rewrite_same_day_cases(
    spark, alerts, drain, output
):
    alerts.add(*(make_alert(user_id=f"u{n}", timestamp=at(0)) for n in range(200)))
    drain(cases.start_alert_cases, alerts.stream())
    files_before = set(VersionedTable(spark, output).read().inputFiles())
    alerts.add(make_alert(user_id="u7", timestamp=at(20)))
    drain(cases.start_alert_cases, alerts.stream())
    files_after = set(VersionedTable(spark, output).read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )
    assert sorted(
        row.n_alerts for row in cases.read_alert_cases(spark, output).collect()
    ) == [1] * 199 + [2]


def test_notification_window_stays_open_across_restarts_and_midnight(
    spark, alerts, drain, output, crash_after_write
):
    window_start = BASE_TIMESTAMP + timedelta(hours=11, minutes=30)
    hour = timedelta(hours=1)
    alerts.add(
        make_alert(processed_at=window_start, amount=1.0),
        make_alert(processed_at=BASE_TIMESTAMP - timedelta(days=5), amount=None),
    )
    with crash_after_write():
        drain(notifications.start_notifications, alerts.stream())
    last_in_window = window_start + hour - timedelta(microseconds=1)
    alerts.add(
        make_alert(processed_at=last_in_window, amount=2.0),
        make_alert(processed_at=window_start + hour),
    )
    drain(notifications.start_notifications, alerts.stream())
    alerts.add(make_alert(risk_level="HIGH", processed_at=window_start + 9 * hour))
    drain(notifications.start_notifications, alerts.stream())
    expected = [
        (BASE_TIMESTAMP - timedelta(days=5), 1, None),
        (window_start, 2, 2.0),
        (window_start + hour, 1, 4000.0),
    ]
    assert_same_rows(
        notifications.read_notifications(spark, output).drop("user_id").collect(),
        expected,
    )


def test_enrichment_appends_each_batch(spark, topic, drain, output):
    history_df = history(
        spark,
        [
            make_transaction(amount=10.0),
            make_transaction(amount=None, store=None),
            make_transaction(user_id=None),
        ],
    )
    for offset, transaction in enumerate(
        [
            make_critical_transaction(),
            make_critical_transaction(store=None),
            make_critical_transaction(user_id=None),
        ]
    ):
        topic.add(message(offset, transaction))
        # Restarts reuse the persisted aggregates, so passing an empty history has no effect.
        drain(
            enrichment.start_history_enrichment,
            topic.stream(),
            history_df.limit(0) if offset else history_df,
        )
    columns = "offset_no", "n_history", "mean_history_amount", "known_store"
    enriched = VersionedTable(spark, output).read().select(*columns)
    assert_same_rows(
        enriched.collect(),
        [(0, 2, 10.0, True), (1, 2, 10.0, False), (2, 0, None, False)],
    )


def test_chargeback_join_matches_regardless_of_arrival_order(
    spark, drain, output, tmp_path
):
    def make_chargeback(chargeback_id, record_id, delay_days):
        return {
            "chargeback_id": chargeback_id,
            "record_id": record_id,
            "reported_at": BASE_TIMESTAMP + timedelta(days=delay_days),
        }

    def run_job():
        drain(
            confirmation.start_chargeback_match,
            transaction_source.stream(),
            chargeback_source.stream(),
        )
        matches = confirmation.read_chargeback_matches(spark, output)
        return sorted(
            map(
                tuple,
                matches.select(
                    "record_id", F.coalesce("chargeback_id", F.lit(-1))
                ).collect(),
            )
        )

    transaction_source = ParquetStreamSource(
        spark, tmp_path / "landed", LANDED_TRANSACTION
    )
    chargeback_source = ParquetStreamSource(spark, tmp_path / "disputes", CHARGEBACK)
    transaction_source.add(
        make_critical_transaction(record_id=1, received_at=BASE_TIMESTAMP),
        make_critical_transaction(record_id=3, received_at=BASE_TIMESTAMP),
    )
    chargeback_source.add(make_chargeback(20, 2, 0))
    assert run_job() == [(1, -1), (3, -1)]
    transaction_source.add(
        make_critical_transaction(record_id=2, received_at=BASE_TIMESTAMP)
    )
    chargeback_source.add(
        make_chargeback(20, 2, 0), make_chargeback(10, 1, 30), make_chargeback(11, 1, 1)
    )
    chargeback_source.add(
        make_chargeback(30, 3, 30.001), make_chargeback(31, 3, -0.001)
    )
    assert run_job() == [(1, 10), (1, 11), (2, 20), (3, -1)]
    assert (
        VersionedTable(spark, output).read().filter("chargeback_id IS NULL").count()
        == 3
    )
