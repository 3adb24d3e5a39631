from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.datasets import (
    BASE_TIMESTAMP,
    make_alert,
    make_critical_transaction,
    to_csv_text,
    history,
    make_transaction,
)
from tests.test_alert_files import write_files
from txrisk.jobs import (
    analysis,
    backfill,
    compaction,
    dashboard,
    monitoring,
    publishing,
    totals,
    upsert,
)
from txrisk.operators.alert_files import snapshot_folder
from txrisk.plans.loads_sql import MERGE_DAILY_TOTALS, UPSERT_ALERT_TABLE
from txrisk.sources.alert_folder import read_alert_files
from txrisk.sources.tables import read_table
from txrisk.sources.topics import FolderTopic


@pytest.fixture
def alert_folder(tmp_path):
    """Create a folder of 350 synthetic alerts over two days, plus a corrupt, an empty and an unrelated file."""
    rows = [
        make_alert(
            tx_id=f"TX{n}",
            amount=float(n),
            processed_at=BASE_TIMESTAMP + timedelta(minutes=5 * n),
        )
        for n in range(350)
    ]
    file_contents = {
        "part-0.csv": to_csv_text(rows[:200]),
        "old/part-1.csv": to_csv_text(rows[200:]),
        "part-2.csv": to_csv_text(rows[:5]) + '"',
        "part-3.csv": "",
        "notes.csv": to_csv_text(rows[:5]),
    }
    return write_files(tmp_path / "alerts", file_contents)


def test_publish_transactions_returns_sent_counts(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    assert publishing.publish_transactions(
        history(spark, [make_transaction(), make_transaction(hour=3)]), topic
    ) == (2, 1)
    assert topic.read(spark).count() == 2


def test_second_monitoring_run_scores_only_new_messages(spark, tmp_path):
    monitoring.run_monitoring(
        history(spark, [make_critical_transaction(), make_transaction()]), str(tmp_path)
    )
    report = monitoring.run_monitoring(
        history(spark, [make_critical_transaction(amount=6000.0)]), str(tmp_path)
    )
    assert_same_rows(report.collect(), [("Gdańsk", "CRITICAL", 2, 5000.0, 6000.0)])


def test_dashboard_ignores_file_changes_after_snapshot(spark, alert_folder, tmp_path):
    dashboard_views = dashboard.build_dashboard(
        snapshot_folder(read_alert_files(spark, alert_folder))
    )
    write_files(
        tmp_path / "alerts",
        {"part-0.csv": "", "part-9.csv": to_csv_text([make_alert(tx_id="later")])},
    )
    panels, timeline, latest = dashboard.publish_dashboard(
        dashboard_views, str(tmp_path / "panels")
    )
    assert {
        row.item: row.figure for row in panels.filter("panel = 'kpi'").collect()
    } == {
        "alerts": 350,
        "mean_amount": 174.5,
        "CRITICAL": 350,
        "HIGH": 0,
    }
    assert [row.amount for row in timeline.orderBy("row_no").collect()] == list(
        range(349, 49, -1)
    )
    assert [row.tx_id for row in latest.orderBy("row_no").collect()] == [
        f"TX{n}" for n in range(349, 249, -1)
    ]
    assert len(latest.columns) == 11


def test_missing_folder_returns_empty_panels(spark, tmp_path):
    panels = dashboard.refresh_dashboard(
        spark, str(tmp_path / "none"), str(tmp_path / "out")
    )
    assert all(df.isEmpty() for df in panels)


def test_analysis_counts_invalid_files_and_writes_all_tables(
    spark, alert_folder, tmp_path
):
    metrics_df = analysis.analyse_alert_folder(
        spark, alert_folder, str(tmp_path / "report")
    )
    summary = {
        row.item: row.figure
        for row in metrics_df.filter("section = 'summary'").collect()
    }
    assert summary == {
        "files": 4,
        "alerts": 350,
        "mean_amount": 174.5,
        "median_amount": 174.5,
        "max_amount": 349,
    }
    for name in ("amount_histogram", "by_store", "by_level", "by_category", "by_hour"):
        assert (
            sum(
                row.n_alerts
                for row in spark.read.parquet(str(tmp_path / "report" / name)).collect()
            )
            == 350
        )


def test_compaction_is_idempotent_and_leaves_source_unchanged(
    spark, alert_folder, tmp_path
):
    def read_source_files():
        return {
            path: path.read_bytes() for path in (tmp_path / "alerts").rglob("*.csv")
        }

    original_files = read_source_files()
    first, second = (
        compaction.compact_alert_files(
            read_alert_files(spark, alert_folder), str(tmp_path / "out")
        )
        for _ in range(2)
    )
    assert_same_rows(second.alerts.collect(), first.alerts.collect())
    assert (second.alerts.count(), len(second.alerts.inputFiles())) == (350, 2)
    assert sorted(row.status for row in second.skipped_files.collect()) == [
        "damaged",
        "empty",
        "ignored",
    ]
    assert read_source_files() == original_files


def test_compaction_does_not_publish_on_row_count_mismatch(
    spark, alert_folder, tmp_path, monkeypatch
):
    original_load = compaction.load_with_status
    monkeypatch.setattr(
        compaction,
        "load_with_status",
        lambda *args: original_load(*args).filter("NOT tx_id <=> 'TX7'"),
    )
    with pytest.raises(RuntimeError, match="350 readable rows, but 349"):
        compaction.compact_alert_files(
            read_alert_files(spark, alert_folder), str(tmp_path / "out")
        )
    assert not (tmp_path / "out" / "alerts" / "versions").exists()


def test_backfill_overwrites_only_its_date_range_including_days_without_alerts(
    spark, tmp_path
):
    timestamps = [
        datetime(2025, 1, *parts)
        for parts in [(1, 23, 59, 59, 999999), (2,), (3, 23, 59), (4,)]
    ]
    backfill.backfill_alerts(
        history(
            spark,
            [
                make_critical_transaction(tx_id="old", received_at=ts)
                for ts in timestamps
            ],
        ),
        str(tmp_path),
    )
    corrected = [
        make_critical_transaction(tx_id="new", received_at=ts) for ts in timestamps
    ]
    corrected[1] = make_transaction(received_at=timestamps[1])
    result_df = backfill.backfill_alerts(
        history(spark, corrected), str(tmp_path), date(2025, 1, 2), date(2025, 1, 3)
    )
    assert {row.received_day.day: row.tx_id for row in result_df.collect()} == {
        1: "old",
        3: "new",
        4: "old",
    }


def test_upsert_is_idempotent_and_order_independent(spark, awkward_data, tmp_path):
    alerts = read_table(spark, awkward_data, "alerts")
    for bucket in (2, 0, 1, 2):
        upsert.upsert_alerts(
            alerts.filter(f"pmod(hash(processed_at, risk_level), 3) = {bucket}"),
            str(tmp_path),
        )
    assert_matches_sql(
        upsert.read_alert_table(spark, str(tmp_path)), awkward_data, UPSERT_ALERT_TABLE
    )


def test_totals_load_each_increment_exactly_once(spark, awkward_data, tmp_path):
    transactions = read_table(spark, awkward_data, "tx_history")
    table_path = str(tmp_path)
    cutoff = datetime(2025, 1, 28, 0, 30)
    assert totals.load_increment(transactions, table_path, start=cutoff)
    assert not totals.load_increment(transactions, table_path, start=cutoff)
    with pytest.raises(ValueError, match="overlaps"):
        totals.load_increment(
            transactions, table_path, end=cutoff + timedelta(seconds=1)
        )
    assert totals.load_increment(transactions, table_path, end=cutoff)
    assert totals.get_loaded_increments(spark, table_path) == [
        (datetime.min, cutoff),
        (cutoff, datetime.max),
    ]
    assert_matches_sql(
        totals.read_daily_totals(spark, table_path), awkward_data, MERGE_DAILY_TOTALS
    )
