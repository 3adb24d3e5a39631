"""End-to-end tests that chain jobs through the CLI, as an operator would run them."""

from pathlib import Path

import pytest

from tests.datasets import ParquetStreamSource, make_critical_transaction, message
from txrisk import cli
from txrisk.sources.alert_csv import read_alerts
from txrisk.sources.tables import get_table_path
from txrisk.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark):
    def run_command(name: str, /, *flags: str, **options) -> None:
        cli.main(
            [
                name,
                *flags,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ],
            spark,
        )

    return run_command


@pytest.fixture(scope="module")
def n_alerts(spark, run, folder):
    run("generate", topic=folder / "topic", count=500)
    run(
        "score",
        "--drain",
        "--from-start",
        topic=folder / "topic",
        alerts=folder / "alerts",
        progress=folder / "saved",
    )
    return read_alerts(spark, str(folder / "alerts")).count()


def test_generated_alerts_appear_in_batch_and_streaming_dashboards(
    spark, run, folder, n_alerts, tmp_path
):
    run("refresh", alerts=folder / "alerts", output=tmp_path)
    run(
        "live-panels",
        "--drain",
        alerts=folder / "alerts",
        output=tmp_path / "live",
        progress=tmp_path / "progress",
    )
    for view in ("panels", "timeline", "latest"):
        run(
            "read-panels",
            table=tmp_path / "live",
            view=view,
            save_to=tmp_path / "export" / view,
        )
        for df in (
            VersionedTable(spark, tmp_path / view).read(),
            spark.read.parquet(f"{tmp_path}/export/{view}"),
        ):
            assert n_alerts == (
                df.filter("item = 'alerts'").first().figure
                if view == "panels"
                else df.count()
            )
    assert 25 < n_alerts < 75


def test_restores_archive_and_counts_files(run, awkward_data, tmp_path, capsys):
    run("restore", archive=get_table_path(awkward_data, "alert_files"), alerts=tmp_path)
    run("count-files", alerts=tmp_path)
    assert (
        f" {sum(path.is_file() for path in tmp_path.rglob('part-*.csv'))}|"
        in capsys.readouterr().out
    )


def test_score_and_report_skips_initial_backlog_then_reports_new_messages(
    spark, run, folder, n_alerts, tmp_path
):
    options = {
        name: tmp_path / name for name in ("topic", "alerts", "progress", "output")
    }
    for expected in ([], [n_alerts]):
        run("generate", topic=options["topic"], count=500)
        run("score-and-report", **options)
        panels = VersionedTable(spark, tmp_path / "output" / "panels").read()
        assert [
            row.figure for row in panels.filter("item = 'alerts'").collect()
        ] == expected
    correlations = spark.read.parquet(
        str(max((tmp_path / "output" / "analysis").iterdir()) / "correlations")
    ).collect()
    assert len(correlations) == 9 and all(
        row.shown == f"{row.r:.2f}" for row in correlations
    )


def test_model_scoring_and_enrichment_preserve_partition_and_offset(
    spark, run, folder, n_alerts, shop_data, tmp_path
):
    history_path, chargebacks_path = (
        get_table_path(shop_data, name) for name in ("tx_history", "chargebacks")
    )
    run(
        "train",
        "--select",
        transactions=history_path,
        chargebacks=chargebacks_path,
        cutoff="2025-03-01",
        output=tmp_path,
    )
    stream_options = {"topic": folder / "topic", "progress": tmp_path / "progress"}
    run(
        "apply-model",
        "--drain",
        model=tmp_path / "model",
        output=tmp_path / "scores",
        **stream_options,
    )
    run(
        "enrich",
        "--drain",
        transactions=history_path,
        output=tmp_path / "enriched",
        **stream_options,
    )
    results = (
        spark.read.parquet(str(tmp_path / "scores")),
        VersionedTable(spark, tmp_path / "enriched").read(),
    )
    assert [
        df.select("partition_no", "offset_no").dropna().distinct().count()
        for df in results
    ] == [500, n_alerts]
    run(
        "explain",
        transactions=history_path,
        model=tmp_path / "model",
        cutoff="2025-03-31",
        save_to=tmp_path / "why",
    )
    assert (
        not spark.read.parquet(str(tmp_path / "why"))
        .filter("amount_effect > 0.05")
        .isEmpty()
    )


def test_expire_recover_and_name_stores_write_expected_tables(
    spark, run, folder, n_alerts, shop_data, tmp_path
):
    run("store-alerts", alerts=folder / "alerts", output=tmp_path)
    run("expire", output=tmp_path, before="2999-01-01")
    run("recover", topic=folder / "topic", output=tmp_path / "recovered")
    run(
        "name-stores",
        transactions=get_table_path(shop_data, "tx_history"),
        output=tmp_path / "stores",
    )
    row_counts = [
        VersionedTable(spark, tmp_path / name).read().count()
        for name in ("active", "archive", "recovered")
    ]
    assert (
        row_counts == [0, n_alerts, 0]
        and not VersionedTable(spark, tmp_path / "stores").read().isEmpty()
    )


def test_start_time_skips_backlog(spark, run, folder, n_alerts, tmp_path):
    options = {
        "topic": folder / "topic",
        "alerts": tmp_path / "alerts",
        "progress": tmp_path / "progress",
    }
    run("score", "--drain", start_at="2999-01-01", **options)
    assert read_alerts(spark, str(tmp_path / "alerts")).count() == 0


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("alert-cases", "alerts"),
        ("notify", "alerts"),
        ("store-bursts", "alerts"),
        ("hourly-rate", "topic"),
        ("deduplicate", "topic"),
    ],
)
def test_streaming_jobs_populate_output_table(
    spark, run, folder, n_alerts, tmp_path, name, source
):
    run(
        name,
        "--drain",
        output=tmp_path / "table",
        progress=tmp_path / "progress",
        **{source: folder / source},
    )
    assert not VersionedTable(spark, tmp_path / "table").read().isEmpty()


def test_exported_cases_include_all_alerts(spark, run, folder, n_alerts, tmp_path):
    run(
        "alert-cases",
        "--drain",
        alerts=folder / "alerts",
        output=tmp_path / "table",
        progress=tmp_path / "progress",
    )
    run("read-cases", table=tmp_path / "table", save_to=tmp_path / "export")
    assert (
        sum(
            row.n_alerts
            for row in spark.read.parquet(str(tmp_path / "export")).collect()
        )
        == n_alerts
    )


def test_audit_compact_and_merge_preserve_all_alerts(
    spark, run, folder, n_alerts, tmp_path, capsys
):
    run("audit", alerts=folder / "alerts")
    assert "ok" in capsys.readouterr().out
    run("compact", alerts=folder / "alerts", output=tmp_path)
    run("merge-alerts", alerts=folder / "alerts", output=tmp_path / "keyed")
    assert [
        VersionedTable(spark, tmp_path / name).read().count()
        for name in ("alerts", "keyed")
    ] == [n_alerts] * 2


def test_batch_limit_splits_backlog_and_leaves_unused_versions(
    spark, run, tmp_path, capsys
):
    topic = ParquetStreamSource(spark, tmp_path / "topic")
    table_path = tmp_path / "table"
    for offset in range(3):
        topic.add(message(offset, make_critical_transaction()))
    run(
        "hourly-rate",
        "--drain",
        topic=topic.folder,
        output=table_path,
        progress=tmp_path / "progress",
        batch_limit=1,
    )
    run("read", table=table_path, save_to=tmp_path / "export")
    assert spark.read.parquet(str(tmp_path / "export")).first().n_alerts == 3
    run("unused", table=table_path)
    unused_parent_dirs = [
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()
    ]
    assert unused_parent_dirs == ["versions", "versions", "data", "data"]


def test_backfill_and_merge_totals_accept_date_ranges(spark, run, shop_data, tmp_path):
    history_path = get_table_path(shop_data, "tx_history")
    date_range = {"first_day": "2025-02-01", "last_day": "2025-02-02"}
    run(
        "backfill-days",
        transactions=history_path,
        output=tmp_path / "alerts",
        **date_range,
    )
    run(
        "merge-totals",
        transactions=history_path,
        output=tmp_path / "totals",
        start="2025-02-01",
        end="2025-02-03",
    )
    totals = VersionedTable(spark, tmp_path / "totals").read().collect()
    assert (
        sum(row.n_alerts for row in totals)
        == VersionedTable(spark, tmp_path / "alerts").read().count()
        > 0
    )


def test_lists_and_runs_named_queries(spark, run, shop_data, tmp_path, capsys):
    run("queries")
    assert "alerts_by_hour" in capsys.readouterr().out
    run("query", name="alerts_by_hour", data=shop_data, save_to=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "hour",
        "n_alerts",
        "is_night",
    ]


def test_reads_broker_and_alert_path_from_environment(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "kafka.example:9092")
    monkeypatch.setenv("ALERTS_CSV_PATH", "/data/alerts")
    args = cli.build_parser().parse_args(["score", "--progress", "/data/progress"])
    assert (args.topic.servers, args.topic.name, args.alerts) == (
        "kafka.example:9092",
        "transactions",
        "/data/alerts",
    )
