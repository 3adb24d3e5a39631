"""Tests for the physical plan properties that queries need in order to scale."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from txrisk.jobs import backfill
from txrisk.operators import quality
from txrisk.operators.scoring import build_alerts
from txrisk.plans import MODULES, catalog
from txrisk.sources import tables
from txrisk.sources.synthetic import synthetic_transactions
from txrisk.sources.tables import read_table
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming.scoring import (
    skip_backlog,
    resolve_start_positions,
    stream_alerts,
)

PLANS = catalog()


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_read_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        "parse_messages",
        "score_transactions",
        "transaction_alerts",
        "score_shop_events",
        "score_with_rule_table",
        "normalise_transactions",
        "stored_alert_audit",
    ],
)
def test_row_level_queries_have_no_shuffle_sort_or_python_udf(
    spark, shop_data, explain, name
):
    assert not [
        op
        for op in extract_operators(explain(PLANS[name](spark, shop_data)))
        if re.search("Exchange|Python|Sort", op)
    ]


def test_valid_messages_are_parsed_once_despite_filters(spark, shop_data, explain):
    plan = explain(stream_alerts(read_table(spark, shop_data, "tx_messages")))
    assert plan.count("from_json(ArrayType") == 1
    assert plan.count("from_json") == 2
    assert re.search(
        r"CASE WHEN \(+abs\(.* THEN .*from_json\(StructField\(:amount", plan
    )
    assert extract_read_columns(plan) == {"value"}


def test_scoring_does_not_recompute_synthetic_columns(spark, explain, configure):
    configure({"spark.sql.codegen.fallback": "false"})
    alerts = build_alerts(synthetic_transactions(spark, 1000))
    assert explain(alerts).count("COS(") == 1
    assert alerts.collect()


def test_alert_file_is_tokenized_once(spark, shop_data, explain):
    plan = explain(PLANS["load_alert_folder"](spark, shop_data).filter("amount > 0"))
    assert plan.count("regexp_extract_all(file_text") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("score_transactions", {"record_id", "amount", "category", "hour"}),
        ("threshold_sweep", {"record_id", "amount", "category", "hour"}),
        ("alerts_by_hour", {"hour"}),
        ("alert_file_count", {"file_path"}),
        ("topic_offset_gaps", {"partition_no", "offset_no", "appended_at"}),
    ],
)
def test_unused_columns_are_pruned(
    spark, shop_data, explain, monkeypatch, name, columns
):
    # A checkpoint would hide the scan from the plan.
    monkeypatch.setattr(quality, "checkpoint", lambda df: df)
    assert extract_read_columns(explain(PLANS[name](spark, shop_data))) == columns


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("approx_amount_quantiles", {"category", "amount"}),
        ("approx_alerted_users", {"user_id", "processed_at"}),
        ("frequent_alert_users", {"user_id"}),
    ],
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    spark, shop_data, explain, name, columns
):
    plan = explain(PLANS[name](spark, shop_data))
    assert (
        "Coalesce" not in extract_operators(plan)
        and extract_operators(plan).count("Exchange") >= 2
    )
    assert extract_read_columns(plan) == columns


def test_top_n_queries_apply_limit_before_shuffle(spark, shop_data, explain):
    assert "TakeOrderedAndProject" in extract_operators(
        explain(PLANS["latest_alerts"](spark, shop_data))
    )
    assert (
        extract_operators(
            explain(PLANS["top_alerts_per_store"](spark, shop_data))
        ).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "threshold_sweep",
        "chargeback_losses",
        "policy_change_impact",
        "amount_limit_tuning",
        "amount_drift",
        "alert_headline_figures",
        "rule_cooccurrence",
        "velocity_rule",
        "unusual_amount_rule",
        "alert_context",
        "user_risk_profile",
    ],
)
def test_large_inputs_avoid_forced_broadcast_and_cartesian_product(
    spark, shop_data, explain, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not [
        op
        for op in extract_operators(explain(PLANS[name](spark, shop_data)))
        if re.search("Broadcast|Cartesian", op)
    ]


@pytest.mark.parametrize(
    ("name", "table", "n_scans"),
    [
        ("alert_headline_figures", "alerts", 1),
        ("format_alert_report", "alerts", 1),
        ("alert_latency", "alerts", 1),
        ("topic_offset_gaps", "tx_messages", 1),
        ("velocity_rule", "tx_history", 1),
        ("unusual_amount_rule", "tx_history", 1),
        ("store_hopping_rule", "tx_history", 1),
        ("alert_context", "tx_history", 1),
        ("amount_drift", "tx_history", 1),
        ("amount_limit_tuning", "tx_history", 1),
        ("new_store_rule", "tx_history", 2),
        ("user_risk_profile", "tx_history", 2),
        ("deduplicate_transactions", "tx_history", 2),
        ("behaviour_rule_backtest", "tx_history", 2),
    ],
)
def test_source_scan_count_is_bounded(
    spark, shop_data, monkeypatch, name, table, n_scans
):
    n_read = spark.sparkContext.accumulator(0)
    n_rows = read_table(spark, shop_data, table).count()
    count_row_udf = F.udf(lambda: n_read.add(1) or True, "boolean").asNondeterministic()

    def read_table_with_counter(spark, data_dir, table_name):
        df = read_table(spark, data_dir, table_name)
        return df.filter(count_row_udf()) if table_name == table else df

    for module in (tables, *MODULES):
        monkeypatch.setattr(
            module, "read_table", read_table_with_counter, raising=False
        )
    PLANS[name](spark, shop_data).write.format("noop").mode("append").save()
    assert n_rows <= n_read.value <= n_scans * n_rows


def test_skip_backlog_pushes_down_offset_filter(spark, shop_data, explain, tmp_path):
    topic = read_table(spark, shop_data, "tx_messages")
    new_messages = skip_backlog(
        topic, resolve_start_positions(topic, datetime(2025, 4, 8), str(tmp_path))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(offset_no", explain(new_messages)
    )


def test_backfill_pushes_down_date_range_filter(
    spark, shop_data, explain, monkeypatch, tmp_path
):
    plans = []
    monkeypatch.setattr(
        VersionedTable, "replace", lambda self, df, *_: plans.append(explain(df))
    )
    monkeypatch.setattr(VersionedTable, "read", lambda self: None)
    day = date(2025, 2, 1)
    backfill.backfill_alerts(
        read_table(spark, shop_data, "tx_history"), str(tmp_path), day, day
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at.*LessThan\(received_at",
        plans[0],
    )


def test_results_do_not_depend_on_ansi_mode(spark, awkward_data, configure):
    def collect_results():
        names = "load_alert_folder", "parse_messages", "feature_correlation"
        dfs = [PLANS[name](spark, awkward_data) for name in names]
        return [
            sorted(map(repr, df.collect()))
            for df in (*dfs, build_alerts(dfs[1]).drop("processed_at"))
        ]

    ansi_results = collect_results()
    configure({"spark.sql.ansi.enabled": "false"})
    assert collect_results() == ansi_results
