import math
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.datasets import make_critical_transaction, history, make_transaction
from txrisk.operators import rule_tables, scoring
from txrisk.schema import ALERT
from txrisk.sources.tables import read_tables

ALL_TRIGGERED_RULES = "HIGH_AMOUNT, ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT"

TRUTH_TABLE = [
    (1000.00, "sport", 6, 0, "LOW", ""),
    (1000.00, "sport", 5, 2, "MEDIUM", "NIGHT_TX"),
    (1000.00, "elektronika", 6, 1, "MEDIUM", "ELECTRONICS"),
    (1000.00, "elektronika", 5, 3, "HIGH", "ELECTRONICS, NIGHT_TX"),
    (1000.01, "sport", 23, 0, "LOW", ""),
    (3000.00, "sport", 0, 2, "MEDIUM", "NIGHT_TX"),
    (3000.00, "elektronika", 6, 2, "MEDIUM", "ELECTRONICS, ELEC+HIGH_AMT"),
    (1000.01, "elektronika", 5, 4, "HIGH", "ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT"),
    (3000.01, "sport", 6, 2, "MEDIUM", "HIGH_AMOUNT"),
    (3000.01, "sport", 5, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
    (3000.01, "elektronika", 6, 4, "HIGH", "HIGH_AMOUNT, ELECTRONICS, ELEC+HIGH_AMT"),
    (3000.01, "elektronika", 5, 6, "CRITICAL", ALL_TRIGGERED_RULES),
    (None, None, None, 0, "LOW", ""),
    (None, "elektronika", 2, 3, "HIGH", "ELECTRONICS, NIGHT_TX"),
    (4000.00, None, 2, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
    (4000.00, "sport", None, 2, "MEDIUM", "HIGH_AMOUNT"),
    (4000.00, "Elektronika", 12, 2, "MEDIUM", "HIGH_AMOUNT"),
    (-5.00, "elektronika", -1, 3, "HIGH", "ELECTRONICS, NIGHT_TX"),
    (math.nan, "sport", 2, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
]


@pytest.fixture
def cases(spark):
    return history(
        spark,
        [
            make_transaction(amount=row[0], category=row[1], hour=row[2])
            for row in TRUTH_TABLE
        ],
    )


def test_all_rule_combinations_at_boundary_values(cases):
    scored = scoring.score_transactions(cases).orderBy("record_id").collect()
    assert [
        (row.risk_score, row.risk_level, row.triggered_rules) for row in scored
    ] == [row[3:] for row in TRUTH_TABLE]
    for row in scored:
        assert row.is_alert == (row.risk_score >= 3)
        points = (
            row.rule_high_amount,
            row.rule_electronics,
            row.rule_night,
            row.rule_electronics_high,
        )
        assert row.risk_score == sum(points)


def test_alerts_match_schema_and_record_processing_time(cases):
    alerts = scoring.build_alerts(cases)
    assert alerts.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ALERT
    ]
    timestamps = [
        row[0] for row in alerts.select(F.unix_seconds("processed_at")).collect()
    ]
    assert len(timestamps) == sum(row[3] >= 3 for row in TRUTH_TABLE)
    assert all(
        abs(timestamp - datetime.now(timezone.utc).timestamp()) < 600
        for timestamp in timestamps
    )


def test_flag_suspicious_includes_rows_below_alert_threshold(spark):
    transactions = history(
        spark,
        [
            make_transaction(amount=3000.01),
            make_transaction(hour=5),
            make_transaction(amount=None, hour=None),
        ],
    )
    flagged = (
        scoring.flag_suspicious(scoring.with_score(transactions))
        .orderBy("record_id")
        .collect()
    )
    assert [(row.is_suspicious, row.is_alert) for row in flagged] == [
        (True, False),
        (True, False),
        (False, False),
    ]


def test_custom_rule_changes_score_level_and_triggered_rules(spark):
    cash_rule = scoring.Rule(
        "rule_cash",
        "IT'S CASH",
        "payment_method = 'gotówka' OR payment_method IS NULL",
        5,
    )
    policy = replace(
        scoring.DEFAULT_POLICY,
        rules=(*scoring.DEFAULT_POLICY.rules, cash_rule),
        threshold=7,
    )
    transactions = history(
        spark,
        [
            make_transaction(payment_method="gotówka", hour=1),
            make_critical_transaction(),
        ],
    )
    (alert,) = scoring.build_alerts(transactions, policy).collect()
    assert (alert.risk_score, alert.risk_level, alert.triggered_rules) == (
        7,
        "CRITICAL",
        "NIGHT_TX, IT'S CASH",
    )


def test_live_rule_table_matches_default_policy(spark, shop_data):
    transactions, rules = read_tables(spark, shop_data, "tx_history", "risk_rules")
    columns = ["record_id", "risk_score", "risk_level", "triggered_rules"]
    actual_df = rule_tables.score_with_rule_table(transactions, rules).filter(
        "policy_name = 'live'"
    )
    assert_same_rows(
        actual_df.select(*columns).collect(),
        scoring.score_and_filter_alerts(transactions).select(*columns).collect(),
    )


def test_rule_table_too_large_to_compile_gives_same_results(spark, awkward_data):
    tables = read_tables(spark, awkward_data, "tx_history", "risk_rules", "chargebacks")
    assert rule_tables.compile_policies(tables[1], max_rules=2) is None
    inputs_by_operator = {
        rule_tables.score_with_rule_table: tables[:2],
        rule_tables.policy_change_impact: tables,
    }
    for operator, inputs in inputs_by_operator.items():
        assert_same_rows(
            operator(*inputs, max_compiled=2).collect(), operator(*inputs).collect()
        )


def test_live_level_defaults_to_low_when_live_policy_is_missing(spark, awkward_data):
    tables = read_tables(spark, awkward_data, "tx_history", "risk_rules", "chargebacks")
    impact = rule_tables.policy_change_impact(*tables, live="absent").collect()
    assert {row.live_level for row in impact} == {"LOW"}
    assert sum(row.n_transactions for row in impact) == 3 * tables[0].count()
