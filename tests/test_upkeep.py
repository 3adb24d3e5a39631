"""Tests for alert recovery, alert retention and store name normalization. All test data is synthetic."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.datasets import (
    BASE_TIMESTAMP,
    make_alert,
    make_alerts_df,
    make_critical_transaction,
    make_df,
    history,
    message,
    make_transaction,
)
from txrisk.jobs import recovery, retention, store_directory
from txrisk.schema import ALERT_FIELDS, MESSAGE, POSITION_FIELDS
from txrisk.sources.versioned import VersionedTable

# Each payload with its expected (amount, hour, old score, new score) after repair, or None if no repair applies.
REPAIR_CASES = [
    (' [{"amount": 4000, "hour": 1}] ', (4000.0, 1, 0, 4)),
    ('[{"Amount": "3000,5 zł", "hour": "-1"}]', (3000.5, -1, 0, 4)),
    ('{"Amount": 4000, "hour": 1}', (4000.0, 1, 2, 4)),
    ('{"Amount": null}', (None, None, 0, 0)),
    ('{"amount": "NaN", "hour": 2.0}', (float("nan"), 2, 2, 4)),
    ('{"amount": "-12.50", "hour": 1, "category": "elektronika"}', (-12.5, 1, 3, 3)),
    ('{"amount": null, "Amount": 4000}', None),
    ('{"amount": "1 000", "hour": 2.5}', None),
    ('{"amount": "12zł", "hour": "4294967296"}', None),
    ('[{"amount": 1}, {"amount": 2}]', None),
    ('[[{"amount": 1}]]', None),
    ('{"amount": "5"', None),
]


def test_recovery_applies_repairs_in_order_and_is_idempotent(spark, tmp_path):
    messages_df = make_df(
        spark,
        [
            message(offset, payload.encode())
            for offset, (payload, _) in enumerate(REPAIR_CASES)
        ],
        MESSAGE,
    )
    expected = [
        (0, offset, *row, row[2] < 3 <= row[3])
        for offset, (_, row) in enumerate(REPAIR_CASES)
        if row
    ]
    for _ in range(2):
        assert_same_rows(
            recovery.recover_missed_alerts(messages_df, str(tmp_path)).collect(),
            expected,
        )
    stored_df = VersionedTable(spark, str(tmp_path)).read()
    assert stored_df.columns == [*ALERT_FIELDS, *POSITION_FIELDS]
    assert sorted(row.offset_no for row in stored_df.collect()) == [0, 1, 2, 4]


@pytest.mark.parametrize("failing", ["archive", "totals", "active"])
def test_retrying_interrupted_expiry_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, failing
):
    def fail_commit(*_):
        raise RuntimeError("power cut")

    old_alert, older_alert = (
        make_alert(processed_at=BASE_TIMESTAMP - timedelta(days=days))
        for days in (1, 5)
    )
    store = retention.AlertStore(spark, str(tmp_path))
    store.load(
        make_alerts_df(
            spark,
            [
                older_alert,
                older_alert,
                old_alert,
                make_alert(),
                make_alert(processed_at=None),
            ],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(getattr(store, failing), "_commit", fail_commit)
        store.expire(date(2025, 1, 14))
    store.load(make_alerts_df(spark, [older_alert]))
    for day in (15, 15, 1):
        store.expire(date(2025, 1, day))
    archived_rows = store.archive.read().select(*ALERT_FIELDS).collect()
    assert_same_rows(
        archived_rows,
        [row.values() for row in (older_alert, older_alert, older_alert, old_alert)],
    )
    totals_df = store.all_time_totals().selectExpr(
        "place", "day(processed_day)", "n_alerts"
    )
    expected = [
        ("archived", 10, 3),
        ("archived", 14, 1),
        ("active", 15, 1),
        ("active", None, 1),
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_store_name_variants_map_to_most_frequent_spelling(spark):
    decomposed = "Ło\N{COMBINING ACUTE ACCENT}dz\N{COMBINING ACUTE ACCENT}"
    spellings = [
        "Łódź",
        "Łódź",
        " LODZ ",
        decomposed,
        "b",
        "B",
        "b\t",
        " ",
        "\N{COMBINING ACUTE ACCENT}",
        None,
    ]
    transactions_df = history(
        spark,
        [
            *(make_transaction(store=spelling) for spelling in spellings),
            make_critical_transaction(store="lodz"),
        ],
    )
    counts = {"Łódź": 2, " LODZ ": 1, decomposed: 1, "lodz": 1}
    expected = [(spelling, "Łódź", n, 5, 1) for spelling, n in counts.items()]
    expected += [("b", "B", 1, 2, 0), ("B", "B", 1, 2, 0), ("b\t", "b\t", 1, 1, 0)]
    assert_same_rows(
        store_directory.store_directory(transactions_df).collect(), expected
    )
