import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from txrisk.functions import numbers, text, times


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each value of column ``x``, in input order."""

    def evaluate_expression(expression, data_type: str, values) -> list:
        df = spark.createDataFrame(list(enumerate(values)), f"place int, x {data_type}")
        return [
            row[1]
            for row in sorted(
                df.select("place", expression).collect(), key=lambda row: row[0]
            )
        ]

    return evaluate_expression


def test_event_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    valid = [
        "2024-02-29T23:59:59",
        "2025-03-30T02:30:00",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59",
    ]
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "0000-01-01T00:00:00",
        "2025-1-1T0:0:0",
        "2025-01-01 00:00:00",
        " 2025-01-01T00:00:00",
        "2025-01-01T00:00:00\n",
        "2025-01-01T00:00:00Z",
        "٢٠٢٥-01-01T00:00:00",
        "now",
        None,
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(times.event_time("x"), "string", valid + invalid) == expected
    assert (
        evaluate(times.format_iso_timestamp(times.event_time("x")), "string", valid)
        == valid
    )


def test_time_arithmetic_ignores_daylight_saving_and_works_before_1970(evaluate):
    timestamps = [
        datetime(2025, 3, 30, 2, 40, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    assert evaluate(times.floor_time("x", 900), "timestamp_ntz", timestamps) == [
        ts.replace(minute=ts.minute // 15 * 15, second=0) for ts in timestamps
    ]
    with_micros = [ts.replace(microsecond=999_999) for ts in timestamps]
    assert (
        evaluate(
            times.from_epoch_micros(times.epoch_micros("x")),
            "timestamp_ntz",
            with_micros,
        )
        == with_micros
    )


def test_compose_timestamp(evaluate):
    timestamp_expr = times.compose_timestamp(F.col("x"), F.lit(2), F.lit(30), F.lit(5))
    assert evaluate(timestamp_expr, "date", [date(2025, 3, 30), None]) == [
        "2025-03-30T02:30:05",
        None,
    ]


def test_parses_numeric_strings(evaluate):
    inputs = [
        "4",
        "4.0",
        "-4.5",
        "+.5",
        "1.0E7",
        "1e10",
        "1e999",
        "NaN",
        "1,50",
        "1d",
        "0x10",
        "",
        None,
    ]
    assert evaluate(numbers.plain_number("x"), "string", inputs) == [
        4,
        4,
        -4.5,
        0.5,
        1e7,
        1e10,
        *[None] * 7,
    ]
    assert evaluate(numbers.whole_number("x"), "string", inputs) == [
        4,
        4,
        None,
        None,
        10**7,
        *[None] * 8,
    ]


def test_money_rounds_half_to_even_and_clamping_preserves_null(evaluate):
    amounts = [2.675, 2.665, 0.125, 3000.005, 1e300, math.nan, -math.inf, None]
    assert evaluate(numbers.round_money("x"), "double", amounts) == [
        2.68,
        2.66,
        0.12,
        3000.0,
        1e300,
        None,
        None,
        None,
    ]
    assert evaluate(
        numbers.round_and_clamp("x"), "double", [1.0, 17.555, 9000.0, None]
    ) == [5.0, 17.56, 3000.0, None]


def test_format_display_number_matches_python_rounding(evaluate):
    rng = random.Random(1)
    values = [
        0.125,
        0.375,
        2.675,
        0.005,
        0.05,
        0.5,
        1.5,
        2.5,
        -0.001,
        999.995,
        1234567.5,
    ]
    values += [rng.randrange(10**7) / 1000 for _ in range(2000)]
    for decimals in (0, 1, 2):
        assert evaluate(
            numbers.format_display_number("x", decimals, "%"), "double", values
        ) == [f"{v:.{decimals}f}%" for v in values]
    assert evaluate(
        numbers.format_display_number("x", 0, " PLN", thousands=True),
        "double",
        [4523.5, None],
    ) == ["4,524 PLN", None]


def test_format_id_pads_without_truncating(evaluate):
    assert evaluate(text.format_id("u", "x", 3), "bigint", [7, 1499, -5, None]) == [
        "u007",
        "u1499",
        "u-05",
        None,
    ]


def test_normalize_label_is_idempotent(evaluate):
    labels = [" ODZIEZ\u0307 ", "Książki", "\tsport", "  ", None]
    normalized = ["odzież", "książki", "\tsport", None, None]
    assert evaluate(text.normalize_label("x"), "string", labels) == normalized
    assert evaluate(text.normalize_label("x"), "string", normalized) == normalized
