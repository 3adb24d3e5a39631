"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from txrisk.plans import MODULES
from txrisk.sources.tables import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def load_sql_statements() -> dict[str, tuple[str, list[str]]]:
    """Map each plan name to its SQL and the columns that SQL cannot reproduce, such as the processing time."""
    statements = {}
    for module in MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql") is None:
            continue
        for constant_name, sql in vars(
            importlib.import_module(f"{module.__name__}_sql")
        ).items():
            plan_name, _, excluded_column = constant_name.lower().partition("_without_")
            if constant_name.isupper() and hasattr(module, plan_name):
                statements[plan_name] = sql, (
                    [excluded_column] if excluded_column else []
                )
    return statements


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return conn


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that ``actual_df`` has the same column names, column order, types and rows as the result of ``sql``."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert actual_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual_df.collect(), expected.fetchall())
