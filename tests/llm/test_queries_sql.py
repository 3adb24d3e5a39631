from pathlib import Path

import duckdb
import pytest

from tests.compare import SPARK_TYPES, assert_same_rows
from txrisk.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.benchmark_overlaps, queries_sql.BENCHMARK_OVERLAPS),
    ],
    ids=["url_verdicts", "benchmark_overlaps"],
)
def test_query_matches_reference_sql(spark, shop_data, query, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages", "benchmark"):
            conn.read_parquet(
                str(Path(shop_data, f"{table_name}.parquet"))
            ).create_view(table_name)
        expected = conn.sql(sql)
        actual = query(spark, shop_data)
        assert actual.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual.collect(), expected.fetchall())
