"""Compare each named query with its reference SQL on realistic, edge-case and empty datasets.

The three runs of a query execute in parallel because a single run leaves most cores idle.
"""

import re
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, load_sql_statements
from txrisk.plans import catalog
from txrisk.session import run_in_parallel

PLANS = catalog()
STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(spark, shop_data, awkward_data, empty_data, name):
    sql, excluded_columns = STATEMENTS[name]

    def check_dataset(data_dir: str) -> None:
        result = PLANS[name](spark, data_dir)
        for column in excluded_columns:
            assert result.filter(result[column].isNull()).isEmpty()
        assert_matches_sql(result.drop(*excluded_columns), data_dir, sql)

    run_in_parallel(spark, check_dataset, [shop_data, awkward_data, empty_data])


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(STATEMENTS)))
def test_plan_without_sql_runs_on_edge_case_and_empty_data(
    spark, awkward_data, empty_data, name
):
    edge_case_df, empty_df = run_in_parallel(
        spark, lambda data_dir: PLANS[name](spark, data_dir), [awkward_data, empty_data]
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(edge_case_df.collect()) >= max(len(empty_df.collect()), 1)


def test_plan_docstrings_match_query_docs():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.+) \|$", docs_text, re.MULTILINE))
    assert descriptions == {
        name: plan.__doc__.replace("``", "`") for name, plan in PLANS.items()
    }
