"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression for ``select`` that explodes each input row into the given rows.

    Values may be columns or literals. Use it to unpivot a wide aggregate into long format,
    so that a report needs only one pass over its input.
    """
    return F.inline(
        F.array(
            *(F.struct(*(F.lit(v).alias(k) for k, v in row.items())) for row in rows)
        )
    )


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``expr`` for ``withColumn`` so that downstream filters do not recompute it.

    Predicate pushdown inlines a projection's expressions into the filter, so they are evaluated
    twice or more. Spark cannot push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(expr))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
