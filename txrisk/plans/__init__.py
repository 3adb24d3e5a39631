"""Named queries (plans). Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan only passes the tables in a data directory to the library's operators and jobs. Plans that
write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries. The library never
runs that SQL; the tests use it as an independent reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans import (
    backtests,
    behaviour,
    folders,
    learning,
    loads,
    quality,
    reports,
    scoring,
    streams,
    trends,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    scoring,
    streams,
    loads,
    folders,
    reports,
    trends,
    quality,
    backtests,
    behaviour,
    learning,
)


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
