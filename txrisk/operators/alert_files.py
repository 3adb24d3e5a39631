"""Parse the raw text of alert CSV files into typed alerts.

The input has one row per file chunk, as produced by :mod:`txrisk.sources.alert_folder`. Columns
are matched by header name. A file with an unclosed quote or a row longer than its header is marked
``damaged`` and skipped entirely, because its columns may be misaligned. Single-chunk files are
validated within their row, and larger files were already validated during chunking, so loading
needs no shuffle and the same code works for streaming input.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from txrisk.functions.csv_text import (
    has_unclosed_quote,
    split_cells,
    split_records,
    unquote,
)
from txrisk.functions.numbers import plain_number, whole_number
from txrisk.functions.times import event_time, processing_time
from txrisk.operators.frames import union_all
from txrisk.schema import ALERT_FIELDS
from txrisk.session import snapshot

_NUMBER_PARSERS = {
    "amount": plain_number,
    "hour": whole_number,
    "risk_score": whole_number,
}
_TIMESTAMP_PARSERS = {"timestamp": event_time, "processed_at": processing_time}


def _coerce(alerts: DataFrame, parsers: dict) -> DataFrame:
    string_columns = {name for name, dtype in alerts.dtypes if dtype == "string"}
    return alerts.withColumns(
        {name: parse(name) for name, parse in parsers.items() if name in string_columns}
    )


def coerce_numbers(alerts: DataFrame) -> DataFrame:
    """Parse ``amount``, ``hour`` and ``risk_score`` if they are strings. Invalid values become null."""
    return _coerce(alerts, _NUMBER_PARSERS)


def coerce_timestamps(alerts: DataFrame) -> DataFrame:
    """Parse ``timestamp`` and ``processed_at`` if they are strings. Invalid values become null."""
    return _coerce(alerts, _TIMESTAMP_PARSERS)


def union_alerts(*dfs: DataFrame) -> DataFrame:
    """Coerce types and union alerts from different sources by column name, keeping duplicates."""
    return union_all(coerce_timestamps(coerce_numbers(df)) for df in dfs)


def _parse_csv_chunks(files: DataFrame) -> DataFrame:
    """Parse each chunk into a ``header``, data ``rows`` (arrays of cells) and a ``status``."""
    records_df = files.withColumn(
        "records", F.when(F.col("is_data_file"), split_records(F.col("file_text")))
    )
    # Emit this struct through a generator so that a pushed-down status filter cannot re-parse the text.
    parsed_chunk = F.struct(
        (F.col("is_damaged") | has_unclosed_quote(F.col("records"))).alias("broken"),
        F.transform(split_cells(F.get("records", 0)), lambda cell: unquote(cell)).alias(
            "header"
        ),
        F.transform(
            F.expr("slice(records, 2, size(records))"),
            lambda record: split_cells(record),
        ).alias("rows"),
    )
    status_sql = """
        CASE WHEN NOT is_data_file THEN 'ignored'
             WHEN broken OR exists(rows, cells -> size(cells) > size(header)) THEN 'damaged'
             WHEN size(rows) = 0 THEN 'empty'
             ELSE 'ok' END"""
    return records_df.select(
        "file_path", "is_data_file", F.inline(F.array(parsed_chunk))
    ).withColumn("status", F.expr(status_sql))


def file_status() -> Column:
    """Aggregate chunk statuses into a file ``status``. ``damaged`` takes precedence; ``ok`` sorts above ``empty``."""
    return (
        F.when(F.bool_or(F.col("status") == "damaged"), "damaged")
        .otherwise(F.max("status"))
        .alias("status")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status: ``ignored``, ``damaged``, ``empty`` or ``ok``.

    For ``ok`` files, also count the rows, short rows and missing columns.
    """
    is_valid = F.col("status") == "ok"
    n_short_rows = F.expr("size(filter(rows, cells -> size(cells) < size(header)))")
    n_missing_columns = F.size(F.array_except(F.lit(list(ALERT_FIELDS)), "header"))
    return (
        _parse_csv_chunks(files)
        .groupBy("file_path")
        .agg(
            file_status(),
            F.sum(F.when(is_valid, F.size("rows"))).alias("n_rows"),
            F.sum(F.when(is_valid, n_short_rows)).alias("n_short_rows"),
            F.max(F.when(is_valid, n_missing_columns)).alias("n_missing_columns"),
        )
    )


def _file_count() -> Column:
    return F.count_if(F.col("is_data_file") & F.col("is_first")).alias("n_files")


def alert_file_count(files: DataFrame) -> DataFrame:
    """Count the data files, valid or not, without parsing them. Returns one row with ``n_files``."""
    return files.agg(_file_count())


def _parse_cell(cell: Column) -> Column:
    return F.when((cell != "") & (cell != '""'), unquote(cell))


def _extract_alerts(chunks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed chunks into one alert per data row. A chunk with no rows yields one null alert."""
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in ALERT_FIELDS
    ]
    # Parse all cells in one lambda. A copy per column would make the generated method too large to JIT-compile.
    parsed_rows = F.transform("rows", lambda cells: F.transform(cells, _parse_cell))
    alerts = (
        chunks.selectExpr(*passthrough_columns, "rows", *index_exprs)
        .select(
            *passthrough_columns,
            *ALERT_FIELDS,
            F.explode_outer(parsed_rows).alias("cells"),
        )
        .selectExpr(
            *passthrough_columns,
            *(f"get(cells, {name}) AS {name}" for name in ALERT_FIELDS),
        )
    )
    return coerce_numbers(alerts).withColumn("processed_at", processing_time())


def load_stored_alerts(files: DataFrame) -> DataFrame:
    """Load alerts like :func:`load_alerts`, but leave ``timestamp`` as a string to match the alert log."""
    return _extract_alerts(
        _parse_csv_chunks(files.filter("is_data_file")).filter("status = 'ok'"),
        "file_path",
    )


def load_with_status(files: DataFrame, tally: Observation) -> DataFrame:
    """Load alerts and their chunk ``status`` in a single parse.

    Chunks with status ``ok`` yield their alerts, and every other chunk yields one row with null alert
    columns. The ``tally`` observation records ``n_rows``, the data row count in the source text.
    """
    chunks = _parse_csv_chunks(files).withColumn(
        "rows", F.when(F.col("status") == "ok", F.col("rows"))
    )
    observed_df = chunks.observe(tally, F.sum(F.array_size("rows")).alias("n_rows"))
    return coerce_timestamps(_extract_alerts(observed_df, "status", "file_path"))


def load_alerts(files: DataFrame) -> DataFrame:
    """Return ``file_path`` and the twelve typed alert columns for each data row of the valid files.

    Missing columns, empty cells and unparseable values become null and never cause a row to be dropped.
    """
    return coerce_timestamps(load_stored_alerts(files))


class FolderSnapshot(NamedTuple):
    """A point-in-time snapshot of a folder's alerts and data file count."""

    alerts: DataFrame
    n_files: int


def snapshot_folder(
    files: DataFrame, columns: Sequence[str] = ALERT_FIELDS
) -> FolderSnapshot:
    """Read and parse the files once so that multiple reports see consistent data."""
    observation = Observation()
    alerts = snapshot(
        load_alerts(files.observe(observation, _file_count())).select(*columns),
        "folder-state",
    )
    return FolderSnapshot(alerts, observation.get.get("n_files", 0))
