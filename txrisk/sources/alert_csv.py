"""Read and write the library's alert CSV files with Spark's CSV data source.

The files follow RFC 4180 for compatibility with pandas and spreadsheets; by default, Spark would
escape quotes with a backslash and trim whitespace. Round trips are lossless, except that empty
strings are indistinguishable from null and timestamps have millisecond precision.

Files are staged with a ``.tmp`` extension and renamed only after the entire write succeeds.
Every ``part-*.csv`` is therefore complete, readers need no commit log, and any number of streams,
batch jobs and other tools can share a directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions.csv_text import first_record, split_cells, unquote
from txrisk.schema import ALERT
from txrisk.session import new_scratch_path
from txrisk.sources.appends import FileAppender
from txrisk.sources.csv_pieces import read_csv_segments
from txrisk.sources.file_tree import FILE_SIZE_COLUMN, FileTree, get_total_bytes
from txrisk.sources.versioned import LoadId

DATA_FILE_GLOB = "part-*.csv"

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}
# Limit the records per file, because multiline CSV is expensive to split across tasks.
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "maxRecordsPerFile": "500000",
    "extension": "tmp",
}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# Splitting a file costs several times as much as parsing it, so it only pays off if the file exceeds the input bytes
# per core by that factor. The lower bound avoids splitting small files, and the upper bound avoids long-running tasks.
_DIVISION_COST = 3
_LEAST_SPLIT_BYTES = 64 * 2**20
_MOST_WHOLE_BYTES = 2**30

_CSV_APPENDER = FileAppender(
    lambda alerts, staging_dir: alerts.write.options(**_WRITE_OPTIONS).csv(staging_dir),
    lambda file_name: f"{file_name.removesuffix('.tmp')}.csv",
)


def write_alerts_csv(alerts: DataFrame, output_dir: str) -> None:
    """Append alerts to a directory as CSV files, each with a header."""
    _CSV_APPENDER.append(alerts, output_dir)


def append_alerts_exactly_once(
    alerts: DataFrame, output_dir: str, load_id: LoadId, commit_log: str
) -> None:
    """Append a micro-batch to a directory as CSV files, exactly once. Each stream needs its own ``commit_log``."""
    _CSV_APPENDER.append_once(alerts, output_dir, load_id, commit_log)


def _read_large_files(
    tree: FileTree, is_large: Column, schema: StructType
) -> DataFrame:
    """Read large files by rewriting their records as one file per split and parsing those with Spark's CSV reader."""
    text, header = F.col("file_text"), F.col("header")
    column_names = F.transform(split_cells(header), lambda cell: F.lower(unquote(cell)))
    error_message = F.when(F.col("is_damaged"), " has an unclosed quote.").when(
        column_names != F.lit([name.lower() for name in schema.names]),
        " has a header that differs from the schema.",
    )
    body = F.regexp_replace(
        F.substr(text, F.instr(text, header) + F.length(header)), r"\A\r?\n", "\n"
    )
    # Row IDs in a partition start at a multiple of 2**33, so only the first segment of each new file keeps its header.
    header_if_first = F.when(
        F.monotonically_increasing_id() % 2**33 == 0, header
    ).otherwise("")
    records = F.when(error_message.isNull(), F.concat(header_if_first, body))
    segments = read_csv_segments(
        tree, DATA_FILE_GLOB, is_large, count_cells=False
    ).withColumn("header", first_record(text))
    splits_dir = new_scratch_path(tree.spark, "csv-splits")
    validated_df = segments.select(
        records.otherwise(F.raise_error(F.concat("file_path", error_message)))
    )
    validated_df.write.option("maxRecordsPerFile", 0).text(splits_dir)
    return tree.spark.read.schema(schema).options(**_READ_OPTIONS).csv(splits_dir)


def read_alerts(
    spark: SparkSession,
    path: str,
    schema: StructType = ALERT,
    split_bytes: int | None = None,
) -> DataFrame:
    """Recursively read every ``part-*.csv`` in a directory, or read a single file.

    Spark reads each multiline CSV file in a single task, so files larger than ``split_bytes`` are
    split across all cores. The default threshold selects files that would cause straggler tasks.

    A header that does not match ``schema`` raises an error. For directories modified by other tools, use
    :func:`txrisk.sources.alert_folder.read_alerts_tolerant`.
    """
    tree = FileTree(spark, path)
    df = tree.scan(
        spark.read.format("csv").schema(schema).options(**_READ_OPTIONS), DATA_FILE_GLOB
    )
    total_bytes = get_total_bytes(df)
    break_even_bytes = (
        _DIVISION_COST * total_bytes // spark.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(break_even_bytes, _LEAST_SPLIT_BYTES), _MOST_WHOLE_BYTES
    )
    is_large = F.col(FILE_SIZE_COLUMN) > split_bytes
    if total_bytes <= split_bytes or df.where(is_large).isEmpty():
        return df
    return df.where(~is_large).union(_read_large_files(tree, is_large, schema))
