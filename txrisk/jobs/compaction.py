"""Compaction job: rewrite an alert folder's many small files as a few large Parquet files per day."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txrisk.functions.numbers import sum_or_zero
from txrisk.functions.times import truncate_to_day
from txrisk.operators.alert_files import file_status, load_with_status
from txrisk.session import snapshot
from txrisk.sources.versioned import VersionedTable


class CompactionResult(NamedTuple):
    alerts: DataFrame
    skipped_files: DataFrame


def compact_alert_files(files: DataFrame, output: str) -> CompactionResult:
    """Write the ``alerts`` table, partitioned by ``processed_day``, and the ``skipped_files`` table under ``output``.

    The new alerts are committed only if the written row count matches the source row count.
    The source is parsed once and never modified. The job is idempotent.
    """
    spark = files.sparkSession
    alerts_table = VersionedTable(
        spark, f"{output}/alerts", partition_by="processed_day"
    )
    skipped_table = VersionedTable(spark, f"{output}/skipped_files")
    source_metrics = Observation()
    parsed = snapshot(load_with_status(files, source_metrics), "parsed-files")
    skipped_table.replace(
        parsed.groupBy("file_path").agg(file_status()).filter("status != 'ok'")
    )
    n_read = source_metrics.get.get("n_rows") or 0

    def validate_row_count(written: DataFrame) -> None:
        if (n_written := written.count()) != n_read:
            raise RuntimeError(
                f"The source holds {n_read} readable rows, but {n_written} were written."
            )

    valid_rows = parsed.filter("status = 'ok'").drop("status")
    alerts_table.replace(
        valid_rows.withColumn("processed_day", truncate_to_day("processed_at")),
        check=validate_row_count,
    )
    return CompactionResult(alerts_table.read(), skipped_table.read())


def summarize_compacted_by_day(compacted: DataFrame) -> DataFrame:
    """Return the alert count, source file count and total amount for each day of the compacted table."""
    return compacted.groupBy("processed_day").agg(
        F.count("*").alias("n_alerts"),
        F.count_distinct("file_path").alias("n_source_files"),
        sum_or_zero("amount").alias("total_amount"),
    )
