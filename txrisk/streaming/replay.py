"""Replay a stored table through a streaming job, as if its rows were arriving now.

Use this to backfill a live view or to test a job. The rows are delivered unchanged, in a few
chunks ordered by arrival time, and the job is stopped and restarted between chunks.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    timestamp_ntz_literal,
)
from txrisk.operators.ordered import compute_range_bounds
from txrisk.session import new_scratch_path
from txrisk.streaming.runner import await_queries


def compute_arrival_boundaries(
    table: DataFrame, arrival_col: str, n_chunks: int
) -> list[datetime]:
    """Return the arrival times that split a table into chunks of roughly equal size."""
    bounds = compute_range_bounds(
        table.select(epoch_micros(arrival_col).alias("at")), "at", n_chunks
    ) or [0] * (n_chunks - 1)
    return [
        datetime(1970, 1, 1) + timedelta(seconds=bound // MICROS_PER_SECOND)
        for bound in bounds
    ]


def split_by_arrival(
    table: DataFrame, arrival_col: str, n_chunks: int
) -> list[DataFrame]:
    """Split a table into chunks of roughly equal size, earliest first. Null arrival times go in the last chunk."""
    upper_filters = [
        F.col(arrival_col) < timestamp_ntz_literal(bound)
        for bound in compute_arrival_boundaries(table, arrival_col, n_chunks)
    ]
    lower_filters = [
        F.lit(True),
        *(~upper | F.col(arrival_col).isNull() for upper in upper_filters),
    ]
    return [
        table.filter(lower & upper)
        for lower, upper in zip(lower_filters, [*upper_filters, F.lit(True)])
    ]


class TableReplay:
    """Writes a table chunk by chunk to a scratch folder, which ``stream`` reads as a file source."""

    def __init__(self, table: DataFrame, arrival_col: str, n_chunks: int = 2):
        self.parts = split_by_arrival(table, arrival_col, n_chunks)
        self._schema = table.schema
        self.spark = table.sparkSession
        self._inbox = new_scratch_path(self.spark, "inbox")

    def deliver(self, chunk_index: int) -> None:
        self.parts[chunk_index].write.mode("append").parquet(self._inbox)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self._schema).parquet(self._inbox)


def run_replays(
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *replays: TableReplay
) -> None:
    """After delivering each chunk, call ``start_job`` with the replay streams and wait for its queries to finish."""
    for chunk_index in range(len(replays[0].parts)):
        for replay in replays:
            replay.deliver(chunk_index)
        await_queries(start_job(*(replay.stream() for replay in replays)))
