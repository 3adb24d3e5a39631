"""Helpers for starting and supervising streaming queries."""

import re
import zlib
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txrisk.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    with_session_settings,
)
from txrisk.sources.appends import PARQUET_APPENDER
from txrisk.sources.feeds import Feed, Stream
from txrisk.sources.folders import HadoopFileSystem
from txrisk.sources.versioned import LoadId

Trigger = Mapping[str, Any]

_POLL_SECONDS = 0.25
_INTERRUPT_EXCEPTION_PATTERN = (
    r"java\.[\w.]+\.(?:Interrupted|InterruptedIO|ClosedByInterrupt)Exception"
)


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a trigger that starts a micro-batch at the given interval until the query is stopped."""
    return {"processingTime": f"{round(seconds * 1000)} milliseconds"}


IMMEDIATE_TRIGGER = processing_time_trigger(0)
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start(
    writer: DataStreamWriter, name: str, progress: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that checkpoints under ``progress`` and resumes from there on restart.

    The query name ends in a hash of the checkpoint path, so one session can run several instances of a job.
    """
    checkpoint_path = f"{progress}/{name}"
    writer = writer.queryName(f"{name}-{zlib.crc32(checkpoint_path.encode()):08x}")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_parquet_sink(
    stream: Stream, name: str, folder: str, progress: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once, using Spark's file sink or, for a ``Feed``, staged writes."""
    if not isinstance(stream, Feed):
        return start(
            stream.writeStream.format("parquet").option("path", folder),
            name,
            progress,
            trigger,
        )

    def append_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        PARQUET_APPENDER.append_once(
            batch_df, folder, load_id, f"{progress}/{name}/committed"
        )

    fs = HadoopFileSystem(stream.sparkSession)
    if fs.has_commit_log(folder):
        raise ValueError(
            f"A file sink writes to {folder}, so readers would not see these rows."
        )
    fs.make(folder)
    return start_foreach_batch(
        stream, append_batch, name, progress, trigger, cache=False
    )


def with_state_partitions(stream: DataFrame, max_partitions: int) -> DataFrame:
    """Return the stream configured to use at most ``max_partitions`` state partitions when its query first starts.

    Otherwise the query keeps the session's shuffle partition count for the life of its checkpoint, and commits
    every partition in every batch.
    """
    return with_session_settings(
        stream,
        {
            SHUFFLE_PARTITIONS_KEY: str(
                min(get_shuffle_partitions(stream.sparkSession), max_partitions)
            )
        },
    )


def _wrap_interrupt_errors(func: Callable) -> Callable:
    """Wrap ``func`` to re-raise JVM interrupt errors with a short message.

    Spark distinguishes a stop from a failure by searching the error text, and a long message overflows its stack.
    """

    def wrapper(*args) -> None:
        try:
            func(*args)
        except Exception as error:
            if not re.search(_INTERRUPT_EXCEPTION_PATTERN, str(error)):
                raise
            raise InterruptedError("java.lang.InterruptedException") from None

    return wrapper


def start_foreach_batch(
    stream: Stream,
    handler: Callable[[DataFrame, LoadId], None],
    name: str,
    progress: str,
    trigger: Trigger,
    mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, with a load ID that makes writes to a versioned table idempotent.

    With ``cache``, the batch is fully materialized once, regardless of how ``handler`` reads it.
    A stateful query commits its state only if its batch is fully consumed. A ``Feed`` is drained
    on every trigger; with ``IMMEDIATE_TRIGGER`` it is polled once per second.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a job with a new checkpoint is not mistaken for a replay.
        load_id = LoadId(
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )
        if not cache:
            handler(batch_df, load_id)
            return
        try:
            batch_df.persist().write.format("noop").mode("append").save()
            handler(batch_df, load_id)
        finally:
            batch_df.unpersist()

    if not isinstance(stream, Feed):
        return start(
            stream.writeStream.outputMode(mode).foreachBatch(
                _wrap_interrupt_errors(process_batch)
            ),
            name,
            progress,
            trigger,
        )
    rate_stream = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = rate_stream.writeStream.foreachBatch(
        _wrap_interrupt_errors(
            lambda *_: stream.drain(f"{progress}/{name}/feed", process_batch)
        )
    )
    return start(
        writer,
        name,
        progress,
        processing_time_trigger(1) if trigger == IMMEDIATE_TRIGGER else trigger,
    )


def start_queries(
    query_factories: Sequence[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start several independent queries. If one fails to start, stop those already started."""
    queries = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def await_queries(
    queries: StreamingQuery | Sequence[StreamingQuery],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Block until the job ends, then stop all its queries and propagate any query failure.

    An ``availableNow`` job ends when all its queries have finished; any other job ends as soon as one stops.
    """
    queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    required_terminations = len(queries) if trigger.get("availableNow") else 1
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if query not in active_queries:
                    query.awaitTermination()
            if len(queries) - len(active_queries) >= required_terminations:
                return
            active_queries[0].awaitTermination(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
