"""The transaction topic, backed by Kafka or by a folder of Parquet files that emulates it.

Both implementations produce a stream of ``partition_no``, ``offset_no``, ``appended_at`` and ``value``,
and both accept a DataFrame with a binary ``value``. ``batch_limit`` caps the micro-batch size, measured
in messages for Kafka and in files or writes for a folder.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txrisk.functions.times import to_utc_ntz, timestamp_ntz_literal
from txrisk.operators.frames import create_empty_df
from txrisk.schema import MESSAGE
from txrisk.sources.feeds import Feed, Stream, FeedSnapshot
from txrisk.sources.folders import HadoopFileSystem, DurableValue
from txrisk.sources.tables import stream_parquet

DEFAULT_TOPIC = "transactions"

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_INDEX_BITS = 33
_WRITES_DIR = "writes"
_WRITES_PER_BATCH = 1000
_APPEND_TIME_FILE = "_appended_at.json"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the format used by topics."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _kafka_start_options(start_at: datetime | None) -> dict[str, object]:
    if start_at is None:
        return {}
    epoch_millis = round(start_at.replace(tzinfo=timezone.utc).timestamp() * 1000)
    return {
        "startingTimestamp": epoch_millis,
        "startingOffsetsByTimestampStrategy": "latest",
    }


def _filter_messages_since(messages: DataFrame, start_at: datetime | None) -> DataFrame:
    """Drop messages appended before ``start_at``. Null timestamps are kept because their age is unknown."""
    if start_at is None:
        return messages
    return messages.filter(
        (F.col("appended_at") >= timestamp_ntz_literal(start_at))
        | F.col("appended_at").isNull()
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = DEFAULT_TOPIC
    start_at: datetime | None = None
    batch_limit: int | None = None
    min_partitions: int | None = None
    from_start: bool = False

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options for a streaming read.

        The first run starts at ``start_at`` (UTC) if given, and otherwise skips the backlog unless
        ``from_start`` is set. Missing offsets do not fail the job.
        """
        default_start = {"startingOffsets": "earliest" if self.from_start else "latest"}
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **(_kafka_start_options(self.start_at) or default_start),
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": self.batch_limit,
            "minPartitions": self.min_partitions,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read(self, spark: SparkSession, start_at: datetime | None = None) -> DataFrame:
        """Read all retained messages, or only those from ``start_at`` (UTC) onward."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
        }
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**options, **_kafka_start_options(start_at))
            .load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def follow(self, spark: SparkSession, progress: str) -> Stream:
        return self.read_stream(spark)

    def write(self, messages: DataFrame) -> None:
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        to_utc_ntz("timestamp").alias("appended_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic that batch and streaming jobs append to using the same protocol.

    Each write is committed atomically as the next numbered subfolder of ``writes``. Offsets are derived from
    the write number, so they are unique and increase across writes, with gaps in between. Write numbers serve
    as the topic's index: they are contiguous and a hint file records the latest, so neither producers nor
    consumers list earlier writes. Append timestamps never decrease, which allows binary search by time.
    """

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession, start_at: datetime | None = None) -> DataFrame:
        """Read all messages, or those from ``start_at`` (UTC) onward without listing earlier indexed writes."""
        fs = HadoopFileSystem(spark)
        fs.make(self.path)
        if (
            start_at
            and not self._has_foreign_files(fs)
            and (first_write := self._seek(fs, start_at))
        ):
            return _filter_messages_since(
                self._read_writes(spark, fs, range(first_write, self._n_writes(fs))),
                start_at,
            )
        return _filter_messages_since(
            spark.read.schema(MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.path),
            start_at,
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the folder's files. As with Kafka, messages that expire before being read do not fail the job."""
        HadoopFileSystem(spark).make(self.path)
        options = {"ignoreMissingFiles": True, "recursiveFileLookup": True}
        return stream_parquet(spark, self.path, MESSAGE, self.batch_limit, **options)

    def is_indexed(self, spark: SparkSession, progress: str) -> bool:
        """Return whether the folder held only indexed writes on the first run of the job using ``progress``."""
        fs = HadoopFileSystem(spark)
        indexed_flag = DurableValue(fs, f"{progress}/topic-is-indexed")
        if indexed_flag.value is None:
            indexed_flag.write(not self._has_foreign_files(fs))
        return indexed_flag.value

    def follow(
        self, spark: SparkSession, progress: str, start_at: datetime | None = None
    ) -> Stream:
        """Stream the topic using its index, so the cost of a batch is independent of the number of earlier writes.

        Writes before ``start_at`` (UTC) are neither listed nor read. The first run checkpoints that time in
        ``progress``, and restarts reuse it. A folder populated with Parquet files by external tools has no
        index, so it falls back to :meth:`read_stream`, which reads every file and lists the folder on each trigger.
        """
        if not self.is_indexed(spark, progress):
            return self.read_stream(spark)
        fs = HadoopFileSystem(spark)
        start_position = DurableValue(fs, f"{progress}/topic-start")
        if start_position.value is None:
            start_position.write(
                [self._seek(fs, start_at), start_at.isoformat()]
                if start_at
                else [0, None]
            )
        first_write, start_iso = start_position.value

        def read_batch(write_numbers: range) -> DataFrame:
            return _filter_messages_since(
                self._read_writes(spark, fs, write_numbers),
                start_iso and datetime.fromisoformat(start_iso),
            )

        def get_snapshot(_: str) -> FeedSnapshot:
            if self._has_foreign_files(fs):
                raise ValueError(
                    f"{self.path} has gained files that were not published to it, and have no offsets."
                )
            return FeedSnapshot(
                self._n_writes(fs),
                self.batch_limit or _WRITES_PER_BATCH,
                read_batch,
                first_write,
            )

        return Feed(spark, get_snapshot)

    def _read_writes(
        self, spark: SparkSession, fs: HadoopFileSystem, write_numbers: range
    ) -> DataFrame:
        paths = list(filter(fs.exists, map(self._write_path, write_numbers)))
        reader = spark.read.schema(MESSAGE).option("ignoreMissingFiles", True)
        return reader.parquet(*paths) if paths else create_empty_df(spark, MESSAGE)

    def _has_foreign_files(self, fs: HadoopFileSystem) -> bool:
        return fs.names(self.path) not in ([], [_WRITES_DIR])

    def _time_of(self, fs: HadoopFileSystem, write_number: int) -> datetime | None:
        timestamp_iso = fs.read_json(
            f"{self._write_path(write_number)}/{_APPEND_TIME_FILE}"
        )
        return timestamp_iso and datetime.fromisoformat(timestamp_iso)

    def _seek(self, fs: HadoopFileSystem, start_at: datetime) -> int:
        """Return a write number such that all earlier writes are older than ``start_at``.

        Uses exponential search backward from the latest write, so the cost is independent of the backlog.
        Expired writes and writes without a timestamp are treated as recent, which can only lower the result.
        """

        def may_be_recent(write_number: int) -> bool:
            return (self._time_of(fs, write_number) or start_at) >= start_at

        end, step = self._n_writes(fs), 1
        while step <= end and may_be_recent(end - step):
            end, step = end - step, 2 * step
        return bisect_left(range(end), True, max(end - step + 1, 0), key=may_be_recent)

    def _write_path(self, write_number: int) -> str:
        return f"{self.path}/{_WRITES_DIR}/{write_number:010d}"

    def _n_writes(self, fs: HadoopFileSystem) -> int:
        """Count all writes, including expired ones. Lists the directory only if the hint file is missing."""
        if hint := fs.read_json(f"{self.path}/_last.json"):
            count = hint["number"] + 1
        else:
            count = (
                max(map(int, fs.names(f"{self.path}/{_WRITES_DIR}")), default=-1) + 1
            )
        while fs.exists(self._write_path(count)):
            count += 1
        return count

    def _has_write(self, fs: HadoopFileSystem, name: str) -> bool:
        """Check whether a named write was committed by looking for its marker file under the number it attempted."""
        attempt = fs.read_json(f"{self.path}/_names/{name}.json")
        return bool(attempt) and fs.exists(
            f"{self._write_path(attempt['number'])}/_{name}"
        )

    def write(self, messages: DataFrame, name: str | None = None) -> None:
        """Append messages. ``name`` is an idempotency key: the write is skipped if it was already committed.

        If a concurrent writer commits the next write number first, the write is retried with higher offsets.
        """
        fs = HadoopFileSystem(messages.sparkSession)
        if fs.has_commit_log(self.path):
            raise ValueError(
                f"A file sink writes to {self.path}, so readers would not see these messages."
            )
        if name and self._has_write(fs, name):
            return
        row_index = F.monotonically_increasing_id().bitwiseAND(2**_INDEX_BITS - 1)
        while True:
            write_number = self._n_writes(fs)
            staging_dir = fs.new_draft(self.path)
            # Keep timestamps monotonic despite clock skew between writers.
            appended_at = max(
                utc_now(), self._time_of(fs, write_number - 1) or datetime.min
            )
            messages.select(
                F.spark_partition_id().cast("bigint").alias("partition_no"),
                (row_index + (write_number << _INDEX_BITS)).alias("offset_no"),
                timestamp_ntz_literal(appended_at).alias("appended_at"),
                "value",
            ).write.parquet(staging_dir)
            fs.write_text(
                f"{staging_dir}/{_APPEND_TIME_FILE}",
                json.dumps(appended_at.isoformat()),
            )
            index_entry = json.dumps({"number": write_number})
            if name:
                fs.write_text(f"{staging_dir}/_{name}", "")
                fs.write_text(f"{self.path}/_names/{name}.json", index_entry)
            try:
                fs.publish_folder(staging_dir, self._write_path(write_number))
            except FileExistsError:
                fs.discard(staging_dir)
                if not fs.exists(self._write_path(write_number)):
                    raise
            else:
                fs.write_text(f"{self.path}/_last.json", index_entry)
                return

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch exactly once."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.write(batch_df, f"{query_id}-{batch_id}")

        return messages.writeStream.foreachBatch(write_batch)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:9092[,host:9092]/topic``, or a folder topic for any other address."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/") or DEFAULT_TOPIC)
    return FolderTopic(address)
