"""Binary shards of token ids, stored in training order so that a trainer can read them sequentially.

The output directory contains ``shard-NNNNNN.bin`` files, a Parquet ``index`` and, once the write is
complete, ``manifest.json``. Shards contain only fixed-size sequences, so the byte offset of any slot
can be computed directly and a trainer can resume from a slot number alone.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.corpus import (
    to_binary_array,
    chunk_by_bytes,
    valid_text,
    get_bytes_and_offsets,
)
from txrisk.llm.tokenizer import SLICE_BYTES, Tokenizer, flatten_with_eos
from txrisk.operators.frames import pushdown_barrier
from txrisk.operators.skew import weighed_lookup
from txrisk.session import (
    checkpoint,
    register_pickle_by_value,
    snapshot,
    with_session_settings,
)
from txrisk.sources.folders import HadoopFileSystem

register_pickle_by_value(__name__)

Storage = tuple[fs.FileSystem, str]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target number of streams, adjusted to keep the text size per stream within these limits.
_STREAMS = 32
_LEAST_STREAM_BYTES = 8 * 2**20
_MOST_STREAM_BYTES = 256 * 2**20
_STAGING_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 * 2**20}
_FEISTEL_ROUNDS = 6
# (shift, multiplier) for each step of the SplitMix64 finaliser.
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_STAGING_SCHEMA = (
    "stream int, place long, n_tokens int, doc_ids array<long>, ids binary"
)
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens int, doc_ids array<long>, ids_crc32 long"


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)`` without a lookup table.

    A Feistel network permutes the range up to the next power of four. Results of ``size`` or more are
    permuted again until they are in range (cycle walking), which takes under four passes on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> np.uint64(half_bits)
        right = slots[pending] & mask
        for round_key in round_keys:
            mixed = right + round_key
            for shift, multiplier in _SPLITMIX64_STEPS:
                mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(multiplier)
            left, right = right, left ^ mixed & mask
        slots[pending] = left << np.uint64(half_bits) | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a shard directory."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str
    tokenizer: str

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def compute_num_streams(n_bytes: int) -> int:
    """Return the number of streams for a corpus. Streams are sized by bytes because one task tokenizes each."""
    return max(
        1,
        min(_STREAMS, n_bytes // _LEAST_STREAM_BYTES),
        -(-n_bytes // _MOST_STREAM_BYTES),
    )


def _shuffle_documents(docs: DataFrame, key: str) -> DataFrame:
    """Shuffle documents into streams, one per partition. The result depends only on the documents and ``key``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), valid_text(F.col("text")).alias("text")
    )
    n_streams = compute_num_streams(
        texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    )
    texts = texts.withColumn("order", F.xxhash64(F.lit(key), "doc_id", "text"))
    streams = texts.repartitionById(
        n_streams, F.pmod("order", F.lit(n_streams)).cast("int")
    )
    return streams.sortWithinPartitions("order", "doc_id").drop("order")


def _pack_sequences(
    streams: DataFrame, tokenizer: Tokenizer, length: int, eos_id: int, dtype: str
) -> DataFrame:
    """Tokenize and concatenate each partition's documents, then split into fixed-length sequences, padding the last."""

    def build_batch(
        ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, n_emitted: int
    ) -> pa.RecordBatch:
        offsets = np.arange(-(-len(ids) // length) + 1) * length
        sizes = np.diff(np.minimum(offsets, len(ids)))
        first_doc, last_doc = np.searchsorted(
            doc_ends, [offsets[:-1], offsets[:-1] + sizes - 1], "right"
        )
        doc_indices = np.concatenate(
            [np.arange(low, high + 1) for low, high in zip(first_doc, last_doc)]
        )
        padded = np.pad(
            ids.astype(dtype), (0, offsets[-1] - len(ids)), constant_values=eos_id
        )
        return pa.record_batch(
            {
                "stream": np.full(
                    len(sizes), TaskContext.get().partitionId(), np.int32
                ),
                "place": n_emitted + np.arange(len(sizes)),
                "n_tokens": sizes.astype(np.int32),
                "doc_ids": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(last_doc - first_doc + 1)),
                    doc_ids.take(doc_indices),
                ),
                "ids": to_binary_array(padded, offsets),
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.uint32)
        doc_ends = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        encoder, n_emitted = None, 0
        for batch in chunk_by_bytes(batches, SLICE_BYTES):
            encoder = encoder or tokenizer.encoder()
            new_ids, doc_offsets = flatten_with_eos(
                encoder.encode(batch["text"]), eos_id
            )
            ids, doc_ends = np.append(ids, new_ids), np.append(
                doc_ends, len(ids) + doc_offsets[1:]
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
            if cutoff := len(ids) // length * length:
                yield build_batch(ids[:cutoff], doc_ends, doc_ids, n_emitted)
                n_emitted += cutoff // length
                ids, doc_ends, doc_ids = (
                    ids[cutoff:],
                    doc_ends[doc_ends > cutoff] - cutoff,
                    doc_ids.filter(doc_ends > cutoff),
                )
        if len(ids):
            yield build_batch(ids, doc_ends, doc_ids, n_emitted)

    return streams.mapInArrow(pack_partition, _STAGING_SCHEMA)


def _assign_slots(staged: DataFrame, manifest: Manifest) -> DataFrame:
    """Number sequences globally and permute the numbers into slots. Only per-stream counts go to a single task."""

    @F.arrow_udf("long")
    def permute_udf(indices: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), manifest.n_sequences, manifest.key))

    stream_offset = F.sum("count").over(Window.orderBy("stream")) - F.col("count")
    offsets = checkpoint(
        staged.groupBy("stream").count().select("stream", stream_offset.alias("before"))
    )
    numbered = weighed_lookup(staged, offsets, ["stream"], ["place"]).withColumn(
        "sequence", F.expr("before + place")
    )
    return numbered.select(
        pushdown_barrier(permute_udf("sequence")).alias("slot"),
        "sequence",
        "n_tokens",
        "doc_ids",
        "ids",
    )


def _resolve_storage(
    spark: SparkSession, folder: str, storage: Storage | None
) -> Storage:
    """Create ``folder`` and return its PyArrow file system and path, with a test write to fail before tokenization."""
    hadoop_fs = HadoopFileSystem(spark)
    if hadoop_fs.names(folder):
        raise FileExistsError(
            f"{folder} is in use; shards are written to a new folder."
        )
    hadoop_fs.make(folder)
    arrow_fs, base_path = storage or hadoop_fs.for_executors(folder)
    marker = f"_started-{uuid.uuid4().hex}"
    arrow_fs.open_output_stream(f"{base_path}/{marker}").close()
    if not hadoop_fs.exists(f"{folder}/{marker}"):
        raise ValueError(f"PyArrow's {base_path} is not Spark's {folder}.")
    return arrow_fs, base_path


def _write_shard_files(
    sequences: DataFrame, storage: Storage, manifest: Manifest, shards: range
) -> DataFrame:
    """Stream each of ``shards`` to its file, one task per shard, and return the index rows."""
    per_shard, (arrow_fs, base_path) = manifest.sequences_per_shard, storage

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            filter(len, batches), lambda batch: batch["slot"][0].as_py() // per_shard
        ):
            # Task attempts write identical bytes to separate temp files, so a partial shard is never visible.
            temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path) as file:
                for batch in shard_batches:
                    data, _ = get_bytes_and_offsets(batch["ids"])
                    file.write(data)
                    shard_ids, positions = np.divmod(
                        batch["slot"].to_numpy(), per_shard
                    )
                    location = {
                        "slot": batch["slot"],
                        "shard": shard_ids,
                        "byte_offset": positions * manifest.stride,
                    }
                    metadata = {
                        name: batch[name]
                        for name in ("sequence", "n_tokens", "doc_ids")
                    }
                    checksums = [
                        zlib.crc32(sequence)
                        for sequence in data.reshape(-1, manifest.stride)
                    ]
                    yield pa.record_batch(
                        {**location, **metadata, "ids_crc32": checksums}
                    )
            arrow_fs.move(temp_path, _shard_path(base_path, shard))

    shard = F.expr(f"CAST(slot div {per_shard} AS int)")
    partitioned = sequences.filter(
        shard.between(shards.start, shards.stop - 1)
    ).repartitionById(len(shards), shard)
    return partitioned.sortWithinPartitions("slot").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )


def write_training_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    eos_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    n_passes: int = 3,
    storage: Storage | None = None,
) -> DataFrame:
    """Write all documents as shards to a new ``folder``, using ``key`` as the shuffle seed, and return the index.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``sequence`` (its number before
    the permutation), ``n_tokens`` (excluding padding), ``doc_ids`` and ``ids_crc32``.
    Token ids take two bytes if the vocabulary fits, otherwise four. Executors write the files through
    PyArrow. If it needs custom configuration, pass a ``(file system, path)`` tuple for the folder as ``storage``.

    Texts are encoded once and staged in shared storage, so losing an executor costs only a retry. Shards
    are written in ``n_passes`` passes, so executor disks hold only one pass's share of the tokens at a time.
    The same documents and key produce byte-identical output regardless of input partitioning.

    Every row, including duplicates, is written as its token ids followed by ``eos_id``. Null text is treated
    as empty, null ids stay null in ``doc_ids``, and other columns are ignored. Empty input produces a manifest
    and no shards. Texts are encoded without truncation and may span multiple sequences.
    """
    spark = docs.sparkSession
    folder = folder.rstrip("/")
    storage = _resolve_storage(spark, folder, storage)
    dtype = (
        "<u2"
        if max(tokenizer.encoder().vocabulary_size, eos_id + 1) <= 2**16
        else "<u4"
    )
    streams = _shuffle_documents(
        with_session_settings(
            docs.select("doc_id", "text"), {_SHUFFLE_CLEANUP_CONF: "true"}
        ),
        key,
    )
    staged = snapshot(
        _pack_sequences(streams, tokenizer, sequence_length, eos_id, dtype),
        "sequences",
        **_STAGING_WRITE_OPTIONS,
    )

    manifest = Manifest(
        staged.count(),
        sequence_length,
        sequences_per_shard,
        dtype,
        eos_id,
        key,
        tokenizer.digest,
    )
    sequences = _assign_slots(staged, manifest)
    shards = range(max(1, manifest.n_shards))
    shards_per_pass = -(-len(shards) // n_passes)
    # Each pass rescans the staged sequences. A second copy partitioned by pass would use more space than it saves.
    for first_shard in shards[::shards_per_pass]:
        index = _write_shard_files(
            sequences,
            storage,
            manifest,
            shards[first_shard : first_shard + shards_per_pass],
        )
        index.write.mode("append").parquet(f"{folder}/index")
    HadoopFileSystem(spark).create_text(
        f"{folder}/manifest.json", json.dumps(asdict(manifest))
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a shard directory's index, which lists each sequence's location and source documents."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session.

    ``folder`` must be an absolute path or a URI supported by PyArrow.
    """
    arrow_fs, base_path = fs.FileSystem.from_uri(folder)
    with arrow_fs.open_input_stream(f"{base_path}/manifest.json") as file:
        manifest = Manifest(**json.loads(file.read()))
    per_shard = manifest.sequences_per_shard
    for shard in range(first_slot // per_shard, manifest.n_shards):
        with arrow_fs.open_input_file(_shard_path(base_path, shard)) as file:
            file.seek(
                min(
                    file.size(),
                    max(0, first_slot - shard * per_shard) * manifest.stride,
                )
            )
            while sequence := file.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)
