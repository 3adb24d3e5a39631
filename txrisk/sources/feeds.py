"""Streams that manage their own offsets, for sources that Spark's file stream cannot read, or reads inefficiently.

Spark's file stream lists all files on every trigger, keeps their names on the driver, skips hidden
subdirectories and allows only row-level transformations before the sink. A feed yields batch DataFrames instead.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources.folders import HadoopFileSystem, DurableValue


class FeedSnapshot(NamedTuple):
    """A point-in-time view of a feed: offsets below ``end`` can be ``read``, at most ``step`` per batch.

    A consumer without a checkpointed offset starts at ``first``.
    """

    end: int
    step: int
    read: Callable[[range], DataFrame]
    first: int = 0


@dataclass(frozen=True)
class Feed:
    """A source that streaming jobs accept in place of a streaming DataFrame.

    ``look`` is called on every trigger with a checkpoint directory in which it may store per-consumer state.
    """

    sparkSession: SparkSession
    look: Callable[[str], FeedSnapshot]
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Return a feed that applies ``func`` to each batch, like ``DataFrame.transform`` on a stream."""
        return replace(self, steps=(*self.steps, func))

    def drain(
        self, checkpoint_dir: str, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each pending batch and its start offset.

        Offsets are saved in ``checkpoint_dir`` before a batch is processed, so an interrupted batch
        is replayed with the same rows, and a completed batch is never read again.
        """
        offsets = DurableValue(
            HadoopFileSystem(self.sparkSession), f"{checkpoint_dir}/position"
        )
        snapshot = self.look(checkpoint_dir)
        start, end = offsets.value or (snapshot.first, snapshot.first)
        while start < snapshot.end:
            if start == end:
                end = min(snapshot.end, start + snapshot.step)
                offsets.write([start, end])
            process_batch(
                reduce(
                    lambda df, func: func(df),
                    self.steps,
                    snapshot.read(range(start, end)),
                ),
                start,
            )
            offsets.write([end, end])
            start = end


Stream = DataFrame | Feed
