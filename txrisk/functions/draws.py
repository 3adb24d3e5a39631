"""Deterministic random draws derived from a row number, a seed and a draw name.

``rand(seed)`` depends on partitioning and can return different values when a task is retried.
Hashing avoids both problems.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


@dataclass(frozen=True)
class RandomDraws:
    """Per-row random value generator. Use a distinct ``name`` for each draw to keep them independent."""

    row_no: Column
    seed: int = 0

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Draw a uniform value between ``low`` and ``high``. The default range excludes both endpoints."""
        row_hash = F.xxhash64(F.xxhash64(F.lit(f"{name}/{self.seed}")), self.row_no)
        fraction = (F.shiftrightunsigned(row_hash, 64 - _FRACTION_BITS) + 0.5) / float(
            2**_FRACTION_BITS
        )
        return fraction * (high - low) + low

    def chance(self, name: str, probability: float) -> Column:
        """Draw a Bernoulli value that is true with the given probability."""
        return self.uniform(name) < probability

    def integer(self, name: str, low: int, high: int) -> Column:
        """Draw a uniform integer from ``low`` to ``high``, inclusive."""
        return (F.floor(self.uniform(name, 0, high - low + 1)) + low).cast("int")

    def log_normal(self, name: str, mu: float, sigma: float) -> Column:
        """Draw a log-normal value using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.uniform(f"{name}.radius")) * -2)
        return F.exp(
            radius * F.cos(self.uniform(f"{name}.angle", 0, 2 * math.pi)) * sigma + mu
        )

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Draw one of ``options`` uniformly. Repeat an option to increase its weight."""
        return F.get(F.lit(list(options)), self.integer(name, 0, len(options) - 1))


def is_sample_candidate(
    random_key: Column, sample_size: int, n_rows: Column | int
) -> Column:
    """Return whether a uniform ``random_key`` could be among the ``sample_size`` smallest of ``n_rows``.

    Use this as a prefilter to bound the number of rows to sort. The probability that fewer than
    ``sample_size`` rows pass is below 1e-40.
    """
    return random_key * n_rows < sample_size + 20 * math.sqrt(sample_size) + 200
