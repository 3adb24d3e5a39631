"""An isolation forest (Liu, Ting and Zhou, 2008), which ranks transactions without any labels.

Each tree cuts a small random draw of rows at random until they are isolated; rows that are
isolated early are unusual. The draws are all that training needs, so its cost is fixed, and the
work that grows with the data is the scoring. For that the forest is flattened into one grid of
scores, which costs a binary search per row instead of a walk down every tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.draws import RandomDraws, is_sample_candidate
from txrisk.functions.numbers import clamp, is_finite
from txrisk.operators.ordered import with_row_number
from txrisk.operators.scoring import rule_electronics
from txrisk.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_Leaf = tuple[np.ndarray, np.ndarray, float]
_LEAF_SCHEMA = "tree int, low array<double>, high array<double>, length double"
_IS_INTEGER_FEATURE = (False, True, True)
_OVERSAMPLING_FACTOR = 16


def _feature_columns() -> list[Column]:
    """Amount, hour and the electronics flag. All impossible hours count as just outside the day."""
    return [
        F.col("amount"),
        clamp("hour", -1, 24),
        rule_electronics.fires().cast("double"),
    ]


def expected_depth(n: int) -> float:
    """The mean depth at which a random tree isolates one of ``n`` rows."""
    if n <= 2:
        return float(max(n - 1, 0))
    return 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def _build_tree(
    rows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    limit: int,
    rng: np.random.Generator,
) -> Iterator[_Leaf]:
    """The leaves of one tree: the box ``low < x <= high`` of each and its path length."""
    smallest = rows.min(axis=0)
    largest = rows.max(axis=0)
    varying = np.flatnonzero(smallest < largest)
    if depth == limit or not len(varying):
        yield low, high, depth + expected_depth(len(rows))
        return
    axis = varying[rng.integers(len(varying))]
    share = rng.random()
    cut = smallest[axis] * (1 - share) + largest[axis] * share
    cut = np.clip(
        np.floor(cut) if _IS_INTEGER_FEATURE[axis] else cut,
        smallest[axis],
        np.nextafter(largest[axis], -np.inf),
    )
    below = rows[:, axis] <= cut
    on_axis = np.arange(len(low)) == axis
    yield from _build_tree(
        rows[below], low, np.where(on_axis, cut, high), depth + 1, limit, rng
    )
    yield from _build_tree(
        rows[~below], np.where(on_axis, cut, low), high, depth + 1, limit, rng
    )


def _sample_candidates(
    transactions: DataFrame, n_rows: int, n_trees: int, size: int, seed: int
) -> DataFrame:
    """For each ``tree``, the rows whose ``ticket`` may be among its ``size`` lowest.

    A row of a large table enters the lottery of one random tree. In a small one it enters several,
    so that every tree has plenty to draw from.
    """
    n_entries = min(n_trees, math.ceil(_OVERSAMPLING_FACTOR * n_trees * size / n_rows))
    first_tree = RandomDraws(F.col("record_id"), seed).integer("tree", 0, n_trees - 1)
    ticket = RandomDraws(F.struct("record_id", "tree"), seed).uniform("ticket")
    return (
        transactions.withColumn(
            "entry", F.explode(F.sequence(F.lit(0), F.lit(n_entries - 1)))
        )
        .withColumn("tree", (first_tree + F.col("entry")) % n_trees)
        .select(
            "tree", ticket.alias("ticket"), F.array(*_feature_columns()).alias("inputs")
        )
        .where(
            is_sample_candidate(F.col("ticket"), size, n_rows * n_entries // n_trees)
        )
    )


@dataclass(frozen=True)
class IsolationForest:
    """The cuts of all trees along each input, and the score of every cell between them."""

    cuts: list[np.ndarray]
    scores: np.ndarray

    @classmethod
    def fit(
        cls,
        transactions: DataFrame,
        n_trees: int = 100,
        tree_rows: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Grow each tree in a task, from its own draw of ``tree_rows`` rows of the whole table.

        Draws follow a hash of ``record_id``, so the forest is the same on every run.
        """
        n_rows = transactions.count()
        if n_rows < 2:
            return cls(
                [np.empty(0)] * len(_IS_INTEGER_FEATURE),
                np.full((1,) * len(_IS_INTEGER_FEATURE), 0.5),
            )
        size = min(tree_rows, n_rows)

        def grow(contenders: pd.DataFrame) -> pd.DataFrame:
            tree = int(contenders.tree.iloc[0])
            everywhere = np.full(len(_IS_INTEGER_FEATURE), np.inf)
            rows = np.stack(contenders.sort_values("ticket").inputs[:size])
            rng = np.random.default_rng([seed, tree])
            leaves = _build_tree(
                rows, -everywhere, everywhere, 0, math.ceil(math.log2(size)), rng
            )
            return pd.DataFrame((tree, *leaf) for leaf in leaves)

        grown = (
            _sample_candidates(transactions, n_rows, n_trees, size, seed)
            .groupBy("tree")
            .applyInPandas(grow, _LEAF_SCHEMA)
        )
        leaves = grown.toArrow().sort_by("tree").to_pydict()
        lows, highs, lengths = (
            np.array(leaves[name]) for name in ("low", "high", "length")
        )
        cuts = [np.unique(column[np.isfinite(column)]) for column in highs.T]
        starts = np.column_stack(
            [np.searchsorted(c, low, side="right") for c, low in zip(cuts, lows.T)]
        )
        ends = np.column_stack(
            [np.searchsorted(c, high) + 1 for c, high in zip(cuts, highs.T)]
        )
        depths = np.zeros([len(c) + 1 for c in cuts])
        for start, end, length in zip(starts, ends, lengths):
            depths[tuple(map(slice, start, end))] += length
        return cls(cuts, 2 ** (-depths / n_trees / expected_depth(size)))

    def anomaly_score(self) -> Column:
        """A score above 0 and at most 1; higher is more unusual."""
        cuts, scores = self.cuts, self.scores

        @F.pandas_udf("double")
        def look_up(
            amount: pd.Series, hour: pd.Series, electronics: pd.Series
        ) -> pd.Series:
            cell = tuple(
                np.searchsorted(c, x.to_numpy())
                for c, x in zip(cuts, (amount, hour, electronics))
            )
            return pd.Series(scores[cell])

        return look_up(*_feature_columns())


def _is_in_top_fraction(scored: DataFrame, one_in: int) -> Column:
    """Whether a row is among the highest one in ``one_in``, rounded up; ties go to the lower ``record_id``.

    There is at most one distinct score per cell of the grid, so the cutoff comes from counts.
    Only the rows that tie with it are sorted.
    """
    counts = (
        scored.groupBy("anomaly_score")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("anomaly_score", ascending=False)
    )
    if counts.empty:
        return F.lit(False)
    upto = counts["count"].cumsum().to_numpy()
    wanted = -(-int(upto[-1]) // one_in)
    last = np.searchsorted(upto, wanted)
    cutoff = float(counts.anomaly_score.iloc[last])
    n_above = int(upto[last - 1]) if last else 0
    tied = with_row_number(
        scored.where(F.col("anomaly_score") == cutoff).select("record_id"),
        ["record_id"],
        "place",
    )
    last_id = tied.where(F.col("place") == wanted - n_above).first().record_id
    return (F.col("anomaly_score") > cutoff) | (
        (F.col("anomaly_score") == cutoff) & (F.col("record_id") <= last_id)
    )


def isolation_forest_scores(
    transactions: DataFrame,
    one_in: int = 10,
    n_trees: int = 100,
    tree_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """``anomaly_score`` and ``is_anomaly`` for each transaction with a finite amount and an hour.

    The forest has ``n_trees`` trees, each grown from ``tree_rows`` random rows, as the method prescribes.
    """
    usable = transactions.where(is_finite("amount") & F.col("hour").isNotNull())
    forest = IsolationForest.fit(usable, n_trees, tree_rows, seed)
    scored = checkpoint(
        usable.select("record_id", forest.anomaly_score().alias("anomaly_score"))
    )
    return scored.withColumn("is_anomaly", _is_in_top_fraction(scored, one_in))
