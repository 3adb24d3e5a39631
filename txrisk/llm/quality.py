"""A quality classifier: kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) turn a Gaussian kernel into a linear model of fixed
size. Its normal equations are sums over rows, so each partition adds up its own and all labelled
documents are learned from in one pass. The sums are kept per fold, which gives cross-validation,
and scores for an isotonic calibration that the model has not been fitted to, without a second fit.
"""

import json
import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import valid_text
from txrisk.operators.frames import pushdown_barrier
from txrisk.operators.skew import lookup
from txrisk.session import register_pickle_by_value, snapshot
from txrisk.sources.folders import HadoopFileSystem

register_pickle_by_value(__name__)

# Unicode general category prefixes. A character belongs to the first class that matches.
CHARACTER_CLASSES = {
    "upper_case": "Lu",
    "letter": "L",
    "digit": "N",
    "punctuation": "P",
    "symbol": "S",
    "other": "",
}
STATISTICS = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "character_entropy",
    "log_words",
    "log_word_length",
    "short_word_share",
    "plain_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "log_words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
RIDGE_PENALTIES = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)

_SENTENCE_TERMINATORS = ".!?。！？"
_N_FOLDS = 5
_ROW_BATCH_SIZE = 4096
# For calibration, ridge scores are quantized to this many levels per unit and clipped to these bounds.
_LEVELS, _LOWEST, _HIGHEST = 512, -0.5, 1.5


class _TextStatisticsCalculator:
    """Computes text statistics, caching the character class of each code point."""

    def __init__(self):
        self._classes: dict[int, int] = {}

    def _class_of(self, code_point: int) -> int:
        if code_point not in self._classes:
            matches = map(
                unicodedata.category(chr(code_point)).startswith,
                CHARACTER_CLASSES.values(),
            )
            self._classes[code_point] = list(matches).index(True)
        return self._classes[code_point]

    def _of_characters(self, text: str) -> list[float]:
        counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        code_points = np.flatnonzero(counts)
        shares = counts[code_points] / max(1, len(text))
        classes = np.array(
            [self._class_of(code_point) for code_point in code_points.tolist()], np.intp
        )
        return [
            *np.bincount(classes, shares, len(CHARACTER_CLASSES)),
            -(shares @ np.log2(shares)),
        ]

    def __call__(self, text: str) -> list[float]:
        words = text.split()
        lines = [line for line in map(str.strip, text.splitlines()) if line]
        counts = Counter(words)
        n_words = max(1, len(words))
        n_lines = max(1, len(lines))
        return [
            *self._of_characters(text),
            math.log1p(len(words)),
            math.log1p(sum(map(len, words)) / n_words),
            sum(n for word, n in counts.items() if len(word) <= 3) / n_words,
            sum(map(str.isalpha, words)) / n_words,
            sum(n for word, n in counts.items() if word[-1] in _SENTENCE_TERMINATORS)
            / n_words,
            len(counts) / n_words,
            max(counts.values(), default=0) / n_words,
            (len(set(pairwise(words))) + 1) / n_words,
            math.log1p(len(words) / n_lines),
            len(set(lines)) / n_lines,
            sum(line[-1] in _SENTENCE_TERMINATORS for line in lines) / n_lines,
        ]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def document_statistics(text: Column) -> Column:
    """Compute :data:`STATISTICS` over the full text in linear time. Null is treated as an empty string."""

    @F.arrow_udf("array<float>")
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        calculator = _TextStatisticsCalculator()
        for texts in batches:
            values = np.array(
                [calculator(scalar.as_py()) for scalar in texts], np.float32
            )
            yield _to_list_array(values.reshape(-1, len(STATISTICS)))

    return compute_statistics(valid_text(text))


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel over standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierMap":
        """Sample frequencies for the kernel ``exp(-d / (2 * bandwidth**2))``, with d the mean squared z-score difference."""
        samples = np.random.default_rng(seed).normal(size=(len(mean), n_features // 2))
        return cls(
            mean,
            samples
            / (np.where(std > 0, std, 1)[:, None] * bandwidth * math.sqrt(len(mean))),
        )

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus a final column of ones for the intercept."""
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(angles))])


def _compute_fold_moments(examples: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Compute the weighted Gram matrix of ``[features, label]`` for each fold.

    Each task emits its partial sums once, as one record per matrix row, and they are merged after a
    shuffle. The size of the result depends only on the number of features.
    """
    width = feature_map.size + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_N_FOLDS, width, width))
        for rows in (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        ):
            n, n_good, folds = (
                rows[name].to_numpy() for name in ("n", "n_good", "fold")
            )
            design = (
                np.column_stack(
                    [feature_map(_to_matrix(rows["statistics"])), n_good / n]
                )
                * np.sqrt(n)[:, None]
            )
            for fold in np.unique(folds):
                fold_design = design[folds == fold]
                sums[fold] += fold_design.T @ fold_design
        if sums.any():
            yield pa.record_batch(
                {
                    "row": np.arange(_N_FOLDS * width),
                    "sums": _to_list_array(sums.reshape(-1, width)),
                }
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_N_FOLDS * width, width))
        for batch in batches:
            np.add.at(
                sums,
                batch["row"].to_numpy(),
                batch["sums"].flatten().to_numpy().reshape(-1, width),
            )
        rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch({"row": rows, "sums": _to_list_array(sums[rows])})

    schema = "row long, sums array<double>"
    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .repartition("row")
        .mapInArrow(merge_sums, schema)
        .toArrow()
    )
    moments = np.zeros((_N_FOLDS * width, width))
    moments[totals["row"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return moments.reshape(_N_FOLDS, width, width)


def solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights with the given L2 ``penalty``. The intercept is effectively unregularised."""
    penalties = np.append(np.full(len(moments) - 2, penalty), 1e-9)
    return np.linalg.solve(moments[:-1, :-1] + np.diag(penalties), moments[:-1, -1])


def _cross_validate(
    moments: np.ndarray, penalty: float
) -> tuple[float, float, np.ndarray]:
    """Return the total out-of-fold squared error, the penalty, and the weights fitted with each fold held out."""
    weights = np.array(
        [solve_ridge(moments.sum(axis=0) - held_out, penalty) for held_out in moments]
    )
    residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
    return (
        sum(row @ held_out @ row for row, held_out in zip(residual_coefs, moments)),
        penalty,
        weights,
    )


def _ridge_score(
    feature_map: FourierMap, weights: np.ndarray, statistics: Column, fold: Column
) -> Column:
    """Score each row using the ``weights`` for its ``fold``."""

    @F.arrow_udf("double")
    def predict(values: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (feature_map(_to_matrix(values)) @ weights.T)[
                np.arange(len(folds)), folds.to_numpy()
            ]
        )

    return predict(statistics, fold)


def pool_adjacent_violators(
    scores: np.ndarray, n: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression over ascending ``scores``, returning each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([n, n_positive, n * scores]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, score_sums = np.array(pools).T
    return score_sums / sizes, positives / sizes


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over random ``features``, with calibrated probabilities (``chances``) at ascending ``knots``."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        n_features: int = 256,
        bandwidth: float = 2.0,
        penalties: Sequence[float] = RIDGE_PENALTIES,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit on all rows with ``statistics`` and a ``quality`` label of 0 or 1, without sampling.

        Selects from ``penalties`` by lowest cross-validation error. Rows with identical statistics are
        aggregated map-side and share a fold, so duplicates cause neither skew nor leakage between folds.
        If all labels are the same, the model always predicts that label; with no labels it predicts 0.5.
        """
        counts = F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias(
            "n_good"
        )
        examples = (
            labelled_df.filter(F.col("quality").isin(0, 1))
            .groupBy("statistics")
            .agg(*counts)
        )
        examples = snapshot(
            examples.withColumn(
                "fold", F.pmod(F.xxhash64("statistics"), F.lit(_N_FOLDS))
            ),
            "examples",
        )

        columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        summary = examples.agg(
            F.count("*"),
            *(F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.stddev_pop)),
        ).first()
        feature_map = FourierMap.draw(
            *np.nan_to_num(np.array(summary[1:], float)), n_features, bandwidth, seed
        )
        if not summary[0]:
            return cls(
                feature_map, np.zeros(feature_map.size), np.zeros(1), np.full(1, 0.5)
            )

        moments = _compute_fold_moments(examples, feature_map)
        _, penalty, fold_weights = min(
            (_cross_validate(moments, candidate) for candidate in penalties),
            key=lambda trial: trial[0],
        )
        score = _ridge_score(
            feature_map, fold_weights, F.col("statistics"), F.col("fold")
        )
        quantized_score = (
            F.rint(
                F.greatest(F.least(score, F.lit(_HIGHEST)), F.lit(_LOWEST)) * _LEVELS
            )
            / _LEVELS
        )
        histogram = (
            examples.withColumn("level", quantized_score)
            .groupBy("level")
            .agg(F.sum("n"), F.sum("n_good"))
            .collect()
        )
        calibration = pool_adjacent_violators(*np.array(sorted(histogram), float).T)
        return cls(feature_map, solve_ridge(moments.sum(axis=0), penalty), *calibration)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so that later crawls and streams can be scored without the labels."""
        content = {"statistics": STATISTICS, **asdict(self)}
        HadoopFileSystem(spark).create_text(
            path, json.dumps(content, default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model with identical scores. Raises ``ValueError`` if it was fitted on different statistics."""
        content = json.loads(HadoopFileSystem(spark).read_text(path))
        if tuple(content.pop("statistics")) != STATISTICS:
            raise ValueError(
                f"The model at {path} was fitted to other document statistics. Fit it again."
            )
        feature_map = FourierMap(
            **{
                name: np.array(values)
                for name, values in content.pop("features").items()
            }
        )
        return cls(
            feature_map, **{name: np.array(values) for name, values in content.items()}
        )

    def score(self, statistics: Column) -> Column:
        """Return the probability that a document is high quality. Identical statistics get identical scores."""

        @F.arrow_udf("double")
        def predict_proba(values: pa.Array) -> pa.Array:
            raw_scores = self.features(_to_matrix(values)) @ self.weights
            # Round off floating-point noise from the matrix product, which can vary with a row's position in its batch.
            return pa.array(np.interp(raw_scores.round(9), self.knots, self.chances))

        return predict_proba(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` for every row, so that fitting and scoring share one scan of the texts."""
    return snapshot(
        docs.select("doc_id", document_statistics(F.col("text")).alias("statistics")),
        "statistics",
    )


def attach_labels(statistics_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join document statistics with ``quality`` labels, using the lowest label if a document has several."""
    deduplicated_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return lookup(
        statistics_df.select("doc_id", "statistics"),
        deduplicated_labels,
        ["doc_id"],
        ["statistics"],
        "inner",
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column, computed from each row's ``text`` without a shuffle.

    Null texts are scored as empty strings, and texts are never truncated. Duplicate rows, null IDs and other
    columns are preserved, but an existing ``score`` column is overwritten. Empty input produces empty output.
    """
    return docs.withColumn(
        "score", pushdown_barrier(model.score(document_statistics(F.col("text"))))
    )
