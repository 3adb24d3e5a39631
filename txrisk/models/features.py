"""Feature encoding and training data preparation for the fraud random forest.

Every feature has low cardinality, so the training data is first aggregated into *cells*: transaction
and fraud counts per combination of feature values. This is the only scan of the table, and the number
of cells grows very slowly with table size.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.frames import explode_rows
from txrisk.operators.labels import with_fraud_label
from txrisk.operators.scoring import DEFAULT_POLICY, HIGH_AMOUNT
from txrisk.operators.skew import BROADCAST_ROWS
from txrisk.session import checkpoint

CATEGORICAL_FEATURES = ("category", "store", "payment_method")

# Amounts are binned on a log scale in 20% steps, with a bin edge at HIGH_AMOUNT. NaN goes to the top bin.
_NUMERIC_FEATURES = {
    "amount": f"if(amount > 0, greatest(ceil(6 * log(3, least(amount, 1e5D) / {HIGH_AMOUNT})), -40), -41)",
    "hour": "if(hour IS NULL, 25, greatest(least(hour, 24), -1))",
    "rule_score": " + ".join(rule.points_sql for rule in DEFAULT_POLICY.rules),
}
FEATURES = (*_NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

_FEATURE_COLUMNS = [f"input_{name}" for name in FEATURES]
_BOOTSTRAP_SHARES = 16
_PRIOR_ROWS = 200
_ODDS_STEP = 0.25
_EXAMPLES_PER_TASK = 10_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _count_aggregates() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("n_fraud").alias("n_fraud")]


def aggregate_training_data(
    transactions: DataFrame, chargebacks: DataFrame, period: Column | None = None
) -> DataFrame:
    """Count ``n`` and ``n_fraud`` per feature combination and ``period``, returning rows the model can score."""
    rows = transactions.select(
        "record_id",
        "amount",
        "hour",
        *CATEGORICAL_FEATURES,
        F.lit(period).alias("period"),
    )
    cells = (
        with_fraud_label(rows, chargebacks)
        .groupBy(
            "period", *CATEGORICAL_FEATURES, *map(F.expr, _NUMERIC_FEATURES.values())
        )
        .agg(
            F.max("amount").alias("amount"),
            F.max("hour").alias("hour"),
            F.count("*").alias("n"),
            F.count_if("is_fraud").alias("n_fraud"),
        )
    )
    return checkpoint(
        cells.select("period", "amount", "hour", *CATEGORICAL_FEATURES, "n", "n_fraud")
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes transactions as a ``features`` vector, with target encoding for the categorical features.

    ``shifts`` maps each categorical value to its shift in the log odds of fraud, quantised as ``steps``.
    Every value in the training data is evaluated, and all those with a non-zero shift are stored. Nulls
    and values missing from the table are encoded as 0 (no effect).
    """

    shifts: DataFrame
    n_shifts: int

    @classmethod
    def fit(cls, cells: DataFrame) -> "Encoder":
        """Fit the encoding, smoothing fraud rates towards the overall rate so that rare values have little effect."""
        n, n_fraud = (total or 0 for total in cells.agg(*_count_aggregates()).first())
        prior = (n_fraud + 1) / (n + 2)
        rate = (F.col("n_fraud") + _PRIOR_ROWS * prior) / (F.col("n") + _PRIOR_ROWS)
        steps = F.rint(
            F.log(rate / (1 - rate) * ((1 - prior) / prior)) / _ODDS_STEP
        ).cast("int")
        shifts = checkpoint(
            cells.select(
                explode_rows(
                    {"input": name, "value": F.col(name)}
                    for name in CATEGORICAL_FEATURES
                ),
                "n",
                "n_fraud",
            )
            .filter(F.col("value").isNotNull())
            .groupBy("input", "value")
            .agg(*_count_aggregates())
            .select(
                F.xxhash64("input", "value").alias("value_hash"), steps.alias("steps")
            )
            .filter("steps != 0")
        )
        return cls(shifts, shifts.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        shifts = spark.read.parquet(path)
        return cls(shifts, shifts.count())

    def save(self, path: str) -> None:
        self.shifts.write.parquet(path)

    def inputs(self, df: DataFrame) -> DataFrame:
        """Add one numeric column per feature to a batch or streaming DataFrame.

        If ``shifts`` is too large to broadcast, skew is left to Spark's skew join handling.
        """
        shifts = (
            F.broadcast(self.shifts) if self.n_shifts <= BROADCAST_ROWS else self.shifts
        )
        for name in CATEGORICAL_FEATURES:
            join_condition = F.xxhash64(F.lit(name), name) == F.col("_hash")
            df = df.join(shifts.toDF("_hash", "_steps"), join_condition, "left")
            df = df.withColumn(f"input_{name}", F.coalesce("_steps", F.lit(0))).drop(
                "_hash", "_steps"
            )
        return df.withColumns(
            {f"input_{name}": F.expr(sql) for name, sql in _NUMERIC_FEATURES.items()}
        )

    def features(self, df: DataFrame) -> DataFrame:
        return _assemble_features(self.inputs(df))


def _assemble_features(encoded: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
        encoded
    )


class TrainingSet:
    """Weighted MLlib ``examples`` built from cells, and the fitted ``encoder`` for encoding other transactions."""

    def __init__(self, cells: DataFrame):
        self.encoder = Encoder.fit(cells)
        self.examples = self._examples(cells)

    def features(self, cells: DataFrame) -> DataFrame:
        """Encode other cells with the fitted encoder, returning ``features``, ``n`` and ``n_fraud``."""
        return _assemble_features(self._encoded(cells))

    def _encoded(self, cells: DataFrame) -> DataFrame:
        """Encode cells and merge those with identical feature values."""
        return (
            self.encoder.inputs(cells)
            .groupBy(*_FEATURE_COLUMNS)
            .agg(*_count_aggregates())
        )

    def _examples(self, cells: DataFrame) -> DataFrame:
        """Convert cells to weighted examples.

        Bootstrapping samples examples, so each cell is split into several to stop a tree from missing a large cell.
        """
        class_weights = [
            {"label": 1.0, "weight": F.col("n_fraud")},
            {"label": 0.0, "weight": F.expr("n - n_fraud")},
        ]
        n_splits = F.least("weight", F.lit(_BOOTSTRAP_SHARES))
        examples = checkpoint(
            self._encoded(cells)
            .select(*_FEATURE_COLUMNS, explode_rows(class_weights))
            .filter("weight > 0")
            .withColumn("share", F.explode(F.sequence(F.lit(1), n_splits)))
            .withColumn("weight", F.col("weight") / n_splits)
        )
        n_examples = examples.count()
        keys = [*_FEATURE_COLUMNS, "label", "share"]
        if not n_examples:
            # With no training data, a single negative example gives a model that always predicts 0.
            examples = cells.sparkSession.range(1).selectExpr(
                *(f"0D AS {key}" for key in keys), "1L AS weight"
            )
        # Deterministic partitioning and ordering make the bootstrap, and therefore the model, reproducible.
        examples = examples.repartition(
            1 + n_examples // _EXAMPLES_PER_TASK, *keys
        ).sortWithinPartitions(*keys)
        return checkpoint(
            _assemble_features(examples).withMetadata("label", _BINARY_LABEL_METADATA)
        )
