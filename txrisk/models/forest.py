"""A random forest that estimates the probability of fraud from a transaction's own fields."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import timestamp_ntz_literal
from txrisk.models.evaluation import area_under_roc
from txrisk.models.features import (
    FEATURES,
    Encoder,
    TrainingSet,
    aggregate_training_data,
)
from txrisk.operators.frames import explode_rows
from txrisk.operators.labels import with_fraud_label
from txrisk.operators.scoring import DEFAULT_POLICY
from txrisk.session import run_in_parallel
from txrisk.sources.folders import HadoopFileSystem


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 24
    max_depth: int = 6
    min_leaf_share: float = 0.002
    seed: int = 0


DEFAULT_FOREST = ForestSettings()


def fraud_probability() -> Column:
    """Extract the fraud class probability from the forest's ``probability`` vector."""
    return vector_to_array(F.col("probability")).getItem(1).alias("fraud_probability")


@dataclass(frozen=True)
class FraudForest:
    """A trained random forest and its feature encoder."""

    encoder: Encoder
    trees: RandomForestClassificationModel

    @classmethod
    def train(
        cls, training_set: TrainingSet, settings: ForestSettings = DEFAULT_FOREST
    ) -> "FraudForest":
        classifier = RandomForestClassifier(
            weightCol="weight",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=64,
            minWeightFractionPerNode=settings.min_leaf_share,
            impurity="entropy",
            featureSubsetStrategy="0.5",
            rawPredictionCol="",
            predictionCol="",
            seed=settings.seed,
        )
        # Copying drops the training summary, which references the session and is not always serialisable for tasks.
        return cls(training_set.encoder, classifier.fit(training_set.examples).copy())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudForest":
        return cls(
            Encoder.load(spark, f"{path}/shifts"),
            RandomForestClassificationModel.load(f"{path}/trees"),
        )

    def save(self, path: str) -> None:
        """Save to a new directory. A saved model is never overwritten, because streaming queries may be using it."""
        self.encoder.save(f"{path}/shifts")
        self.trees.save(f"{path}/trees")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to a batch or streaming DataFrame. Nulls and unseen values are supported."""
        scored = self.trees.transform(self.encoder.features(transactions))
        return scored.select(*transactions.columns, fraud_probability())

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total impurity reduction."""
        return dict(zip(FEATURES, self.trees.featureImportances.toArray().tolist()))


def train_forest(
    transactions: DataFrame,
    chargebacks: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
) -> FraudForest:
    """Train on all transactions, labelling those with a chargeback as fraud."""
    return FraudForest.train(
        TrainingSet(aggregate_training_data(transactions, chargebacks)), settings
    )


def compare_with_rules(
    forest: FraudForest, cells: DataFrame
) -> dict[str, float | None]:
    """Return the ROC AUC of the ``model`` and of the ``rules`` on the same cells."""
    scores = {
        "model": F.col("fraud_probability"),
        "rules": DEFAULT_POLICY.risk_score().cast("double"),
    }
    unpivoted_scores = explode_rows(
        {"scorer": name, "score": score} for name, score in scores.items()
    )
    aucs = area_under_roc(
        forest.score(cells).select(unpivoted_scores, "n", "n_fraud"), ["scorer"]
    )
    return {**dict.fromkeys(scores), **dict(aucs.collect())}


def train_and_backtest(
    transactions: DataFrame,
    chargebacks: DataFrame,
    cutoff: date,
    output_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on transactions received before ``cutoff`` and score the rest with both the model and the rules.

    The model is saved to ``output_dir/model`` and both ROC AUC values to ``output_dir/auc.json``.
    """
    spark = transactions.sparkSession
    is_holdout = F.col("received_at") >= timestamp_ntz_literal(cutoff)
    cells = aggregate_training_data(transactions, chargebacks, is_holdout)
    forest = FraudForest.train(TrainingSet(cells.filter("NOT period")), settings)
    steps = [
        lambda: forest.save(f"{output_dir}/model"),
        lambda: compare_with_rules(forest, cells.filter("period")),
    ]
    _, aucs = run_in_parallel(spark, lambda step: step(), steps)
    HadoopFileSystem(spark).create_text(f"{output_dir}/auc.json", json.dumps(aucs))
    scored = forest.score(transactions.filter(is_holdout)).withColumn(
        "risk_score", DEFAULT_POLICY.risk_score()
    )
    labelled = with_fraud_label(scored, chargebacks)
    return (
        labelled.select("record_id", "is_fraud", "risk_score", "fraud_probability"),
        aucs,
    )
