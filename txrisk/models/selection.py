"""Tune the fraud random forest's tree count and depth with time-series cross-validation.

A random split would leak future data into training, so each fold trains only on the months
before its validation month.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions.times import truncate_to_month
from txrisk.models.evaluation import area_under_roc
from txrisk.models.features import TrainingSet, aggregate_training_data
from txrisk.models.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    FraudForest,
    fraud_probability,
)
from txrisk.operators.frames import create_empty_df, union_all
from txrisk.session import checkpoint, run_in_parallel

_HYPERPARAMETERS = ("num_trees", "max_depth")
_REPORT_SCHEMA = """num_trees int, max_depth int, n_folds bigint, validation_auc double, is_best boolean,
             input string, importance double, input_rank int"""


class _Fold(NamedTuple):
    training: TrainingSet
    held_out: DataFrame


class _Trial(NamedTuple):
    num_trees: int
    max_depth: int
    month: date


def _build_fold(aggregated_df: DataFrame, month: date) -> _Fold:
    training_set = TrainingSet(aggregated_df.filter(F.col("period") < month))
    return _Fold(
        training_set,
        checkpoint(
            training_set.features(aggregated_df.filter(F.col("period") == month))
        ),
    )


def _compute_validation_auc(
    forests: Mapping[_Trial, FraudForest], folds: Mapping[date, _Fold]
) -> DataFrame:
    """Return the mean ROC AUC across folds for each hyperparameter combination."""
    predictions = union_all(
        forest.trees.transform(folds[trial.month].held_out)
        .select(fraud_probability().alias("score"), "n", "n_fraud")
        .withColumns({name: F.lit(value) for name, value in trial._asdict().items()})
        for trial, forest in forests.items()
    )
    auc_window = Window.orderBy(F.desc_nulls_last("validation_auc"), *_HYPERPARAMETERS)
    return (
        area_under_roc(predictions, _Trial._fields)
        .groupBy(*_HYPERPARAMETERS)
        .agg(F.count("auc").alias("n_folds"), F.avg("auc").alias("validation_auc"))
        .withColumn("is_best", F.row_number().over(auc_window) == 1)
    )


def _compute_feature_importances(
    spark: SparkSession, forests: Mapping[_Trial, FraudForest]
) -> DataFrame:
    """Return each feature's mean importance across folds for each hyperparameter combination."""
    importance_rows = [
        (trial.num_trees, trial.max_depth, feature, importance)
        for trial, forest in forests.items()
        for feature, importance in forest.importances().items()
    ]
    importance_window = Window.partitionBy(*_HYPERPARAMETERS).orderBy(
        F.desc("importance"), "input"
    )
    return (
        spark.createDataFrame(
            importance_rows,
            "num_trees int, max_depth int, input string, importance double",
        )
        .groupBy(*_HYPERPARAMETERS, "input")
        .agg(F.avg("importance").alias("importance"))
        .withColumn("input_rank", F.row_number().over(importance_window))
    )


def select_forest(
    transactions: DataFrame,
    chargebacks: DataFrame,
    tree_counts: Sequence[int] = (8, DEFAULT_FOREST.num_trees),
    max_depths: Sequence[int] = (4, DEFAULT_FOREST.max_depth, 8),
    n_folds: int = 2,
) -> DataFrame:
    """Grid-search tree count and depth, validating on each of the last ``n_folds`` months.

    Returns one row per hyperparameter combination and feature, with the mean ``validation_auc``, an
    ``is_best`` flag (ties go to the smaller forest), and the feature's mean ``importance`` and rank.
    Validation needs at least two months of data; with less, the result is empty.
    """
    spark = transactions.sparkSession
    aggregated_df = aggregate_training_data(
        transactions, chargebacks, truncate_to_month("received_at")
    )
    latest_periods = (
        aggregated_df.select("period")
        .distinct()
        .orderBy(F.desc("period"))
        .take(n_folds + 1)
    )
    months = [row.period for row in latest_periods[:-1]]
    if not months:
        return create_empty_df(spark, StructType.fromDDL(_REPORT_SCHEMA))
    folds = dict(
        zip(
            months,
            run_in_parallel(
                spark, lambda month: _build_fold(aggregated_df, month), months
            ),
        )
    )

    def train(trial: _Trial) -> FraudForest:
        return FraudForest.train(
            folds[trial.month].training,
            ForestSettings(trial.num_trees, trial.max_depth),
        )

    trials = list(starmap(_Trial, product(tree_counts, max_depths, months)))
    forests = dict(zip(trials, run_in_parallel(spark, train, trials)))
    return _compute_validation_auc(forests, folds).join(
        _compute_feature_importances(spark, forests), list(_HYPERPARAMETERS)
    )


def get_best_settings(report: DataFrame) -> ForestSettings:
    """Return the best settings in a :func:`select_forest` report, or the defaults if it is empty."""
    best_row = report.filter("is_best").first()
    return (
        ForestSettings(best_row.num_trees, best_row.max_depth)
        if best_row
        else DEFAULT_FOREST
    )
