"""Plans that learn fraud scores, rule weights and user segments from the transaction history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.times import timestamp_ntz_literal
from txrisk.models import (
    explanation,
    forest,
    isolation,
    rule_weights,
    segments,
    selection,
)
from txrisk.operators.labels import with_fraud_label
from txrisk.session import new_scratch_path
from txrisk.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

BACKTEST_FROM = date(2025, 3, 1)


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's effect on the odds of fraud, alongside its manually assigned points."""
    return rule_weights.learn_rule_weights(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def random_forest_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on transactions before March 2025, then score the later ones."""
    history, chargebacks = read_tables(spark, data_dir, "tx_history", "chargebacks")
    scores, aucs = forest.train_and_backtest(
        history, chargebacks, BACKTEST_FROM, new_scratch_path(spark, "forest")
    )
    log.info("Area under the ROC curve: model %(model)s, rules %(rules)s.", aucs)
    return scores


def explain_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the predicted fraud probability of transactions from March 2025 on."""
    history, chargebacks = read_tables(spark, data_dir, "tx_history", "chargebacks")
    model = forest.train_forest(
        history.filter(history.received_at < timestamp_ntz_literal(BACKTEST_FROM)),
        chargebacks,
    )
    explained = with_fraud_label(
        explanation.explain_scores_since(model, history, BACKTEST_FROM), chargebacks
    )
    return explained.select("record_id", "is_fraud", *explanation.EXPLANATION_COLUMNS)


def forest_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth by validating on later months, and report feature importance."""
    return selection.select_forest(
        *read_tables(spark, data_dir, "tx_history", "chargebacks")
    )


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by anomaly score. The fraud label is added only after scoring."""
    history, chargebacks = read_tables(spark, data_dir, "tx_history", "chargebacks")
    return with_fraud_label(isolation.isolation_forest_scores(history), chargebacks)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, typical amount, and shares of night and electronics purchases."""
    return segments.user_segments(read_table(spark, data_dir, "tx_history"))
