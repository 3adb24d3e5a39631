"""Explanations of the random forest's fraud probability, as exact Shapley values for five features.

A feature's effect is its marginal contribution to the probability, averaged over all orders in which the
features could be switched from their baseline values to the transaction's. The effects therefore sum to the
difference between the two probabilities, just as rule points sum to a risk score.
"""

from datetime import date
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import timestamp_ntz_literal
from txrisk.models.features import FEATURES
from txrisk.models.forest import FraudForest
from txrisk.operators.frames import explode_rows
from txrisk.operators.reports import median_amount
from txrisk.operators.scoring import (
    ELECTRONICS,
    HIGH_AMOUNT,
    NIGHT_END_HOUR,
    ELEVATED_AMOUNT,
)
from txrisk.operators.skew import size_aware_lookup
from txrisk.schema import TRANSACTION
from txrisk.session import checkpoint, parallelism

EXPLAINED_FEATURES = ("amount", "category", "store", "payment_method", "hour")
EXPLANATION_COLUMNS = (
    "fraud_probability",
    "base_probability",
    *(f"{name}_effect" for name in EXPLAINED_FEATURES),
)

_N_COALITIONS = 2 ** len(EXPLAINED_FEATURES)


def compute_baseline(transactions: DataFrame) -> dict[str, object]:
    """Return the median finite amount and the mode of every other feature, taking the lowest value on a tie.

    Nulls are ignored. The baseline is null for a feature with no non-null values.
    """
    names = EXPLAINED_FEATURES[1:]

    def mask_except(feature: str) -> Column:
        return F.struct(
            *(F.when(F.lit(name == feature), F.col(name)).alias(name) for name in names)
        )

    values = explode_rows(
        {"input": name, "is_known": F.col(name).isNotNull(), "value": mask_except(name)}
        for name in names
    )
    counts = (
        transactions.select(values)
        .filter("is_known")
        .select("input", "value.*")
        .groupBy("input", *names)
        .count()
    )
    modes = counts.groupBy("input").agg(F.min(F.struct(-F.col("count"), *names)))
    mode_by_feature = {name: mode[name] for name, mode in modes.collect()}
    return {
        "amount": median_amount(transactions).first()[0],
        **dict.fromkeys(names),
        **mode_by_feature,
    }


def _with_equivalence_key(model: FraudForest, transactions: DataFrame) -> DataFrame:
    """Add ``kind``, a key shared by transactions whose features are all equivalent for the trees and the rules."""
    amount = F.col("amount")
    conditions = (
        amount > ELEVATED_AMOUNT,
        amount > HIGH_AMOUNT,
        F.col("category") == ELECTRONICS,
        F.col("hour") < NIGHT_END_HOUR,
    )
    key_parts = [
        *(F.col(f"input_{name}") for name in FEATURES),
        *(cond.eqNullSafe(True) for cond in conditions),
    ]
    equivalence_key = F.concat_ws(
        ",", *(part.cast("int").cast("string") for part in key_parts)
    ).alias("kind")
    return model.encoder.inputs(transactions).select(
        *transactions.columns, equivalence_key
    )


def _shapley_value(place: int) -> Column:
    """Compute the Shapley value of the feature at index ``place`` from the coalition probabilities in ``chances``.

    The array is indexed by a bitmask whose set bits mark the features that take the transaction's value.
    """
    n_others = len(EXPLAINED_FEATURES) - 1
    bit = 1 << place
    contributions = (
        f"(chances[{coalition | bit}] - chances[{coalition}]) / {(n_others + 1) * comb(n_others, coalition.bit_count())}"
        for coalition in range(_N_COALITIONS)
        if not coalition & bit
    )
    return F.expr(" + ".join(contributions))


def explain_scores(
    model: FraudForest, transactions: DataFrame, baseline: dict[str, object]
) -> DataFrame:
    """Add :data:`EXPLANATION_COLUMNS` to landed transactions. Nulls and unseen values are supported.

    The forest scores all 32 coalitions of transaction and baseline values. Features are discretised, so this
    is done once per equivalence class, and the number of classes grows very slowly with table size.
    """
    keyed = _with_equivalence_key(model, transactions)
    examples = keyed.groupBy("kind").agg(
        *(F.first(name).alias(name) for name in EXPLAINED_FEATURES)
    )
    # The examples are small but expensive to score, so repartition to stop Spark from using a single task.
    examples = examples.repartition(parallelism(keyed.sparkSession), "kind")
    coalitions = examples.withColumn(
        "mixture", F.explode(F.sequence(F.lit(0), F.lit(_N_COALITIONS - 1)))
    ).withColumns(
        {
            name: F.when(F.col("mixture").bitwiseAND(1 << index) > 0, F.col(name))
            .otherwise(F.lit(baseline[name]))
            .cast(TRANSACTION[name].dataType)
            for index, name in enumerate(EXPLAINED_FEATURES)
        }
    )
    probabilities = F.sort_array(
        F.collect_list(F.struct("mixture", "fraud_probability"))
    )["fraud_probability"]
    explanations = (
        model.score(coalitions).groupBy("kind").agg(probabilities.alias("chances"))
    )
    output_cols = (
        F.col("chances")[_N_COALITIONS - 1],
        F.col("chances")[0],
        *map(_shapley_value, range(len(EXPLAINED_FEATURES))),
    )
    explanations = checkpoint(
        explanations.select("kind", *output_cols).toDF("kind", *EXPLANATION_COLUMNS)
    )
    return size_aware_lookup(
        keyed, explanations, explanations.count(), ["kind"], ["record_id"]
    ).drop("kind")


def explain_scores_since(
    model: FraudForest, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Explain transactions received on or after ``cutoff``, using earlier transactions as the baseline."""
    is_recent = F.col("received_at") >= timestamp_ntz_literal(cutoff)
    return explain_scores(
        model,
        transactions.filter(is_recent),
        compute_baseline(transactions.filter(~is_recent)),
    )
