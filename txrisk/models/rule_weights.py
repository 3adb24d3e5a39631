"""Rule weights learned from chargebacks with logistic regression."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.backtests import count_rule_patterns
from txrisk.operators.frames import explode_rows
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

INTERCEPT = "INTERCEPT"
MAX_DRIVER_PATTERNS = 4096


def _to_matrix(patterns: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [column.cast(pa.float64()).to_numpy() for column in patterns.columns]
    )


def _compute_derivatives(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log loss, gradient and Hessian as one vector, summed over rows of flags, ``n`` and ``n_fraud``."""
    design, n, n_fraud = (
        np.column_stack([patterns[:, :-2], np.ones(len(patterns))]),
        *patterns[:, -2:].T,
    )
    margin = design @ weights
    prob = np.exp(-np.logaddexp(0, -margin))
    loss = n @ np.logaddexp(0, margin) - n_fraud @ margin
    gradient = design.T @ (n * prob - n_fraud)
    return np.concatenate(
        [[loss], gradient, (design.T * (n * prob * (1 - prob)) @ design).ravel()]
    )


def _compute_derivatives_distributed(
    patterns: DataFrame, weights: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _compute_derivatives(_to_matrix(batch), weights)
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    sums = (
        patterns.mapInArrow(compute_partial_sums, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def fit_logistic(
    derivatives: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps. The last weight is an unpenalised intercept."""
    ridge = np.append(np.full(n_weights - 1, penalty), 0.0)

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        (loss,), gradient, hessian = np.split(derivatives(weights), [1, 1 + n_weights])
        step = np.linalg.solve(
            hessian.reshape(n_weights, n_weights) + np.diag(ridge + 1e-12),
            gradient + ridge * weights,
        )
        return loss + ridge @ weights**2 / 2, step

    weights = np.zeros(n_weights)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > 1e-6:
        candidate_loss, next_step = compute_loss_and_step(weights - step)
        if candidate_loss < loss:
            weights, loss, step = weights - step, candidate_loss, next_step
        else:
            step = step / 2
    return weights - step


def learn_rule_weights(
    transactions: DataFrame,
    chargebacks: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    max_driver_patterns: int = MAX_DRIVER_PATTERNS,
) -> DataFrame:
    """Return each rule's fraud odds ratio (``odds_factor``) alongside its configured points, plus the base odds.

    The features are binary, so one scan reduces any table to counts per observed combination of fired rules.
    These counts are sufficient statistics, so no iteration rescans the data. With up to ``max_driver_patterns``
    combinations the fit runs on the driver; with more, each step's derivatives are summed on the executors.
    """
    patterns = checkpoint(
        count_rule_patterns(transactions, chargebacks, policy).drop("risk_score")
    )
    matrix = _to_matrix(patterns.limit(max_driver_patterns + 1).toArrow())
    if len(matrix) <= max_driver_patterns:
        (n, n_fraud), derivatives = matrix[:, -2:].sum(axis=0), partial(
            _compute_derivatives, matrix
        )
    else:
        n, n_fraud = patterns.agg(F.sum("n"), F.sum("n_fraud")).first()
        derivatives = partial(_compute_derivatives_distributed, patterns)
    terms = [(rule.label, rule.points) for rule in policy.rules] + [(INTERCEPT, None)]
    factors = (
        np.exp(fit_logistic(derivatives, len(terms))).tolist()
        if 0 < n_fraud < n
        else [None] * len(terms)
    )
    return transactions.sparkSession.range(1, numPartitions=1).select(
        explode_rows(
            {
                "term": term,
                "current_points": F.lit(points).cast("int"),
                "odds_factor": F.lit(factor).cast("double"),
            }
            for (term, points), factor in zip(terms, factors)
        )
    )
