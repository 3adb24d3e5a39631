"""Ranking metrics for fraud scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ordered import compute_range_bounds, running_totals
from txrisk.session import checkpoint


def area_under_roc(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` per group from rows of ``score``, ``n`` and ``n_fraud``.

    The AUC is the probability that a fraudulent transaction scores higher than a legitimate one, with
    ties counting half. It is null for a group that lacks either class.
    """
    score_counts = checkpoint(
        counts.groupBy(*keys, "score").agg(
            F.sum("n_fraud").alias("fraud"), F.expr("sum(n - n_fraud) AS honest")
        )
    )
    cumulative = running_totals(
        score_counts,
        keys,
        "score",
        ["honest"],
        compute_range_bounds(score_counts, "score"),
    )
    u_statistic = "sum(fraud * (honest_upto - honest / 2))"
    return cumulative.groupBy(*keys).agg(
        F.expr(f"try_divide({u_statistic}, double(sum(fraud)) * sum(honest)) AS auc")
    )
