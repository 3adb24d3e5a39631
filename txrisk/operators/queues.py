"""Manual review queues. Each task keeps only its local top rows to minimize the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.draws import RandomDraws, is_sample_candidate
from txrisk.operators.scoring import (
    DEFAULT_POLICY,
    Policy,
    score_and_filter_alerts,
    with_score,
)


def top_alerts_per_store(
    transactions: DataFrame, limit: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each store's top alerts, ranked by highest score, then highest amount, then lowest ``record_id``.

    Spark plans the rank filter as a limit before the shuffle, so each task shuffles at most
    ``limit`` rows even for a high-volume store.
    """
    severity_window = Window.partitionBy("store").orderBy(
        F.desc("risk_score"), F.desc_nulls_last("amount"), "record_id"
    )
    return (
        score_and_filter_alerts(transactions.filter(F.col("store").isNotNull()), policy)
        .select(
            "store",
            F.row_number().over(severity_window).alias("rank_no"),
            "record_id",
            "tx_id",
            "amount",
            "risk_score",
        )
        .filter(F.col("rank_no") <= limit)
    )


def review_sample(
    transactions: DataFrame,
    sample_size: int = 100,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Draw a stratified uniform sample of ``sample_size`` rows per risk level, weighted for estimating totals.

    Each row gets a pseudorandom key from a hash of its ``record_id`` and the lowest keys are
    selected, so the sample is independent of input order and partitioning.
    """
    random_key = RandomDraws(F.col("record_id"), seed).uniform("review")
    keyed_df = with_score(transactions, policy).select(
        "risk_level", "record_id", random_key.alias("ticket")
    )
    # One row per risk level in the policy, which bounds the broadcast.
    level_counts = keyed_df.groupBy("risk_level").agg(F.count("*").alias("n_level"))
    candidates = keyed_df.join(F.broadcast(level_counts), "risk_level").filter(
        is_sample_candidate(F.col("ticket"), sample_size, F.col("n_level"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("risk_level").orderBy("ticket", "record_id")
    )
    return (
        candidates.withColumn("draw_no", sample_rank)
        .filter(F.col("draw_no") <= sample_size)
        .selectExpr(
            "risk_level",
            "draw_no",
            "record_id",
            "n_level",
            f"n_level / least(n_level, {sample_size}) AS weight",
        )
    )
