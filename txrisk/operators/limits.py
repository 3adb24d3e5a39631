"""Unsupervised estimation of each category's normal amount range by iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.operators.frames import union_all
from txrisk.operators.skew import size_aware_lookup
from txrisk.session import checkpoint

# Keeps a value that lies exactly on the limit from being dropped by a rounding error.
_TOLERANCE = 1 + 1e-12


def _sigma_clip_step(
    value_counts: DataFrame, bounds: DataFrame, n_categories: int, n_sigma: float
) -> DataFrame:
    """Compute the mean and variance within each category's bounds, then tighten the bounds."""
    inliers = size_aware_lookup(
        value_counts, bounds, n_categories, ["category"], ["x"], "inner"
    ).filter("x BETWEEN low AND high")
    # Center on the previous mean to avoid catastrophic cancellation in the variance.
    stats = inliers.groupBy("category", "n_amounts", "n_rounds", "mean").agg(
        F.sum("n").alias("n_kept"),
        F.expr("sum(n * (x - mean)) / sum(n) AS shift"),
        F.expr("sum(n * (x - mean) * (x - mean)) / sum(n) AS spread"),
        F.min("x").alias("smallest"),
        F.max("x").alias("largest"),
    )
    half_width_sql = f"{n_sigma!r}D * sqrt(greatest(spread - shift * shift, 0))"
    margin_sql = f"reach * {_TOLERANCE!r}D"
    return (
        stats.withColumn(
            "mean", F.expr("if(smallest = largest, smallest, mean + shift)")
        )
        .withColumn("reach", F.expr(f"if(smallest = largest, 0, {half_width_sql})"))
        .withColumn("low", F.expr(f"greatest(smallest, mean - {margin_sql})"))
        .withColumn("high", F.expr(f"least(largest, mean + {margin_sql})"))
        .withColumn("settled", F.expr("low = smallest AND high = largest"))
    )


def robust_amount_limits(transactions: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute per-category amount limits by sigma clipping the log amounts until convergence.

    Each iteration drops values more than ``n_sigma`` standard deviations from the category mean.
    The table is scanned once and aggregated to counts per amount. Inliers always form a contiguous
    range, so the iteration state is only two bounds per category, and converged categories are skipped.
    """
    value_counts = checkpoint(
        transactions.filter(
            is_finite("amount") & (F.col("amount") > 0) & F.col("category").isNotNull()
        )
        .groupBy("category", "amount")
        .agg(F.count("*").alias("n"))
        .select("category", F.log("amount").alias("x"), "n")
    )
    bounds = checkpoint(
        value_counts.groupBy("category").agg(
            F.sum("n").alias("n_amounts"),
            F.lit(0).alias("n_rounds"),
            F.expr("sum(n * x) / sum(n) AS mean"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        )
    )
    converged_dfs = []
    n_active = bounds.count()
    while n_active or not converged_dfs:
        stats = checkpoint(_sigma_clip_step(value_counts, bounds, n_active, n_sigma))
        converged_dfs.append(stats.filter("settled"))
        bounds = (
            stats.filter("NOT settled")
            .withColumn("n_rounds", F.col("n_rounds") + 1)
            .select(*bounds.columns)
        )
        n_active = bounds.count()
    limit_exprs = "exp(mean - reach) AS lower_limit", "exp(mean + reach) AS upper_limit"
    return union_all(converged_dfs).selectExpr(
        "category", "n_amounts", "n_kept", "n_rounds", *limit_exprs
    )
