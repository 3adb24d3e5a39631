"""User segmentation by spending behaviour with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.operators.scoring import rule_electronics, rule_night
from txrisk.session import checkpoint, run_in_parallel

USER_FEATURES = ("log_count", "mean_log_amount", "night_share", "electronics_share")


def compute_user_features(transactions: DataFrame) -> DataFrame:
    """Compute four features per user from their transactions with a finite, positive amount."""
    return (
        transactions.filter(
            F.col("user_id").isNotNull() & is_finite("amount") & (F.col("amount") > 0)
        )
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.avg(F.log("amount")).alias("mean_log_amount"),
            F.avg(rule_night.fires().cast("double")).alias("night_share"),
            F.avg(rule_electronics.fires().cast("double")).alias("electronics_share"),
        )
    )


def _standardise_features(user_features: DataFrame) -> Column:
    """Return the features as an array, scaled to zero mean and unit variance. Constant features become 0."""
    agg_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in USER_FEATURES
    )
    moments = zip(USER_FEATURES, user_features.agg(*map(F.expr, agg_exprs)).first())
    return F.array(
        *(
            (F.col(name) - mean) / scale if scale else F.lit(0.0)
            for name, (mean, scale) in moments
        )
    )


def user_segments(
    transactions: DataFrame, n_segments: int = 5, n_starts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each user's features and ``segment``.

    K-means converges to a local optimum, so several initialisations run in parallel. The model with the most
    non-empty clusters is selected, with ties broken by lowest training cost. Users with identical features
    are fitted as a single weighted point.
    """
    user_features = checkpoint(compute_user_features(transactions))
    users = user_features.withColumn("point", _standardise_features(user_features))
    features = array_to_vector(F.col("point")).alias("features")
    points = checkpoint(
        users.groupBy("point").count().select(features, F.col("count").alias("weight"))
    )
    if points.isEmpty():
        return user_features.withColumn("segment", F.lit(0))

    def fit(seed_offset: int):
        k_means = KMeans(
            k=n_segments,
            weightCol="weight",
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
        )
        model = k_means.setSeed(seed + seed_offset).fit(points)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    *_, best_model = min(
        run_in_parallel(user_features.sparkSession, fit, range(n_starts)),
        key=lambda result: result[:2],
    )
    return best_model.transform(users.select("*", features)).drop("point", "features")
