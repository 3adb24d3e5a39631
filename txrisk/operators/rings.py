"""Fraud ring detection: link accounts that made a large purchase with the same store, amount and clock hour.

The buyers of a shared purchase form a clique, but its edges are never materialized. Each buyer is linked
only to the one with the lowest ``user_id``, which gives the same connected components with one edge per buyer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import HOUR, event_time, floor_time
from txrisk.operators.graphs import (
    BLOCK_ROWS,
    connected_components,
    find_nearest_sources,
)
from txrisk.operators.labels import get_known_frauds
from txrisk.operators.scoring import ELEVATED_AMOUNT
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint

_PURCHASE_KEY = ["store", "amount", "hour_start"]


def find_shared_purchases(
    transactions: DataFrame, min_amount: float = ELEVATED_AMOUNT
) -> DataFrame:
    """Return ``purchase_no``, ``user_id`` and ``first_buyer`` for each buyer of a purchase made by multiple users."""
    buyers = checkpoint(
        transactions.filter((F.col("amount") > min_amount) & is_finite("amount"))
        .select(
            "store",
            "amount",
            floor_time(event_time(), HOUR).alias("hour_start"),
            "user_id",
        )
        .dropna()
        .distinct()
    )
    purchases = buyers.groupBy(*_PURCHASE_KEY).agg(
        F.min("user_id").alias("first_buyer"), F.count("*").alias("n_buyers")
    )
    purchases = checkpoint(
        purchases.filter("n_buyers > 1").withColumn(
            "purchase_no", F.monotonically_increasing_id()
        )
    )
    linked_buyers = lookup(buyers, purchases, _PURCHASE_KEY, ["user_id"], "inner")
    return checkpoint(linked_buyers.select("purchase_no", "user_id", "first_buyer"))


def _find_user_components(purchases: DataFrame) -> DataFrame:
    edges = purchases.filter("user_id != first_buyer").selectExpr(
        "first_buyer AS a", "user_id AS b"
    )
    return connected_components(edges).toDF("user_id", "component")


def fraud_rings(
    transactions: DataFrame, min_amount: float = ELEVATED_AMOUNT
) -> DataFrame:
    """Return each linked user with their ring's ID (its lowest ``user_id``) and size."""
    users = _find_user_components(find_shared_purchases(transactions, min_amount))
    rings = users.groupBy("component").agg(
        F.min("user_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return lookup(users, rings, ["component"], ["user_id"]).select(
        "user_id", "ring_id", "ring_size"
    )


def fraud_link_distance(
    transactions: DataFrame,
    chargebacks: DataFrame,
    min_amount: float = ELEVATED_AMOUNT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each linked user's hop count to the nearest user with a chargeback, or null if none is reachable."""
    purchases = find_shared_purchases(transactions, min_amount)
    fraud_users = (
        transactions.join(get_known_frauds(chargebacks), "record_id", "semi")
        .select("user_id")
        .distinct()
    )
    users = checkpoint(
        _find_user_components(purchases)
        .join(fraud_users.withColumn("is_source", F.lit(True)), "user_id", "left")
        .fillna({"is_source": False})
    )
    memberships = lookup(purchases, users, ["user_id"], ["purchase_no"])
    memberships = checkpoint(
        memberships.selectExpr(
            "purchase_no AS group", "user_id AS node", "is_source", "component"
        )
    )
    distances = find_nearest_sources(memberships, block_rows).toDF(
        "user_id", "hops", "nearest_user_id"
    )
    return users.select("user_id").join(distances, "user_id", "left")
