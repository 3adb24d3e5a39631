"""Synthetic transactions for load tests and demos.

Each row depends only on its row number, day and seed, so the output is deterministic across partitionings
and retries. Most rows are normal daytime purchases, which never trigger an alert; the rest simulate
fraud with large amounts at night.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.draws import RandomDraws
from txrisk.functions.numbers import clamp, round_money
from txrisk.functions.text import format_ids
from txrisk.functions.times import compose_timestamp, truncate_to_day, to_utc_ntz
from txrisk.operators.frames import pushdown_barrier


@dataclass(frozen=True)
class Shop:
    """Value distributions for generated transactions. Ranges are inclusive."""

    fraud_ratio: float = 0.10
    stores: tuple[str, ...] = ("Warszawa", "Kraków", "Gdańsk", "Wrocław", "Poznań")
    categories: tuple[str, ...] = (
        "elektronika",
        "odzież",
        "żywność",
        "książki",
        "sport",
    )
    payment_methods: tuple[str, ...] = ("karta", "blik", "przelew", "gotówka")
    tx_numbers: tuple[int, int] = (10_000, 99_999)
    user_numbers: tuple[int, int] = (1, 50)
    usual_log_amount: tuple[float, float] = (5.0, 1.0)
    usual_amounts: tuple[float, float] = (5.0, 3000.0)
    usual_hours: tuple[int, int] = (6, 23)
    fraud_amounts: tuple[float, float] = (3000.0, 9000.0)
    fraud_categories: tuple[str, ...] = (
        "elektronika",
        "elektronika",
        "elektronika",
        "sport",
    )
    fraud_hours: tuple[int, int] = (0, 5)


DEFAULT_SHOP_CONFIG = Shop()


def generate_transactions(
    df: DataFrame,
    row_number: Column,
    day: Column,
    seed: int = 0,
    shop: Shop = DEFAULT_SHOP_CONFIG,
) -> DataFrame:
    """Generate one transaction per row of ``df``, which may be a batch or streaming DataFrame."""
    rng = RandomDraws(F.col("row_no"), seed)

    def when_fraud(fraud_value: Column, normal_value: Column) -> Column:
        return F.when(F.col("is_fraud"), fraud_value).otherwise(normal_value)

    amount = when_fraud(
        rng.uniform("amount", *shop.fraud_amounts),
        rng.log_normal("amount", *shop.usual_log_amount),
    )
    hour = when_fraud(
        rng.integer("hour", *shop.fraud_hours), rng.integer("hour", *shop.usual_hours)
    )
    category = when_fraud(
        rng.choice("category", shop.fraud_categories),
        rng.choice("category", shop.categories),
    )
    minute = rng.integer("minute", 0, 59)
    second = rng.integer("second", 0, 59)
    # Project reused values as columns so that each random expression is evaluated only once.
    generated_df = (
        df.select(row_number.cast("bigint").alias("row_no"), day.alias("day"))
        .withColumn("is_fraud", rng.chance("fraud", shop.fraud_ratio))
        .withColumn("tx_no", rng.integer("tx", *shop.tx_numbers))
        .withColumn("user_no", rng.integer("user", *shop.user_numbers))
        .withColumns({"amount": amount, "hour": hour})
        .withColumn("amount", pushdown_barrier(round_money("amount")))
    )
    return generated_df.select(
        *format_ids("tx_no", "user_no"),
        when_fraud(F.col("amount"), clamp("amount", *shop.usual_amounts)).alias(
            "amount"
        ),
        category.alias("category"),
        rng.choice("store", shop.stores).alias("store"),
        rng.choice("payment", shop.payment_methods).alias("payment_method"),
        "hour",
        compose_timestamp(F.col("day"), F.col("hour"), minute, second).alias(
            "timestamp"
        ),
    )


def synthetic_transactions(
    spark: SparkSession,
    count: int,
    day: date | None = None,
    seed: int = 0,
    shop: Shop = DEFAULT_SHOP_CONFIG,
) -> DataFrame:
    """Generate ``count`` transactions on ``day``, which defaults to today."""
    return generate_transactions(
        spark.range(count), F.col("id"), F.lit(day or date.today()), seed, shop
    )


def synthetic_transaction_stream(
    spark: SparkSession,
    rows_per_second: int = 1,
    seed: int = 0,
    shop: Shop = DEFAULT_SHOP_CONFIG,
) -> DataFrame:
    """Generate an unbounded, fixed-rate stream of transactions, each dated with the UTC day it is generated on."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return generate_transactions(
        rate_df, F.col("value"), truncate_to_day(to_utc_ntz("timestamp")), seed, shop
    )
