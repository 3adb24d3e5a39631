"""Map spelling variants of a store to a canonical name, so reports do not split its alerts across variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.text import strip_accents
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint
from txrisk.sources.versioned import VersionedTable


def normalize_store_name(name: Column | str) -> Column:
    """Return the matching key for a store name: strip accents, lowercase and trim spaces."""
    return F.trim(F.translate(F.lower(strip_accents(name)), "ł", "l"))


def store_directory(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Map each spelling variant to ``store_name``, the store's most frequent variant, with counts per variant and store.

    Ties are broken by code point order. Nulls and names that normalize to an empty string are dropped.
    Rows are aggregated by variant first, so each variant is normalized only once.
    """
    aggregates = F.count("*").alias("n_transactions"), F.count_if(
        policy.is_alert()
    ).alias("n_alerts")
    variants = transactions.dropna(subset="store").groupBy("store").agg(*aggregates)
    variants = checkpoint(
        variants.withColumn("key", normalize_store_name("store"))
    ).filter("key != ''")
    canonical_stores = variants.groupBy("key").agg(
        F.expr("min_by(store, struct(-n_transactions, store)) AS store_name"),
        F.sum("n_transactions").alias("n_store_transactions"),
        F.sum("n_alerts").alias("n_store_alerts"),
    )
    directory = lookup(variants, canonical_stores, ["key"], ["store"], "inner")
    return directory.select(
        "store",
        "store_name",
        "n_transactions",
        "n_store_transactions",
        "n_store_alerts",
    )


def write_store_directory(
    transactions: DataFrame, table_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite the store directory at ``table_path`` and return the stored table."""
    table = VersionedTable(transactions.sparkSession, table_path)
    table.replace(store_directory(transactions, policy))
    return table.read()
