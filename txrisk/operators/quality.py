"""Data quality checks and cleansing: field profiles, duplicates, offset gaps, hour mismatches and score audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import clamp, is_finite, round_money
from txrisk.functions.text import normalize_label
from txrisk.functions.times import event_time
from txrisk.operators.frames import pushdown_barrier, union_all
from txrisk.operators.ordered import (
    RANGE_BUCKET_COLUMN,
    compute_range_bounds,
    with_range_bucket,
)
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.operators.skew import Spread
from txrisk.schema import TRANSACTION_FIELDS
from txrisk.session import checkpoint

TYPICAL_AMOUNT_RANGE = (5, 3000)


def transaction_quality_profile(transactions: DataFrame) -> DataFrame:
    """Return exact null, invalid and distinct value counts for each transaction field.

    A single pass counts the values of all fields, so each distinct value is validated only once.
    """
    text, number = F.col("text"), F.col("number")
    is_clean_text = (text != "") & (text == F.trim(text))
    validation_rules = {
        "tx_id": text.rlike(r"\ATX\d+\z"),
        "user_id": text.rlike(r"\Au\d{3,}\z"),
        "amount": is_finite(number),
        "category": is_clean_text,
        "store": is_clean_text,
        "payment_method": is_clean_text,
        "hour": number.between(0, 23),
        "timestamp": event_time(text).isNotNull(),
    }
    dtypes = dict(transactions.dtypes)
    stack_args = ", ".join(
        (
            f"{i}, {name}, double(NULL)"
            if dtypes[name] == "string"
            else f"{i}, string(NULL), double({name})"
        )
        for i, name in enumerate(TRANSACTION_FIELDS)
    )
    value_counts = (
        transactions.selectExpr(
            f"stack({len(TRANSACTION_FIELDS)}, {stack_args}) AS (place, text, number)"
        )
        .groupBy("place", "text", "number")
        .agg(F.count("*").alias("n"))
    )
    is_present = text.isNotNull() | number.isNotNull()
    is_valid = F.coalesce(
        *(
            F.when(F.col("place") == i, validation_rules[name])
            for i, name in enumerate(TRANSACTION_FIELDS)
        )
    )
    validated = value_counts.select(
        "place", "n", is_present.alias("present"), is_valid.alias("valid")
    )
    # Add a zero-count row per field so that all eight appear even when the input is empty.
    placeholders = transactions.sparkSession.range(
        len(TRANSACTION_FIELDS), numPartitions=1
    )
    placeholders = placeholders.selectExpr(
        "int(id) AS place", "0L AS n", "false AS present", "true AS valid"
    )
    return (
        validated.unionByName(placeholders)
        .groupBy(F.get(F.lit(list(TRANSACTION_FIELDS)), "place").alias("field"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(if(present, 0, n)) AS n_null"),
            F.expr("sum(if(present AND NOT valid, n, 0)) AS n_invalid"),
            F.count_if("present").alias("n_distinct"),
        )
    )


def _collapse_duplicates(transactions: DataFrame) -> DataFrame:
    return (
        transactions.groupBy(*TRANSACTION_FIELDS)
        .agg(
            F.expr("min_by(record_id, struct(received_at, record_id)) AS record_id"),
            F.count("*").alias("n_copies"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("record_id", "tx_id", "n_copies", "last_received_at")
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the ``record_id`` of the earliest received record.

    Duplicates match on all eight fields and have a non-null ``tx_id``. Distinct transactions that
    share a ``tx_id`` are flagged with ``id_reused``. One shuffle by ``tx_id`` covers both checks,
    except for hot keys, which are partially aggregated and then shuffled by all fields.
    """
    ids = checkpoint(transactions.select("record_id", "tx_id", "received_at"))
    null_id_df = ids.filter(F.col("tx_id").isNull()).selectExpr(
        "record_id",
        "tx_id",
        "1L AS n_copies",
        "received_at AS last_received_at",
        "false AS id_reused",
    )
    non_null_id_df = transactions.filter(F.col("tx_id").isNotNull())
    distribution = Spread.of(ids.dropna(subset="tx_id"), ["tx_id"])
    regular_df, skewed_df = distribution.split(non_null_id_df)
    is_reused = F.count("*").over(Window.partitionBy("tx_id")) > 1
    result_dfs = [
        null_id_df,
        _collapse_duplicates(regular_df.repartition("tx_id")).withColumn(
            "id_reused", is_reused
        ),
    ]
    if distribution.large_groups:
        deduplicated = checkpoint(_collapse_duplicates(skewed_df))
        # Safe to broadcast: one row per hot key, and there are no more of those than the Spread has buckets.
        reuse_flags = deduplicated.groupBy("tx_id").agg(
            (F.count("*") > 1).alias("id_reused")
        )
        result_dfs.append(deduplicated.join(F.broadcast(reuse_flags), "tx_id"))
    return union_all(result_dfs)


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between the messages of each topic partition.

    Adjacent offsets are compared within range buckets and then across bucket boundaries,
    so a hot partition is distributed over many tasks.
    """
    offsets = checkpoint(messages.select("partition_no", "offset_no", "appended_at"))
    bucketed = with_range_bucket(
        offsets, "offset_no", compute_range_bounds(offsets, "offset_no")
    )
    offset_struct = F.struct("offset_no", "appended_at")
    within_bucket_pairs = bucketed.select(
        "partition_no",
        F.lag(offset_struct)
        .over(
            Window.partitionBy("partition_no", RANGE_BUCKET_COLUMN).orderBy("offset_no")
        )
        .alias("lower"),
        offset_struct.alias("higher"),
    )
    bucket_endpoints = bucketed.groupBy("partition_no", RANGE_BUCKET_COLUMN).agg(
        F.expr(
            "struct(min(offset_no) AS offset_no, min_by(appended_at, offset_no) AS appended_at) AS first"
        ),
        F.expr(
            "struct(max(offset_no) AS offset_no, max_by(appended_at, offset_no) AS appended_at) AS last"
        ),
    )
    cross_bucket_pairs = bucket_endpoints.select(
        "partition_no",
        F.lag("last")
        .over(Window.partitionBy("partition_no").orderBy(RANGE_BUCKET_COLUMN))
        .alias("lower"),
        F.col("first").alias("higher"),
    )
    return (
        within_bucket_pairs.unionByName(cross_bucket_pairs)
        .filter("higher.offset_no - 1 > lower.offset_no")
        .selectExpr(
            "partition_no",
            "lower.offset_no + 1 AS first_missing",
            "higher.offset_no - 1 AS last_missing",
            "higher.offset_no - lower.offset_no - 1 AS n_missing",
            "lower.appended_at AS before_at",
            "higher.appended_at AS after_at",
        )
    )


def normalise_transactions(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Normalize each row's category and amount, and return its risk score before and after."""
    normalized = transactions.withColumn("raw_score", policy.risk_score()).withColumns(
        {"category": normalize_label("category"), "amount": round_money("amount")}
    )
    return normalized.select(
        "record_id",
        F.col("category").alias("clean_category"),
        F.col("amount").alias("clean_amount"),
        clamp("amount", *TYPICAL_AMOUNT_RANGE).alias("capped_amount"),
        "raw_score",
        policy.risk_score().alias("clean_score"),
    )


def night_rule_clock_check(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count mismatches between ``hour`` and event time per store, and the resulting missed and spurious alerts."""
    evaluated = (
        transactions.withColumns(
            {"sent_hour": F.col("hour"), "alert_as_sent": policy.is_alert()}
        )
        .withColumn("hour", pushdown_barrier(F.hour(event_time())))
        .filter(F.col("hour").isNotNull())
        .withColumn("alert_by_clock", policy.is_alert())
    )
    return evaluated.groupBy("store").agg(
        F.count("*").alias("n_checked"),
        F.expr("count_if(sent_hour IS DISTINCT FROM hour) AS n_mismatched"),
        F.expr("count_if(alert_by_clock AND NOT alert_as_sent) AS n_hidden"),
        F.expr("count_if(alert_as_sent AND NOT alert_by_clock) AS n_spurious"),
    )


def stored_alert_audit(alerts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return stored alerts whose score, level or triggered rules change when rescored with ``policy``."""
    rescored = alerts.withColumn("new_score", policy.risk_score()).select(
        "tx_id",
        "processed_at",
        "risk_score",
        "risk_level",
        "triggered_rules",
        "new_score",
        policy.risk_level("new_score").alias("new_level"),
        policy.triggered_rules().alias("new_rules"),
        (F.col("new_score") >= policy.threshold).alias("still_alert"),
    )
    is_unchanged = "risk_score <=> new_score AND risk_level <=> new_level AND triggered_rules <=> new_rules"
    return rescored.filter(f"NOT ({is_unchanged})")
