"""Enrich streaming alerts with each user's spending history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.numbers import finite_or_null
from txrisk.operators.scoring import DEFAULT_POLICY, Policy
from txrisk.operators.skew import lookup
from txrisk.schema import POSITION_FIELDS
from txrisk.sources.feeds import Stream
from txrisk.sources.keyed import KeyedLog
from txrisk.sources.versioned import LoadId, VersionedTable
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_foreach_batch
from txrisk.streaming.scoring import stream_alerts


def _load_or_build_summaries(
    history: DataFrame, summary_dir: str
) -> tuple[KeyedLog, KeyedLog]:
    """Return the summary tables by user and by user and store. The first run builds both in one scan of the history."""
    user_stats = KeyedLog(history.sparkSession, f"{summary_dir}/users", ["user_id"])
    user_store_stats = KeyedLog(
        history.sparkSession, f"{summary_dir}/visits", ["user_id", "store"]
    )
    if not user_stats.exists():
        amount = finite_or_null("amount")
        load_id = LoadId("history")
        agg_exprs = (
            F.count("*").alias("n"),
            F.count(amount).alias("n_amounts"),
            F.sum(amount).alias("total"),
        )
        user_store_stats.append(
            history.dropna(subset="user_id")
            .groupBy("user_id", "store")
            .agg(*agg_exprs),
            load_id,
        )
        mean_amount = F.try_divide(F.sum("total"), F.sum("n_amounts")).alias(
            "mean_history_amount"
        )
        user_stats.append(
            user_store_stats.read()
            .groupBy("user_id")
            .agg(F.sum("n").alias("n_history"), mean_amount),
            load_id,
        )
    return user_stats, user_store_stats


def start_history_enrichment(
    messages: Stream,
    history: DataFrame,
    table: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append each alert enriched with ``n_history``, ``mean_history_amount`` and ``known_store``.

    The history is aggregated on the first run and persisted under ``progress``, so neither batches nor
    restarts rescan the raw transactions. Each batch looks up only its own users in the summary tables.
    """
    summaries = _load_or_build_summaries(history, f"{progress}/user-history")
    alert_columns = [*POSITION_FIELDS, "user_id", "risk_score"]

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        user_stats, user_store_stats = (
            summary.fetch(batch_df) for summary in summaries
        )
        known_stores = user_store_stats.select(
            "user_id", "store", F.lit(True).alias("known_store")
        )
        enriched = lookup(batch_df, user_stats, ["user_id"], POSITION_FIELDS)
        enriched = lookup(enriched, known_stores, ["user_id", "store"], POSITION_FIELDS)
        enriched = enriched.select(
            *alert_columns, "n_history", "mean_history_amount", "known_store"
        )
        VersionedTable(batch_df.sparkSession, table).append(
            enriched.fillna({"n_history": 0, "known_store": False}), load_id
        )

    alerts = stream_alerts(messages, policy, POSITION_FIELDS).transform(
        lambda df: df.select(*alert_columns, "store")
    )
    return start_foreach_batch(
        alerts, write_batch, "history-enrichment", progress, trigger
    )
