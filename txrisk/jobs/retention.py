"""Retention job: archive old alerts to keep the active table small, and store their daily totals."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.numbers import finite_or_null, sum_or_zero
from txrisk.functions.times import truncate_to_day
from txrisk.operators import reports
from txrisk.operators.frames import union_all
from txrisk.schema import ALERT_FIELDS
from txrisk.sources.versioned import VersionedTable

_PARTITION_COLUMN = "processed_day"


def daily_totals(alerts: DataFrame) -> DataFrame:
    """Return the alert count and the count, sum and maximum of finite amounts per day and stored risk level."""
    amount = finite_or_null("amount")
    aggregates = (
        F.count(amount).alias("n_amounts"),
        sum_or_zero(amount).alias("total_amount"),
        reports.max_amount(),
    )
    return alerts.groupBy(_PARTITION_COLUMN, "risk_level").agg(
        reports.alert_count(), *aggregates
    )


class AlertStore:
    """Manages the ``active``, ``archive`` and ``totals`` tables under ``folder``. Concurrent writers are not supported.

    Each alert has ``processed_day`` and ``load_id`` in addition to its twelve columns. Alerts that
    share both values are always archived together, so the pair serves as an idempotency key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.active = VersionedTable(spark, f"{folder}/active", _PARTITION_COLUMN)
        self.archive = VersionedTable(spark, f"{folder}/archive", _PARTITION_COLUMN)
        self.totals = VersionedTable(spark, f"{folder}/totals")

    def load(self, alerts: DataFrame) -> None:
        """Append alerts to the active table, regardless of their age."""
        metadata_columns = truncate_to_day("processed_at").alias(
            _PARTITION_COLUMN
        ), F.lit(uuid.uuid4().hex).alias("load_id")
        self.active.append(alerts.select(*ALERT_FIELDS, *metadata_columns))

    def expire(self, cutoff: date) -> None:
        """Archive the alerts processed before ``cutoff``. Alerts with a null processing time never expire.

        Only the expired partitions are read. They are deleted from the active table last, and the two
        preceding steps are idempotent, so an interrupted run is safe to retry.
        """
        # Years after 9999 are formatted with a leading plus sign, which would sort before the cutoff.
        expired_days = {
            day
            for day in self.active.partitions()
            if day and day < cutoff.isoformat() and day[0] != "+"
        }
        if not expired_days:
            return
        expired = to_archive = self.active.read(expired_days.__contains__)
        if self.archive.exists():
            archived_keys = (
                self.archive.read(expired_days.__contains__)
                .select(_PARTITION_COLUMN, "load_id")
                .distinct()
            )
            to_archive = expired.join(
                archived_keys, [_PARTITION_COLUMN, "load_id"], "anti"
            ).select(*expired.columns)
        self.archive.append(to_archive)

        totals = daily_totals(self.archive.read(expired_days.__contains__))
        if self.totals.exists():
            totals = totals.unionByName(
                self.totals.read().join(totals, _PARTITION_COLUMN, "anti")
            )
        self.totals.replace(totals)
        self.active.replace(expired.limit(0), expired_days.__contains__)

    def all_time_totals(self) -> DataFrame:
        """Return :func:`daily_totals` by ``place``: computed for active alerts, read from ``totals`` for archived ones."""
        totals_by_tier = {"active": daily_totals(self.active.read())}
        if self.totals.exists():
            totals_by_tier["archived"] = self.totals.read()
        return union_all(
            totals.select(F.lit(tier).alias("place"), "*")
            for tier, totals in totals_by_tier.items()
        )
