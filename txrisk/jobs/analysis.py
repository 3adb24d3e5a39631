"""Exploratory analysis job: summary statistics, distributions and correlations for an alert folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.numbers import format_display_number
from txrisk.operators import reports
from txrisk.operators.alert_files import FolderSnapshot, snapshot_folder
from txrisk.operators.frames import explode_rows, union_all
from txrisk.operators.scoring import rule_night
from txrisk.session import checkpoint, run_in_parallel
from txrisk.sources.alert_folder import read_alert_files

SUMMARY_ITEMS = ("files", "alerts", "mean_amount", "median_amount", "max_amount")
ANALYSED_COLUMNS = (*reports.NUMERIC_COLUMNS, *reports.PANEL_COLUMNS)

_DISTRIBUTION_COLUMNS = ("risk_score", "hour")


def _build_report_metrics(
    summary_stats: DataFrame, n_files: int, counts: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Combine the summary, score and hour distributions, and correlations into ``(section, item, figure)`` rows."""
    summary = summary_stats.withColumns(
        {"alerts": F.col("n_alerts"), "files": F.lit(n_files)}
    ).select(
        explode_rows(
            {"section": "summary", "item": item, "figure": F.col(item).cast("double")}
            for item in SUMMARY_ITEMS
        )
    )
    counts = counts.filter(F.col("panel").isin(*_DISTRIBUTION_COLUMNS))
    counts = counts.selectExpr("panel AS section", "item", "double(n_alerts) AS figure")
    pairs = correlations.filter("x < y")
    pairs = pairs.selectExpr(
        "'correlation' AS section", "concat(x, '/', y) AS item", "r AS figure"
    )
    return union_all([summary, counts, pairs])


def write_analysis(snapshot: FolderSnapshot, output: str) -> DataFrame:
    """Write the report tables as Parquet to the new folder ``output`` and return the ``figures`` table.

    The alerts are scanned three times, reading only a few columns each time: for breakdown counts,
    amount counts and correlations. Every table is derived from those three small aggregates.
    """
    alerts = snapshot.alerts
    spark = snapshot.alerts.sparkSession
    aggregation_tasks = [
        lambda: checkpoint(
            reports.count_by_panel(
                alerts, (*reports.PANEL_COLUMNS, *_DISTRIBUTION_COLUMNS)
            )
        ),
        lambda: reports.count_by_amount(alerts),
        lambda: checkpoint(reports.feature_correlation(alerts)),
    ]
    counts, amount_counts, correlations = run_in_parallel(
        spark, lambda task: task(), aggregation_tasks
    )

    def get_value_counts(column: str) -> DataFrame:
        value = F.col("item").cast(alerts.schema[column].dataType).alias(column)
        return counts.filter(F.col("panel") == column).select(value, "n_alerts")

    table_builders = {
        "figures": lambda: _build_report_metrics(
            reports.headline_figures_from_counts(amount_counts),
            snapshot.n_files,
            counts,
            correlations,
        ),
        "amount_histogram": lambda: reports.amount_histogram(amount_counts, weight="n"),
        "by_store": lambda: reports.rank_by_frequency(
            get_value_counts("store"), "store"
        ),
        "by_level": lambda: reports.rank_by_frequency(
            get_value_counts("risk_level"), "risk_level"
        ),
        "by_category": lambda: reports.with_percentage(
            reports.rank_by_frequency(get_value_counts("category"), "category")
        ),
        "by_hour": lambda: get_value_counts("hour").withColumn(
            "is_night", rule_night.fires()
        ),
        "correlations": lambda: correlations.withColumn(
            "shown", format_display_number("r", 2)
        ),
    }
    run_in_parallel(
        spark,
        lambda name: table_builders[name]().write.parquet(f"{output}/{name}"),
        table_builders,
    )
    return spark.read.parquet(f"{output}/figures")


def analyse_alert_folder(
    spark: SparkSession, alert_folder: str, output: str
) -> DataFrame:
    """Run the analysis job on a snapshot of ``alert_folder`` and return the ``figures`` table."""
    return write_analysis(
        snapshot_folder(read_alert_files(spark, alert_folder), ANALYSED_COLUMNS), output
    )
