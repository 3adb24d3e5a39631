"""Alert metrics, breakdowns and feeds. Duplicate rows are counted, and strings are compared exactly."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import (
    clamp,
    format_display_number,
    finite_or_null,
    is_finite,
)
from txrisk.functions.times import event_time
from txrisk.operators.frames import explode_rows, union_all
from txrisk.operators.ordered import (
    exact_quantiles,
    top_n_rows,
    with_row_number,
    quantiles_from_counts,
)
from txrisk.operators.scoring import rule_night
from txrisk.session import checkpoint

DISPLAY_COLUMNS = (
    "tx_id",
    "user_id",
    "amount",
    "category",
    "store",
    "hour",
    "risk_score",
    "risk_level",
    "triggered_rules",
    "timestamp",
)
TIMELINE_COLUMNS = ("timestamp", "amount", "risk_level", "tx_id", "category", "store")
PANEL_COLUMNS = ("store", "category", "risk_level")
NUMERIC_COLUMNS = ("amount", "hour", "risk_score")
RECENCY_COLUMNS = ("processed_at", "timestamp")
CURRENCY_SUFFIX = " PLN"


def alert_count() -> Column:
    """Return an aggregate expression that counts alerts."""
    return F.count("*").alias("n_alerts")


def severity_counts() -> list[Column]:
    """Return aggregate expressions that count alerts with a stored level of exactly ``CRITICAL`` and ``HIGH``."""
    return [
        F.expr(f"count_if(risk_level = '{level}') AS n_{level.lower()}")
        for level in ("CRITICAL", "HIGH")
    ]


def mean_amount() -> Column:
    """Return an aggregate expression for the mean of the finite amounts."""
    return F.avg(finite_or_null("amount")).alias("mean_amount")


def max_amount() -> Column:
    """Return an aggregate expression for the largest finite amount."""
    return F.max(finite_or_null("amount")).alias("max_amount")


def median_amount(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median of the finite amounts, per group or globally if ``keys`` is empty."""
    finite_df = df.filter(is_finite("amount"))
    return exact_quantiles(finite_df, keys, "amount", {"median_amount": 0.5})


def count_by_amount(alerts: DataFrame, *columns: str) -> DataFrame:
    """Checkpoint total and severity counts per ``amount`` (null if non-finite) and ``columns``, in one scan."""
    grouped = alerts.groupBy(finite_or_null("amount").alias("amount"), *columns)
    return checkpoint(grouped.agg(F.count("*").alias("n"), *severity_counts()))


def headline_figures_from_counts(amount_counts: DataFrame) -> DataFrame:
    """Compute :func:`headline_figures` from the output of :func:`count_by_amount`."""
    non_null_counts = (
        amount_counts.dropna(subset="amount")
        .groupBy("amount")
        .agg(F.sum("n").alias("n"))
    )
    median = quantiles_from_counts(
        non_null_counts, [], "amount", {"median_amount": 0.5}
    )
    count_cols = {"n_alerts": "n", "n_critical": "n_critical", "n_high": "n_high"}
    metrics = amount_counts.agg(
        *(
            F.coalesce(F.sum(source_col), F.lit(0)).alias(name)
            for name, source_col in count_cols.items()
        ),
        F.expr(
            "sum(amount * n) / sum(n) FILTER (WHERE amount IS NOT NULL) AS mean_amount"
        ),
        max_amount(),
    )
    return metrics.select(
        *count_cols, "mean_amount", median.scalar().alias("median_amount"), "max_amount"
    )


def headline_figures(alerts: DataFrame) -> DataFrame:
    """Return one row with the counts by severity and the mean, exact median and maximum amount."""
    return headline_figures_from_counts(count_by_amount(alerts))


def count_by(alerts: DataFrame, column: str) -> DataFrame:
    """Count alerts per non-null value of ``column``."""
    return alerts.filter(F.col(column).isNotNull()).groupBy(column).agg(alert_count())


def rank_by_frequency(counts: DataFrame, column: str) -> DataFrame:
    """Add ``rank_no`` by descending alert count, breaking ties by ``column`` in code point order."""
    ranked = with_row_number(counts, [F.desc("n_alerts"), column], "rank_no")
    return ranked.select(*counts.columns, F.col("rank_no").cast("int"))


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add ``pct``, each row's percentage of all counted alerts."""
    return counts.withColumn(
        "pct", F.col("n_alerts") * 100 / counts.agg(F.sum("n_alerts")).scalar()
    )


def alerts_by_store(alerts: DataFrame) -> DataFrame:
    """Rank stores by alert count."""
    return rank_by_frequency(count_by(alerts, "store"), "store")


def alerts_by_level(alerts: DataFrame) -> DataFrame:
    """Rank stored risk levels by alert count."""
    return rank_by_frequency(count_by(alerts, "risk_level"), "risk_level")


def alerts_by_category(alerts: DataFrame) -> DataFrame:
    """Rank categories by alert count and add each one's percentage of the total."""
    ranked = rank_by_frequency(count_by(alerts, "category"), "category")
    return with_percentage(ranked).select("category", "n_alerts", "pct", "rank_no")


def score_distribution(alerts: DataFrame) -> DataFrame:
    """Count alerts per stored risk score, in ascending score order."""
    return count_by(alerts, "risk_score").orderBy("risk_score")


def alerts_by_hour(alerts: DataFrame) -> DataFrame:
    """Count alerts per ``hour`` value across all dates, and flag the night hours."""
    return (
        count_by(alerts, "hour")
        .withColumn("is_night", rule_night.fires())
        .orderBy("hour")
    )


def count_by_panel(
    alerts: DataFrame, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Count alerts per ``panel`` (column name) and ``item`` (column value), for all columns in one pass."""
    unpivoted = alerts.select(
        explode_rows(
            {"panel": name, "item": F.col(name).cast("string")} for name in columns
        )
    )
    return (
        unpivoted.filter(F.col("item").isNotNull())
        .groupBy("panel", "item")
        .agg(alert_count())
    )


def amount_histogram(alerts: DataFrame, bins: int = 30, weight: str = "1") -> DataFrame:
    """Compute an equal-width histogram of the finite amounts, with bin edges that match NumPy's.

    Each bin includes its lower edge, and the last bin also includes its upper edge. Amounts are compared
    directly with the edges, so rounding cannot move one to another bin. Each row counts ``weight`` times.
    """
    finite_df = alerts.filter(is_finite("amount"))
    range_min, range_max = finite_df.agg(F.min("amount"), F.max("amount")).first()
    if range_min is None:
        return finite_df.selectExpr(
            "0 AS bin", "amount AS lo", "amount AS hi", "0L AS n_alerts"
        ).limit(0)
    if range_min == range_max:
        range_min, range_max = range_min - 0.5, range_max + 0.5
    lower_edges = [
        k * ((range_max - range_min) / bins) + range_min for k in range(bins)
    ]
    edges = [f"double('{edge!r}')" for edge in (*lower_edges, range_max)]
    counts_at_or_above = [
        f"sum(if(amount >= {edge}, {weight}, 0))" for edge in edges[:-1]
    ] + ["0"]
    bin_structs = ", ".join(
        f"named_struct('bin', {k}, 'lo', {edges[k]}, 'hi', {edges[k + 1]},"
        f" 'n_alerts', {counts_at_or_above[k]} - {counts_at_or_above[k + 1]})"
        for k in range(bins)
    )
    return finite_df.agg(F.expr(f"array({bin_structs}) AS bins")).select(
        F.inline("bins")
    )


def feature_correlation(
    alerts: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the rows where both are finite.

    ``r`` is null if either column is constant. This is checked by comparing min and max, because
    floating-point error can give a constant column a slightly positive variance.
    """
    features = alerts.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )
    pairs = list(combinations_with_replacement(columns, 2))

    def build_correlation_sql(x: str, y: str) -> str:
        non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
        has_variance = " AND ".join(
            f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
            for name in (x, y)
        )
        r = (
            "1D"
            if x == y
            else f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
        )
        return f"named_struct('n_pairs', count(*) {non_null_filter}, 'r', if({has_variance}, {r}, NULL))"

    wide_df = features.agg(
        *(
            F.expr(f"{build_correlation_sql(x, y)} AS pair_{i}")
            for i, (x, y) in enumerate(pairs)
        )
    )
    pair_index = {
        pair: i for i, (x, y) in enumerate(pairs) for pair in ((x, y), (y, x))
    }
    matrix_entries = (
        {"x": x, "y": y, "pair": F.col(f"pair_{pair_index[x, y]}")}
        for x, y in product(columns, columns)
    )
    return wide_df.select(explode_rows(matrix_entries)).select(
        "x", "y", "pair.n_pairs", clamp("pair.r", -1, 1).alias("r")
    )


def format_report(alerts: DataFrame) -> DataFrame:
    """Format the amount statistics and category percentages for display, keyed by ``section`` and ``item``."""
    formatted_metrics = {
        "kpi_mean": format_display_number(
            "mean_amount", 0, CURRENCY_SUFFIX, thousands=True
        ),
        "mean": format_display_number("mean_amount", 2, CURRENCY_SUFFIX),
        "median": format_display_number("median_amount", 2, CURRENCY_SUFFIX),
        "max": format_display_number("max_amount", 2, CURRENCY_SUFFIX),
    }
    counts = count_by_amount(alerts, "category")
    amount_section = headline_figures_from_counts(counts).select(
        explode_rows(
            {"section": "amount", "item": item, "shown": text}
            for item, text in formatted_metrics.items()
        )
    )
    category_counts = (
        counts.dropna(subset="category")
        .groupBy("category")
        .agg(F.sum("n").alias("n_alerts"))
    )
    category_section = with_percentage(category_counts).select(
        F.lit("category").alias("section"),
        F.col("category").alias("item"),
        format_display_number("pct", 1, "%").alias("shown"),
    )
    return union_all([amount_section, category_section])


def recency_sort_order(alerts: DataFrame) -> list[Column]:
    """Return a newest-first sort order. A batch shares one ``processed_at``, so all other columns break ties."""
    return [
        F.desc_nulls_last(name)
        for name in (
            *RECENCY_COLUMNS,
            *(c for c in alerts.columns if c not in RECENCY_COLUMNS),
        )
    ]


def sort_newest_first(alerts: DataFrame) -> DataFrame:
    """Number all alerts with a ``row_no`` for pagination, most recently processed first."""
    return with_row_number(
        alerts, recency_sort_order(alerts), "row_no", has_copies=True
    )


def newest(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of :func:`sort_newest_first` without a full sort."""
    return top_n_rows(alerts, RECENCY_COLUMNS, limit, "row_no")


def select_display_columns(
    alerts: DataFrame, columns: Sequence[str] = DISPLAY_COLUMNS
) -> DataFrame:
    """Select ``row_no`` and ``columns`` where present, nulling non-finite amounts and parsing string timestamps."""
    dtypes = dict(alerts.dtypes)
    display_exprs = {"amount": finite_or_null("amount")}
    if dtypes.get("timestamp") == "string":
        display_exprs["timestamp"] = event_time()
    return alerts.select(
        *(
            display_exprs.get(c, F.col(c)).alias(c)
            for c in ("row_no", *columns)
            if c in dtypes
        )
    )


def latest_alerts(alerts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently processed alerts for the dashboard table."""
    return select_display_columns(newest(alerts, limit))


def amount_timeline(alerts: DataFrame, limit: int = 300) -> DataFrame:
    """Return amount by event time for the most recently processed alerts."""
    return select_display_columns(newest(alerts, limit), TIMELINE_COLUMNS)
