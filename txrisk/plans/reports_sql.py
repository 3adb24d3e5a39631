"""DuckDB SQL equivalents of the plans in :mod:`txrisk.plans.reports`."""

from txrisk.plans.shared_sql import (
    ALERT_COLUMNS,
    FINITE_AMOUNT,
    NEWEST_FIRST,
    strict_timestamp_sql,
)

_NUMBERED_ALERTS = f"(SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}) AS row_no, {ALERT_COLUMNS} FROM alerts)"


def _ranking_sql(column: str, extra_columns: str = "") -> str:
    return f"""
    SELECT {column}, count(*) AS n_alerts, {extra_columns}
           row_number() OVER (ORDER BY count(*) DESC, {column})::INTEGER AS rank_no
    FROM alerts WHERE {column} IS NOT NULL GROUP BY {column}"""


ALERT_HEADLINE_FIGURES = f"""
SELECT count(*) AS n_alerts, count(*) FILTER (risk_level = 'CRITICAL') AS n_critical,
       count(*) FILTER (risk_level = 'HIGH') AS n_high, avg({FINITE_AMOUNT}) AS mean_amount,
       median({FINITE_AMOUNT}) AS median_amount, max({FINITE_AMOUNT}) AS max_amount
FROM alerts"""

ALERTS_BY_STORE = _ranking_sql("store")

ALERTS_BY_LEVEL = _ranking_sql("risk_level")

ALERTS_BY_CATEGORY = _ranking_sql(
    "category", "100 * count(*) / sum(count(*)) OVER () AS pct,"
)

SCORE_DISTRIBUTION = "SELECT risk_score, count(*) AS n_alerts FROM alerts WHERE risk_score IS NOT NULL GROUP BY ALL"

ALERTS_BY_HOUR = """
SELECT hour, count(*) AS n_alerts, hour < 6 AS is_night FROM alerts WHERE hour IS NOT NULL GROUP BY hour"""

AMOUNT_HISTOGRAM = """
WITH amounts AS (SELECT amount FROM alerts WHERE isfinite(amount)),
span AS (
    SELECT min(amount) - if(min(amount) = max(amount), 0.5, 0) AS bottom,
           max(amount) + if(min(amount) = max(amount), 0.5, 0) AS top
    FROM amounts HAVING count(*) > 0),
bins AS (
    SELECT k::INTEGER AS bin, k * ((top - bottom) / 30) + bottom AS lo,
           if(k = 29, top, (k + 1) * ((top - bottom) / 30) + bottom) AS hi
    FROM (SELECT *, unnest(range(30)) AS k FROM span))
SELECT bin, lo, hi, count(amount) AS n_alerts
FROM bins LEFT JOIN amounts ON amount >= lo AND (amount < hi OR bin = 29) GROUP BY ALL"""

FEATURE_CORRELATION = " UNION ALL ".join(
    f"""
    SELECT '{x}' AS x, '{y}' AS y, count(*) AS n_pairs,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS r
    FROM alerts WHERE isfinite({x}::DOUBLE) AND isfinite({y}::DOUBLE)"""
    for x in ("amount", "hour", "risk_score")
    for y in ("amount", "hour", "risk_score")
)

FORMAT_ALERT_REPORT = f"""
WITH figures AS ({ALERT_HEADLINE_FIGURES})
SELECT 'amount' AS section, 'kpi_mean' AS item, format('{{:,}} PLN', printf('%.0f', mean_amount)::HUGEINT) AS shown
FROM figures
UNION ALL SELECT 'amount', 'mean', printf('%.2f PLN', mean_amount) FROM figures
UNION ALL SELECT 'amount', 'median', printf('%.2f PLN', median_amount) FROM figures
UNION ALL SELECT 'amount', 'max', printf('%.2f PLN', max_amount) FROM figures
UNION ALL SELECT 'category', category, printf('%.1f%%', pct) FROM ({ALERTS_BY_CATEGORY})"""

ALERTS_NEWEST_FIRST = f"SELECT * FROM {_NUMBERED_ALERTS}"

LATEST_ALERTS = f"""
SELECT row_no::INTEGER AS row_no, tx_id, user_id, {FINITE_AMOUNT} AS amount, category, store, hour, risk_score,
       risk_level, triggered_rules, {strict_timestamp_sql()} AS "timestamp"
FROM {_NUMBERED_ALERTS} WHERE row_no <= 100"""

AMOUNT_TIMELINE = f"""
SELECT row_no::INTEGER AS row_no, {strict_timestamp_sql()} AS "timestamp", {FINITE_AMOUNT} AS amount,
       risk_level, tx_id, category, store
FROM {_NUMBERED_ALERTS} WHERE row_no <= 300"""
