"""DuckDB SQL equivalents of the plans in :mod:`txrisk.plans.folders`."""

from txrisk.plans.shared_sql import (
    ALERT_COLUMNS,
    FOLDER_ALERTS,
    FOLDER_PANEL_COUNTS,
    PARSED_CSV_FILES,
    strict_timestamp_sql,
)

_COLUMN_NAMES = ALERT_COLUMNS.replace('"', "").split(", ")
_TYPED_COLUMNS = ("amount", "hour", "risk_score", "processed_at")
_TEXT_COLUMNS = [
    name for name in ALERT_COLUMNS.split(", ") if name not in _TYPED_COLUMNS
]

LOAD_ALERT_FOLDER = f"SELECT * FROM {FOLDER_ALERTS}"

ALERT_FILE_AUDIT = f"""
SELECT file_path, status,
       CASE WHEN status = 'ok' THEN len(data_rows) END AS n_rows,
       CASE WHEN status = 'ok' THEN len([1 FOR cells IN data_rows IF len(cells) < len(header)]) END AS n_short_rows,
       CASE WHEN status = 'ok' THEN len([1 FOR name IN {_COLUMN_NAMES} IF NOT list_contains(header, name)])::INTEGER END
           AS n_missing_columns
FROM {PARSED_CSV_FILES}"""

ALERT_FILE_COUNT = (
    f"SELECT count(*) AS n_files FROM {PARSED_CSV_FILES} WHERE status != 'ignored'"
)

UNION_ALERTS = f"""
SELECT * REPLACE ({strict_timestamp_sql()} AS "timestamp") FROM alerts
UNION ALL BY NAME SELECT * FROM {FOLDER_ALERTS}"""

DASHBOARD_REFRESH = f"""
SELECT 'kpi' AS panel, unnest(['alerts', 'mean_amount', 'CRITICAL', 'HIGH']) AS item, unnest(figures) AS figure
FROM (
    SELECT [count(*), avg(amount),
            count(*) FILTER (risk_level = 'CRITICAL'), count(*) FILTER (risk_level = 'HIGH')] AS figures
    FROM {FOLDER_ALERTS} HAVING count(*) > 0)
UNION ALL SELECT panel, item, n_alerts::DOUBLE FROM {FOLDER_PANEL_COUNTS}"""

ALERT_ANALYSIS_REPORT = f"""
WITH loaded AS {FOLDER_ALERTS}
SELECT 'summary' AS section, 'files' AS item, n_files::DOUBLE AS figure FROM ({ALERT_FILE_COUNT})
UNION ALL SELECT 'summary', 'alerts', count(*) FROM loaded
UNION ALL SELECT 'summary', 'mean_amount', avg(amount) FROM loaded
UNION ALL SELECT 'summary', 'median_amount', median(amount) FROM loaded
UNION ALL SELECT 'summary', 'max_amount', max(amount) FROM loaded
UNION ALL SELECT 'risk_score', risk_score::VARCHAR, count(*)
FROM loaded WHERE risk_score IS NOT NULL GROUP BY risk_score
UNION ALL SELECT 'hour', hour::VARCHAR, count(*) FROM loaded WHERE hour IS NOT NULL GROUP BY hour
""" + "".join(
    f"""
    UNION ALL SELECT 'correlation', '{x}/{y}',
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END
    FROM loaded WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in (("amount", "hour"), ("amount", "risk_score"), ("hour", "risk_score"))
)

COMPACT_ALERT_FOLDER = f"""
SELECT processed_at::DATE AS processed_day, count(*) AS n_alerts, count(DISTINCT file_path) AS n_source_files,
       coalesce(sum(amount), 0) AS total_amount
FROM {FOLDER_ALERTS} GROUP BY ALL"""

ALERT_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)},
                  date_trunc('millisecond', processed_at) AS processed_at)
FROM alerts"""
