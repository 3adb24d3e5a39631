"""DuckDB reference queries for the final results of the plans in :mod:`txrisk.plans.streams`."""

from txrisk.plans import reports_sql
from txrisk.plans.shared_sql import (
    ALERT_COLUMNS,
    FIELDS,
    FINITE_AMOUNT,
    FOLDER_ALERTS,
    FOLDER_PANEL_COUNTS,
    SCORED_HISTORY,
    NEWEST_FIRST,
    SCORED_MESSAGES,
    ALERTS_WITH_EVENT_TIME,
)

_MESSAGE_ALERTS = f"(SELECT * FROM {SCORED_MESSAGES} WHERE risk_score >= 3)"
_CSV_NORMALIZED_FIELDS = ", ".join(
    name if name in ("amount", "hour") else f"nullif({name}, '') AS {name}"
    for name in FIELDS.split(", ")
)

STREAM_ALERTS_TO_CSV_WITHOUT_PROCESSED_AT = f"""
SELECT {_CSV_NORMALIZED_FIELDS}, risk_score, risk_level, triggered_rules FROM {_MESSAGE_ALERTS}"""

STREAM_ALERTS_RESUME = f"SELECT partition_no, offset_no, nullif(tx_id, '') AS tx_id, risk_score FROM {_MESSAGE_ALERTS}"

STREAM_ALERTS_FROM_LATEST = f"""
SELECT partition_no, start_offset, count(*) FILTER (start_offset IS NULL OR offset_no < start_offset) AS n_skipped,
       count(*) FILTER (offset_no >= start_offset) AS n_read,
       count(*) FILTER (offset_no >= start_offset AND risk_score >= 3) AS n_alerts
FROM (
    SELECT *, min(offset_no) FILTER (appended_at >= TIMESTAMP '2025-04-08')
              OVER (PARTITION BY partition_no) AS start_offset
    FROM {SCORED_MESSAGES})
GROUP BY 1, 2"""

STREAM_ALERTS_FAN_OUT = f"""
SELECT unnest(['console', 'csv']) AS sink, risk_level, n_alerts
FROM (SELECT risk_level, count(*) AS n_alerts FROM {_MESSAGE_ALERTS} GROUP BY risk_level)"""

LAND_MESSAGES = f"""
SELECT partition_no, offset_no, {FIELDS},
       CASE WHEN {" AND ".join(f"{name} IS NULL" for name in FIELDS.split(", "))} THEN 'unreadable'
            WHEN nullif(tx_id, '') IS NULL OR nullif(user_id, '') IS NULL THEN 'missing_id'
            WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
            WHEN hour IS NULL OR hour < 0 OR hour > 23 THEN 'bad_hour'
            WHEN event_time IS NULL THEN 'bad_timestamp' END AS problem,
       if(problem IS NULL, 'accepted', 'quarantine') AS destination
FROM {SCORED_MESSAGES}"""

LIVE_ALERT_FIGURES = f"""
SELECT count(*) AS n_alerts, count(*) FILTER (risk_level = 'CRITICAL') AS n_critical,
       count(*) FILTER (risk_level = 'HIGH') AS n_high,
       avg({FINITE_AMOUNT}) AS mean_amount, max({FINITE_AMOUNT}) AS max_amount, max(processed_at) AS last_processed_at
FROM alerts"""

LIVE_ALERT_BREAKDOWNS = f"SELECT * FROM {FOLDER_PANEL_COUNTS}"

LIVE_LATEST_ALERTS = f"""
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST})::INTEGER AS row_no, {ALERT_COLUMNS}
FROM alerts QUALIFY row_no <= 100"""

STREAM_HOURLY_ALERT_RATE = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (risk_score >= 3) AS n_alerts,
       n_alerts / n_messages AS alert_rate, count(*) FILTER (appended_at > event_time + INTERVAL 1 HOUR) AS n_late
FROM {SCORED_MESSAGES} GROUP BY 1"""

STREAM_STORE_BURSTS = f"""
SELECT store, time_bucket(INTERVAL 15 MINUTES, event_time) - INTERVAL (15 * back) MINUTES AS span_start,
       count(DISTINCT user_id) AS n_users, count(*) AS n_alerts
FROM (SELECT *, unnest(range(4)) AS back FROM {ALERTS_WITH_EVENT_TIME} WHERE store IS NOT NULL AND event_time IS NOT NULL)
GROUP BY 1, 2 HAVING n_users >= 3"""

STREAM_DEDUPLICATED_ALERTS = (
    f"SELECT DISTINCT {FIELDS}, risk_score FROM {_MESSAGE_ALERTS}"
)

STREAM_ALERT_CASES = f"""
WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTES AS opens
    FROM {ALERTS_WITH_EVENT_TIME} WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS n_alerts,
       max(risk_score) AS max_score, coalesce(sum({FINITE_AMOUNT}), 0) AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS case_no FROM paused)
GROUP BY user_id, case_no"""

STREAM_ALERT_NOTIFICATIONS = f"""
WITH RECURSIVE critical AS (
    SELECT * FROM alerts WHERE risk_level = 'CRITICAL' AND user_id IS NOT NULL AND processed_at IS NOT NULL),
opened AS (
    SELECT user_id, min(processed_at) AS notified_at FROM critical GROUP BY user_id
    UNION ALL
    SELECT user_id, min(processed_at) FROM opened JOIN critical USING (user_id)
    WHERE processed_at >= notified_at + INTERVAL 1 HOUR GROUP BY user_id)
SELECT c.user_id, notified_at, count(*) AS n_alerts, max({FINITE_AMOUNT}) AS max_amount
FROM critical c ASOF JOIN opened o ON c.user_id = o.user_id AND processed_at >= notified_at GROUP BY 1, 2"""

STREAM_HISTORY_ENRICHMENT = f"""
SELECT partition_no, offset_no, a.user_id, risk_score, coalesce(n, 0) AS n_history, mean_history_amount,
       EXISTS (SELECT 1 FROM tx_history h WHERE h.user_id = a.user_id AND h.store = a.store) AS known_store
FROM {_MESSAGE_ALERTS} a
LEFT JOIN (SELECT user_id, count(*) AS n, avg({FINITE_AMOUNT}) AS mean_history_amount FROM tx_history GROUP BY 1)
    USING (user_id)"""

STREAM_CHARGEBACK_MATCH = f"""
SELECT t.record_id, chargeback_id, risk_score, reported_at
FROM (SELECT * FROM {SCORED_HISTORY} WHERE risk_score >= 3) t
LEFT JOIN (SELECT DISTINCT * FROM chargebacks) c
  ON c.record_id = t.record_id AND reported_at BETWEEN received_at AND received_at + INTERVAL 720 HOURS"""

LIVE_AMOUNT_TIMELINE = reports_sql.AMOUNT_TIMELINE

_DATED_FOLDER_ALERTS = f"""(
    SELECT loaded.*, modified_at < '2024-09-16' AS is_earlier
    FROM {FOLDER_ALERTS} loaded JOIN alert_files USING (file_path))"""

TAKE_OVER_ALERT_FOLDER = f"""
SELECT CASE WHEN is_earlier THEN 'existing' ELSE 'copied' END AS origin, risk_level, count(*) AS n_alerts
FROM {_DATED_FOLDER_ALERTS} GROUP BY ALL
UNION ALL SELECT 'stream', risk_level, count(*) FROM {SCORED_MESSAGES} WHERE risk_score >= 3 GROUP BY risk_level"""

LIVE_DASHBOARD = f"""
WITH seen AS (
    SELECT *, unnest(CASE WHEN is_earlier THEN [1, 2] ELSE [2] END) AS refresh_no FROM {_DATED_FOLDER_ALERTS})
SELECT refresh_no, 'kpi' AS panel, unnest(['alerts', 'mean_amount', 'CRITICAL', 'HIGH']) AS item,
       unnest(figures) AS figure
FROM (
    SELECT refresh_no, [count(*), avg(amount), count(*) FILTER (risk_level = 'CRITICAL'),
                        count(*) FILTER (risk_level = 'HIGH')] AS figures
    FROM seen GROUP BY refresh_no)
UNION ALL
SELECT refresh_no, panel, item, count(*)
FROM (UNPIVOT (SELECT refresh_no, store, category, risk_level FROM seen)
      ON store, category, risk_level INTO NAME panel VALUE item)
GROUP BY ALL
UNION ALL
SELECT refresh_no, 'timeline', row_no::VARCHAR, amount
FROM (
    SELECT refresh_no, amount, row_number() OVER (
               PARTITION BY refresh_no ORDER BY processed_at DESC NULLS LAST, amount DESC NULLS LAST) AS row_no
    FROM seen)
WHERE row_no <= 300"""
