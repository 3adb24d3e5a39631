"""DuckDB SQL equivalents of the plans in :mod:`txrisk.plans.loads`."""

from txrisk.plans.shared_sql import (
    ALERT_COLUMNS,
    FIELDS,
    FINITE_AMOUNT,
    SCORED_HISTORY,
    NEWEST_FIRST,
    SCORED_MESSAGES,
    score,
)

PUBLISH_TRANSACTIONS_WITHOUT_MESSAGE = f"""
SELECT {FIELDS}, coalesce(amount > 3000 OR hour < 6, false) AS is_suspicious FROM tx_history"""

END_TO_END_MONITORING = f"""
SELECT nullif(store, '') AS store, risk_level, count(*) AS n_alerts,
       avg({FINITE_AMOUNT}) AS mean_amount, max({FINITE_AMOUNT}) AS max_amount
FROM {SCORED_HISTORY} WHERE risk_score >= 3 GROUP BY 1, 2"""

BACKFILL_ALERTS_WITHOUT_PROCESSED_AT = f"""
SELECT record_id, {FIELDS}, risk_score, risk_level, triggered_rules, received_at::DATE AS received_day
FROM {SCORED_HISTORY} WHERE risk_score >= 3"""

UPSERT_ALERT_TABLE = f"""
SELECT {ALERT_COLUMNS}, min(processed_at) OVER (PARTITION BY tx_id, user_id, "timestamp") AS first_processed_at
FROM alerts QUALIFY row_number() OVER (PARTITION BY tx_id, user_id, "timestamp" ORDER BY {NEWEST_FIRST}) = 1"""

MERGE_DAILY_TOTALS = f"""
SELECT event_time::DATE AS event_day, store, count(*) AS n_transactions, count(*) FILTER (risk_score >= 3) AS n_alerts,
       coalesce(sum({FINITE_AMOUNT}) FILTER (risk_score >= 3), 0) AS alert_amount
FROM {SCORED_HISTORY} GROUP BY ALL"""

SCORING_TO_DASHBOARD = f"""
WITH raised AS (SELECT * FROM {SCORED_MESSAGES} WHERE risk_score >= 3)
SELECT 'kpi' AS panel, unnest(['alerts', 'mean_amount', 'CRITICAL', 'HIGH']) AS item, unnest(figures) AS figure
FROM (
    SELECT [count(*), avg({FINITE_AMOUNT}),
            count(*) FILTER (risk_level = 'CRITICAL'), count(*) FILTER (risk_level = 'HIGH')] AS figures
    FROM raised HAVING count(*) > 0)
UNION ALL
SELECT panel, item, count(*)::DOUBLE
FROM (UNPIVOT (SELECT store, category, risk_level FROM raised)
      ON store, category, risk_level INTO NAME panel VALUE item)
WHERE item != '' GROUP BY panel, item"""

RECOVER_MISSED_ALERTS = rf"""
WITH valid AS (
    SELECT partition_no, offset_no, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS sent
    FROM tx_messages),
objects AS (
    SELECT *, json_type(sent) = 'ARRAY' AND json_array_length(sent) = 1 AS was_wrapped,
           CASE WHEN was_wrapped THEN sent -> 0 ELSE sent END AS doc,
           NOT json_exists(doc, '$.amount') AND json_exists(doc, '$.Amount') AS was_renamed,
           CASE WHEN was_renamed THEN doc -> '$.Amount' ELSE doc -> '$.amount' END AS a, doc -> '$.hour' AS h
    FROM valid),
repairs AS (
    SELECT *, CASE WHEN json_type(a) = 'VARCHAR' AND regexp_full_match(a ->> '$', '-?\d+([.,]\d+)?( zł)?')
                   THEN replace(replace(a ->> '$', ' zł', ''), ',', '.')::DOUBLE END AS written_amount,
           CASE WHEN json_type(h) = 'VARCHAR' AND regexp_full_match(h ->> '$', '-?\d+')
                  OR json_type(h) = 'DOUBLE' AND try_cast(h ->> '$' AS DOUBLE) % 1 = 0
                THEN try_cast(h ->> '$' AS INTEGER) END AS written_hour
    FROM objects WHERE json_type(doc) = 'OBJECT'),
repaired AS (
    SELECT partition_no, offset_no, doc ->> '$.category' AS category,
           CASE WHEN json_type(a) IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (a ->> '$') = 'NaN'
                THEN try_cast(a ->> '$' AS DOUBLE) ELSE written_amount END AS amount,
           CASE WHEN json_type(h) IN ('BIGINT', 'UBIGINT') THEN try_cast(h ->> '$' AS INTEGER)
                ELSE written_hour END AS hour
    FROM repairs WHERE was_wrapped OR was_renamed OR written_amount IS NOT NULL OR written_hour IS NOT NULL)
SELECT partition_no, offset_no, amount, hour, old_score, {score()} AS risk_score,
       old_score < 3 AND risk_score >= 3 AS is_recovered
FROM repaired JOIN (SELECT partition_no, offset_no, risk_score AS old_score FROM {SCORED_MESSAGES})
USING (partition_no, offset_no)"""

EXPIRE_OLD_ALERTS = f"""
SELECT CASE WHEN processed_at < TIMESTAMP '2024-12-01' THEN 'archived' ELSE 'active' END AS place,
       processed_at::DATE AS processed_day, risk_level, count(*) AS n_alerts, count({FINITE_AMOUNT}) AS n_amounts,
       coalesce(sum({FINITE_AMOUNT}), 0) AS total_amount, max({FINITE_AMOUNT}) AS max_amount
FROM alerts GROUP BY ALL"""

CONSOLIDATE_STORE_NAMES = f"""
SELECT store, first(store) OVER same_store AS store_name, n_transactions,
       (sum(n_transactions) OVER same_store)::BIGINT AS n_store_transactions,
       (sum(n_alerts) OVER same_store)::BIGINT AS n_store_alerts
FROM (
    SELECT store, trim(replace(lower(strip_accents(store)), 'ł', 'l'), ' ') AS folded, count(*) AS n_transactions,
           count(*) FILTER (risk_score >= 3) AS n_alerts
    FROM {SCORED_HISTORY} GROUP BY store)
WHERE folded != ''
WINDOW same_store AS (
    PARTITION BY folded ORDER BY n_transactions DESC, store ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
