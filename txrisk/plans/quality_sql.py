"""DuckDB SQL equivalents of the plans in :mod:`txrisk.plans.quality`."""

from txrisk.plans.shared_sql import (
    FIELDS,
    SCORED_HISTORY,
    JSON_OBJECTS,
    TRIGGERED_RULES,
    level,
    score,
    strict_timestamp_sql,
)

_VALIDITY_CONDITIONS = {
    "tx_id": "regexp_full_match(tx_id, 'TX[0-9]+')",
    "user_id": "regexp_full_match(user_id, 'u[0-9]{3,}')",
    "amount": "isfinite(amount)",
    "hour": "hour BETWEEN 0 AND 23",
    "timestamp": f"{strict_timestamp_sql()} IS NOT NULL",
    **{
        name: f"{name} != '' AND NOT starts_with({name}, ' ') AND NOT ends_with({name}, ' ')"
        for name in ("category", "store", "payment_method")
    },
}

TRANSACTION_QUALITY_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(*) AS n_rows, count(*) - count("{name}") AS n_null,
           count("{name}") FILTER (NOT ({condition})) AS n_invalid, count(DISTINCT "{name}") AS n_distinct
    FROM tx_history""" for name, condition in _VALIDITY_CONDITIONS.items())

DEDUPLICATE_TRANSACTIONS = f"""
SELECT *, tx_id IS NOT NULL AND count(*) OVER (PARTITION BY tx_id) > 1 AS id_reused
FROM (
    SELECT first(record_id ORDER BY received_at, record_id) AS record_id, tx_id, count(*) AS n_copies,
           max(received_at) AS last_received_at
    FROM tx_history GROUP BY {FIELDS}, CASE WHEN tx_id IS NULL THEN tx_history.record_id END)"""

NORMALISE_TRANSACTIONS = f"""
WITH cents AS (
    SELECT *, CASE WHEN abs(amount) < 1e15 THEN try_cast(amount::VARCHAR AS DECIMAL(35, 18)) * 100 END AS exact
    FROM tx_history),
clean AS (
    SELECT *, nullif(nfc_normalize(lower(trim(category, ' '))), '') AS clean_category,
           CASE WHEN exact IS NOT NULL
                THEN if(exact - floor(exact) = 0.5, 2 * round(floor(exact) / 2 + 0.25), round(exact)::DOUBLE) / 100
                WHEN isfinite(amount) THEN amount END AS clean_amount
    FROM cents)
SELECT record_id, clean_category, clean_amount,
       CASE WHEN clean_amount IS NOT NULL THEN least(greatest(clean_amount, 5), 3000) END AS capped_amount,
       {score()} AS raw_score, {score("clean_amount", "clean_category")} AS clean_score
FROM clean"""

NIGHT_RULE_CLOCK_CHECK = f"""
SELECT store, count(*) AS n_checked, count(*) FILTER (hour IS DISTINCT FROM hour(event_time)) AS n_mismatched,
       count(*) FILTER (by_clock >= 3 AND risk_score < 3) AS n_hidden,
       count(*) FILTER (by_clock < 3 AND risk_score >= 3) AS n_spurious
FROM (SELECT *, {score(hour="hour(event_time)")} AS by_clock FROM {SCORED_HISTORY} WHERE event_time IS NOT NULL)
GROUP BY store"""

TOPIC_OFFSET_GAPS = """
SELECT partition_no, lag(offset_no) OVER w + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER w - 1 AS n_missing, lag(appended_at) OVER w AS before_at, appended_at AS after_at
FROM tx_messages WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no) QUALIFY n_missing > 0"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH typed AS (
    SELECT appended_at, field, json_type(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM {JSON_OBJECTS})
    UNION ALL SELECT appended_at, NULL, 'unreadable' FROM {JSON_OBJECTS} WHERE doc IS NULL)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       coalesce(field IN {tuple(_VALIDITY_CONDITIONS)}, false) AS in_schema,
       count(*) AS n_messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM typed GROUP BY ALL"""

STORED_ALERT_AUDIT = f"""
SELECT tx_id, processed_at, risk_score, risk_level, triggered_rules, {score()} AS new_score,
       {level("new_score")} AS new_level, {TRIGGERED_RULES} AS new_rules, new_score >= 3 AS still_alert
FROM alerts
WHERE risk_score IS DISTINCT FROM new_score OR risk_level IS DISTINCT FROM new_level
   OR triggered_rules IS DISTINCT FROM new_rules"""
