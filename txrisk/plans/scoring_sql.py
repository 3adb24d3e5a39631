"""DuckDB SQL equivalents of the plans in :mod:`txrisk.plans.scoring`."""

from txrisk.plans.shared_sql import (
    FIELDS,
    SCORED_HISTORY,
    PARSED_MESSAGES,
    RULE_MATCH_CONDITION,
    level,
    scored_subquery,
)

PARSE_MESSAGES = f"SELECT partition_no, offset_no, {FIELDS} FROM {PARSED_MESSAGES}"

SCORE_TRANSACTIONS = f"""
SELECT record_id,
       CASE WHEN amount > 3000 THEN 2 ELSE 0 END AS rule_high_amount,
       CASE WHEN category = 'elektronika' THEN 1 ELSE 0 END AS rule_electronics,
       CASE WHEN hour < 6 THEN 2 ELSE 0 END AS rule_night,
       CASE WHEN category = 'elektronika' AND amount > 1000 THEN 1 ELSE 0 END AS rule_electronics_high,
       risk_score, risk_level, triggered_rules, risk_score >= 3 AS is_alert
FROM {SCORED_HISTORY}"""

TRANSACTION_ALERTS = f"""
SELECT {FIELDS}, risk_score, risk_level, triggered_rules, received_at AS processed_at
FROM {SCORED_HISTORY} WHERE risk_score >= 3"""

SCORE_SHOP_EVENTS = f"""
WITH mapped AS (
    SELECT printf('TX%010d', event_id) AS tx_id, printf('u%03d', user_id) AS user_id, round(value * 100) / 4 AS amount,
           CASE event_type WHEN 'purchase' THEN 'elektronika' WHEN 'click' THEN 'odzież'
                WHEN 'view' THEN 'żywność' WHEN 'signup' THEN 'książki' ELSE 'sport' END AS category,
           hour(ts)::INTEGER AS hour, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS "timestamp"
    FROM events)
SELECT tx_id, user_id, amount, category, hour, "timestamp", risk_score, risk_level
FROM {scored_subquery("mapped")} WHERE risk_score >= 3"""

SCORE_WITH_RULE_TABLE = f"""
SELECT policy_name, record_id, sum(points)::INTEGER AS risk_score, {level("sum(points)")} AS risk_level,
       string_agg(rule_label, ', ' ORDER BY rule_id) FILTER (points > 0) AS triggered_rules
FROM tx_history t JOIN risk_rules r ON {RULE_MATCH_CONDITION}
GROUP BY policy_name, record_id HAVING sum(points) >= 3"""
