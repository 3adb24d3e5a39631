"""DuckDB reference queries for the plans in :mod:`txrisk.plans.backtests`."""

from txrisk.plans import behaviour_sql
from txrisk.plans.shared_sql import (
    FINITE_AMOUNT,
    SCORED_HISTORY,
    LABELLED_HISTORY,
    RULE_MATCH_CONDITION,
    level,
)

_RULES = {
    "HIGH_AMOUNT": ("amount > 3000", 2),
    "ELECTRONICS": ("category = 'elektronika'", 1),
    "NIGHT_TX": ("hour < 6", 2),
    "ELEC+HIGH_AMT": ("category = 'elektronika' AND amount > 1000", 1),
}

THRESHOLD_SWEEP = f"""
SELECT threshold::INTEGER AS threshold, count(*) FILTER (risk_score >= threshold) AS n_alerts,
       count(*) FILTER (risk_score >= threshold AND is_fraud) AS n_caught,
       count(*) FILTER (risk_score < threshold AND is_fraud) AS n_missed,
       n_caught / nullif(n_alerts, 0) AS alert_precision, n_caught / nullif(n_caught + n_missed, 0) AS alert_recall
FROM range(1, 7) AS thresholds(threshold) LEFT JOIN {LABELLED_HISTORY} ON true
GROUP BY thresholds.threshold"""

RULE_EFFECTIVENESS = " UNION ALL ".join(
    f"""
    SELECT '{label}' AS rule_label, count(*) AS n_fired, count(*) FILTER (is_fraud) AS n_fired_fraud,
           count(*) FILTER (risk_score >= 3 AND risk_score - {points} < 3) AS n_decisive,
           count(*) FILTER (risk_score >= 3 AND risk_score - {points} < 3 AND is_fraud) AS n_decisive_fraud
    FROM {LABELLED_HISTORY} WHERE {condition}"""
    for label, (condition, points) in _RULES.items()
)

SCREEN_VERSUS_SCORE = f"""
SELECT coalesce(amount > 3000 OR hour < 6, false) AS is_suspicious, risk_score >= 3 AS is_alert,
       count(*) AS n_transactions, count(*) FILTER (is_fraud) AS n_fraud,
       coalesce(sum({FINITE_AMOUNT}) FILTER (is_fraud), 0) AS fraud_amount
FROM {LABELLED_HISTORY} GROUP BY 1, 2"""

AMOUNT_LIMIT_TUNING = f"""
WITH candidates AS (
    SELECT DISTINCT category, amount AS amount_limit, count(*) OVER above AS n_flagged,
           count(*) FILTER (is_fraud) OVER above AS n_caught,
           count(*) FILTER (is_fraud) OVER (PARTITION BY category) AS n_fraud
    FROM {LABELLED_HISTORY} WHERE isfinite(amount) AND category IS NOT NULL
    WINDOW above AS (PARTITION BY category ORDER BY amount DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
SELECT *, 2 * n_caught / (n_flagged + n_fraud) AS f1 FROM candidates WHERE n_fraud > 0
QUALIFY row_number() OVER (PARTITION BY category ORDER BY f1 DESC, amount_limit DESC) = 1"""

CANDIDATE_RULE_SEARCH = f"""
WITH missed AS (SELECT * FROM {LABELLED_HISTORY} WHERE risk_score < 3),
candidates AS (
    SELECT amount_above, category, payment_method, count(*) AS n_flagged, count(*) FILTER (is_fraud) AS n_caught
    FROM (SELECT *, unnest([NULL, 500, 1000, 1500, 2000, 2500, 3000]) AS amount_above FROM missed)
    WHERE amount_above IS NULL OR amount > amount_above
    GROUP BY amount_above, CUBE (category, payment_method)
    HAVING (grouping(category) = 1 OR category IS NOT NULL)
       AND (grouping(payment_method) = 1 OR payment_method IS NOT NULL))
SELECT *, rank() OVER (ORDER BY f1 DESC)::INTEGER AS rank_no
FROM (SELECT *, 2 * n_caught / (n_flagged + (SELECT count(*) FROM missed WHERE is_fraud)) AS f1 FROM candidates)
WHERE n_caught > 0 AND (amount_above IS NOT NULL OR category IS NOT NULL OR payment_method IS NOT NULL)"""

POLICY_CHANGE_IMPACT = f"""
WITH scores AS (
    SELECT policy_name, record_id, is_fraud, sum(CASE WHEN {RULE_MATCH_CONDITION} THEN points ELSE 0 END) AS points
    FROM {LABELLED_HISTORY} t JOIN risk_rules r ON true GROUP BY ALL)
SELECT other.policy_name, {level("live.points")} AS live_level, {level("other.points")} AS new_level,
       count(*) AS n_transactions, count(*) FILTER (other.is_fraud) AS n_fraud
FROM scores other LEFT JOIN scores live ON live.record_id = other.record_id AND live.policy_name = 'live'
WHERE other.policy_name != 'live' GROUP BY 1, 2, 3"""

CHARGEBACK_LOSSES = f"""
SELECT date_trunc('month', reported_at)::DATE AS reported_month, category,
       CASE WHEN t.record_id IS NULL THEN 'unmatched' WHEN risk_score >= 3 THEN 'alerted' ELSE 'missed' END AS outcome,
       count(*) AS n_chargebacks, count(DISTINCT t.record_id) AS n_transactions,
       coalesce(sum(claimed_amount) FILTER (isfinite(claimed_amount)), 0) AS claimed_total
FROM (SELECT DISTINCT * FROM chargebacks) c LEFT JOIN {SCORED_HISTORY} t ON t.record_id = c.record_id
GROUP BY 1, 2, 3"""

BEHAVIOUR_RULE_BACKTEST = f"""
SELECT rule, count(record_id) AS n_flagged, count(*) FILTER (is_fraud) AS n_caught,
       count(*) FILTER (risk_score < 3) AS n_added, count(*) FILTER (is_fraud AND risk_score < 3) AS n_added_caught,
       n_added_caught / nullif(n_added, 0) AS added_precision
FROM (
    SELECT 'velocity_rule' AS rule, record_id FROM ({behaviour_sql.VELOCITY_RULE})
    UNION ALL SELECT 'unusual_amount_rule', record_id FROM ({behaviour_sql.UNUSUAL_AMOUNT_RULE})
    UNION ALL SELECT 'store_hopping_rule', record_id FROM ({behaviour_sql.STORE_HOPPING_RULE})
    UNION ALL SELECT 'new_store_rule', record_id FROM ({behaviour_sql.NEW_STORE_RULE})
    UNION ALL SELECT 'split_payment_rule', record_id
              FROM (SELECT *, event_time::DATE AS event_day FROM {LABELLED_HISTORY})
              JOIN ({behaviour_sql.SPLIT_PAYMENT_RULE}) USING (user_id, store, event_day)
              WHERE amount > 1000 AND amount <= 3000 AND tx_id IS NOT NULL)
JOIN {LABELLED_HISTORY} USING (record_id)
RIGHT JOIN (VALUES ('velocity_rule'), ('unusual_amount_rule'), ('store_hopping_rule'), ('new_store_rule'),
                   ('split_payment_rule')) AS rules(rule) USING (rule)
GROUP BY rule"""

CHARGEBACK_MATURITY = """
SELECT date_trunc('month', received_at)::DATE AS received_month, days, count(DISTINCT record_id) AS n_fraud,
       count(DISTINCT record_id) FILTER (reported_at <= received_at + to_days(days)) AS n_known,
       n_known / n_fraud AS known_share
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS days FROM tx_history JOIN chargebacks USING (record_id))
GROUP BY received_month, days"""
