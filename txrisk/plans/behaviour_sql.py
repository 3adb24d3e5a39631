"""DuckDB SQL equivalents of the plans in :mod:`txrisk.plans.behaviour`."""

from txrisk.plans.shared_sql import FIELDS, FINITE_AMOUNT, SCORED_HISTORY, IS_FRAUD

_LINKS_CTE = f"""
buyers AS (
    SELECT DISTINCT user_id, store, amount, date_trunc('hour', event_time) AS hour_start FROM {SCORED_HISTORY}
    WHERE isfinite(amount) AND amount > 1000),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM buyers a JOIN buyers b USING (store, amount, hour_start)
    WHERE a.user_id != b.user_id)"""

VELOCITY_RULE = f"""
SELECT record_id, user_id, event_time, count(*) OVER recent AS n_recent,
       max({FINITE_AMOUNT}) OVER recent AS max_recent_amount
FROM {SCORED_HISTORY} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 10 MINUTES PRECEDING)
QUALIFY n_recent >= 5"""

UNUSUAL_AMOUNT_RULE = """
SELECT record_id, user_id, amount, count(*) OVER prior AS n_prior, avg(amount) OVER prior AS prior_mean,
       (amount - avg(amount) OVER prior) / stddev_samp(amount) OVER prior AS z_score
FROM tx_history WHERE user_id IS NOT NULL AND isfinite(amount)
WINDOW prior AS (PARTITION BY user_id ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY n_prior >= 5 AND min(amount) OVER prior < max(amount) OVER prior AND z_score > 3"""

SPLIT_PAYMENT_RULE = f"""
SELECT user_id, store, event_time::DATE AS event_day, count(*) AS n_payments, sum(amount) AS total_amount,
       min(event_time) AS first_at, max(event_time) AS last_at
FROM (SELECT DISTINCT {FIELDS}, event_time FROM {SCORED_HISTORY})
WHERE amount > 1000 AND amount <= 3000 AND tx_id IS NOT NULL AND user_id IS NOT NULL
  AND store IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND sum(round(amount * 100)) > 300000"""

STORE_HOPPING_RULE = f"""
SELECT record_id, user_id, store, previous.record_id AS previous_record_id, previous.store AS previous_store,
       date_diff('second', previous.event_time, event_time) AS seconds_apart
FROM (
    SELECT *, max(struct_pack(event_time, record_id, store)) OVER earlier AS previous
    FROM {SCORED_HISTORY} WHERE user_id IS NOT NULL AND store IS NOT NULL AND event_time IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
WHERE previous.store != store AND seconds_apart <= 60"""

NEW_STORE_RULE = """
SELECT record_id, user_id, store, amount, rank() OVER (PARTITION BY user_id ORDER BY received_at) - 1 AS n_prior
FROM tx_history WHERE user_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY user_id, store ORDER BY received_at) = 1
    AND store IS NOT NULL AND amount > 1000 AND n_prior >= 5"""

REPEAT_OFFENDER_RULE = f"""
WITH known AS (
    SELECT user_id, min(reported_at) AS known_at
    FROM tx_history JOIN chargebacks USING (record_id) GROUP BY record_id, user_id),
record AS (SELECT DISTINCT user_id, known_at, count(*) OVER (PARTITION BY user_id ORDER BY known_at) AS n FROM known)
SELECT record_id, t.user_id, risk_score, coalesce(n, 0) AS n_known_frauds, known_at AS last_known_at
FROM (SELECT * FROM {SCORED_HISTORY} WHERE risk_score >= 3 AND user_id IS NOT NULL) t
ASOF LEFT JOIN record ON record.user_id = t.user_id AND t.received_at > known_at"""

ALERT_CONTEXT = f"""
SELECT record_id, user_id, n_before, n_after, previous.record_id AS previous_record_id, previous.store AS previous_store
FROM (
    SELECT record_id, user_id, risk_score,
           count(*) OVER (own RANGE INTERVAL 24 HOURS PRECEDING EXCLUDE GROUP) AS n_before,
           count(*) OVER (own RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOURS FOLLOWING EXCLUDE GROUP) AS n_after,
           max(struct_pack(received_at, record_id, store))
               OVER (own RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous
    FROM {SCORED_HISTORY} WHERE user_id IS NOT NULL WINDOW own AS (PARTITION BY user_id ORDER BY received_at))
WHERE risk_score >= 3"""

USER_RISK_PROFILE = f"""
SELECT user_id, count(*) AS n_transactions, count(*) FILTER (risk_score >= 3) AS n_alerts, max(risk_score) AS max_score,
       median({FINITE_AMOUNT}) AS median_amount, count(DISTINCT store) AS n_stores,
       first(store ORDER BY visits DESC, store) FILTER (store IS NOT NULL) AS usual_store,
       max(received_at) FILTER (risk_score >= 3) AS last_alert_at
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, store) AS visits FROM {SCORED_HISTORY})
WHERE user_id IS NOT NULL GROUP BY user_id"""

FRAUD_RINGS = f"""
WITH RECURSIVE {_LINKS_CTE},
reach(user_id, other) AS (SELECT a, a FROM links UNION SELECT user_id, b FROM reach JOIN links ON a = other)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY user_id"""

FRAUD_LINK_DISTANCE = f"""
WITH RECURSIVE {_LINKS_CTE},
reached(user_id, hops, nearest_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT a, 0, a FROM links WHERE a IN (SELECT user_id FROM tx_history WHERE {IS_FRAUD})
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_user_id) FROM reached JOIN links ON a = user_id
    WHERE b NOT IN (SELECT user_id FROM recurring.reached) GROUP BY b)
SELECT user_id, hops, nearest_user_id FROM (SELECT DISTINCT a AS user_id FROM links)
LEFT JOIN reached USING (user_id)"""

TOP_ALERTS_PER_STORE = f"""
SELECT store,
       row_number() OVER (PARTITION BY store ORDER BY risk_score DESC, amount DESC NULLS LAST, record_id)::INTEGER
           AS rank_no,
       record_id, tx_id, amount, risk_score
FROM {SCORED_HISTORY} WHERE risk_score >= 3 AND store IS NOT NULL QUALIFY rank_no <= 10"""
