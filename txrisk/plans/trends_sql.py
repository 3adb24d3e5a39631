"""DuckDB reference queries for the exact (non-approximate) plans in :mod:`txrisk.plans.trends`."""

from txrisk.plans.shared_sql import (
    FINITE_AMOUNT,
    SCORED_HISTORY,
    ALERTS_WITH_EVENT_TIME,
)

ALERT_RATE_CUBE = f"""
SELECT grouping(store, category, payment_method)::INTEGER AS rolled_up, store, category, payment_method,
       count(*) AS n_transactions, count(*) FILTER (risk_score >= 3) AS n_alerts,
       n_alerts / n_transactions AS alert_rate,
       coalesce(sum({FINITE_AMOUNT}) FILTER (risk_score >= 3), 0) AS alert_amount
FROM {SCORED_HISTORY} GROUP BY CUBE (store, category, payment_method) HAVING count(*) > 0"""

DAILY_STORE_ALERT_TREND = f"""
WITH daily AS (
    SELECT store, event_time::DATE AS event_day, count(*) AS n_alerts FROM {ALERTS_WITH_EVENT_TIME}
    WHERE store IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT d.store, d.event_day, d.n_alerts, coalesce(sum(e.n_alerts), 0) / 7 AS baseline,
       d.n_alerts >= 5 AND 7 * d.n_alerts > 3 * coalesce(sum(e.n_alerts), 0) AS is_spike
FROM daily d LEFT JOIN daily e ON e.store = d.store AND d.event_day - e.event_day BETWEEN 1 AND 7
GROUP BY d.store, d.event_day, d.n_alerts"""

ALERT_LATENCY = f"""
SELECT processed_at::DATE AS processed_day, count(*) AS n_alerts, count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 3600) AS n_late, quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS delay FROM {ALERTS_WITH_EVENT_TIME})
WHERE delay IS NOT NULL GROUP BY 1"""

AMOUNT_DRIFT = """
WITH priced AS (
    SELECT category, date_trunc('month', received_at)::DATE AS month, amount FROM tx_history
    WHERE isfinite(amount) AND category IS NOT NULL),
sides AS (
    SELECT category, month, amount, true AS is_current FROM priced
    UNION ALL SELECT category, (month + INTERVAL 1 MONTH)::DATE, amount, false FROM priced),
curves AS (
    SELECT *, count(*) FILTER (is_current) OVER upto / count(*) FILTER (is_current) OVER whole
              - count(*) FILTER (NOT is_current) OVER upto / count(*) FILTER (NOT is_current) OVER whole AS difference
    FROM sides WINDOW whole AS (PARTITION BY category, month), upto AS (PARTITION BY category, month ORDER BY amount))
SELECT category, month AS received_month, count(*) FILTER (is_current) AS n_current,
       count(*) FILTER (NOT is_current) AS n_previous,
       max(abs(difference)) AS distance, avg((amount > 3000)::INTEGER) FILTER (is_current) AS share_over_limit,
       avg((amount > 3000)::INTEGER) FILTER (NOT is_current) AS previous_share_over_limit
FROM curves GROUP BY 1, 2 HAVING n_current > 0 AND n_previous > 0"""

RULE_COOCCURRENCE = """
WITH numbered AS (SELECT row_number() OVER () AS alert_no, triggered_rules FROM alerts),
labels AS (
    SELECT DISTINCT alert_no, trim(piece, ' ') AS label
    FROM (SELECT alert_no, unnest(string_split(triggered_rules, ',')) AS piece FROM numbered)
    WHERE trim(piece, ' ') != ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS n FROM labels)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT alert_no) FROM labels) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.alert_no = b.alert_no AND a.label < b.label GROUP BY a.label, b.label, a.n, b.n"""

ROBUST_AMOUNT_LIMITS = """
WITH RECURSIVE logs AS (
    SELECT category, ln(amount) AS x FROM tx_history WHERE isfinite(amount) AND amount > 0 AND category IS NOT NULL),
passes AS (
    SELECT category, 0 AS n_rounds, count(*) AS n_amounts, count(*) AS n_kept,
           avg(x) AS mean, stddev_pop(x) AS deviation,
           min(x) AS low, max(x) AS high
    FROM logs GROUP BY category
    UNION ALL
    SELECT category, n_rounds + 1, n_amounts, count(*), avg(x), stddev_pop(x), min(x), max(x)
    FROM passes JOIN logs USING (category)
    WHERE low < high AND x BETWEEN low AND high AND abs(x - mean) <= 3 * deviation * (1 + 1e-12)
    GROUP BY category, n_rounds, n_amounts, n_kept HAVING count(*) < n_kept)
SELECT category, n_amounts, n_kept, n_rounds,
       exp(mean - 3 * deviation) AS lower_limit, exp(mean + 3 * deviation) AS upper_limit
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY category)"""
