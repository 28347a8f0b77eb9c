"""DuckDB reference SQL for the queries in `investigation`."""

from riskline.plans.inputs_sql import (
    FAILED,
    HISTORY,
    AMOUNT_NAN_AS_NULL,
    PAYMENTS,
    REASONS,
    SCORED_COLUMNS,
    sessions,
)

ALERT_CASES = f"""
SELECT user_id, min(event_time) AS opened_at, max(event_time) AS last_alert_at, count(*) AS alerts,
    max(risk_score) AS max_risk_score, sum({AMOUNT_NAN_AS_NULL}) AS total_amount,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list({REASONS})))), ','), '') AS reasons
FROM ({sessions("SELECT DISTINCT * FROM fraud_alerts")}) GROUP BY user_id, session
"""

ALERT_CONTEXT = f"""
SELECT alert.*, count(DISTINCT prior.transaction_id) AS prior_payments,
    count(DISTINCT prior.transaction_id) FILTER ({FAILED}) AS prior_failed,
    count(DISTINCT device_id) AS prior_devices, count(DISTINCT country) AS prior_countries,
    max(risk_score) AS prior_max_score, max(prior.event_time) AS previous_at
FROM (SELECT DISTINCT transaction_id, user_id, event_time FROM fraud_alerts) alert
LEFT JOIN ({HISTORY}) prior ON prior.user_id = alert.user_id
    AND prior.event_time >= alert.event_time - INTERVAL 24 HOUR AND prior.event_time < alert.event_time
GROUP BY ALL
"""

ALERTED_USER_HISTORY = f"""
SELECT DISTINCT {SCORED_COLUMNS}, first_critical_at, tier
FROM ({HISTORY}) JOIN (
    SELECT user_id, min(event_time) AS first_critical_at FROM fraud_alerts WHERE risk_score >= 85 GROUP BY ALL
) USING (user_id)
"""

CONSECUTIVE_FAILURE_RUNS = f"""
WITH placed AS (
    SELECT *, row_number() OVER timeline AS place,
        lead(payment_status) OVER timeline AS next_status, lead(amount) OVER timeline AS next_amount
    FROM ({PAYMENTS}) WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, transaction_id)
), failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id ORDER BY place) AS run FROM placed WHERE {FAILED}
)
SELECT user_id, arg_min(transaction_id, place) AS first_transaction_id, min(event_time) AS started_at,
    max(event_time) AS ended_at, count(*) AS failures, count(DISTINCT merchant_id) AS merchants,
    arg_max_null(next_status, place) AS next_status, arg_max_null(next_amount, place) AS next_amount
FROM failed GROUP BY user_id, run HAVING failures >= 3
"""

COUNTRY_HOPS = f"""
SELECT transaction_id, user_id, event_time, lag(transaction_id) OVER timeline AS previous_transaction_id,
    lag(code) OVER timeline AS from_country, code AS to_country,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) AS gap_micros
FROM (SELECT *, upper(trim(country)) AS code FROM ({PAYMENTS}) WHERE regexp_full_match(country, ' *[A-Za-z]{{2}} *'))
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, transaction_id)
QUALIFY from_country <> to_country AND gap_micros <= 1800000000
"""

DUPLICATE_CHARGES = f"""
SELECT transaction_id, event_time, user_id, merchant_id, amount, currency,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER alike) AS gap_micros
FROM ({PAYMENTS})
WHERE payment_status = 'success' AND amount > 0 AND merchant_id IS NOT NULL AND currency IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, merchant_id, amount, currency ORDER BY event_time, transaction_id)
QUALIFY gap_micros <= 120000000
"""

UNMATCHED_REFUNDS = f"""
WITH paid AS (FROM ({PAYMENTS}) WHERE payment_status = 'success' AND merchant_id IS NOT NULL)
SELECT user_id, merchant_id, currency, count(*) AS refunds, sum(-amount) AS refunded_amount,
    min(event_time) AS first_refund_at, first_charge_at
FROM (SELECT *, min(event_time) FILTER (amount > 0) OVER (PARTITION BY user_id, merchant_id) first_charge_at FROM paid)
WHERE amount < 0 AND (first_charge_at <= event_time) IS NOT TRUE GROUP BY ALL
"""

LIMIT_PROBING = f"""
SELECT user_id, event_time::DATE AS event_date, amount_limit, count(*) AS payments, sum(amount) AS total_amount
FROM ({PAYMENTS}) JOIN (VALUES (285, 300), (475, 500), (1900, 2000)) limits(least_amount, amount_limit)
    ON amount >= least_amount AND amount < amount_limit
GROUP BY 1, 2, 3 HAVING payments >= 2
"""

MERCHANT_FAILURE_SPIKES = f"""
WITH hours AS (
    SELECT merchant_id, date_trunc('hour', event_time) AS hour_start, count(*) AS payments,
        count(*) FILTER ({FAILED}) AS failures
    FROM ({PAYMENTS}) WHERE merchant_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, (coalesce(sum(failures) OVER others, 0) + 1) / (coalesce(sum(payments) OVER others, 0) + 2) AS usual_rate,
    (failures - payments * usual_rate) / sqrt(payments * usual_rate * (1 - usual_rate)) AS deviations
FROM hours
WINDOW others AS (
    PARTITION BY merchant_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY failures >= 5 AND deviations >= 4
"""

SHARED_DEVICES = """
SELECT device_id, count(DISTINCT user_id) AS users, count(DISTINCT transaction_id) AS payments,
    count(DISTINCT user_id) FILTER (risk_score >= 75) AS alerted_users, max(daily_users) AS peak_daily_users,
    min(event_time) AS first_seen_at, max(event_time) AS last_seen_at
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY device_id, event_time::DATE) AS daily_users
    FROM scored_transactions WHERE device_id <> ''
) GROUP BY device_id HAVING users >= 3
"""

_DEVICE_GRAPH_CTES = """
users AS (SELECT DISTINCT user_id FROM raw_payments WHERE user_id IS NOT NULL),
uses AS (SELECT DISTINCT user_id, device_id FROM raw_payments WHERE user_id IS NOT NULL AND device_id <> ''),
links AS (SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM uses a JOIN uses b USING (device_id))
"""

FRAUD_RINGS = f"""
WITH RECURSIVE {_DEVICE_GRAPH_CTES}, reach AS (
    SELECT user_id, user_id AS origin FROM users
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (user_id) WHERE origin < neighbour
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY ALL
)
SELECT user_id, ring_id, ring_users, ring_devices FROM members JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device_id) AS ring_devices
    FROM members LEFT JOIN uses USING (user_id) GROUP BY ALL
) USING (ring_id)
"""

HOPS_TO_ALERTED_USER = f"""
WITH RECURSIVE {_DEVICE_GRAPH_CTES}, reach(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM users WHERE user_id IN (SELECT user_id FROM fraud_alerts WHERE risk_score >= 85)
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source) FROM reach JOIN links USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reach) GROUP BY neighbour
)
SELECT user_id, hops, nearest_source FROM users LEFT JOIN reach USING (user_id)
"""

RISK_PROPAGATION = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device_id FROM scored_transactions WHERE device_id <> ''
), users AS (
    SELECT user_id, count(DISTINCT nullif(device_id, '')) AS devices, avg((risk_score >= 75)::INT) AS own_risk
    FROM scored_transactions GROUP BY ALL
), spread AS (
    SELECT 0 AS step, user_id, own_risk, own_risk AS risk FROM users
    UNION ALL
    SELECT step + 1, user_id, own_risk, 0.5 * own_risk + 0.5 * avg(device_risk)
    FROM (SELECT *, avg(risk) OVER (PARTITION BY device_id) AS device_risk FROM spread JOIN uses USING (user_id))
    WHERE step < 10 GROUP BY step, user_id, own_risk
)
SELECT users.*, coalesce(risk, users.own_risk) AS propagated_risk
FROM users LEFT JOIN (FROM spread WHERE step = 10) USING (user_id)
"""
