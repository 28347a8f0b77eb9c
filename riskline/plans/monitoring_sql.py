"""DuckDB reference SQL for the exact (non-approximate) queries in `monitoring`."""

from riskline.plans.inputs_sql import FAILED, HISTORY, AMOUNT_NAN_AS_NULL

_NEWEST_FIRST = "ORDER BY event_time DESC, transaction_id, risk_score DESC"
_DISPLAY_COLUMNS = (
    "event_time, user_id, country, amount, payment_status, risk_score, risk_band"
)
_RECENT_ROWS = f"""
SELECT * FROM scored_transactions WHERE event_time >= TIMESTAMPTZ '2025-03-31 20:00:00+00' {_NEWEST_FIRST} LIMIT 50000
"""

DASHBOARD_REFRESH = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (risk_score >= 75) AS high_risk,
    100 * high_risk / greatest(total_transactions, 1) AS high_risk_rate, avg(risk_score) AS avg_risk_score
FROM ({_RECENT_ROWS})
"""

RECENT_TRANSACTIONS = f"SELECT {_DISPLAY_COLUMNS} FROM ({_RECENT_ROWS})"

RISK_BAND_HISTOGRAM = (
    f"SELECT risk_band, count(*) AS transactions FROM ({_RECENT_ROWS}) GROUP BY ALL"
)

TOP_RISK_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY avg(risk_score) DESC, country))::INT AS place, country,
    avg(risk_score) AS avg_risk_score
FROM ({_RECENT_ROWS}) WHERE country IS NOT NULL GROUP BY country QUALIFY place <= 10
"""

RECENT_HIGH_RISK = f"SELECT {_DISPLAY_COLUMNS} FROM ({_RECENT_ROWS}) WHERE risk_score >= 75 {_NEWEST_FIRST} LIMIT 100"

TOP_RISKY_USERS = f"""
SELECT (row_number() OVER (ORDER BY alerts DESC, max_risk_score DESC, user_id))::INT AS place, *
FROM (
    SELECT user_id, count(*) AS transactions, count(*) FILTER (risk_score >= 75) AS alerts,
        coalesce(sum({AMOUNT_NAN_AS_NULL}) FILTER (risk_score >= 75), 0) AS alert_amount,
        max(risk_score) AS max_risk_score, avg(risk_score) AS avg_risk_score,
        max(event_time) FILTER (risk_score >= 75) AS last_alert_at
    FROM scored_transactions GROUP BY user_id HAVING alerts > 0
) QUALIFY place <= 100
"""

MERCHANT_RISK_RANKING = f"""
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY alerts DESC, transactions, merchant_id))::INT AS place,
    * EXCLUDE (event_date)
FROM (
    SELECT event_time::DATE AS event_date, merchant_id, count(*) AS transactions,
        count(*) FILTER (risk_score >= 75) AS alerts,
        count(DISTINCT user_id) FILTER (risk_score >= 75) AS alerted_users,
        count(*) FILTER ({FAILED}) / count(*) AS failed_share, avg(risk_score) AS avg_risk_score
    FROM scored_transactions WHERE merchant_id IS NOT NULL GROUP BY 1, 2 HAVING alerts > 0
) QUALIFY place <= 10
"""

HOURLY_RISK_TREND = """
SELECT *, 100 * sum(high_risk) OVER prior / sum(transactions) OVER prior AS prior_24h_rate
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS transactions, count(DISTINCT user_id) AS users,
        count(*) FILTER (risk_score >= 75) AS high_risk, 100 * high_risk / transactions AS high_risk_rate,
        avg(risk_score) AS avg_risk_score
    FROM scored_transactions GROUP BY 1
)
WINDOW prior AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""

SCORE_DRIFT = """
WITH counts AS (
    SELECT event_time::DATE AS event_date, risk_band, count(*) AS n FROM scored_transactions
    WHERE risk_band IN ('low', 'medium', 'high', 'critical') GROUP BY ALL
), cells AS (
    SELECT event_date,
        (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.risk_band = band AND c.event_date = d.event_date) AS own,
        (SELECT coalesce(sum(n), 0) FROM counts c
         WHERE c.risk_band = band AND c.event_date BETWEEN d.event_date - 7 AND d.event_date - 1) AS earlier
    FROM (SELECT DISTINCT event_date, unnest(['low', 'medium', 'high', 'critical']) AS band FROM counts) d
), shares AS (
    SELECT *, (own + 1) / (sum(own) OVER same + 4) AS p, (earlier + 1) / (sum(earlier) OVER same + 4) AS q
    FROM cells WINDOW same AS (PARTITION BY event_date)
)
SELECT event_date, sum(own)::BIGINT AS transactions, sum(earlier)::BIGINT AS baseline_transactions,
    CASE WHEN baseline_transactions > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index
FROM shares GROUP BY event_date
"""

MONTHLY_RISK_SUMMARY = f"""
SELECT (3 - grouping(month_start) - grouping(country) - grouping(risk_band))::INT AS depth,
    month_start, country, risk_band, count(*) AS transactions, count(DISTINCT user_id) AS users,
    count(*) FILTER (risk_score >= 75) AS alerts, sum({AMOUNT_NAN_AS_NULL}) AS total_amount
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM ({HISTORY}))
GROUP BY ROLLUP (month_start, country, risk_band) HAVING transactions > 0
"""
