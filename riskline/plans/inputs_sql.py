"""Shared DuckDB SQL fragments. Input tables must be registered as views and the time zone must be UTC.

The SQL favours readability over scalability and imports no constants from the Spark code it validates.
"""

from __future__ import annotations

PAYMENT_COLUMNS = """transaction_id, event_time, user_id, device_id, country, merchant_id, amount, currency,
    payment_status, is_international"""
SCORED_COLUMNS = f"{PAYMENT_COLUMNS}, risk_score, risk_band, risk_reasons"

AMOUNT_NAN_AS_NULL = "CASE WHEN NOT isnan(amount) THEN amount END"
FAILED = "payment_status IS NOT DISTINCT FROM 'failed'"
REASONS = """CASE WHEN NOT json_valid(risk_reasons) THEN []
    WHEN json_structure(risk_reasons) = '["VARCHAR"]' AND 'NULL' NOT IN json_type(risk_reasons, '$[*]')
        THEN list_distinct(from_json(risk_reasons, '["VARCHAR"]'))
    ELSE [] END"""
RULE_POINTS = """MAP {'amount_spike_vs_user_baseline': 30, 'high_transaction_amount': 20, 'high_velocity_transactions': 25,
    'failed_payment_burst': 20, 'new_country_with_nontrivial_amount': 15, 'new_device_with_nontrivial_amount': 10,
    'international_payment_risk': 10}"""

VALID_RAW_PAYMENTS = f"""
SELECT * REPLACE ({AMOUNT_NAN_AS_NULL} AS amount) FROM raw_payments
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
"""

PAYMENTS = f"""
SELECT ingest_id, {PAYMENT_COLUMNS}, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM ({VALID_RAW_PAYMENTS})
QUALIFY ingest_id = min(ingest_id) OVER (PARTITION BY transaction_id)
"""

HISTORY = """
SELECT *, 'hot' AS tier FROM scored_transactions
UNION ALL
SELECT *, 'archive' FROM archived_transactions
WHERE event_time::DATE NOT IN (SELECT event_time::DATE FROM scored_transactions)
"""

CURRENT_PROFILES = """
SELECT * FROM user_daily_profiles QUALIFY created_at = max(created_at) OVER (PARTITION BY user_id, profile_date)
"""

MESSAGE_OBJECTS = """
SELECT *, CASE WHEN NOT json_valid(text) THEN NULL WHEN json_type(text) = 'OBJECT' THEN text::JSON END AS body
FROM (SELECT *, try(decode(payload)) AS text FROM payment_messages)
"""

DECODED_MESSAGES = rf"""
SELECT message_id, received_at, date_trunc('hour', received_at) AS batch_hour,
    body->>'transaction_id' AS transaction_id,
    CASE WHEN regexp_matches(body->>'event_time', '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d[.\d]*(Z|[+-][\d:]+)?$')
        THEN try_cast(body->>'event_time' AS TIMESTAMPTZ) END AS event_time,
    body->>'user_id' AS user_id,
    body->>'device_id' AS device_id,
    body->>'country' AS country,
    body->>'merchant_id' AS merchant_id,
    CASE WHEN regexp_full_match(body->>'amount', '[ \d.eE+-]+') THEN try_cast(body->>'amount' AS DOUBLE) END AS amount,
    body->>'currency' AS currency,
    body->>'payment_status' AS payment_status,
    (body->>'is_international') = 'true' AS is_international
FROM ({MESSAGE_OBJECTS})
"""

VALID_MESSAGES = f"""
SELECT * FROM ({DECODED_MESSAGES})
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
"""

WATERMARKED_MESSAGES = f"""
SELECT *, coalesce(event_time <= watermark, false) AS late
FROM (
    SELECT *, max(event_time) OVER earlier - INTERVAL 10 MINUTE AS watermark
    FROM ({VALID_MESSAGES})
    WINDOW earlier AS (ORDER BY batch_hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
)
"""

ACCEPTED_MESSAGES = f"""
SELECT * FROM ({WATERMARKED_MESSAGES}) WHERE NOT late
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_hour, message_id) = 1
"""

FIXED_FLAGS = "country IS DISTINCT FROM 'VN' AS is_new_country, coalesce(device_id LIKE '%99', false) AS is_new_device"

TRAILING_ACTIVITY = f"""
    avg(amount) OVER (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 30 MINUTE PRECEDING) AS avg_amount_30m,
    count(*) OVER (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 5 MINUTE PRECEDING) AS tx_count_5m,
    count(*) FILTER ({FAILED})
        OVER (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 5 MINUTE PRECEDING) AS failed_count_5m
"""


def batch_features_sql(payments_sql: str, batch_key: str) -> str:
    """Build SQL that adds the rule features to each payment, partitioning by user and `batch_key`."""
    return f"""
    SELECT *, {FIXED_FLAGS},
        avg(amount) OVER same AS avg_amount_30m,
        count(*) OVER same AS tx_count_5m,
        count(*) FILTER ({FAILED}) OVER same AS failed_count_5m
    FROM ({payments_sql}) WINDOW same AS (PARTITION BY user_id, {batch_key})
    """


def scores(features_sql: str) -> str:
    """Build SQL that adds the risk score, band and reasons to rows containing the rule features."""
    return f"""
    SELECT *, least(100, coalesce(list_sum([hit[2] FOR hit IN hits]), 0))::BIGINT AS risk_score,
        {risk_band_sql("risk_score")} AS risk_band,
        '[' || coalesce(list_aggregate(['"' || hit[1] || '"' FOR hit IN hits], 'string_agg', ', '), '') || ']'
            AS risk_reasons
    FROM (
        SELECT *, [hit FOR hit IN [
            CASE WHEN avg_amount_30m > 0 AND amount > 3 * avg_amount_30m THEN ('amount_spike_vs_user_baseline', 30)
                 WHEN amount >= 2000 THEN ('high_transaction_amount', 20) END,
            CASE WHEN tx_count_5m >= 6 THEN ('high_velocity_transactions', 25) END,
            CASE WHEN failed_count_5m >= 3 THEN ('failed_payment_burst', 20) END,
            CASE WHEN is_new_country AND amount >= 300 THEN ('new_country_with_nontrivial_amount', 15) END,
            CASE WHEN is_new_device AND amount >= 300 THEN ('new_device_with_nontrivial_amount', 10) END,
            CASE WHEN is_international AND amount >= 500 THEN ('international_payment_risk', 10) END
        ] IF hit IS NOT NULL] AS hits
        FROM ({features_sql})
    )
    """


def risk_band_sql(score_expr: str) -> str:
    """Build a CASE expression that maps a score to its risk band."""
    return f"""CASE WHEN {score_expr} >= 85 THEN 'critical' WHEN {score_expr} >= 70 THEN 'high'
        WHEN {score_expr} >= 40 THEN 'medium' ELSE 'low' END"""


def daily_metrics_sql(scored_sql: str) -> str:
    """Build SQL that aggregates scored rows by date and user."""
    return f"""
    SELECT event_time::DATE AS profile_date, user_id,
        count(*) AS total_transactions,
        sum({AMOUNT_NAN_AS_NULL}) AS total_amount,
        avg({AMOUNT_NAN_AS_NULL}) AS avg_amount,
        max(risk_score) AS max_risk_score,
        count(*) FILTER (risk_score >= 75) AS fraud_alert_count,
        string_agg(DISTINCT country, ',' ORDER BY country) AS countries_used
    FROM ({scored_sql}) GROUP BY ALL
    """


def sessions(events_sql: str) -> str:
    """Build SQL that adds a per-user `session` number, incremented after each gap of more than 30 minutes."""
    return f"""
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session
    FROM (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
            AS opens
        FROM ({events_sql})
    )
    """


def deduplicate_scores_sql(scored_sql: str) -> str:
    """Build SQL that keeps the top-scoring row per transaction, breaking ties on the other columns ascending."""
    return f"""
    SELECT * FROM ({scored_sql}) QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY risk_score DESC, {PAYMENT_COLUMNS}, risk_band, risk_reasons
    ) = 1
    """
