"""Equivalent DuckDB SQL for the final results of the queries in `streams`."""

from riskline.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    FAILED,
    FIXED_FLAGS,
    WATERMARKED_MESSAGES,
    AMOUNT_NAN_AS_NULL,
    SCORED_COLUMNS,
    VALID_RAW_PAYMENTS,
    batch_features_sql,
    deduplicate_scores_sql,
    daily_metrics_sql,
    scores,
    sessions,
)
from riskline.plans.scoring_sql import BACKFILL_SCORES

_HOURLY_SCORES = scores(batch_features_sql(ACCEPTED_MESSAGES, "batch_hour"))

STREAM_SCORE_PAYMENTS = f"SELECT {SCORED_COLUMNS} FROM ({_HOURLY_SCORES})"

STREAM_SCORE_RESTART = f"{STREAM_SCORE_PAYMENTS} WHERE risk_score >= 75"

_WITH_WINDOWS_AS_OF_BATCH = f"""
accepted JOIN (
    SELECT own.transaction_id, avg(seen.amount) AS avg_amount_30m,
        count(*) FILTER (seen.event_time >= own.event_time - INTERVAL 5 MINUTE) AS tx_count_5m,
        count(*) FILTER (seen.event_time >= own.event_time - INTERVAL 5 MINUTE AND seen.{FAILED}) AS failed_count_5m
    FROM accepted own JOIN accepted seen ON seen.user_id = own.user_id AND seen.batch_hour <= own.batch_hour
        AND seen.event_time BETWEEN own.event_time - INTERVAL 30 MINUTE AND own.event_time
    GROUP BY ALL
) USING (transaction_id)
"""
_FEATURES_AS_OF_BATCH = f"""
WITH accepted AS ({ACCEPTED_MESSAGES}) SELECT *, {FIXED_FLAGS} FROM {_WITH_WINDOWS_AS_OF_BATCH}
"""
STREAM_SCORE_EVENT_TIME = (
    f"SELECT {SCORED_COLUMNS} FROM ({scores(_FEATURES_AS_OF_BATCH)})"
)

_HISTORY_AS_OF_BATCH = f"""
WITH accepted AS ({ACCEPTED_MESSAGES.replace("date_trunc('hour',", "time_bucket(INTERVAL 15 MINUTE,")})
FROM {_WITH_WINDOWS_AS_OF_BATCH} LEFT JOIN (
    SELECT own.transaction_id,
        bool_and(own.country IS NOT NULL AND own.country IS DISTINCT FROM seen.country) AS is_new_country,
        bool_and(own.device_id IS NOT NULL AND own.device_id IS DISTINCT FROM seen.device_id) AS is_new_device
    FROM accepted own JOIN accepted seen
        ON seen.user_id = own.user_id AND seen.batch_hour <= own.batch_hour AND seen.event_time < own.event_time
    GROUP BY ALL
) USING (transaction_id)
"""
STREAM_SCORE_WITH_HISTORY = (
    f"SELECT {SCORED_COLUMNS} FROM ({scores(_HISTORY_AS_OF_BATCH)})"
)

HOT_TABLE_LIFECYCLE = f"""
WITH fresh AS ({BACKFILL_SCORES}),
streamed AS (FROM scored_transactions UNION ALL {STREAM_SCORE_PAYMENTS}),
compacted AS ({deduplicate_scores_sql("FROM fresh UNION ALL FROM streamed ANTI JOIN fresh USING (transaction_id)")}),
placed AS (
    SELECT *, event_time::DATE AS event_date, event_date >= '2025-04-01' AS hot, event_date < '2025-04-02' AS archived
    FROM compacted
)
SELECT event_date, count(*) FILTER (hot) AS hot_rows, count(*) FILTER (archived) AS archived_rows,
    sum(if(hot, risk_score, 0))::BIGINT AS hot_score_sum,
    sum(if(archived, risk_score, 0))::BIGINT AS archived_score_sum,
    count(DISTINCT user_id) FILTER (archived) AS profile_rows, archived_rows AS profiled_transactions,
    count(*) FILTER (archived AND risk_score >= 75) AS profiled_alerts
FROM placed GROUP BY event_date
"""

STREAM_BATCH_COUNTS = f"""
SELECT date_trunc('hour', message.received_at) AS batch_hour, count(*) AS received,
    count(*) FILTER (judged.late IS NULL) AS invalid,
    count(*) FILTER (judged.late) AS late,
    count(*) FILTER (NOT judged.late AND risk_score IS NULL) AS repeated,
    count(risk_score) AS scored,
    count(*) FILTER (risk_score >= 75) AS alerts
FROM payment_messages message
LEFT JOIN ({WATERMARKED_MESSAGES}) judged USING (message_id)
LEFT JOIN ({_HOURLY_SCORES}) USING (message_id)
GROUP BY 1
"""

STREAM_DEDUP_BOUNDED = f"""
WITH RECURSIVE timely AS (FROM ({WATERMARKED_MESSAGES}) WHERE NOT late), emitted AS (
    FROM ({ACCEPTED_MESSAGES})
    UNION ALL
    SELECT again.* FROM emitted JOIN timely again ON again.transaction_id = emitted.transaction_id
        AND emitted.event_time + INTERVAL 10 MINUTE <= again.watermark
    QUALIFY row_number() OVER (PARTITION BY again.transaction_id ORDER BY again.batch_hour, again.message_id) = 1
)
SELECT message_id, transaction_id, user_id, event_time, amount, batch_hour FROM emitted
"""

LAND_RAW_MESSAGES = """
SELECT message_id, topic_partition, log_offset, received_at, received_at::DATE AS received_date,
    octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM payment_messages
"""

STREAM_START_AT_LATEST = """
SELECT topic_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) FILTER (received_at < TIMESTAMPTZ '2025-04-02 00:00:00+00') AS before_stop,
    count(*) FILTER (received_at >= TIMESTAMPTZ '2025-04-02 00:00:00+00') AS after_restart
FROM payment_messages WHERE received_at >= TIMESTAMPTZ '2025-04-01 22:00:00+00' GROUP BY ALL
"""

STREAM_RISK_WINDOWS = """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, country, count(*) AS transactions,
    count(*) FILTER (risk_score >= 75) AS high_risk, 100 * high_risk / transactions AS high_risk_rate,
    avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM scored_transactions GROUP BY 1, 2
"""

STREAM_PROFILE_UPSERT = daily_metrics_sql("FROM scored_transactions")

STREAM_VELOCITY_WINDOWS = f"""
SELECT user_id, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
    count(DISTINCT transaction_id) AS payments, count(DISTINCT transaction_id) FILTER ({FAILED}) AS failed_payments
FROM (SELECT *, unnest(range(5)) AS back FROM ({VALID_RAW_PAYMENTS}))
GROUP BY 1, 2 HAVING payments >= 6 OR failed_payments >= 3
"""

STREAM_USER_SESSIONS = f"""
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS transactions,
    count(*) FILTER ({FAILED}) AS failures, max(risk_score) AS max_risk_score, sum({AMOUNT_NAN_AS_NULL}) AS total_amount
FROM ({sessions("FROM scored_transactions")}) GROUP BY user_id, session
"""

STREAM_DEVICE_REGISTRY = f"""
SELECT user_id, device_id, min(event_time) AS first_seen_at, max(event_time) AS last_seen_at,
    first(transaction_id ORDER BY event_time, ingest_id) AS first_transaction_id,
    first(country ORDER BY event_time, ingest_id) AS first_country,
    bool_or(payment_status IS NOT DISTINCT FROM 'success') AS ever_succeeded
FROM ({VALID_RAW_PAYMENTS}) WHERE device_id <> '' GROUP BY user_id, device_id
"""

STREAM_ALERT_FOLLOWUPS = f"""
SELECT alert.*, count(DISTINCT paid.transaction_id) AS followups, min(paid.event_time) AS first_followup_at,
    max({AMOUNT_NAN_AS_NULL}) AS max_followup_amount
FROM (SELECT DISTINCT transaction_id, user_id, event_time FROM fraud_alerts) alert
LEFT JOIN (FROM scored_transactions WHERE payment_status = 'success') paid ON paid.user_id = alert.user_id
    AND paid.event_time > alert.event_time AND paid.event_time <= alert.event_time + INTERVAL 5 MINUTE
GROUP BY ALL
"""
