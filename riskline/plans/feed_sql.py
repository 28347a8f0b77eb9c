"""DuckDB reference SQL for the queries in `feed`."""

from riskline.plans.inputs_sql import (
    WATERMARKED_MESSAGES,
    MESSAGE_OBJECTS,
    PAYMENT_COLUMNS,
    PAYMENTS,
    VALID_RAW_PAYMENTS,
    VALID_MESSAGES,
)

_FIELDS = [name.strip() for name in PAYMENT_COLUMNS.split(",")]

DECODE_MESSAGES = f"SELECT message_id, {PAYMENT_COLUMNS} FROM ({VALID_MESSAGES})"

QUARANTINE_MESSAGES = rf"""
SELECT message_id, topic_partition, log_offset, received_at,
    CASE WHEN payload IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
         WHEN body IS NULL THEN 'malformed'
         WHEN (body->>'transaction_id') IS NULL THEN 'no_transaction_id'
         WHEN (body->>'user_id') IS NULL THEN 'no_user_id'
         WHEN (body->>'event_time') IS NULL THEN 'no_event_time'
         ELSE 'bad_event_time' END AS reason
FROM ({MESSAGE_OBJECTS}) ANTI JOIN ({VALID_MESSAGES}) USING (message_id)
"""

LATE_MESSAGES = f"""
SELECT message_id, transaction_id, user_id, event_time, batch_hour, watermark FROM ({WATERMARKED_MESSAGES}) WHERE late
"""

WATERMARK_DELAY_SWEEP = f"""
WITH clocked AS (
    SELECT transaction_id, event_time, max(event_time) OVER (
        ORDER BY date_trunc('minute', received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS clock
    FROM ({VALID_MESSAGES})
), judged AS (
    SELECT *, coalesce(event_time <= clock - to_minutes(delay_minutes), false) AS late
    FROM (VALUES (1), (5), (10), (30), (60), (180)) delays(delay_minutes) LEFT JOIN clocked ON true
)
SELECT delay_minutes, count(transaction_id) AS valid_messages, count(*) FILTER (late) AS late_messages,
    count(DISTINCT transaction_id) - count(DISTINCT transaction_id) FILTER (NOT late) AS lost_payments
FROM judged GROUP BY ALL
"""

OFFSET_GAPS = """
SELECT topic_partition,
    lag(log_offset) OVER log + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - lag(log_offset) OVER log - 1 AS missing_count,
    lag(received_at) OVER log AS received_before,
    received_at AS received_after
FROM payment_messages
WINDOW log AS (PARTITION BY topic_partition ORDER BY log_offset, message_id)
QUALIFY missing_count > 0
"""

MESSAGE_FIELD_CENSUS = f"""
WITH objects AS (SELECT message_id, received_at, body FROM ({MESSAGE_OBJECTS}) WHERE body IS NOT NULL),
fields AS (
    SELECT message_id, received_at, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM objects
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    field_name IN {_FIELDS} AS declared,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) / (SELECT count(*) FROM objects) AS share,
    min(received_at) AS first_received_at
FROM fields GROUP BY 1, 2, 3
"""

CLEAN_PAYMENTS = PAYMENTS

_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{field}]) > 1 THEN '{field}' END"
    for field in _FIELDS[1:]
)
CONFLICTING_RESENDS = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT ({PAYMENT_COLUMNS})) AS versions,
    concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({VALID_RAW_PAYMENTS}) GROUP BY transaction_id HAVING versions > 1
"""

ARRIVAL_DELAYS = """
SELECT ingested_at::DATE AS ingested_date, count(*) AS row_count,
    count(*) FILTER (ingested_at < event_time) AS ahead,
    count(*) FILTER (ingested_at < event_time + INTERVAL 10 MINUTE) - ahead AS timely,
    count(*) FILTER (ingested_at < event_time + INTERVAL 1 HOUR) - ahead - timely AS within_hour,
    count(*) FILTER (ingested_at < event_time + INTERVAL 24 HOUR) - ahead - timely - within_hour AS within_day,
    count(*) FILTER (ingested_at >= event_time + INTERVAL 24 HOUR) AS later,
    greatest(max(epoch_us(event_time) - epoch_us(ingested_at)), 0) AS greatest_lead_micros
FROM raw_payments WHERE event_time IS NOT NULL GROUP BY 1
"""

_INVALID_CONDITIONS = {
    "event_time": "false",
    "amount": "NOT isfinite(amount)",
    "is_international": "false",
}
PAYMENT_FIELD_QUALITY = " UNION ALL ".join(f"""
    SELECT ingested_at::DATE AS ingested_date, '{field}' AS field_name, count(*) AS row_count,
        count(*) - count({field}) AS missing,
        count(*) FILTER ({_INVALID_CONDITIONS.get(field, f"regexp_matches({field}, '^$|^ | $')")}) AS unusable
    FROM raw_payments GROUP BY 1
    """ for field in _FIELDS)

TOPIC_THROUGHPUT = """
SELECT date_trunc('hour', minute) AS hour_start, count(*) AS messages,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes, count(DISTINCT minute) AS active_minutes,
    max(in_minute) AS peak_per_minute, max(in_partition) AS partition_peak_per_minute
FROM (
    SELECT date_trunc('minute', received_at) AS minute, octet_length(payload) AS bytes,
        count(*) OVER (PARTITION BY minute) AS in_minute,
        count(*) OVER (PARTITION BY minute, topic_partition) AS in_partition
    FROM payment_messages
) GROUP BY 1
"""
