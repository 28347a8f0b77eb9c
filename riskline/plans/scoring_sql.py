"""Equivalent DuckDB SQL for the queries in `scoring`."""

from riskline.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    CURRENT_PROFILES,
    FIXED_FLAGS,
    WATERMARKED_MESSAGES,
    PAYMENTS,
    SCORED_COLUMNS,
    TRAILING_ACTIVITY,
    VALID_MESSAGES,
    batch_features_sql,
    daily_metrics_sql,
    scores,
)

_DAILY_FEATURES = batch_features_sql(PAYMENTS, "event_time::DATE")

BACKFILL_SCORES = f"SELECT {SCORED_COLUMNS} FROM ({scores(_DAILY_FEATURES)})"

BATCH_USER_FEATURES = f"""
SELECT transaction_id, user_id, event_time::DATE AS batch_date,
    avg_amount_30m, tx_count_5m, failed_count_5m, is_new_country, is_new_device
FROM ({_DAILY_FEATURES})
"""

TRAILING_WINDOW_FEATURES = (
    f"SELECT transaction_id, user_id, event_time, {TRAILING_ACTIVITY} FROM ({PAYMENTS})"
)

_WITH_HISTORY = f"""
SELECT *,
    count(*) OVER history AS prior_payments,
    count(DISTINCT country) OVER history AS known_countries,
    count(DISTINCT device_id) OVER history AS known_devices,
    prior_payments > 0 AND country IS NOT NULL
        AND event_time = min(event_time) OVER (PARTITION BY user_id, country) AS is_new_country,
    prior_payments > 0 AND device_id IS NOT NULL
        AND event_time = min(event_time) OVER (PARTITION BY user_id, device_id) AS is_new_device
FROM ({PAYMENTS})
WINDOW history AS (
    PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

FIRST_SEEN_FLAGS = f"""
SELECT transaction_id, user_id, event_time, prior_payments, known_countries, known_devices,
    is_new_country, is_new_device
FROM ({_WITH_HISTORY})
"""

SCORE_EVENT_TIME = f"""
SELECT {SCORED_COLUMNS} FROM ({scores(f"SELECT *, {FIXED_FLAGS}, {TRAILING_ACTIVITY} FROM ({PAYMENTS})")})
"""

SCORE_WITH_HISTORY = f"""
SELECT transaction_id, user_id, event_time, amount, risk_score, risk_band, risk_reasons
FROM ({scores(f"SELECT *, {TRAILING_ACTIVITY} FROM ({_WITH_HISTORY})")})
"""

COMPARE_FEATURE_MODES = f"""
SELECT b.risk_band AS batch_band, w.risk_band AS window_band, count(*) AS payments,
    count(*) FILTER (b.risk_score < 75 AND w.risk_score >= 75) AS alerts_gained,
    count(*) FILTER (b.risk_score >= 75 AND w.risk_score < 75) AS alerts_lost,
    avg(w.risk_score - b.risk_score) AS avg_score_change
FROM ({BACKFILL_SCORES}) b JOIN ({SCORE_EVENT_TIME}) w USING (transaction_id)
GROUP BY ALL
"""

_ACCEPTED_AND_LATE_MESSAGES = f"""
FROM ({ACCEPTED_MESSAGES})
UNION ALL
FROM ({WATERMARKED_MESSAGES}) ANTI JOIN ({ACCEPTED_MESSAGES}) USING (transaction_id)
QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
"""
RECOVER_LATE_PAYMENTS = f"""
SELECT {SCORED_COLUMNS} FROM ({scores(batch_features_sql(_ACCEPTED_AND_LATE_MESSAGES, "date_trunc('hour', event_time)"))}) WHERE late
"""

_FIRST_MESSAGES = f"FROM ({VALID_MESSAGES}) QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)"
REPLAY_TOPIC_TO_PROFILES = daily_metrics_sql(
    scores(batch_features_sql(_FIRST_MESSAGES, "event_time::DATE"))
)

PROFILE_ROLLING_FEATURES = f"""
SELECT user_id, profile_date,
    (sum(total_transactions) OVER days_7)::BIGINT AS transactions_7d,
    (sum(total_transactions) OVER days_30)::BIGINT AS transactions_30d,
    sum(CASE WHEN NOT isnan(total_amount) THEN total_amount END) OVER days_30 AS amount_30d,
    (sum(fraud_alert_count) OVER days_30)::BIGINT AS alerts_30d,
    max(max_risk_score) OVER days_30 AS max_risk_30d,
    len(list_distinct(string_split(concat(',', string_agg(countries_used, ',') OVER days_30), ','))) - 1
        AS countries_30d,
    (profile_date - lag(profile_date) OVER (PARTITION BY user_id ORDER BY profile_date))::INT AS days_since_previous
FROM ({CURRENT_PROFILES})
WINDOW days_7 AS (PARTITION BY user_id ORDER BY profile_date RANGE INTERVAL 6 DAY PRECEDING),
    days_30 AS (PARTITION BY user_id ORDER BY profile_date RANGE INTERVAL 29 DAY PRECEDING)
"""

PAYMENT_PROFILE_BASELINE = f"""
SELECT transaction_id, payment.user_id, amount, profile_date AS baseline_date,
    CASE WHEN NOT isnan(avg_amount) THEN avg_amount END AS baseline_amount,
    coalesce(baseline_amount > 0 AND amount > 3 * baseline_amount, false) AS is_spike,
    coalesce(NOT list_contains(string_split(countries_used, ','), country), false) AS is_other_country
FROM ({PAYMENTS}) payment ASOF LEFT JOIN ({CURRENT_PROFILES}) profile
    ON payment.user_id = profile.user_id AND payment.event_time::DATE > profile.profile_date
"""

SPIKE_FREE_BASELINE = f"""
WITH RECURSIVE amounts AS (
    SELECT user_id, (round(try_cast(amount::VARCHAR AS DECIMAL(38, 18)), 2) * 100)::HUGEINT AS cents
    FROM ({PAYMENTS}) WHERE isfinite(amount)
), remaining AS (
    SELECT user_id, list(cents) AS kept, 0 AS removals FROM amounts WHERE cents > 0 GROUP BY user_id
    UNION ALL
    SELECT user_id, [cents FOR cents IN kept IF cents * size <= 3 * total], removals + 1
    FROM (SELECT *, len(kept) AS size, list_sum(kept) AS total FROM remaining)
    WHERE list_max(kept) * size > 3 * total
)
SELECT user_id, max(len(kept)) AS payments,
    arg_min(list_avg(kept), removals) / 100 AS plain_mean,
    arg_max(list_avg(kept), removals) / 100 AS baseline,
    max(len(kept)) - min(len(kept)) AS spikes,
    max(removals) AS rounds
FROM remaining GROUP BY user_id
"""
