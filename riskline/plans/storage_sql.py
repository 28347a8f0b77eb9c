"""Equivalent DuckDB SQL for the queries in `storage`."""

from riskline.plans.inputs_sql import (
    HISTORY,
    AMOUNT_NAN_AS_NULL,
    RULE_POINTS,
    REASONS,
    risk_band_sql,
    deduplicate_scores_sql,
    daily_metrics_sql,
)
from riskline.plans.scoring_sql import BACKFILL_SCORES

_COLD_ROWS = (
    "SELECT * FROM scored_transactions WHERE event_time::DATE < DATE '2025-03-03'"
)
_COLD_DATES = f"SELECT event_time::DATE FROM ({_COLD_ROWS})"

CREATE_AND_LOAD_TABLES = """
SELECT table_name, partition_date, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT 'scored_transactions' AS table_name, event_time::DATE AS partition_date, user_id FROM scored_transactions
    UNION ALL SELECT 'fraud_alerts', event_time::DATE, user_id FROM fraud_alerts
    UNION ALL SELECT 'user_daily_profiles', profile_date, user_id FROM user_daily_profiles
) GROUP BY ALL
"""

ARCHIVE_COLD_TRANSACTIONS = f"""
SELECT *, strftime(event_time, '%Y') AS year, strftime(event_time, '%m') AS month, strftime(event_time, '%d') AS day
FROM ({_COLD_ROWS})
"""

UPSERT_USER_DAILY_PROFILES = f"""
SELECT * FROM user_daily_profiles WHERE profile_date NOT IN ({_COLD_DATES})
UNION ALL
SELECT *, TIMESTAMPTZ '2025-04-01 02:00:00+00' FROM ({daily_metrics_sql(_COLD_ROWS)})
"""

NIGHTLY_ARCHIVE_AND_PROFILES = f"""
WITH archive AS (
    SELECT event_time::DATE AS event_date, count(*) AS archived_rows
    FROM ({_COLD_ROWS} UNION ALL SELECT * FROM archived_transactions WHERE event_time::DATE NOT IN ({_COLD_DATES}))
    GROUP BY ALL
), profiles AS (
    SELECT profile_date AS event_date, count(*) AS profile_rows,
        sum(total_transactions)::BIGINT AS transactions, sum(fraud_alert_count)::BIGINT AS alerts
    FROM ({UPSERT_USER_DAILY_PROFILES}) GROUP BY ALL
)
SELECT event_date, coalesce(archived_rows, 0) AS archived_rows, coalesce(profile_rows, 0) AS profile_rows,
    coalesce(transactions, 0) AS profiled_transactions, coalesce(alerts, 0) AS profiled_alerts,
    event_date IN ({_COLD_DATES}) AS replaced
FROM archive FULL JOIN profiles USING (event_date)
"""

REBUILD_PROFILES = daily_metrics_sql(HISTORY)

EXPIRE_HOT_DATES = (
    "SELECT * FROM scored_transactions WHERE event_time::DATE >= DATE '2025-03-02'"
)

COMPACT_SCORED_TABLE = deduplicate_scores_sql("FROM scored_transactions")

MERGE_BACKFILL_INTO_HOT = f"""
WITH fresh AS ({BACKFILL_SCORES})
SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM scored_transactions) THEN 'updated'
               ELSE 'inserted' END AS merge_action
FROM fresh
UNION ALL
SELECT *, 'kept' FROM scored_transactions ANTI JOIN fresh USING (transaction_id)
"""

VERIFY_ARCHIVE = f"""
SELECT event_time::DATE AS event_date,
    count(*) FILTER (kind = 'hot') AS hot_rows,
    count(*) FILTER (kind = 'archived') AS archived_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'extra') AS extra_rows,
    missing_rows = 0 AS safe_to_expire
FROM (
    SELECT event_time, 'hot' AS kind FROM scored_transactions
    UNION ALL SELECT event_time, 'archived' FROM archived_transactions
    UNION ALL SELECT event_time, 'missing' FROM (FROM scored_transactions EXCEPT ALL FROM archived_transactions)
    UNION ALL SELECT event_time, 'extra' FROM (FROM archived_transactions EXCEPT ALL FROM scored_transactions)
)
WHERE event_time::DATE IN ({_COLD_DATES})
GROUP BY event_date
"""

EXPIRE_VERIFIED_DATES = f"""
SELECT event_time::DATE AS event_date, count(*) AS transactions, event_date < DATE '2025-03-02' AS held_back
FROM scored_transactions GROUP BY event_date
HAVING NOT held_back OR event_date IN (SELECT event_date FROM ({VERIFY_ARCHIVE}) WHERE missing_rows > 0)
"""

RECONCILE_ALERTS = f"""
WITH due AS (
    SELECT transaction_id, count(*) AS n, min(event_time) AS earliest
    FROM ({HISTORY}) WHERE risk_score >= 75 GROUP BY ALL
), raised AS (
    SELECT transaction_id, count(*) AS n, min(event_time) AS earliest FROM fraud_alerts GROUP BY ALL
)
SELECT transaction_id,
    CASE WHEN raised.n IS NULL THEN 'missing_alert' WHEN due.n IS NULL THEN 'orphan_alert'
         WHEN raised.n > 1 THEN 'repeated_alert' END AS problem,
    coalesce(due.n, 0) AS scored_rows, coalesce(raised.n, 0) AS alert_rows,
    least(due.earliest, raised.earliest) AS event_time
FROM due FULL JOIN raised USING (transaction_id)
WHERE problem IS NOT NULL
"""

RESTORE_ARCHIVED_DATES = f"""
SELECT event_time::DATE AS event_date, count(*) AS transactions, tier = 'archive' AS restored
FROM ({HISTORY}) WHERE tier = 'hot' OR event_date BETWEEN DATE '2025-01-31' AND DATE '2025-04-01' GROUP BY ALL
"""

AUDIT_STORED_SCORES = f"""
SELECT event_time::DATE AS event_date, count(*) AS transactions,
    count(*) FILTER (NOT list_has_all(map_keys({RULE_POINTS}), reasons)) AS unknown_reasons,
    count(*) FILTER (risk_score <> least(100, coalesce(list_sum([({RULE_POINTS})[code] FOR code IN reasons]), 0)))
        AS wrong_scores,
    count(*) FILTER (risk_band <> {risk_band_sql("risk_score")}) AS wrong_bands,
    count(*) FILTER (
        ('new_country_with_nontrivial_amount' IN reasons) <> (country IS DISTINCT FROM 'VN' AND paid >= 300)
        OR ('new_device_with_nontrivial_amount' IN reasons) <> (coalesce(device_id, '') LIKE '%99' AND paid >= 300)
        OR ('international_payment_risk' IN reasons) <> (coalesce(is_international, false) AND paid >= 500)
    ) AS wrong_reasons
FROM (SELECT *, {REASONS} AS reasons, coalesce({AMOUNT_NAN_AS_NULL}, 0) AS paid FROM scored_transactions) GROUP BY 1
"""

ROLL_OUT_RULE_SET = f"""
WITH weights AS (FROM rule_weights WHERE rule_set = 'burst_first'),
tiers AS (
    SELECT *, {REASONS} AS reasons
    FROM (SELECT *, 'hot' AS store FROM scored_transactions UNION ALL SELECT *, 'archive' FROM archived_transactions)
), rescored AS (
    SELECT * REPLACE (if(EXISTS (FROM weights), least(100, greatest(0, round_even(points, 0))), risk_score)::BIGINT
        AS risk_score)
    FROM (SELECT *, (SELECT sum(weight) FROM weights WHERE reason_code IN reasons)::DOUBLE AS points FROM tiers)
), history AS (
    FROM rescored WHERE EXISTS (FROM weights)
        AND (store = 'hot' OR event_time::DATE NOT IN (SELECT event_time::DATE FROM scored_transactions))
), due AS (
    {deduplicate_scores_sql("FROM history ANTI JOIN fraud_alerts USING (transaction_id) WHERE risk_score >= 75")}
), stored AS (
    SELECT store, event_time::DATE AS event_date, risk_score AS score, (risk_score >= 75)::INT AS alerts FROM (
        SELECT store, event_time, risk_score FROM rescored
        UNION ALL SELECT 'alerts', event_time, risk_score FROM fraud_alerts
        UNION ALL SELECT 'alerts', event_time, risk_score FROM due
    )
    UNION ALL SELECT 'profiles', profile_date, max_risk_score, fraud_alert_count FROM ({daily_metrics_sql("FROM history")})
    UNION ALL SELECT 'profiles', profile_date, max_risk_score, fraud_alert_count FROM user_daily_profiles
    WHERE profile_date NOT IN (SELECT event_time::DATE FROM history)
)
SELECT store, event_date, count(*) AS row_count, sum(score)::BIGINT AS score_sum, sum(alerts)::BIGINT AS high_risk
FROM stored GROUP BY ALL
"""
