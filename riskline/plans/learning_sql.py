"""DuckDB reference SQL for the queries in `learning` that do not train a model."""

from riskline.plans.inputs_sql import RULE_POINTS, REASONS, risk_band_sql
from riskline.plans.storage_sql import COMPACT_SCORED_TABLE

_WITH_REASONS = f"SELECT *, row_number() OVER () AS row_id, {REASONS} AS reasons FROM scored_transactions"
_RULE_HITS = f"SELECT *, unnest(reasons) AS reason_code FROM ({_WITH_REASONS})"
_LATEST_LABELS = """
SELECT transaction_id, last(is_fraud ORDER BY labeled_at, label_id) AS is_fraud, min(labeled_at) AS decided_at
FROM fraud_labels WHERE is_fraud IS NOT NULL GROUP BY ALL
"""
_LABELED_SCORES = f"""
FROM (
    SELECT transaction_id, max(risk_score) AS score, list_distinct(flatten(list(reasons))) AS reasons
    FROM ({_WITH_REASONS}) GROUP BY ALL
) LEFT JOIN ({_LATEST_LABELS}) USING (transaction_id)
"""

RULE_HITS_DAILY = f"""
SELECT event_date, reason_code, count(*) AS hits, count(*) FILTER (len(reasons) = 1) AS sole_hits,
    count(*) FILTER (risk_score >= 75) AS alert_hits, count(DISTINCT user_id) AS users,
    hits / any_value(date_rows) AS hit_share
FROM ({_RULE_HITS}) JOIN (
    SELECT event_time::DATE AS event_date, count(*) AS date_rows FROM scored_transactions GROUP BY ALL
) ON event_date = event_time::DATE
GROUP BY event_date, reason_code
"""

RULE_COOCCURRENCE = f"""
WITH hits AS MATERIALIZED (SELECT row_id, reason_code, count(*) OVER (PARTITION BY reason_code) AS n FROM ({_RULE_HITS}))
SELECT a.reason_code AS reason_a, b.reason_code AS reason_b, count(*) AS both_hits, a.n AS hits_a, b.n AS hits_b,
    both_hits / (a.n + b.n - both_hits) AS overlap,
    both_hits * (SELECT count(*) FROM scored_transactions) / (a.n * b.n) AS lift
FROM hits a JOIN hits b ON a.row_id = b.row_id AND a.reason_code < b.reason_code
GROUP BY 1, 2, 4, 5
"""

RULE_PRECISION = f"""
WITH judged AS ({_LABELED_SCORES})
SELECT reason_code, count(*) AS hits, count(*) FILTER (is_fraud) AS fraud_hits,
    count(*) FILTER (NOT is_fraud) AS honest_hits, count(*) FILTER (is_fraud AND len(reasons) = 1) AS sole_fraud_hits,
    fraud_hits / nullif(fraud_hits + honest_hits, 0) AS hit_precision,
    fraud_hits / nullif((SELECT count(*) FROM judged WHERE is_fraud), 0) AS fraud_recall
FROM (SELECT *, unnest(reasons) AS reason_code FROM judged) GROUP BY reason_code
"""

ALERT_THRESHOLD_SWEEP = f"""
SELECT threshold::INT AS threshold, count(*) FILTER (score >= threshold) AS alerts,
    count(*) FILTER (score >= threshold AND is_fraud) AS true_alerts,
    count(*) FILTER (score >= threshold AND NOT is_fraud) AS false_alerts,
    count(*) FILTER (score < threshold AND is_fraud) AS missed_frauds,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed_frauds, 0) AS alert_recall
FROM range(0, 101, 5) candidates(threshold) LEFT JOIN ({_LABELED_SCORES}) ON true
GROUP BY candidates.threshold
"""

BACKTEST_RULE_SETS = f"""
WITH summed AS (
    SELECT rule_set, any_value(risk_score) AS risk_score,
        coalesce(sum(weight) FILTER (list_contains(reasons, reason_code)), 0) AS points
    FROM ({_WITH_REASONS}), rule_weights GROUP BY rule_set, row_id
), rescored AS (
    SELECT *, greatest(0, least(100, round_even(points::DOUBLE, 0))) AS new_score FROM summed
)
SELECT rule_set, {risk_band_sql("new_score")} AS new_band, count(*) AS transactions,
    count(*) FILTER (new_score >= 75) AS alerts,
    count(*) FILTER (new_score >= 75 AND risk_score < 75) AS alerts_gained,
    count(*) FILTER (new_score < 75 AND risk_score >= 75) AS alerts_lost,
    avg(new_score) AS avg_new_score
FROM rescored GROUP BY 1, 2
"""

ALERT_REVIEW_BACKLOG = f"""
SELECT event_time::DATE AS event_date, count(*) AS alerts,
    count(*) FILTER (is_fraud) AS confirmed,
    count(*) FILTER (NOT is_fraud) AS dismissed,
    count(*) FILTER (is_fraud IS NULL AND is_labeled) AS undecided,
    count(*) FILTER (NOT is_labeled) AS untouched,
    avg(epoch_us(decided_at) - epoch_us(event_time)) / 3600000000 AS hours_to_verdict
FROM (
    SELECT transaction_id, min(event_time) AS event_time,
        transaction_id IN (SELECT transaction_id FROM fraud_labels) AS is_labeled
    FROM fraud_alerts GROUP BY transaction_id
) LEFT JOIN ({_LATEST_LABELS}) USING (transaction_id)
GROUP BY 1
"""

OVERTURNED_VERDICTS = f"""
SELECT label_source, count(*) AS verdicts,
    count(*) FILTER (given.is_fraud AND NOT final.is_fraud) AS false_accusations,
    count(*) FILTER (final.is_fraud AND NOT given.is_fraud) AS false_acquittals,
    (false_accusations + false_acquittals) / verdicts AS overturned_share
FROM fraud_labels given JOIN ({_LATEST_LABELS}) final USING (transaction_id)
WHERE given.is_fraud IS NOT NULL GROUP BY label_source
"""

DECISIVE_RULES = f"""
WITH raised AS (
    SELECT transaction_id, {REASONS} AS reasons FROM fraud_alerts
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY risk_score DESC, risk_reasons DESC) = 1
), hits AS (
    SELECT *, coalesce(({RULE_POINTS})[reason_code], 0) AS points,
        sum(points) OVER (PARTITION BY transaction_id) BETWEEN 75 AND 74 + points AS decides
    FROM (SELECT transaction_id, unnest(reasons) AS reason_code FROM raised)
)
SELECT reason_code, count(*) AS alerts, count(*) FILTER (decides) AS decided,
    count(*) FILTER (decides AND is_fraud) AS decided_frauds,
    count(*) FILTER (decides AND NOT is_fraud) AS decided_honest
FROM hits LEFT JOIN ({_LATEST_LABELS}) USING (transaction_id) GROUP BY reason_code
"""

FRAUD_LOSSES = f"""
WITH charges AS (
    FROM scored_transactions WHERE payment_status = 'success' AND isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY risk_score DESC, event_time DESC, amount DESC, currency DESC NULLS LAST
    ) = 1
)
SELECT event_time::DATE AS event_date, currency, count(*) AS frauds, sum(amount) AS fraud_amount,
    count(*) FILTER (missed) AS missed_frauds,
    coalesce(sum(amount) FILTER (missed), 0) AS missed_amount,
    count(*) FILTER (missed AND risk_score < 75) AS scored_too_low,
    count(*) FILTER (missed AND risk_score >= 75) AS alerts_lost
FROM (SELECT *, transaction_id NOT IN (SELECT transaction_id FROM fraud_alerts) AS missed FROM charges)
JOIN ({_LATEST_LABELS}) USING (transaction_id) WHERE is_fraud GROUP BY 1, 2
"""

MISSED_FRAUD_PATTERNS = f"""
WITH RECURSIVE judged AS (
    SELECT is_fraud, [
        'country=' || country, 'device_id=' || device_id, 'merchant_id=' || merchant_id,
        'payment_status=' || payment_status,
        CASE WHEN amount < 10 THEN 'amount<10' WHEN amount < 300 THEN 'amount<300' WHEN amount < 500 THEN 'amount<500'
            WHEN amount < 2000 THEN 'amount<2000' WHEN NOT isnan(amount) THEN 'amount>=2000' END
    ] || ['reason=' || code FOR code IN {REASONS}] AS traits
    FROM ({COMPACT_SCORED_TABLE}) JOIN ({_LATEST_LABELS}) USING (transaction_id) WHERE risk_score < 75
), subsets AS (
    SELECT is_fraud, traits, [unnest(traits)] AS chosen FROM judged
    UNION ALL
    SELECT is_fraud, traits, chosen || [unnest([trait FOR trait IN traits IF trait > chosen[-1]])] FROM subsets
), qualifying AS (
    SELECT chosen, count(*) AS payments, count(*) FILTER (is_fraud) AS frauds,
        (SELECT count(*) FROM judged WHERE is_fraud) AS missed
    FROM subsets WHERE chosen[1] IS NOT NULL GROUP BY chosen HAVING frauds >= 5 AND 5 * frauds >= 4 * payments
)
SELECT array_to_string(chosen, ',') AS pattern, payments, frauds, frauds / missed AS fraud_recall FROM qualifying whole
WHERE 100 * frauds >= missed AND NOT EXISTS (
    FROM qualifying part WHERE part.chosen <> whole.chosen AND list_has_all(whole.chosen, part.chosen)
)
"""
