"""Queries for investigating alerts: case grouping, prior activity, user history and shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    when,
)

from riskline.functions.clock import DAY, utc_date
from riskline.functions.fields import (
    has_device,
    is_failed,
    merge_reason_codes,
    nan_to_null,
)
from riskline.functions.rules import ALERT_THRESHOLD, BANDS, is_alert
from riskline.operators.nearby import with_range_aggregates
from riskline.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from riskline.operators.skew import skew_aware_join
from riskline.schemas import REQUIRED_FIELDS, SCORED_FIELDS
from riskline.sources.scratch import Scratch, reusable


def group_alerts_into_cases(alerts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's distinct alerts: consecutive alerts within `gap` of each other form one case."""
    spans = build_activity_spans(
        alerts.select(*SCORED_FIELDS).distinct(),
        gap,
        alerts=count("*"),
        max_risk_score=F.max("risk_score"),
        total_amount=F.sum(nan_to_null()),
        reason_texts=collect_set("risk_reasons"),
    )
    cases = merge_spans(
        spans,
        gap,
        alerts=F.sum("alerts"),
        max_risk_score=F.max("max_risk_score"),
        total_amount=F.sum("total_amount"),
        reasons=array_join(
            merge_reason_codes(array_distinct(flatten(collect_set("reason_texts")))),
            ",",
        ),
    )
    return cases.withColumnsRenamed(
        {"started_at": "opened_at", "ended_at": "last_alert_at"}
    )


def with_prior_activity(
    alerts: DataFrame, history: DataFrame, scratch: Scratch, lookback: int = DAY
) -> DataFrame:
    """Enrich each distinct alert with aggregates of its user's activity in `[event_time - lookback, event_time)`."""
    return with_range_aggregates(
        scratch.reusable(alerts.select(*REQUIRED_FIELDS).distinct()),
        history,
        offsets=(-lookback, -1),
        distinct={
            "prior_payments": col("transaction_id"),
            "prior_failed": when(is_failed(), col("transaction_id")),
            "prior_devices": col("device_id"),
            "prior_countries": col("country"),
        },
        extremes={
            "prior_max_score": (F.max, col("risk_score")),
            "previous_at": (F.max, col("event_time")),
        },
        scratch=scratch,
    )


def find_critical_users(alerts: DataFrame) -> DataFrame:
    """Return the users with an alert in the critical band, and the time of their first such alert."""
    critical_alerts = alerts.filter(is_alert(BANDS["critical"]))
    return critical_alerts.groupBy("user_id").agg(
        F.min("event_time").alias("first_critical_at")
    )


def get_critical_user_history(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct rows from both storage tiers for users with a critical alert."""
    user_history = skew_aware_join(
        history, reusable(find_critical_users(alerts)), ["user_id"]
    )
    return user_history.select(*SCORED_FIELDS, "first_critical_at", "tier").distinct()


def find_shared_devices(
    scored: DataFrame, min_users: int = 3, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Find devices used by at least `min_users` accounts. Duplicate rows do not affect the result.

    Most devices have one user, so the shared ones are found before any transaction id is shuffled.
    """
    with_device = scored.filter(has_device())
    shared_devices = reusable(
        with_device.groupBy("device_id", "user_id")
        .agg(
            bool_or(is_alert(threshold)).alias("alerted"),
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("users"),
            count_if("alerted").alias("alerted_users"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .filter(col("users") >= min_users)
    )
    device_payments = with_device.select(
        "device_id", "user_id", "transaction_id", "event_time"
    )
    device_payments = skew_aware_join(
        device_payments, shared_devices.select("device_id"), ["device_id"], "left_semi"
    )
    payment_counts = device_payments.groupBy("device_id").agg(
        count_distinct("transaction_id").alias("payments")
    )
    peak_daily_users = (
        device_payments.groupBy("device_id", utc_date("event_time"))
        .agg(count_distinct("user_id").alias("users"))
        .groupBy("device_id")
        .agg(F.max("users").alias("peak_daily_users"))
    )
    return (
        shared_devices.join(payment_counts, "device_id")
        .join(peak_daily_users, "device_id")
        .select(
            "device_id",
            "users",
            "payments",
            "alerted_users",
            "peak_daily_users",
            "first_seen_at",
            "last_seen_at",
        )
    )
