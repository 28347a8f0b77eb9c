"""Reports on the alert review backlog, label reliability and confirmed fraud losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, when

from riskline.functions.clock import HOUR, utc_date
from riskline.functions.fields import finite_or_null, is_successful
from riskline.functions.rules import ALERT_THRESHOLD, is_alert
from riskline.operators.skew import prefilter_by_keys
from riskline.operators.verdicts import LATEST_VERDICT, verdicts


def summarize_review_backlog(alerts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Count distinct alerts per date by review status, and compute the mean time to first verdict."""
    distinct_alerts_df = alerts_df.groupBy("transaction_id").agg(
        F.min("event_time").alias("event_time")
    )
    reviews_df = labels_df.groupBy("transaction_id").agg(
        expr(LATEST_VERDICT).alias("is_fraud"),
        expr("min(labeled_at) FILTER (WHERE is_fraud IS NOT NULL) AS decided_at"),
        count("*").alias("labels"),
    )
    agg_exprs = [
        "count(1) AS alerts",
        "count_if(is_fraud) AS confirmed",
        "count_if(NOT is_fraud) AS dismissed",
        "count_if(labels IS NOT NULL AND is_fraud IS NULL) AS undecided",
        "count_if(labels IS NULL) AS untouched",
        f"avg((unix_micros(decided_at) - unix_micros(event_time)) / {HOUR}) AS hours_to_verdict",
    ]
    return (
        distinct_alerts_df.join(reviews_df, "transaction_id", "left")
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(*map(expr, agg_exprs))
    )


def count_overturned_by_source(labels_df: DataFrame) -> DataFrame:
    """Count the verdicts from each label source that differ from the transaction's final verdict.

    Labels are pre-aggregated by transaction and source, so each window partition has only a few rows.
    """
    verdict_counts_df = (
        labels_df.filter("is_fraud IS NOT NULL")
        .groupBy("transaction_id", "label_source", "is_fraud")
        .agg(
            count("*").alias("verdicts"),
            F.max(struct("labeled_at", "label_id")).alias("latest"),
        )
        .withColumn(
            "final", expr("max_by(is_fraud, latest) OVER (PARTITION BY transaction_id)")
        )
    )
    agg_exprs = [
        "sum(verdicts) AS verdicts",
        "sum(IF(is_fraud AND NOT final, verdicts, 0)) AS false_accusations",
        "sum(IF(final AND NOT is_fraud, verdicts, 0)) AS false_acquittals",
        "sum(IF(is_fraud <> final, verdicts, 0)) / sum(verdicts) AS overturned_share",
    ]
    return verdict_counts_df.groupBy("label_source").agg(*map(expr, agg_exprs))


def compute_fraud_losses(
    scored_df: DataFrame,
    labels_df: DataFrame,
    alerts_df: DataFrame,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Aggregate successful charges confirmed as fraud by date and currency, breaking out those with no alert.

    Transactions are deduplicated to their highest-scoring row. A missed fraud counts as `scored_too_low` if it is
    below the threshold, or as `alerts_lost` if it reached the threshold but is missing from the alert table.
    """
    fraud_ids_df = verdicts(labels_df).filter("is_fraud").select("transaction_id")
    max_score_row = F.max(
        struct("risk_score", "event_time", "amount", "currency")
    ).alias("charge")
    charges_df = (
        prefilter_by_keys(
            scored_df.filter(is_successful() & (finite_or_null() > 0)), fraud_ids_df
        )
        .groupBy("transaction_id")
        .agg(max_score_row)
    )
    is_missed = isnull("alerted")
    return (
        charges_df.join(fraud_ids_df, "transaction_id")
        .join(
            alerts_df.selectExpr("transaction_id", "true AS alerted").distinct(),
            "transaction_id",
            "left",
        )
        .select("charge.*", "alerted")
        .groupBy(utc_date("event_time").alias("event_date"), "currency")
        .agg(
            count("*").alias("frauds"),
            F.sum("amount").alias("fraud_amount"),
            count_if(is_missed).alias("missed_frauds"),
            F.sum(when(is_missed, col("amount")).otherwise(0.0)).alias("missed_amount"),
            count_if(is_missed & ~is_alert(threshold)).alias("scored_too_low"),
            count_if(is_missed & is_alert(threshold)).alias("alerts_lost"),
        )
    )
