"""Risk reports over scored payments. Duplicate rows are counted unless a report states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    trunc,
    when,
)

from riskline.functions.clock import DAY, HOUR, period_start, utc_date
from riskline.functions.fields import is_failed, percentage, nan_to_null
from riskline.functions.rules import ALERT_THRESHOLD, BANDS, is_alert
from riskline.operators.periods import explode_periods
from riskline.operators.ranking import get_top_n


def rank_riskiest_users(
    scored_df: DataFrame, top_n: int = 100, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the top users by alert count, breaking ties by the highest risk score."""
    alert_condition = is_alert(threshold)
    user_stats_df = scored_df.groupBy("user_id").agg(
        count("*").alias("transactions"),
        count_if(alert_condition).alias("alerts"),
        coalesce(F.sum(when(alert_condition, nan_to_null())), lit(0.0)).alias(
            "alert_amount"
        ),
        F.max("risk_score").alias("max_risk_score"),
        avg("risk_score").alias("avg_risk_score"),
        F.max(when(alert_condition, col("event_time"))).alias("last_alert_at"),
    )
    return get_top_n(
        user_stats_df.filter("alerts > 0"),
        [desc("alerts"), desc("max_risk_score"), "user_id"],
        top_n,
    )


def rank_riskiest_merchants(
    scored_df: DataFrame, top_n: int = 10, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the top merchants by alert count for each date, breaking ties by the fewest payments."""
    alert_condition = is_alert(threshold)
    merchant_stats_df = (
        scored_df.filter("merchant_id IS NOT NULL")
        .groupBy(utc_date("event_time").alias("event_date"), "merchant_id")
        .agg(
            count("*").alias("transactions"),
            count_if(alert_condition).alias("alerts"),
            count_distinct(when(alert_condition, col("user_id"))).alias(
                "alerted_users"
            ),
            avg(is_failed().cast("int")).alias("failed_share"),
            avg("risk_score").alias("avg_risk_score"),
        )
    )
    order_by = [desc("alerts"), "transactions", "merchant_id"]
    return get_top_n(
        merchant_stats_df.filter("alerts > 0"), order_by, top_n, per=["event_date"]
    )


def compute_hourly_trend(
    scored_df: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute dashboard KPIs for each non-empty UTC hour, along with the high-risk rate of the prior 24 hours."""
    hourly_df = scored_df.groupBy(
        period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("transactions"),
        count_distinct("user_id").alias("users"),
        count_if(is_alert(threshold)).alias("high_risk"),
        percentage(count_if(is_alert(threshold)), count("*")).alias("high_risk_rate"),
        avg("risk_score").alias("avg_risk_score"),
    )
    current_metrics = [
        expr(f"max(IF(age = 0, {metric}, NULL)) AS {metric}")
        for metric in hourly_df.columns[1:]
    ]
    prior_rate = percentage(
        expr("sum(IF(age > 0, high_risk, 0))"),
        expr("sum(IF(age > 0, transactions, 0))"),
    )
    return (
        explode_periods(hourly_df, "hour_start", HOUR, 24)
        .groupBy("hour_start")
        .agg(*current_metrics, prior_rate.alias("prior_24h_rate"))
        .filter("transactions IS NOT NULL")
    )


def compute_band_drift(scored_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the population stability index (PSI) of each date's risk bands against the prior `baseline_days`.

    Both distributions use add-one smoothing, so the index stays finite when a band is empty.
    """
    daily_counts_df = (
        scored_df.filter(col("risk_band").isin(*BANDS))
        .groupBy(period_start("event_time", DAY).alias("day"), "risk_band")
        .count()
    )

    def count_sql(age_filter: str, band: str | None = None) -> str:
        band_filter = f"risk_band = '{band}'" if band else "true"
        return f"sum(IF({age_filter} AND {band_filter}, count, 0))"

    def psi_term_sql(band: str) -> str:
        current, baseline = (
            f"(({count_sql(age_filter, band)} + 1) / ({count_sql(age_filter)} + {len(BANDS)}))"
            for age_filter in ("age = 0", "age > 0")
        )
        return f"({current} - {baseline}) * ln({current} / {baseline})"

    return (
        explode_periods(daily_counts_df, "day", DAY, baseline_days)
        .groupBy(utc_date("day").alias("event_date"))
        .agg(
            expr(count_sql("age = 0")).alias("transactions"),
            expr(count_sql("age > 0")).alias("baseline_transactions"),
            expr(
                f"IF({count_sql('age > 0')} > 0, {' + '.join(map(psi_term_sql, BANDS))}, NULL)"
            ).alias("stability_index"),
        )
        .filter("transactions > 0")
    )


def build_monthly_summary(
    history_df: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Roll up volume and risk by month, country and band. `depth` is the number of grouping columns in a row."""
    rollup_cols = ["month_start", "country", "risk_band"]
    # Pre-aggregate per user so the rollup's 4x expansion applies to these rows rather than to every payment.
    per_user_df = (
        history_df.withColumn("month_start", trunc(utc_date("event_time"), "month"))
        .groupBy(*rollup_cols, "user_id")
        .agg(
            count("*").alias("transactions"),
            count_if(is_alert(threshold)).alias("alerts"),
            F.sum(nan_to_null()).alias("total_amount"),
        )
    )
    summary_df = per_user_df.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("transactions").alias("transactions"),
        count_distinct("user_id").alias("users"),
        F.sum("alerts").alias("alerts"),
        F.sum("total_amount").alias("total_amount"),
    )
    return summary_df.select(
        "depth", *rollup_cols, "transactions", "users", "alerts", "total_amount"
    )
