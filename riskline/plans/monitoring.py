"""Named queries for the dashboard, reports and approximate aggregates over all traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskline.analytics import reports, sketches
from riskline.jobs import dashboard
from riskline.operators.dedup import deduplicate_payments
from riskline.plans.inputs import RUN_TIME, read_scored_history
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch
from riskline.sources.tables import FolderTable


def dashboard_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the dashboard, write its reports to a scratch directory, and return its KPIs."""
    scratch = Scratch(spark)
    snapshot = dashboard.refresh(
        read_table(spark, data_dir, "scored_transactions"), run_time, scratch
    )
    snapshot.deliver(scratch.path("dashboard"))
    return snapshot.key_figures


def recent_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the dashboard's recent transactions: the latest 50,000 scored rows from the last six hours."""
    return _read_recent_transactions(spark, data_dir, run_time).select(
        *dashboard.DISPLAY_FIELDS
    )


def risk_band_histogram(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the dashboard's recent transactions by risk band."""
    return dashboard.count_by_band(_read_recent_transactions(spark, data_dir, run_time))


def top_risk_countries(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the top 10 countries by mean risk score over the dashboard's recent transactions."""
    return dashboard.rank_riskiest_countries(
        _read_recent_transactions(spark, data_dir, run_time)
    )


def recent_high_risk(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the latest 100 dashboard transactions scored at or above the alert threshold."""
    return dashboard.get_latest_high_risk(
        _read_recent_transactions(spark, data_dir, run_time)
    )


def top_risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by alert count in the hot table."""
    return reports.rank_riskiest_users(
        read_table(spark, data_dir, "scored_transactions")
    )


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by alert count for each date in the hot table."""
    return reports.rank_riskiest_merchants(
        read_table(spark, data_dir, "scored_transactions")
    )


def hourly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs from the hot table, with the preceding 24 hours as a baseline."""
    return reports.compute_hourly_trend(
        read_table(spark, data_dir, "scored_transactions")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each date's risk band distribution relative to the preceding week."""
    return reports.compute_band_drift(
        read_table(spark, data_dir, "scored_transactions")
    )


def monthly_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and risk across the hot and archive tiers by month, country and band, with subtotals."""
    return reports.build_monthly_summary(read_scored_history(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, devices and merchants in the raw payments by date and country."""
    return sketches.estimate_active_counts(read_table(spark, data_dir, "raw_payments"))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user sketches per date and band, then estimate 7- and 30-day distinct users from the sketches alone."""
    table = FolderTable(
        spark, Scratch(spark).path("user_sketches"), sketches.USER_SKETCHES
    )
    table.replace_dates(
        sketches.build_daily_user_sketches(read_scored_history(spark, data_dir))
    )
    return sketches.estimate_rolling_users(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per country, for calibrating the rules' amount thresholds."""
    raw_df = read_table(spark, data_dir, "raw_payments")
    return sketches.estimate_amount_quantiles(
        deduplicate_payments(raw_df, ("country", "amount"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, devices and merchants that account for at least 1% of all failed attempts."""
    return sketches.find_failure_heavy_hitters(
        read_table(spark, data_dir, "raw_payments")
    )


def _read_recent_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    return dashboard.get_recent_payments(
        read_table(spark, data_dir, "scored_transactions"), run_time
    )
