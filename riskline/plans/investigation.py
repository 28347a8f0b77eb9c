"""Named queries for fraud investigation: cases, alert context, suspicious sequences and the device graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.analytics import behaviour, investigations, network
from riskline.operators.dedup import deduplicate_payments
from riskline.plans.inputs import read_scored_history, payments
from riskline.schemas import REQUIRED_FIELDS
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into cases, starting a new case after a gap of more than 30 minutes."""
    return investigations.group_alerts_into_cases(
        read_table(spark, data_dir, "fraud_alerts")
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the user's activity in the preceding 24 hours."""
    alerts_df = read_table(spark, data_dir, "fraud_alerts")
    return investigations.with_prior_activity(
        alerts_df, read_scored_history(spark, data_dir), Scratch(spark)
    )


def alerted_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hot and archived transactions for users with a critical alert."""
    return investigations.get_critical_user_history(
        read_table(spark, data_dir, "fraud_alerts"),
        read_scored_history(spark, data_dir),
    )


def consecutive_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed payments per user, and the payment following each."""
    fields = (*REQUIRED_FIELDS, "payment_status", "merchant_id", "amount")
    return behaviour.find_failure_streaks(payments(spark, data_dir, fields))


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive payments by the same user from different countries within 30 minutes."""
    return behaviour.find_country_changes(
        payments(spark, data_dir, (*REQUIRED_FIELDS, "country"))
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful charges repeated within two minutes with the same user, merchant, amount and currency."""
    fields = (*REQUIRED_FIELDS, "merchant_id", "amount", "currency", "payment_status")
    return behaviour.find_repeated_charges(payments(spark, data_dir, fields))


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who received a refund with no prior charge from the same merchant."""
    fields = (
        "user_id",
        "merchant_id",
        "event_time",
        "amount",
        "currency",
        "payment_status",
    )
    return behaviour.find_refunds_without_charge(payments(spark, data_dir, fields))


def limit_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-days with two or more payments at most 5% below the same rule amount threshold."""
    raw_df = read_table(spark, data_dir, "raw_payments")
    return behaviour.find_amounts_just_under_limits(
        deduplicate_payments(raw_df, ("user_id", "event_time", "amount"))
    )


def merchant_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a merchant's payment failure rate far exceeds its baseline."""
    raw_df = read_table(spark, data_dir, "raw_payments")
    return behaviour.find_failure_spikes(
        deduplicate_payments(raw_df, ("merchant_id", "event_time", "payment_status"))
    )


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices shared by three or more accounts and count the accounts with alerts on each device."""
    return investigations.find_shared_devices(
        read_table(spark, data_dir, "scored_transactions")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a ring, its connected component in the shared-device graph."""
    return network.find_account_rings(
        read_table(spark, data_dir, "raw_payments"), Scratch(spark)
    )


def hops_to_alerted_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance, in shared-device hops, to the nearest account with a critical alert."""
    critical_users_df = investigations.find_critical_users(
        read_table(spark, data_dir, "fraud_alerts")
    )
    return network.compute_hop_distances(
        read_table(spark, data_dir, "raw_payments"), critical_users_df, Scratch(spark)
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate alert rates across shared devices to surface seemingly low-risk accounts linked to risky ones."""
    return network.propagated_risk(
        read_table(spark, data_dir, "scored_transactions"), Scratch(spark)
    )
