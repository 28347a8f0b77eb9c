"""Named queries for batch feature computation and scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskline.analytics import baselines
from riskline.analytics.tuning import mode_changes
from riskline.functions.clock import DAY, utc_date
from riskline.jobs.backfill import backfill, recover_late, replay_log
from riskline.operators import features
from riskline.operators.scoring import SCORE_COLUMNS, score_by_history, score_by_window
from riskline.plans.inputs import (
    RUN_TIME,
    measure_landed_amounts,
    payments,
    make_scratch_score_tables,
)
from riskline.schemas import REQUIRED_FIELDS
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch
from riskline.sources.tables import PROFILES_LAYOUT, FolderTable

_ACTIVITY_FIELDS = (*REQUIRED_FIELDS, "amount", "payment_status")
_SCORING_FIELDS = (*_ACTIVITY_FIELDS, "country", "device_id", "is_international")
_ACTIVITY_FEATURES = ("avg_amount_30m", "tx_count_5m", "failed_count_5m")


def backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scored and alert tables from raw payments, one batch per UTC date. Return the scored table."""
    tables = make_scratch_score_tables(spark, Scratch(spark))
    backfill(read_table(spark, data_dir, "raw_payments"), tables)
    return tables.scored.read()


def batch_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five rule features that `backfill_scores` uses but does not persist in the scored table."""
    payments_df = payments(spark, data_dir, (*_ACTIVITY_FIELDS, "country", "device_id"))
    return features.with_fixed_flags(
        features.with_batch_activity(
            payments_df, DAY, measure_landed_amounts(spark, data_dir)
        )
    ).select(
        "transaction_id",
        "user_id",
        utc_date("event_time").alias("batch_date"),
        *_ACTIVITY_FEATURES,
        "is_new_country",
        "is_new_device",
    )


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's trailing 30-minute mean amount and 5-minute payment and failure counts per payment."""
    payments_df = payments(spark, data_dir, _ACTIVITY_FIELDS)
    features_df = features.with_trailing_activity(
        payments_df, measure_landed_amounts(spark, data_dir)
    )
    return features_df.select(*REQUIRED_FIELDS, *_ACTIVITY_FEATURES)


def first_seen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payment's country and device are new to the user, and report the prior history size."""
    payments_df = payments(spark, data_dir, (*REQUIRED_FIELDS, "country", "device_id"))
    return features.with_user_history(payments_df).drop("country", "device_id")


def score_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ingested payments using trailing event-time windows."""
    return score_by_window(
        payments(spark, data_dir), amounts=measure_landed_amounts(spark, data_dir)
    )


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ingested payments using trailing windows and per-user first-seen country and device flags."""
    scored_df = score_by_history(
        payments(spark, data_dir, _SCORING_FIELDS),
        amounts=measure_landed_amounts(spark, data_dir),
    )
    return scored_df.select(*REQUIRED_FIELDS, "amount", *SCORE_COLUMNS)


def compare_feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments whose risk band or alert status would change if trailing windows replaced batch features."""
    return mode_changes(payments(spark, data_dir, _SCORING_FIELDS[1:]))


def recover_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scored and alert tables with payments dropped by the watermark. Return the scored rows."""
    tables = make_scratch_score_tables(spark, Scratch(spark))
    recover_late(read_table(spark, data_dir, "payment_messages"), tables)
    return tables.scored.read()


def replay_topic_to_profiles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay the topic log to rebuild the scored, alert and profile tables. Return the profile metrics."""
    scratch = Scratch(spark)
    profiles_table = FolderTable(
        spark, scratch.path("user_daily_profiles"), PROFILES_LAYOUT
    )
    replay_log(
        read_table(spark, data_dir, "payment_messages"),
        make_scratch_score_tables(spark, scratch),
        profiles_table,
        run_time,
    )
    return profiles_table.read().drop("created_at")


def profile_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 30-day features per user from the daily profiles."""
    return baselines.compute_rolling_features(
        read_table(spark, data_dir, "user_daily_profiles")
    )


def payment_profile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment with the user's latest prior profile, so it cannot leak into its own baseline."""
    payments_df = payments(spark, data_dir, (*REQUIRED_FIELDS, "amount", "country"))
    return baselines.compare_to_latest_profile(
        payments_df, read_table(spark, data_dir, "user_daily_profiles")
    )


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's baseline spend, excluding the outliers that inflate the mean."""
    return baselines.compute_spike_free_baselines(
        payments(spark, data_dir, ("user_id", "amount")), Scratch(spark)
    )
