"""Input readers and scratch output tables shared by the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskline.jobs.outputs import ScoreTables
from riskline.operators.dedup import materialize_unique_payments
from riskline.operators.exact import ExactAmounts
from riskline.operators.tiers import union_tiers
from riskline.schemas import PAYMENT_FIELDS
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch

# Default run time for the named queries, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 4, 1, 2, tzinfo=timezone.utc)


def payments(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Return `fields` of the valid, deduplicated raw payments, materialized for repeated scans."""
    return materialize_unique_payments(
        read_table(spark, data_dir, "raw_payments"), Scratch(spark), fields
    )


def measure_landed_amounts(spark: SparkSession, data_dir: str) -> ExactAmounts:
    """Collect the statistics needed for exact sums over `payments`, scanning one column without deduplicating."""
    return ExactAmounts.of(read_table(spark, data_dir, "raw_payments"))


def read_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the hot and archived scored transactions, reading each date from only one tier."""
    hot_df = read_table(spark, data_dir, "scored_transactions")
    return union_tiers(hot_df, read_table(spark, data_dir, "archived_transactions"))


def make_scratch_score_tables(spark: SparkSession, scratch: Scratch) -> ScoreTables:
    """Return handles to new, unwritten scored and alert tables in the scratch directory."""
    return ScoreTables.open(
        spark, scratch.path("scored_transactions"), scratch.path("fraud_alerts")
    )
