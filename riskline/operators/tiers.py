"""Time filters for the hot table, and combined reads across the hot and archive tiers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskline.functions.clock import as_utc, start_of_day, utc_date
from riskline.schemas import SCORED_FIELDS

# Rows are archived one day before they expire, leaving time to retry a failed nightly run.
ARCHIVE_AFTER_DAYS = 29
RETENTION_DAYS = 30


def cutoff_date(run_time: datetime, days: int = ARCHIVE_AFTER_DAYS) -> date:
    """Return the earliest UTC date that is still hot at `run_time`."""
    return as_utc(run_time).date() - timedelta(days=days)


def filter_before(scored_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the scored rows with a UTC date before `cutoff`.

    Spark doesn't derive a partition filter from a predicate on `event_time`, so the partition column is
    also filtered when present to enable partition pruning.
    """
    if "event_date" in scored_df.columns:
        scored_df = scored_df.filter(col("event_date") < cutoff)
    return scored_df.filter(col("event_time") < start_of_day(cutoff)).selectExpr(
        *SCORED_FIELDS
    )


def filter_since(scored_df: DataFrame, start: datetime) -> DataFrame:
    """Return the scored rows at or after `start`, pruning partitions like `filter_before`."""
    start = as_utc(start)
    if "event_date" in scored_df.columns:
        scored_df = scored_df.filter(col("event_date") >= start.date())
    return scored_df.filter(col("event_time") >= start).selectExpr(*SCORED_FIELDS)


def filter_by_matching_dates(
    df: DataFrame, reference_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose UTC date appears in `reference_df`, or with "left_anti", those whose date does not."""
    # Safe to broadcast: the number of distinct dates stays small regardless of table size.
    dates_df = broadcast(
        reference_df.select(utc_date("event_time").alias("_date")).distinct()
    )
    return df.join(dates_df, utc_date("event_time") == col("_date"), how)


def union_tiers(hot_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return all scored rows with their `tier`. Dates present in both tiers are read only from the hot table."""
    archive_only_df = filter_by_matching_dates(
        archive_df, hot_df, "left_anti"
    ).selectExpr(*SCORED_FIELDS, "'archive' AS tier")
    return hot_df.selectExpr(*SCORED_FIELDS, "'hot' AS tier").unionByName(
        archive_only_df
    )
