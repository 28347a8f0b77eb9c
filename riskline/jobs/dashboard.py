"""Monitoring dashboard: summary metrics and three reports over the latest scored payments."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)

from riskline.functions.clock import SECOND, round_down
from riskline.functions.fields import percentage
from riskline.functions.rules import ALERT_THRESHOLD, is_alert
from riskline.operators.ranking import get_top_n
from riskline.operators.tiers import filter_since
from riskline.sources.files import Folder
from riskline.sources.scratch import Scratch

RECENT_HOURS = 6
RECENT_ROW_LIMIT = 50_000
DISPLAY_FIELDS = (
    "event_time",
    "user_id",
    "country",
    "amount",
    "payment_status",
    "risk_score",
    "risk_band",
)
NO_DATA_NOTICE = (
    "There are no scored payments in this period. Is the scoring stream running?"
)


@dataclass(frozen=True)
class Dashboard:
    """Result of a dashboard refresh. Has a `notice` instead of `reports` if the period has no rows."""

    key_figures: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    notice: str | None = None

    def deliver(self, path: str) -> None:
        """Write each output to its own Parquet directory under `path` for a front end. `path` must be new."""
        outputs = {"key_figures": self.key_figures, **self.reports}
        if self.notice:
            outputs["notice"] = self.key_figures.select(
                lit(self.notice).alias("notice")
            )
        for name, df in outputs.items():
            (Folder(df.sparkSession, path) / name).write(df)


def refresh(
    scored_df: DataFrame,
    refresh_time: datetime,
    scratch: Scratch,
    hours: float = RECENT_HOURS,
    row_limit: int = RECENT_ROW_LIMIT,
    threshold: int = ALERT_THRESHOLD,
) -> Dashboard:
    """Build the dashboard from a snapshot in `scratch`, so all outputs stay consistent while the table grows."""
    recent_df, row_count = scratch.store_and_count(
        get_recent_payments(scored_df, refresh_time, hours, row_limit)
    )
    if not row_count:
        return Dashboard(key_figures(recent_df, threshold), notice=NO_DATA_NOTICE)
    reports = {
        "risk_band_histogram": count_by_band(recent_df),
        "top_risk_countries": rank_riskiest_countries(recent_df),
        "recent_high_risk": get_latest_high_risk(recent_df, threshold=threshold),
    }
    return Dashboard(key_figures(recent_df, threshold), reports)


def get_recent_payments(
    scored_df: DataFrame,
    refresh_time: datetime,
    hours: float = RECENT_HOURS,
    row_limit: int = RECENT_ROW_LIMIT,
) -> DataFrame:
    """Return the latest `row_limit` rows since `hours` before the refresh, with `transaction_id` and `DISPLAY_FIELDS`.

    A plain top-k sends `row_limit` rows from every input partition to one task. Counting rows per second first
    gives a cutoff timestamp, so few rows beyond the result are read in full.
    """
    period_df = filter_since(scored_df, refresh_time - timedelta(hours=hours))
    counts_df = (
        period_df.groupBy(round_down(unix_micros("event_time"), SECOND).alias("second"))
        .count()
        .orderBy(desc("second"))
        .limit(row_limit)
    )
    newer_count = F.sum("count").over(Window.orderBy(desc("second"))) - col("count")
    (cutoff,) = (
        counts_df.withColumn("needed", newer_count < row_limit)
        .filter("needed")
        .agg(F.min("second"))
        .first()
    )
    candidates_df = period_df.filter(
        col("event_time") >= timestamp_micros(lit(cutoff).cast("long"))
    )
    return (
        candidates_df.select("transaction_id", *DISPLAY_FIELDS)
        .orderBy(*_newest_first())
        .limit(row_limit)
    )


def key_figures(recent_df: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Return one row with the payment count, the high-risk count and percentage, and the mean score."""
    total_count = count("*")
    high_risk_count = count_if(is_alert(threshold))
    return recent_df.agg(
        total_count.alias("total_transactions"),
        high_risk_count.alias("high_risk"),
        coalesce(percentage(high_risk_count, total_count), lit(0.0)).alias(
            "high_risk_rate"
        ),
        avg("risk_score").alias("avg_risk_score"),
    )


def count_by_band(recent_df: DataFrame) -> DataFrame:
    """Count payments per risk band. Empty bands are omitted."""
    return recent_df.groupBy("risk_band").agg(count("*").alias("transactions"))


def rank_riskiest_countries(recent_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the countries with the highest mean score. Country values are not normalized."""
    avg_df = (
        recent_df.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(avg("risk_score").alias("avg_risk_score"))
    )
    return get_top_n(avg_df, [desc("avg_risk_score"), "country"], limit)


def get_latest_high_risk(
    recent_df: DataFrame, limit: int = 100, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the latest payments scoring at or above the threshold."""
    return (
        recent_df.filter(is_alert(threshold))
        .orderBy(*_newest_first())
        .limit(limit)
        .select(*DISPLAY_FIELDS)
    )


def _newest_first() -> list[Column]:
    return [desc("event_time"), asc("transaction_id"), desc("risk_score")]
