"""Sessionization of user events by inactivity gap.

Events are pre-aggregated into time buckets one gap long, so a bucket cannot contain a session break. The window
that merges buckets into sessions then processes a few dozen rows per user per day, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from riskline.functions.clock import MINUTE, period_start, shift_timestamp

SESSION_GAP = 30 * MINUTE


def build_activity_spans(
    df: DataFrame, gap: int = SESSION_GAP, **aggregates: Column
) -> DataFrame:
    """Aggregate rows into spans (`user_id`, `started_at`, `ended_at`) that each lie within one session."""
    buckets = df.groupBy("user_id", period_start("event_time", gap).alias("_slot"))
    return buckets.agg(*_span_columns("event_time", "event_time", aggregates)).drop(
        "_slot"
    )


def merge_spans(
    spans_df: DataFrame, gap: int = SESSION_GAP, **aggregates: Column
) -> DataFrame:
    """Merge each user's possibly overlapping spans into sessions. Inactivity of exactly `gap` continues a session."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_opens", col("started_at") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("_session", count_if("_opens").over(user_window))
        .groupBy("user_id", "_session")
        .agg(*_span_columns("started_at", "ended_at", aggregates))
        .drop("_session")
    )


def _span_columns(
    start_col: str, end_col: str, aggregates: dict[str, Column]
) -> list[Column]:
    bounds = {"started_at": F.min(start_col), "ended_at": F.max(end_col)}
    return [agg_expr.alias(name) for name, agg_expr in (bounds | aggregates).items()]
