"""Single-pass approximate aggregations using mergeable sketches, with shuffle size independent of row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from riskline.functions.clock import DAY, period_start, utc_date
from riskline.functions.fields import finite_or_null, is_failed
from riskline.operators.periods import explode_periods
from riskline.schemas import LONG, TEXT, TIMESTAMP, schema
from riskline.sources.tables import TableLayout

# 2^14 HLL registers give distinct counts a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# The quantile rank error is at most 1/5000 of the row count.
_QUANTILE_ACCURACY = 5_000
_SKETCH_MERGE_PARALLELISM = 64

USER_SKETCHES = TableLayout(
    schema(day=TIMESTAMP, risk_band=TEXT, transactions=LONG, users=BinaryType()),
    cluster_by=("risk_band",),
    time_column="day",
)


def estimate_active_counts(landed_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users, devices and merchants per date and country."""
    entity_cols = {
        "users": "user_id",
        "devices": "device_id",
        "merchants": "merchant_id",
    }
    return (
        landed_df.filter("event_time IS NOT NULL")
        .groupBy(utc_date("event_time").alias("event_date"), "country")
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_estimate(_distinct_sketch(column)).alias(name)
                for name, column in entity_cols.items()
            ],
        )
    )


def build_daily_user_sketches(history_df: DataFrame) -> DataFrame:
    """Build `USER_SKETCHES` rows: a row count and an HLL sketch of user IDs per date and band."""
    return history_df.groupBy(
        period_start("event_time", DAY).alias("day"), "risk_band"
    ).agg(count("*").alias("transactions"), _distinct_sketch("user_id").alias("users"))


def estimate_rolling_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct users per date and band using only the daily sketches."""
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, users, NULL))) AS users_{days}d"
        )
        for days in (7, 30)
    ]
    return (
        explode_periods(sketches_df, "day", DAY, 29)
        .groupBy(utc_date("day").alias("event_date"), "risk_band")
        .agg(expr("sum(IF(age = 0, transactions, 0)) AS transactions"), *estimates)
        .filter("transactions > 0")
    )


def estimate_amount_quantiles(payments_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of finite amounts per country. Values are observed amounts, not interpolated."""
    return (
        payments_df.filter(finite_or_null().isNotNull())
        .groupBy("country")
        .agg(
            count("*").alias("payments"),
            percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "country",
            "payments",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_failure_heavy_hitters(
    landed_df: DataFrame, min_share: float = 0.01, relative_error: float = 0.001
) -> DataFrame:
    """Find the users, devices and merchants that account for at least `min_share` of all failed attempts.

    Both the counts and the inclusion cutoff are accurate to within `relative_error` times the failed attempts.
    Per-task frequent-items sketches are merged in two stages, so that no single task receives them all.
    """
    entity_cols = {"user": "user_id", "device": "device_id", "merchant": "merchant_id"}
    # The sketch's error bound is 3.5 / slots of the row count, and Spark allocates a third more slots than this.
    max_items_tracked = math.ceil(3.5 * 0.75 / relative_error)
    top_k = math.ceil(1 / (min_share - 2 * relative_error)) + 1
    partial_sketches_df = (
        landed_df.filter(is_failed())
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARALLELISM)
        .groupBy("merger")
        .agg(
            count("*").alias("attempts"),
            *[
                expr(
                    f"approx_top_k_accumulate({column}, {max_items_tracked}) AS {column}"
                )
                for column in entity_cols.values()
            ],
        )
    )
    top_k_exprs = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({column}, {max_items_tracked}), {top_k})"
        ).alias(entity_type)
        for entity_type, column in entity_cols.items()
    ]
    return (
        partial_sketches_df.groupBy(lit("all"))
        .agg(F.sum("attempts").alias("attempts"), *top_k_exprs)
        .unpivot("attempts", list(entity_cols), "entity_type", "top")
        .select("attempts", "entity_type", inline("top"))
        .filter(
            isnotnull("item")
            & (col("count") >= (min_share - relative_error) * col("attempts"))
        )
        .selectExpr("entity_type", "item AS entity_id", "count AS failures")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)
