"""Trailing windows over tables that are already aggregated to one row per hour or day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from riskline.functions.clock import shift_timestamp


def explode_periods(
    df: DataFrame, start_col: str, period_length: int, num_periods: int
) -> DataFrame:
    """Replicate each row into its own period and the next `num_periods`, with `age` counting up from 0.

    `start_col` is the timestamp column holding the start of each row's period. Grouping the result by it gives
    trailing totals that account for empty periods, without a single-partition window.
    """
    exploded_df = df.withColumn("age", explode(sequence(lit(0), lit(num_periods))))
    return exploded_df.withColumn(
        start_col, shift_timestamp(start_col, col("age").cast("long") * period_length)
    )
