"""Repartitioning by date before a write, skipping the shuffle for dates that are already well partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, spark_partition_id

from riskline.sizes import is_plain_scan, is_small

# A date needs no shuffle if it would produce a single file, up to MAX_SMALL_FILES files averaging at least
# MIN_FILE_ROWS rows, or any number of files averaging at least FULL_FILE_ROWS rows.
MAX_SMALL_FILES = 8
MIN_FILE_ROWS = 20_000
FULL_FILE_ROWS = 600_000


def repartition_by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Repartition so that each small date is written as one file and large dates are split across tasks.

    For plain file scans, rows are first counted per date and task, and only fragmented dates are shuffled.
    The counts affect only the file layout, never which rows are written.
    """
    rebalanced_df = df.hint("rebalance", date_column)
    if is_small(df) or not is_plain_scan(df):
        return rebalanced_df
    counts_df = (
        df.select(date_column, spark_partition_id().alias("_task"))
        .groupBy(date_column, "_task")
        .count()
    )
    # Safe to collect: there is only one row per date.
    date_stats = counts_df.groupBy(date_column).agg(count("*"), avg("count")).collect()
    colocated_dates = [
        day
        for day, num_files, avg_rows in date_stats
        if day is not None and _is_well_partitioned(num_files, avg_rows)
    ]
    if not colocated_dates:
        return rebalanced_df
    if len(colocated_dates) == len(date_stats):
        return df
    is_colocated = col(date_column).isin(sorted(colocated_dates)).eqNullSafe(True)
    return df.filter(is_colocated).unionByName(
        df.filter(~is_colocated).hint("rebalance", date_column)
    )


def _is_well_partitioned(num_files: int, avg_rows: float) -> bool:
    return num_files == 1 or avg_rows >= (
        MIN_FILE_ROWS if num_files <= MAX_SMALL_FILES else FULL_FILE_ROWS
    )
