"""Heuristics based on Spark's input size estimates. They trigger no Spark jobs and never affect results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size, and the minimum input per task (about a quarter second of JSON parsing).
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 400 << 10
# Lower and upper bounds on the data each task writes to a table, measured in shuffle bytes.
_MIN_WRITE_BYTES = 1 << 20
_MAX_WRITE_BYTES = 128 << 20
_TASKS_PER_CORE = 3
_FRAGMENTS_PER_FILE = 8
# Target input bytes per sort or aggregation task, and the sentinel Spark reports when an input's size is unknown.
_SORT_BYTES = 16 << 20
_UNKNOWN_BYTES = 2**63 - 1


def is_small(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`, so that any one task could hold them.

    Such rows, a typical micro-batch for one, are worth neither sampling for hot keys nor storing for reuse.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` from the leaf nodes of its optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is a file scan with only filters and projections, so reading a column is cheap."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def bytes_per_writer(df: DataFrame) -> int:
    """Return the target bytes per write task: large files for a large input, otherwise an even split across cores."""
    return _target_write_bytes(df.sparkSession, estimate_input_bytes(df))


def is_fragmented(spark: SparkSession, num_files: int, total_bytes: int) -> bool:
    """Return whether there are far more files than compacting the same data would produce."""
    return (
        num_files > 1
        and total_bytes * _FRAGMENTS_PER_FILE
        < num_files * _target_write_bytes(spark, total_bytes)
    )


def _target_write_bytes(spark: SparkSession, total_bytes: int) -> int:
    return min(
        max(total_bytes // spark.sparkContext.defaultParallelism, _MIN_WRITE_BYTES),
        _MAX_WRITE_BYTES,
    )


def repartition_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large input by `keys` before a window or aggregation, scaling the partition count with its size.

    By default, Spark coalesces partitions by compressed size, which greatly underestimates sort memory for sparse rows.
    """
    num_tasks = estimate_sort_partitions(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return a partition count that bounds the input per task, rounded up to a multiple of the core count.

    Returns 0 if the input fits in one task or its size is unknown.
    """
    size = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        num_cores * math.ceil(size / (num_cores * _SORT_BYTES))
        if _SORT_BYTES < size < _UNKNOWN_BYTES
        else 0
    )


def repartition_fine_grained(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, using several partitions per core if the input is large and the session default is lower.

    Short tasks balance the load alongside long tasks from another branch of the same stage. For a large input,
    the partition count is raised further to keep each task's sort bounded.
    """
    spark = df.sparkSession
    num_tasks = min(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _MIN_WRITE_BYTES,
    )
    num_tasks = max(
        (
            num_tasks
            if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
            else 0
        ),
        estimate_sort_partitions(df),
    )
    return df.repartition(num_tasks, key) if num_tasks else df.repartition(key)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition before parsing or formatting if the input is too small for Spark to split across all cores."""
    if df.isStreaming:
        return df
    size = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input is smaller than a file split, so aggregations need no shuffle."""
    return (
        df.coalesce(1)
        if is_small(df) and estimate_input_bytes(df) < _MIN_SPLIT_BYTES
        else df
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
