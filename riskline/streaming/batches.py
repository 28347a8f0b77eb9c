"""Shared streaming utilities for starting queries and for storing and looking up rows across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskline.functions.clock import period_start, shift_timestamp, utc_date
from riskline.operators.skew import prefilter_by_keys
from riskline.schemas import LONG, schema
from riskline.session import default_settings
from riskline.sources.buffered import BufferedTable
from riskline.sources.files import Folder
from riskline.sources.tables import Table

# Keyword arguments for `DataStreamWriter.trigger`. None starts each micro-batch as soon as the previous one ends.
Trigger = Mapping[str, Any] | None
AVAILABLE_NOW: Trigger = {"availableNow": True}
# Table types that a stream can upsert into.
TargetTable = Table | BufferedTable

# State is never evicted, so store it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Without this, a cached batch keeps the full shuffle partition count regardless of its size.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location and trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], Any],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `process_batch`. A restart may replay a batch."""
    with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        return start_query(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint,
            trigger,
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class BatchPartitionedTable:
    """A Parquet table partitioned by a single query's batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, row_schema: StructType):
        self.folder = Folder(spark, path)
        self.row_schema = row_schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame backed by the written files."""
        if (self.folder / f"batch_id={batch_id + 1}").exists():
            raise ValueError(
                f"{self.folder.uri} is ahead of the query: it was written under another checkpoint"
            )
        return (self.folder / f"batch_id={batch_id}").write(
            rows.selectExpr(*self.row_schema.names), "overwrite"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read rows with their `batch_id`, optionally filtered to batch IDs less than `before`."""
        df = self.folder.read_if_present(schema(self.row_schema, batch_id=LONG))
        return df if before is None else df.filter(f"batch_id < {before}")


def read_within_time_offsets(
    table: TargetTable, rows: DataFrame, offsets: tuple[int, int]
) -> DataFrame:
    """Read a subset of `table` that includes every record within `offsets` of an event in `rows` for the same user.

    The offsets must span less than a day. Only the relevant date partitions are read, and most records for other
    users or times are filtered out during the scan.
    """
    endpoints = [shift_timestamp("event_time", offset) for offset in offsets]
    time_ranges = (
        rows.select(
            "event_time", explode(array(*map(utc_date, endpoints))).alias("_date")
        )
        .groupBy("_date")
        .agg(F.min(endpoints[0]).alias("_from"), F.max(endpoints[1]).alias("_until"))
        .toArrow()
    )
    in_range = (utc_date("event_time") == col("_date")) & expr(
        "event_time BETWEEN _from AND _until"
    )
    # Safe to broadcast: there is only one row per date.
    bounds_df = broadcast(table.spark.createDataFrame(time_ranges))
    candidates_df = table.read(time_ranges["_date"].to_pylist()).join(
        bounds_df, in_range, "left_semi"
    )
    # A row's time range is no longer than one time bucket, so the buckets of its two endpoints cover it.
    bucket_width = offsets[1] - offsets[0] + 1
    endpoint_buckets = array(
        *[period_start(endpoint, bucket_width) for endpoint in endpoints]
    )
    keys_df = rows.select("user_id", explode(endpoint_buckets).alias("_block"))
    return prefilter_by_keys(
        candidates_df.withColumn("_block", period_start("event_time", bucket_width)),
        keys_df,
    ).drop("_block")
