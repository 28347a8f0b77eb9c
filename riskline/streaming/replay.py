"""Replay a stored table to a streaming job in caller-defined batches."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.clock import round_down
from riskline.session import default_settings
from riskline.sources.files import write_settings
from riskline.sources.scratch import Scratch
from riskline.sources.topics import SegmentLog
from riskline.streaming.batches import AVAILABLE_NOW, for_each_batch

_STAGING_SETTINGS = {
    # Keeping one writer open per output partition lets a task skip sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Time-ordered input produces few files per batch. Small row groups let many tasks read them in parallel.
    "parquet.block.size": str(2 << 20),
}


class Replay:
    """Stage a table as batches to be published to `log` in ascending order of the integer `batch_key`.

    All batches are written in one parallel pass. Each is a partition directory that can hold multiple files, so
    its size is not limited to what one task can read. The staged copy is deleted on exiting the `with` block.
    """

    def __init__(self, rows: DataFrame, batch_key: Column):
        self._scratch = Scratch(rows.sparkSession)
        self.log = SegmentLog(rows.sparkSession, self._scratch.path("log"), rows.schema)
        self.log.folder.create()
        self._waiting = self._scratch.folder / "waiting"
        with write_settings(rows), default_settings(
            rows.sparkSession, _STAGING_SETTINGS
        ):
            rows.withColumn("delivery", batch_key).write.partitionBy(
                "delivery"
            ).parquet(self._waiting.uri)
        self.pending = deque(self._waiting.numbered_parts("delivery"))

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info) -> None:
        self._scratch.remove()

    @classmethod
    def by_period(cls, rows: DataFrame, time_column: str, period_micros: int) -> Replay:
        """Create a replay with one batch per non-empty, UTC-aligned period of `period_micros`."""
        return cls(rows, round_down(unix_micros(time_column), period_micros))

    @classmethod
    def split_at(
        cls, rows: DataFrame, time_column: str, boundaries: Sequence[Column]
    ) -> Replay:
        """Create a replay split into batches at the given timestamp boundaries, including empty batches."""
        replay = cls(
            rows,
            sum(
                ((col(time_column) >= boundary).cast("int") for boundary in boundaries),
                lit(0),
            ),
        )
        replay.pending = deque(range(len(boundaries) + 1))
        return replay

    @classmethod
    def in_parts(cls, rows: DataFrame, time_column: str, num_batches: int) -> Replay:
        """Create a replay with `num_batches` time-ordered batches of roughly equal size."""
        probabilities = [i / num_batches for i in range(1, num_batches)]
        quantiles = rows.select(unix_micros(time_column).alias("at")).approxQuantile(
            "at", probabilities, 0.01
        )
        return cls.split_at(
            rows,
            time_column,
            [timestamp_micros(lit(int(quantile))) for quantile in quantiles],
        )

    def deliver(self) -> None:
        """Publish the next pending batch, if any, to the log."""
        if self.pending:
            (self._waiting / f"delivery={self.pending.popleft()}").create().move_to(
                self.log.next_segment()
            )


def run_replay(
    start: Callable[..., StreamingQuery], checkpoint: str, *replays: Replay
) -> None:
    """Publish all pending batches, restarting the query from `checkpoint` to process each one.

    `start` takes one stream per replay and a `trigger`. Nothing is published while the query runs, so each staged
    batch maps to exactly one micro-batch, even on object stores, where directory moves are not atomic.
    """
    while any(replay.pending for replay in replays):
        for replay in replays:
            replay.deliver()
        start(
            *[replay.log.stream(checkpoint) for replay in replays],
            trigger=AVAILABLE_NOW,
        ).awaitTermination()


def run_batches(
    process_batch: Callable[[DataFrame, int], Any], checkpoint: str, replay: Replay
) -> None:
    """Replay through a `foreachBatch` callback. Unlike `run_replay`, keep the query running between batches.

    Each micro-batch ends by publishing the next staged batch. The query lists files only between micro-batches,
    so it never reads a partially published batch. An empty batch triggers no micro-batch, so the query is then
    restarted to process the remaining ones.
    """

    def process_and_publish_next(rows: DataFrame, batch_id: int) -> None:
        process_batch(rows, batch_id)
        replay.deliver()

    while replay.pending:
        replay.deliver()
        query = for_each_batch(
            replay.log.stream(checkpoint),
            process_and_publish_next,
            checkpoint,
            trigger=None,
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
