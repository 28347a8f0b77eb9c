"""A restart drill: stop the scoring stream at its worst moment, between its two writes, and bring it back."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException

from riskline.jobs.outputs import ScoreTables
from riskline.streaming.batches import AVAILABLE_NOW
from riskline.streaming.replay import Replay, run_replay
from riskline.streaming.scoring import ScoringStream


class PlannedStop(Exception):
    """The failure that the drill brings about."""


def score_with_injected_failure(
    replay: Replay, tables: ScoreTables, checkpoint: str, stop_in_batch: int, **options
) -> None:
    """Score a replay, failing once when batch `stop_in_batch` has written its scored rows but not its alerts.

    A new `ScoringStream` with the same `options`, which knows nothing but the checkpoint, then finishes the job.
    """
    spark = replay.log.spark

    def stop(batch_id: int) -> None:
        if batch_id == stop_in_batch:
            raise PlannedStop(f"between the writes of batch {batch_id}")

    failing = ScoringStream(spark, tables, checkpoint, between_writes=stop, **options)
    try:
        run_replay(failing.start, checkpoint, replay)
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise

    restarted = ScoringStream(spark, tables, checkpoint, **options)
    restarted.start(replay.log.stream(checkpoint), AVAILABLE_NOW).awaitTermination()
    run_replay(restarted.start, checkpoint, replay)
