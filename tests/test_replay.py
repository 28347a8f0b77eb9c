from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, timestamp_seconds

from riskline.streaming.replay import Replay, run_batches


def create_sample_replay(spark) -> Replay:
    """Create a replay of IDs 0 to 5 in segments of two, with an empty segment after the first."""
    df = spark.range(6, numPartitions=3).withColumn("at", timestamp_seconds("id"))
    return Replay.split_at(
        df, "at", [timestamp_seconds(lit(second)) for second in (2, 2, 4)]
    )


def test_replay_runs_one_batch_per_nonempty_segment_and_retries_failed_batch_on_restart(
    spark, tmp_path
):
    batches = []

    def fail_once(batch_df, batch_id):
        batches.append((batch_id, sorted(row["id"] for row in batch_df.collect())))
        if len(batches) == 2:
            raise RuntimeError("stopped for the test")

    with create_sample_replay(spark) as replay:
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_batches(fail_once, str(tmp_path), replay)
        run_batches(fail_once, str(tmp_path), replay)

    assert batches == [(0, [0, 1]), (1, [2, 3]), (1, [2, 3]), (2, [4, 5])]
