from __future__ import annotations

import json
import re

import pytest
from riskline.plans.streams import stream_score_live_topic, stream_score_payments
from riskline.schemas import MESSAGE_SCHEMA
from riskline.sources.files import Folder
from riskline.sources.topics import FolderTopic
from riskline.streaming.batches import AVAILABLE_NOW
from riskline.streaming.ingest import (
    RAW_MESSAGE_SCHEMA,
    DeduplicationStream,
    start_landing,
)
from tests.support import (
    at,
    make_payment_burst,
    frame,
    message,
    payment,
    collect_records,
)

# The first batch advances the watermark to START_TIME + 20 minutes + 1 microsecond.
BATCHES = [
    [
        message(2, payment("a", amount=2.0)),
        message(1, payment("a", amount=1.0)),
        message(3, payment("clock", event_time=at(minutes=30, microseconds=1))),
        message(4, payment("invalid clock", event_time=at(days=9), user_id=None)),
    ],
    [
        message(10, payment("a", event_time=at(minutes=25))),
        message(
            11, payment("late, then not", event_time=at(minutes=20, microseconds=1))
        ),
        message(12, payment("just in time", event_time=at(minutes=20, microseconds=2))),
        *[
            message(20 + i, row)
            for i, row in enumerate(make_payment_burst("x", event_time=at(minutes=29)))
        ],
    ],
    [
        message(30, payment("late, then not", event_time=at(minutes=21), amount=7.0)),
        message(31, payment("x0", event_time=at(minutes=31))),
        message(32, payment("lost")),
    ],
]
EXPECTED_ALERT_IDS = [f"x{i}" for i in range(6)]
EXPECTED_SCORED_IDS = sorted(
    ["a", "clock", "just in time", "late, then not", *EXPECTED_ALERT_IDS]
)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def batches(spark):
    return [frame(spark, MESSAGE_SCHEMA, batch) for batch in BATCHES]


def test_stream_refuses_to_overwrite_output_from_another_checkpoint(
    spark, tmp_path, batches
):
    first_stream = DeduplicationStream(
        spark, f"{tmp_path}/emitted", f"{tmp_path}/first"
    )
    for batch_id in (0, 1):
        first_stream.process(batches[batch_id], batch_id)

    with pytest.raises(ValueError, match="another checkpoint"):
        DeduplicationStream(spark, f"{tmp_path}/emitted", f"{tmp_path}/second").process(
            batches[2], 0
        )


def test_consumer_skips_backlog_only_on_first_start(
    spark, topic, checkpoint, batches, tmp_path
):
    for batch_df in batches:
        topic.publish(batch_df)
        messages_df = topic.stream(checkpoint, from_latest=True)
        start_landing(
            messages_df, f"{tmp_path}/raw", checkpoint, AVAILABLE_NOW
        ).awaitTermination()

    landed_messages = collect_records(
        spark.read.schema(RAW_MESSAGE_SCHEMA).parquet(f"{tmp_path}/raw")
    )
    assert {row["message_id"]: row["payload"] for row in landed_messages} == {
        row["message_id"]: row["payload"] for row in BATCHES[1] + BATCHES[2]
    }
    assert len(landed_messages) == len(BATCHES[1] + BATCHES[2])


def test_publish_is_atomic(topic, batches, monkeypatch):
    original_write, visible_counts = Folder.write, []

    def write_and_record_count(folder, df):
        result = original_write(folder, df)
        visible_counts.append(topic.read().count())
        return result

    monkeypatch.setattr(Folder, "write", write_and_record_count)
    topic.publish(batches[1])

    assert visible_counts == [0]
    assert topic.read().count() == len(BATCHES[1])
