"""Tests for message decoding and encoding. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from riskline.analytics.feed import find_late_messages
from riskline.functions.fields import reason_codes
from riskline.jobs.feed import QUARANTINE, publish_payments, quarantine
from riskline.plans.feed import publish_payment_messages
from riskline.schemas import LANDED_PAYMENT_SCHEMA, MESSAGE_SCHEMA, PAYMENT_FIELDS
from riskline.sources.tables import FolderTable
from riskline.sources.topics import (
    KafkaTopic,
    messages_from_records,
    records_from_messages,
)
from tests.support import (
    INFINITY,
    NAN,
    START_TIME,
    at,
    collect_by_key,
    frame,
    landed,
    message,
    payment,
    collect_records,
    create_session,
)

VALID_PAYLOAD = json.dumps(payment("t"), default=datetime.isoformat).encode()


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def abroad(request, spark):
    """Return a session in a non-UTC time zone, with and without ANSI mode."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": request.param,
    }
    return create_session(spark, settings)


def test_quarantine_preserves_payloads_and_is_idempotent(spark, tmp_path):
    messages_df = frame(
        spark,
        MESSAGE_SCHEMA,
        [message(1, b"\xff{"), message(2, VALID_PAYLOAD), message(3, None)],
    )
    table = FolderTable(spark, f"{tmp_path}/quarantine", QUARANTINE)

    assert [quarantine(messages_df, table), quarantine(messages_df, table)] == [2, 0]
    assert {
        row["message_id"]: row["payload"] for row in collect_records(table.read())
    } == {1: b"\xff{", 3: None}


def test_late_message_detection_has_microsecond_precision(spark):
    max_event_time = at(minutes=30, microseconds=999)
    arrivals = [(0, max_event_time), (0, at(days=-1))]
    arrivals += [
        (1, at(minutes=20, microseconds=999)),
        (1, at(minutes=20, microseconds=1000)),
    ]
    messages = [
        message(
            i,
            payment(f"t{i}", event_time=event_time),
            received_at=at(hours=arrival_hour),
        )
        for i, (arrival_hour, event_time) in enumerate(arrivals)
    ]

    (late_message,) = collect_records(
        find_late_messages(frame(spark, MESSAGE_SCHEMA, messages))
    )

    assert (late_message["message_id"], late_message["watermark"]) == (
        2,
        at(minutes=20, microseconds=999),
    )


def test_reason_codes_parses_only_json_string_arrays(spark):
    cases = {'["b", "a", "b"]': ["a", "b"], ' [ "\\u00e9,\\"" ] ': ['é,"']}
    cases |= {"[]": [], '["a", 1]': [], '["a"] x': [], "": []}
    reasons_df = frame(
        spark, "risk_reasons string", [{"risk_reasons": text} for text in cases]
    )
    assert dict(reasons_df.select("risk_reasons", reason_codes()).collect()) == cases


PUBLISHED_PAYMENTS = [
    payment("plain"),
    payment(
        ' "quoted"\\\n\U0001f600 ',
        event_time=at(microseconds=120_000),
        amount=0.1 + 0.2,
        is_international=True,
    ),
    payment(
        "before 1970",
        event_time=datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=timezone.utc),
        amount=-1e-300,
    ),
    payment("not a number", amount=NAN),
    payment("infinite", amount=-INFINITY),
    dict.fromkeys(PAYMENT_FIELDS),
]
EXPECTED_PARSED_PAYMENTS = [
    *PUBLISHED_PAYMENTS[:3],
    *[row | {"amount": None} for row in PUBLISHED_PAYMENTS[3:]],
]


def test_kafka_options(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "payments", {"maxOffsetsPerTrigger": "5"}
    )

    assert topic.source_options(from_latest=True) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.source_options(from_latest=False)["startingOffsets"] == "earliest"


def test_kafka_records_round_trip_through_messages(spark):
    partition_offsets = [(0, 1), (1, 0), (1, 1), (0, 2**40)]
    kafka_records = [
        {
            "partition": partition,
            "offset": offset,
            "timestamp": START_TIME,
            "value": VALID_PAYLOAD,
        }
        for partition, offset in partition_offsets
    ]

    record_schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = messages_from_records(frame(spark, record_schema, kafka_records))

    assert messages_df.dtypes == frame(spark, MESSAGE_SCHEMA, []).dtypes
    actual = collect_by_key(messages_df, "message_id").values()
    assert sorted(
        (row["topic_partition"], row["log_offset"]) for row in actual
    ) == sorted(partition_offsets)
    assert {
        row["value"]
        for row in collect_by_key(records_from_messages(messages_df), "key").values()
    } == {VALID_PAYLOAD}
