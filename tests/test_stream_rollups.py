"""Tests that streams which keep late data give the same result regardless of batch boundaries or replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskline.functions.clock import HOUR
from riskline.schemas import LANDED_PAYMENT_SCHEMA, SCORED_PAYMENT_SCHEMA
from riskline.sources.tables import FolderTable
from riskline.sources.topics import SegmentLog
from riskline.streaming import rollups
from riskline.streaming.batches import AVAILABLE_NOW
from riskline.streaming.followups import FOLLOWUPS_LAYOUT, start_alert_followups
from riskline.streaming.replay import Replay
from riskline.streaming.sessions import SessionTable
from riskline.streaming.velocity import SIGNALS_LAYOUT, start_velocity_signals
from tests.support import (
    NAN,
    START_TIME,
    at,
    list_data_files,
    frame,
    landed,
    payment,
    collect_records,
    scored,
)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def feed(spark, tmp_path, checkpoint):
    """Return a helper that resumes the query for each batch, then forces it to replay the last batch."""

    def process_batches(start_query, schema, *batches: list[dict]) -> None:
        log = SegmentLog(spark, f"{tmp_path}/log", schema)
        for rows in batches:
            log.next_segment().write(frame(spark, schema, rows))
            start_query(log.stream(checkpoint)).awaitTermination()
        for commit_file in Path(checkpoint, "commits").glob(f"*{len(batches) - 1}*"):
            commit_file.unlink()
        replay_query = start_query(log.stream(checkpoint))
        replay_query.awaitTermination()
        assert replay_query.lastProgress["batchId"] == len(batches) - 1
        assert replay_query.lastProgress["numInputRows"] > 0

    return process_batches


@pytest.fixture
def table(spark, tmp_path):
    return lambda layout: FolderTable(spark, f"{tmp_path}/result", layout)


def values(df) -> set[tuple]:
    rows = [tuple(row.values()) for row in collect_records(df)]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_risk_windows(feed, table, checkpoint):
    windows = table(rollups.RISK_WINDOWS_LAYOUT)

    feed(
        lambda stream: rollups.start_risk_windows(
            stream, windows, checkpoint, AVAILABLE_NOW
        ),
        SCORED_PAYMENT_SCHEMA,
        [
            scored("a", country=None, risk_score=80),
            scored("b", event_time=at(minutes=5)),
            scored("c", event_time=at(days=3)),
        ],
        [scored("late", country=None, event_time=at(minutes=5, microseconds=-1))],
    )

    assert values(windows.read()) == {
        (START_TIME, None, 2, 1, 50.0, 40.0, 80),
        (at(minutes=5), "VN", 1, 0, 0.0, 0.0, 0),
        (at(days=3), "VN", 1, 0, 0.0, 0.0, 0),
    }


def test_live_profiles(feed, table, checkpoint):
    profiles = table(rollups.LIVE_PROFILES_LAYOUT)

    feed(
        lambda stream: rollups.start_live_profiles(
            stream, profiles, checkpoint, AVAILABLE_NOW
        ),
        SCORED_PAYMENT_SCHEMA,
        [
            scored("a", risk_score=75),
            scored("b", user_id="u2", amount=NAN, country=None),
        ],
        [scored("a", risk_score=75), scored("c", amount=40.0, country="JP")],
    )

    assert values(profiles.read()) == {
        (START_TIME.date(), "u1", 3, 60.0, 20.0, 75, 2, "JP,VN"),
        (START_TIME.date(), "u2", 1, None, None, 0, 0, None),
    }


def test_late_event_merges_two_sessions(spark, feed, checkpoint, tmp_path):
    sessions = SessionTable(spark, f"{tmp_path}/sessions")
    next_session_start = at(minutes=90, microseconds=1)

    feed(
        lambda stream: sessions.start(stream, checkpoint, AVAILABLE_NOW),
        SCORED_PAYMENT_SCHEMA,
        [
            scored("a"),
            scored("b", event_time=at(minutes=60)),
            scored("apart", event_time=next_session_start),
        ],
        [
            scored(
                "inside", event_time=at(minutes=60), payment_status="failed", amount=NAN
            )
        ],
        [scored("bridge", event_time=at(minutes=30), risk_score=40)],
    )

    assert values(sessions.read()) == {
        ("u1", START_TIME, at(minutes=60), 4, 1, 40, 30.0),
        ("u1", next_session_start, next_session_start, 1, 0, 0, 10.0),
    }


def test_late_event_updates_device_first_seen(spark, feed, checkpoint, tmp_path):
    registry = rollups.DeviceRegistry(spark, f"{tmp_path}/registry")
    rows = landed(
        [
            payment("seen first"),
            payment("no device", device_id=""),
            payment(
                "made first",
                event_time=at(days=-2),
                country=None,
                payment_status="failed",
            ),
            payment("tied", event_time=at(days=-2)),
        ]
    )

    feed(
        lambda stream: registry.start(stream, checkpoint, AVAILABLE_NOW),
        LANDED_PAYMENT_SCHEMA,
        rows[:2],
        rows[2:],
    )

    assert values(registry.read()) == {
        ("u1", "d1", at(days=-2), START_TIME, "made first", None, True)
    }


def test_velocity_counts_distinct_payments_across_batches_and_midnight(
    feed, table, checkpoint
):
    signals = table(SIGNALS_LAYOUT)
    failed = [
        payment(
            f"f{i}", event_time=at(hours=12, minutes=minutes), payment_status="failed"
        )
        for i, minutes in enumerate([-2, 0, 1])
    ]
    rows = landed(
        [
            failed[2],
            failed[2],
            failed[1],
            payment("f0", event_time=at(hours=12)),
            failed[0],
            failed[1],
        ]
    )

    feed(
        lambda stream: start_velocity_signals(
            stream, signals, checkpoint, AVAILABLE_NOW
        ),
        LANDED_PAYMENT_SCHEMA,
        rows[:4],
        rows[4:],
    )

    assert values(signals.read()) == {
        ("u1", at(hours=12, minutes=minutes), 3, 3) for minutes in (-3, -2)
    }


@pytest.mark.parametrize("alerts_first", [True, False])
def test_followups_are_independent_of_stream_arrival_order(
    feed, table, checkpoint, alerts_first
):
    followups = table(FOLLOWUPS_LAYOUT)
    alert_time = at(hours=12, minutes=-1)
    alerts = [scored("alert", event_time=alert_time, risk_band="alert")] * 2
    alerts += [scored("alone", user_id="u2", risk_band="alert")]
    payments = [
        scored("same instant", event_time=alert_time),
        scored("failed", event_time=at(hours=12), payment_status="failed"),
        scored("next", event_time=at(hours=12), amount=NAN),
        scored("next", event_time=at(hours=12, seconds=1), amount=None),
        scored("last", event_time=at(hours=12, minutes=4), amount=5.0),
        scored(
            "too late", event_time=at(hours=12, minutes=4, microseconds=1), amount=99.0
        ),
    ]

    def start_query(stream):
        is_alert = stream["risk_band"] == "alert"
        return start_alert_followups(
            stream.filter(is_alert),
            stream.filter(~is_alert),
            followups,
            checkpoint,
            AVAILABLE_NOW,
        )

    feed(
        start_query,
        SCORED_PAYMENT_SCHEMA,
        *([alerts, payments] if alerts_first else [payments, alerts]),
    )

    assert values(followups.read()) == {
        ("alert", "u1", alert_time, 2, at(hours=12), 5.0),
        ("alone", "u2", START_TIME, 0, None, None),
    }


def test_replay_segment_is_splittable_and_deleted_on_exit(spark):
    sorted_df = spark.range(300_000, numPartitions=1).selectExpr(
        "timestamp_micros(id) AS at", "md5(string(id))"
    )

    with Replay.by_period(sorted_df, "at", HOUR) as replay:
        replay.deliver()
        (path,) = list_data_files(replay.log.folder.uri)
        assert pq.read_metadata(path).num_row_groups >= 4

    assert not path.exists()
