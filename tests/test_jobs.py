"""Tests for the batch jobs: backfills, the nightly job and the dashboard."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from riskline.jobs import dashboard
from riskline.operators.tiers import cutoff_date
from riskline.schemas import (
    LANDED_PAYMENT_SCHEMA,
    MESSAGE_SCHEMA,
    SCORED_PAYMENT_SCHEMA,
)
from riskline.sources.tables import PROFILES_LAYOUT, FolderTable
from tests.support import (
    NAN,
    at,
    frame,
    landed,
    payment,
    collect_records,
    scored,
)

RUN_TIME = datetime(2025, 4, 1, 2, tzinfo=timezone.utc)
HIGH_RISK_ROWS = [
    scored("later", event_time=at(hours=1), risk_score=75, amount=30.0, country="US"),
    scored("earlier", risk_score=74, amount=NAN, country=""),
    scored(
        "last cold",
        event_time=at(days=1, hours=12, microseconds=-1),
        amount=None,
        country=None,
    ),
    scored("first hot", event_time=at(days=1, hours=12)),
]
BURST_IDS = [f"x{i}" for i in range(6)]


@pytest.fixture
def profiles(spark, tmp_path):
    return FolderTable(spark, f"{tmp_path}/profiles", PROFILES_LAYOUT)


@pytest.fixture
def hot(spark):
    return frame(spark, SCORED_PAYMENT_SCHEMA, HIGH_RISK_ROWS)


def test_cutoff_date_uses_utc():
    assert cutoff_date(
        datetime(2025, 4, 1, 2, tzinfo=timezone(timedelta(hours=7)))
    ) == date(2025, 3, 2)


@pytest.mark.parametrize("row_limit", [1, 3, 4, 100])
def test_get_recent_payments_returns_latest_rows_in_window(either, row_limit):
    newest_first = [
        scored("future", event_time=at(hours=7)),
        scored("a", event_time=at(hours=1, microseconds=5), risk_score=80),
        scored("a", event_time=at(hours=1, microseconds=5), risk_score=20),
        scored("b", event_time=at(hours=1, microseconds=5), risk_score=90),
        scored("same second", event_time=at(hours=1)),
        scored("on the edge"),
    ]
    df = frame(
        either,
        SCORED_PAYMENT_SCHEMA,
        [scored("too old", event_time=at(microseconds=-1)), *newest_first[::-1]],
    )

    recent_payments = collect_records(
        dashboard.get_recent_payments(df, at(hours=6), row_limit=row_limit)
    )

    assert sorted(
        (row["transaction_id"], row["risk_score"]) for row in recent_payments
    ) == sorted(
        (row["transaction_id"], row["risk_score"]) for row in newest_first[:row_limit]
    )


def test_dashboard_writes_all_reports_with_row_limit_applied(hot, scratch, tmp_path):
    reports = dashboard.refresh(hot, at(hours=6), scratch, row_limit=3)
    reports.deliver(str(tmp_path))

    rows_by_report = {
        path.name: [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
        for path in tmp_path.iterdir()
    }
    assert rows_by_report == {
        "key_figures": [(3, 1, 100 / 3, 25.0)],
        "risk_band_histogram": [("low", 3)],
        "top_risk_countries": [(1, "US", 75.0), (2, "VN", 0.0)],
        "recent_high_risk": [(at(hours=1), "u1", "US", 30.0, "success", 75, "low")],
    }


def test_dashboard_writes_only_key_figures_and_notice_for_empty_window(
    hot, scratch, tmp_path
):
    reports = dashboard.refresh(hot, RUN_TIME, scratch)
    reports.deliver(str(tmp_path))

    assert tuple(reports.key_figures.first()) == (0, 0, 0.0, None)
    assert {path.name for path in tmp_path.iterdir()} == {"key_figures", "notice"}
