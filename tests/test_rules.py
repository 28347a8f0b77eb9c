from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit

from riskline.functions.rules import clamp_score, is_alert, risk_band
from tests.support import frame

INPUT_SCHEMA = """amount double, avg_amount_30m double, tx_count_5m long, failed_count_5m long,
    is_new_country boolean, is_new_device boolean, is_international boolean"""
INPUT_COLUMNS = [column_ddl.split()[0] for column_ddl in INPUT_SCHEMA.split(",")]

SPIKE, HIGH, VELOCITY, FAILURES, COUNTRY, DEVICE, INTERNATIONAL = CODES = [
    "amount_spike_vs_user_baseline",
    "high_transaction_amount",
    "high_velocity_transactions",
    "failed_payment_burst",
    "new_country_with_nontrivial_amount",
    "new_device_with_nontrivial_amount",
    "international_payment_risk",
]
POINTS_BY_RULE = dict(zip(CODES, [30, 20, 25, 20, 15, 10, 10]))


def test_risk_bands_and_alerts_use_separate_thresholds(spark):
    scores_df = frame(
        spark,
        "risk_score long",
        [{"risk_score": score} for score in (0, 39, 40, 69, 70, 74, 75, 84, 85)],
    )
    actual = scores_df.orderBy("risk_score").select(risk_band(), is_alert()).collect()
    assert [band for band, _ in actual] == ["low"] * 2 + ["medium"] * 2 + [
        "high"
    ] * 4 + ["critical"]
    assert [alert for _, alert in actual] == [False] * 6 + [True] * 3


def test_scores_are_rounded_and_clamped(spark):
    raw_scores = [-3.0, 0.5, 1.5, 74.5, 75.5, 100.4, 250.0]
    scores = (
        spark.range(1)
        .select(*[clamp_score(lit(value)) for value in raw_scores])
        .first()
    )
    assert list(scores) == [0, 0, 2, 74, 76, 100, 100]
