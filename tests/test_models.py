"""Tests that validate the models against held-out labels or a direct solution and check for temporal leakage."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from riskline.plans import streams
from riskline.schemas import LABEL_SCHEMA, PROFILE_SCHEMA, SCORED_PAYMENT_SCHEMA
from riskline.sources.datasets import read_table
from riskline.sources.tables import FolderTable
from riskline.streaming.serving import PREDICTIONS_LAYOUT, ModelService
from tests.support import (
    START_TIME,
    at,
    collect_by_key,
    data_dir,
    frame,
    run_sql,
    scored,
)

LATEST_LABELS_SQL = """
SELECT transaction_id, last(is_fraud ORDER BY labeled_at, label_id) AS is_fraud
FROM fraud_labels WHERE is_fraud IS NOT NULL GROUP BY ALL
"""


def table(statement: str, scale: str) -> pd.DataFrame:
    return run_sql(statement, data_dir(scale)).to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def label(label_id: int, transaction_id: str, is_fraud: bool | None) -> dict:
    return {
        "label_id": label_id,
        "transaction_id": transaction_id,
        "labeled_at": START_TIME,
        "is_fraud": is_fraud,
    }


def test_served_model_has_higher_auc_than_rules(spark):
    predictions_pdf = (
        streams.retrain_and_serve_model(spark, data_dir("sf0.1")).toArrow().to_pandas()
    )
    scores_sql = "SELECT transaction_id, max(risk_score) AS score FROM scored_transactions GROUP BY 1"
    holdout_pdf = table(f"{scores_sql} HAVING min(event_time) >= '2025-03-10'", "sf0.1")
    eval_pdf = predictions_pdf.merge(table(LATEST_LABELS_SQL, "sf0.1")).merge(
        holdout_pdf
    )

    assert sorted(predictions_pdf.transaction_id) == sorted(holdout_pdf.transaction_id)
    model_auc, rules_auc = (
        compute_roc_auc(eval_pdf[name], eval_pdf.is_fraud)
        for name in ("fraud_probability", "score")
    )
    assert model_auc > max(0.85, rules_auc)


def test_model_service_trains_on_point_in_time_data_and_scores_each_payment_once(
    spark, tmp_path
):
    labels = [
        label(0, "fraud", True),
        label(1, "honest", False) | {"labeled_at": at(hours=12)},
    ]
    labels.append(label(2, "fraud", False) | {"labeled_at": at(days=9)})
    schedule = [at(days=1).date(), at(days=2).date()]
    batches = [
        [
            scored("fraud", country="JP"),
            scored("honest"),
            scored("at midnight", event_time=at(hours=12)),
        ],
        [
            scored(tx_id, event_time=at(days=2), country=code)
            for tx_id, code in [("a", "JP"), ("b", "VN"), ("fraud", "")]
        ],
    ]
    predictions = FolderTable(spark, f"{tmp_path}/predictions", PREDICTIONS_LAYOUT)
    storage_args = f"{tmp_path}/models", predictions, f"{tmp_path}/checkpoint"
    for batch_id in (0, 1, 1):
        service = ModelService(
            lambda: frame(spark, LABEL_SCHEMA, labels), schedule, *storage_args
        )
        service.process(
            frame(spark, SCORED_PAYMENT_SCHEMA, batches[batch_id]), batch_id
        )

    actual = {
        tx_id: tuple(row.values())[2:]
        for tx_id, row in collect_by_key(predictions.read()).items()
    }

    assert actual.pop("at midnight") == (schedule[0], 1, 1, None)
    assert {tx_id: row[:3] for tx_id, row in actual.items()} == dict.fromkeys(
        "ab", (schedule[1], 2, 1)
    )
    assert actual["a"][3] > 0.5 > actual["b"][3]
