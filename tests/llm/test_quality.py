from __future__ import annotations

import random

import numpy as np
import pytest

from riskline.llm.mcd import chi_square_quantile, fit_mcd
from riskline.llm.quality import assess_quality, text_statistics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_by_key, frame, collect_records


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["a b c\na b c\n \n \nÉé #1|", "x x x x", "x x x", None, "go on " * 200_000]

    rows_by_id = collect_by_key(
        documents(spark, texts).select(
            "doc_id", text_statistics("text").alias("counts")
        ),
        "doc_id",
    )

    assert rows_by_id[0]["counts"] == {
        "n_words": 8,
        "word_chars": 11,
        "n_symbols": 2,
        "n_capitals": 0,
        "n_digits": 1,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 6,
    }
    assert [rows_by_id[doc_id]["counts"]["n_repeat_words"] for doc_id in (1, 2, 4)] == [
        4,
        0,
        400_000,
    ]
    assert set(rows_by_id[3]["counts"].values()) == {0}


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 7, 24.322)],
)
def test_chi_square_quantiles(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_mcd_estimate_is_robust_to_clustered_outliers(either, scratch):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 1600)
    points = (
        np.rint(np.vstack([inliers, rng.normal([3, -1], 0.1, (400, 2))]) * 1024) / 1024
    )
    rows = [{"group": "large", "point": point} for point in points.tolist()] + [
        {"group": "small", "point": [0, 0]}
    ]

    (estimate,) = collect_records(
        fit_mcd(
            frame(either, "group string, point array<double>", rows),
            [1e-3] * 2,
            scratch,
            10,
        )
    )

    # Reference: run concentration steps (C-steps) on individual points to convergence, starting from the true inliers.
    support = inliers
    for _ in range(50):
        offsets = points - support.mean(axis=0)
        support = points[
            np.argsort(
                (offsets @ np.linalg.inv(np.cov(support.T)) * offsets).sum(axis=1)
            )[:1500]
        ]
    whitening = np.reshape(estimate["whitening"], (2, 2))
    shrinkage = 1 + np.log(0.25) / 3
    assert estimate["center"] == pytest.approx(support.mean(axis=0), abs=0.02)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        np.cov(support.T) / shrinkage, rel=0.03
    )


def test_quality_is_assessed_within_peer_group(spark):
    rng = random.Random(8)

    def make_document(source, formatter=" ".join, lang="en"):
        return {
            "text": formatter(generate_words(rng, rng.randint(60, 200))),
            "lang": lang,
            "source": source,
        }

    format_as_table = " | ".join
    baseline_rows = [make_document("news") for _ in range(200)] + [
        make_document("tables", format_as_table) for _ in range(40)
    ]
    cases = [
        (make_document("news", format_as_table), False, '["en","news"]'),
        (make_document("tables"), False, '["en","tables"]'),
        (
            make_document("news", lambda words: " ".join([*words, "for $5"])),
            True,
            '["en","news"]',
        ),
        (make_document("rare", lambda words: " ".join(words).upper()), False, '["en"]'),
        (make_document(None), True, '["en"]'),
        (make_document(None, lang=None), True, "[]"),
        (make_document("news", lambda words: " ".join(words[:49])), False, None),
        (make_document("news", lambda words: " ".join(words * 2)), False, None),
        ({"text": None}, False, None),
    ]
    rows = (
        [{"doc_id": doc_id} | row for doc_id, (row, *_) in enumerate(cases)]
        + baseline_rows
        + baseline_rows[:5]
    )
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "group", "point", "kept", "n_words"
    )

    assessed_df = assess_quality(docs, min_peers=30)

    rows_by_id = collect_by_key(assessed_df.filter("doc_id IS NOT NULL"), "doc_id")
    assert [(row["kept"], row["peers"]) for _, row in sorted(rows_by_id.items())] == [
        case[1:] for case in cases
    ]
    assert (
        assessed_df.filter("doc_id IS NULL AND kept").count() == len(baseline_rows) + 5
    )


@pytest.mark.parametrize("size", [0, 3])
def test_small_corpus_is_assessed_by_fixed_rules_only(spark, size):
    assessed_rows = collect_records(
        assess_quality(documents(spark, [" ".join(map(str, range(50)))] * size))
    )
    assert [(row["kept"], row["distance"]) for row in assessed_rows] == [
        (True, None)
    ] * size
