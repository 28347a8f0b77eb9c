from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from riskline.llm import backoff
from riskline.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngrams(texts, order):
    """Count all n-grams up to `order`. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[start : start + size])
        for words in map(words_of, texts)
        for start in range(len(words))
        for size in range(min(order, len(words) - start) + 1)
    )


def brute_force_log_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score_ngram(tuple(words[max(0, i + 1 - order) : i + 1])))
        for i in range(len(words))
    )


@pytest.fixture
def texts(monkeypatch) -> list[str | None]:
    """Return texts that span multiple shards and partitions."""
    monkeypatch.setattr(backoff, "_SHARD_BYTES", 1000)
    monkeypatch.setattr(backoff, "_LEAST_PARTITION_WORDS", 300)
    rng = random.Random(3)
    random_texts = [
        " ".join(generate_words(rng, rng.randint(0, 80), rng.choice([5, 30, 2000])))
        for _ in range(80)
    ]
    return [*random_texts, random_texts[0], *EDGE_CASE_TEXTS, "on and " * 100_000]


def test_leave_one_out_scores_match_brute_force(spark, texts):
    scores_by_id = collect_by_key(
        score_leave_one_out(documents(spark, texts)), "doc_id"
    )

    corpus_counts = ngrams(texts, 3)
    for doc_id, text in enumerate(texts):
        row = scores_by_id[doc_id]
        assert row["log10_score"] == pytest.approx(
            brute_force_log_score(text, corpus_counts - ngrams([text], 3), 3)
        )
        assert row["n_words"] == len(words_of(text)) == sum(row["n_by_order"])
        assert (row["perplexity"] is None) == (row["n_words"] == 0)


def test_trained_model_scores_match_brute_force(spark, texts):
    counts = count_ngrams(documents(spark, texts[:40]), order=4)

    scores_by_id = collect_by_key(
        score_documents(documents(spark, texts), counts), "doc_id"
    )

    reference_counts = ngrams(texts[:40], 4)
    assert [
        scores_by_id[doc_id]["log10_score"] for doc_id in range(len(texts))
    ] == pytest.approx(
        [brute_force_log_score(text, reference_counts, 4) for text in texts]
    )


def test_matches_hand_computed_scores_with_null_ids_duplicate_ids_and_extra_columns(
    spark,
):
    counts = count_ngrams(documents(spark, ["a b a c"]), order=2)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(doc_id, "A b, c z") for doc_id in (None, 1, 1)]),
        "shard",
        "n_words",
    )

    rows = collect_records(score_documents(docs_df, counts))

    probability = 2 / 4 * 1 / 2 * (0.4 * 1 / 4) * (0.4**2 * 1 / 4)
    assert [row["n_by_order"] for row in rows] == [[1, 2, 1]] * 3
    assert [row["perplexity"] for row in rows] == pytest.approx(
        [probability ** (-1 / 4)] * 3
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_log_scores(spark, texts):
    scores = collect_records(score_leave_one_out(documents(spark, texts), order=2))
    assert [row["log10_score"] for row in scores] == [0.0] * len(texts)
