"""Document quality filtering: two fixed rules, followed by outlier detection within peer groups.

Each document is represented by a few transformed text statistics. A robust center and covariance are estimated
per language and source, and a document is rejected if its Mahalanobis distance is highly unlikely under a normal
distribution. No thresholds need tuning per statistic, language or source.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    rint,
    sqrt,
    to_json,
    when,
)

from riskline.llm.batches import (
    dictionary_encode,
    offsets_to_segment_ids,
    sum_segments,
    to_struct_array,
    make_text_udf,
)
from riskline.llm.mcd import SUPPORT, chi_square_quantile, fit_mcd, squared_distance
from riskline.llm.words import WHITESPACE, TokenizedTexts, count_remaining_words
from riskline.llm.workspace import kept, workspace
from riskline.operators.skew import broadcast_or_salted_join

# Fixed rules: minimum word count, and maximum percentage of words in repeated word trigrams.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fraction of normally distributed documents to keep, and minimum peer group size for an estimate.
CONFIDENCE = 0.999
MIN_PEERS = 200

# Feature expressions (proportions use the arcsine square root transform) and their minimum standard deviations.
# Most documents have no symbols, digits or duplicate lines, and having a few must not make a document an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_GRID_STEPS = 1024
_CHUNK_BYTES = 512 << 10
_CHARACTER_CLASSES = (
    b"#*$%&|<>",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)
_NON_WORD_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_COUNT_FIELDS = (
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
)
_STATISTIC_FIELDS = ("n_words", *_COUNT_FIELDS, "n_repeat_words")


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null text. Words are split on ASCII whitespace.

    The fields are `n_words`; `word_chars` (code points in words); `n_symbols` (`#*$%&|<>`); `n_capitals` and
    `n_digits` (ASCII only); `n_lines` (non-blank lines); `n_dup_lines` (non-blank lines that duplicate an earlier
    one); and `n_repeat_words` (words in trigrams that occur more than once in the text).
    """
    return make_text_udf(
        _compute_statistics,
        ", ".join(f"{name} long" for name in _STATISTIC_FIELDS),
        _CHUNK_BYTES,
    )(text)


def assess_quality(
    docs: DataFrame,
    confidence: float = CONFIDENCE,
    min_peers: int = MIN_PEERS,
    support: float = SUPPORT,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` fields, `base_failed`, `peers`, `distance` and `kept` for each row.

    Documents that fail a fixed rule, including null and empty ones, are rejected and excluded from peer groups.
    For the rest, `peers` is the first group with at least `min_peers` documents: same `lang` and `source`, then
    same `lang`, then all documents. If no group is large enough, the document is kept with a null `distance`.
    A null language or source is treated as a regular grouping value, and duplicate rows are all counted.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    feature_vector = array(
        *[rint(expr(feature) * _GRID_STEPS) / _GRID_STEPS for feature in FEATURES]
    )
    group_keys = [
        to_json(array(*columns).cast("array<string>"))
        for columns in (["lang", "source"], ["lang"], [])
    ]
    features_df = kept(
        docs.select(
            "doc_id",
            array(*group_keys).alias("groups"),
            text_statistics("text").alias("statistics"),
        )
        .select("doc_id", "groups", "statistics.*")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("point", when(~col("base_failed"), feature_vector))
    )
    with workspace(docs.sparkSession) as scratch:
        points_df = features_df.filter("NOT base_failed").select(
            explode("groups").alias("group"), "point"
        )
        estimates_df = kept(
            fit_mcd(points_df, list(FEATURES.values()), scratch, min_peers, support)
        )

    scored_df = features_df.selectExpr(
        "*", "string(NULL) AS peers", "double(NULL) AS distance"
    )
    for level in range(len(group_keys)):
        scored_df = (
            broadcast_or_salted_join(
                scored_df.withColumn("group", col("groups")[level]),
                estimates_df,
                ["group"],
                "left",
            )
            .withColumn(
                "distance", coalesce("distance", sqrt(squared_distance(len(FEATURES))))
            )
            .withColumn(
                "peers",
                coalesce("peers", when(col("distance").isNotNull(), col("group"))),
            )
            .drop(*estimates_df.columns)
        )
    is_outlier = coalesce(
        col("distance") ** 2 > chi_square_quantile(confidence, len(FEATURES)),
        lit(False),
    )
    is_accepted = (~col("base_failed") & ~is_outlier).alias("kept")
    return scored_df.select(
        "doc_id", *_STATISTIC_FIELDS, "base_failed", "peers", "distance", is_accepted
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts, WHITESPACE, lower=False)
    counts = np.array(
        [_counts(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()],
        np.int64,
    )
    return to_struct_array(
        n_words=words.counts,
        **dict(zip(_COUNT_FIELDS, counts.T)),
        n_repeat_words=_count_repeated_words(words),
    )


def _counts(text: bytes) -> list[int]:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return [
        len(text.translate(None, _NON_WORD_BYTES)),
        *[
            len(text) - len(text.translate(None, characters))
            for characters in _CHARACTER_CLASSES
        ],
        len(lines),
        len(lines) - len(set(lines)),
    ]


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    N-gram ids are built per text one word at a time, and prefixes that occur only once are pruned immediately.
    """
    starts = np.flatnonzero(count_remaining_words(words.bounds) >= 3)
    ngram_ids = offsets_to_segment_ids(words.bounds)[starts]
    for offset in range(3):
        ngram_ids, _ = dictionary_encode(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return sum_segments(is_repeated, words.bounds)
