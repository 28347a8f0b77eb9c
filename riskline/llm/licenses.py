"""Finding licence names and notices through a positional index of rare words, with built-in functions only.

The index holds, for each template, the offset of each of its words and that word's inverse document frequency
(IDF) in the corpus. A document's rarest words of a template are looked up in it, and each posting proposes where
the template would begin. The other postings are intersected with the document at their relative positions, and
the template's key phrases must stand there word for word.

The corpus is read once. Each document's length and words of the templates' vocabulary are stored, and its text
only if it has all key words of a template. One aggregation over those words finds the frequencies. The index is as
small as the templates and is part of the plan, so the scan itself shuffles nothing.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from riskline.llm.expressions import nested_literal, let, total
from riskline.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from riskline.llm.workspace import kept

# A notice needs this share of its words' IDF, each within so many words of its place.
MIN_COVERAGE = 0.7
POSITION_TOLERANCE = 3
# The number of a document's rarest words of a template that are looked up, at all of their places.
NUM_PROBE_WORDS = 3
# The index is sent to every task, so the templates have a limit.
MAX_TEMPLATE_WORDS = 200_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SEPARATORS = re.sub(_WORD, "", "".join(map(chr, range(128))).translate(_LOWER_CASE))
_INDEX_SCHEMA = """array<struct<
    label: string, is_name: boolean, confidence: double, slack: int, key_words: array<string>, by_rarity: array<string>,
    postings: array<struct<word: string, offset: int, weight: double>>,
    key_phrases: array<struct<words: array<string>, offset: int>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """For every row: `doc_id`, `n_words`, `matches`, their sorted distinct `labels`, and their best `score`.

    A match is each place of each template, in order: `start`, the word from 0 at which its first key phrase
    begins; `label`; `is_name`, whether the template is one that must stand whole; and `score`, its confidence
    times its coverage. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    A null or empty text has no words, no matches and the score 0. Repeated rows all count for the frequencies.
    """
    template_words = [
        word for template in templates for word in _tokenize(template.text)
    ]
    if len(template_words) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in several runs"
        )
    vocabulary = sorted(set(template_words))
    summaries = kept(_summarize_documents(docs, templates, vocabulary))

    weights = _compute_idf(summaries, vocabulary)
    index = nested_literal(
        [_build_index_entry(template, weights) for template in templates], _INDEX_SCHEMA
    )
    words, present = col("words"), col("present")
    possible = F.filter(index, lambda entry: _contains_all(present, entry["key_words"]))
    matches = flatten(
        transform(
            possible, lambda entry: _match_template(entry, words, present, min_coverage)
        )
    )
    split = summaries.withColumn("words", _split_words("spaced"))
    return split.select(
        "doc_id", "n_words", sort_array(matches).alias("matches")
    ).select(
        "*",
        sort_array(array_distinct("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER_CASE))


def _tokenize_key_phrases(template: Template) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in template.key_phrases or [template.text]]


def _summarize_documents(
    docs: DataFrame, templates: Sequence[Template], vocabulary: list[str]
) -> DataFrame:
    """Each row's `doc_id`, `n_words`, the vocabulary `present` in it and, if it may match, its `spaced` text."""
    # Turning separators into spaces while lower-casing spares the text a regular expression, which is far slower.
    before = string.ascii_uppercase + _SEPARATORS
    after = string.ascii_lowercase + " " * len(_SEPARATORS)
    split = (
        docs.select(
            "doc_id",
            translate(coalesce("text", lit("")), before, after).alias("spaced"),
        )
        .withColumn("words", _split_words("spaced"))
        .withColumn(
            "present",
            array_intersect("words", nested_literal(vocabulary, "array<string>")),
        )
    )
    key_words = [
        [word for phrase in _tokenize_key_phrases(template) for word in phrase]
        for template in templates
    ]
    may_match = exists(
        nested_literal(key_words, "array<array<string>>"),
        lambda keys: _contains_all(col("present"), keys),
    )
    n_words = size("words").cast("long").alias("n_words")
    return split.select(
        "doc_id", n_words, "present", when(may_match, col("spaced")).alias("spaced")
    )


def _split_words(spaced: str) -> Column:
    return array_remove(F.split(spaced, " "), "")


def _contains_all(present: Column, wanted: Column) -> Column:
    return forall(wanted, lambda word: array_contains(present, word))


def _compute_idf(split: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    # The empty word stands for a document as such.
    frequencies = dict(
        split.select(explode(array_append("present", "")))
        .groupBy("col")
        .count()
        .collect()
    )
    documents = frequencies.get("", 0)
    return {
        word: 1 + math.log((documents + 1) / (frequencies.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index_entry(template: Template, weights: Mapping[str, float]) -> dict:
    """One template's entry of the index."""
    words = _tokenize(template.text)
    phrases = _tokenize_key_phrases(template)
    offsets = [
        [at for at in range(len(words)) if words[at : at + len(phrase)] == phrase]
        for phrase in phrases
    ]
    if not all(phrases) or not all(offsets):
        raise ValueError(
            f"a key phrase of {template.label} is empty or not in its text"
        )
    whole_weight = sum(weights[word] for word in words)
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "confidence": template.confidence,
        "slack": POSITION_TOLERANCE if template.key_phrases else 0,
        "key_words": sorted(
            {word for phrase in phrases for word in phrase},
            key=lambda word: (-weights[word], word),
        ),
        "by_rarity": sorted(set(words), key=lambda word: (-weights[word], word)),
        "postings": [
            {"word": word, "offset": at, "weight": weights[word] / whole_weight}
            for at, word in enumerate(words)
        ],
        "key_phrases": [
            {"words": phrase, "offset": found[0]}
            for phrase, found in zip(phrases, offsets)
        ],
    }


def _match_template(
    entry: Column, words: Column, present: Column, min_coverage: float
) -> Column:
    """The places of one template in one document, each with its best score."""

    def aligned(start: Column) -> Column:
        places = transform(
            entry["key_phrases"],
            lambda phrase: _find_phrase_position(phrase, words, start, entry["slack"]),
        )
        return let(
            places,
            lambda found: when(
                forall(found, isnotnull),
                struct(
                    found[0].alias("start"),
                    _compute_coverage(entry, words, start).alias("coverage"),
                ),
            ),
        )

    def best_per_place(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda one, at: ~one["start"].eqNullSafe(get(ranked, at + 1)["start"]),
        )

    alignments = transform(_find_candidate_starts(entry, words, present), aligned)
    verified = sort_array(
        F.filter(alignments, lambda one: one["coverage"] >= min_coverage)
    )
    return transform(
        let(verified, best_per_place),
        lambda one: struct(
            one["start"].cast("long").alias("start"),
            entry["label"].alias("label"),
            entry["is_name"].alias("is_name"),
            (entry["confidence"] * one["coverage"]).alias("score"),
        ),
    )


def _find_candidate_starts(entry: Column, words: Column, present: Column) -> Column:
    """Where the template would begin, by each place of the document's rarest words of it.

    The rarest key word is always among them, so a match is found wherever else the other rare words stand.
    """

    def starts(at: Column) -> Column:
        postings = F.filter(
            entry["postings"], lambda posting: posting["word"] == words[at]
        )
        return transform(postings, lambda posting: at - posting["offset"])

    def places(probes: Column) -> Column:
        return F.filter(
            sequence(lit(0), size(words) - 1),
            lambda at: array_contains(probes, words[at]),
        )

    rarest = F.slice(array_intersect(entry["by_rarity"], present), 1, NUM_PROBE_WORDS)
    probed = let(array_union(rarest, F.slice(entry["key_words"], 1, 1)), places)
    return array_distinct(flatten(transform(probed, starts)))


def _nearby_positions(place: Column, slack: Column) -> Column:
    return sequence(place - slack, place + slack)


def _find_phrase_position(
    phrase: Column, words: Column, start: Column, slack: Column
) -> Column:
    """The place nearest to where a key phrase belongs at which it stands word for word; null if there is none."""
    expected = start + phrase["offset"]
    found = F.filter(
        _nearby_positions(expected, slack),
        lambda at: when(
            at >= 0, F.slice(words, at + 1, size(phrase["words"])) == phrase["words"]
        ),
    )
    return array_min(
        transform(found, lambda at: struct(F.abs(at - expected), at.alias("at")))
    )["at"]


def _compute_coverage(entry: Column, words: Column, start: Column) -> Column:
    """The share of the template's weight whose postings the document meets at their relative positions."""

    def is_met(posting: Column) -> Column:
        places = _nearby_positions(start + posting["offset"], entry["slack"])
        return exists(places, lambda at: get(words, at) == posting["word"])

    return F.round(total(F.filter(entry["postings"], is_met)["weight"], "double"), 9)
