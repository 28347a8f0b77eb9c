from __future__ import annotations

import math
import re

import pytest
from pyspark.sql.functions import udf

from riskline.llm.license_templates import NOTICE_TEMPLATES, Template
from riskline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, collect_records


def run_license_scan(spark, texts, **options) -> list[dict]:
    return [
        row
        for _, row in sorted(
            collect_by_key(
                scan_licenses(documents(spark, texts), **options), "doc_id"
            ).items()
        )
    ]


def test_detects_every_notice_embedded_in_text(spark):
    rows = run_license_scan(
        spark,
        [
            f"Some words.\n# {notice.text.upper()}\nMore words."
            for notice in NOTICE_TEMPLATES
        ],
    )

    for notice, row in zip(NOTICE_TEMPLATES, rows):
        assert notice.label in row["labels"] and row["score"] == notice.confidence


def test_license_names_match_at_every_position_and_require_exact_words(spark):
    texts = [
        "MIT-license, cc cc by by; mit\nlicense",
        "mit a license, license mit, accby",
    ]
    texts.append("x " * 200_000 + "cc by " * 3000)

    matched, unmatched, long_doc = run_license_scan(spark, texts)

    assert [(match["start"], match["label"]) for match in matched["matches"]] == [
        (0, "mit"),
        (3, "cc-by"),
        (6, "mit"),
    ]
    assert (matched["labels"], matched["score"], matched["n_words"]) == (
        ["cc-by", "mit"],
        0.5,
        8,
    )
    assert unmatched["matches"] == []
    assert [match["start"] for match in long_doc["matches"]] == list(
        range(200_000, 206_000, 2)
    )


def test_notice_matching_allows_rewording_but_requires_key_phrases(spark):
    # Synthetic license.
    notice = Template(
        "tea",
        "you may brew and share this tea provided the pot is warmed first",
        ("share this tea",),
    )
    texts = [
        "you may brew and share this tea provided the pot is warmed first",
        "you may steep and freely share this tea provided that the pot is warmed first",
        "you may brew and share your tea provided this pot is warmed first",
        "share this tea",
        "warmed first pot provided one two three four five six share this tea seven eight nine ten you may brew",
    ]

    rows = run_license_scan(spark, texts, templates=[notice])

    assert [[match["start"] for match in row["matches"]] for row in rows] == [
        [4],
        [5],
        [],
        [],
        [],
    ]
    assert rows[0]["score"] == 1 and 0.7 < rows[1]["score"] < 1


def test_edge_cases_have_no_labels_and_plan_has_no_shuffle_or_python_udf(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "words",
        "matches",
        "score",
    )

    result = scan_licenses(docs)

    assert [(row["labels"], row["score"]) for row in collect_records(result)] == [
        ([], 0.0)
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert not re.search("Python|Exchange", get_physical_plan(result))
    assert run_license_scan(spark, []) == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs, [Template("broken", "a b", ("c",))])


def test_text_column_is_evaluated_once_per_row(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(spark, ["MIT License", "no name", None]).withColumn(
        "text", count_reads("text")
    )

    assert sorted(row["labels"] for row in collect_records(scan_licenses(docs))) == [
        [],
        [],
        ["mit"],
    ]
    assert read_count.value == 3


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    characters = [*map(chr, range(256)), "\u2028", "\u3000", "\U0001f600"]
    texts = [f"{char * 2}MIT{char}License{char}" for char in characters]

    *rows, dotted_i_row = run_license_scan(spark, [*texts, "M\u0130T License"])

    expected = [
        (2, ["mit"]) if char.isascii() and not char.isalnum() else (1, [])
        for char in characters
    ]
    assert [(row["n_words"], row["labels"]) for row in rows] == expected
    assert (dotted_i_row["n_words"], dotted_i_row["labels"]) == (2, [])


def test_null_empty_and_duplicate_rows_are_preserved_and_counted_in_idf(spark):
    # Synthetic license.
    notice = Template("tea", "share tea freely", ("share tea",))
    docs = create_documents_df(
        spark,
        [
            (1, "share tea"),
            (1, "share tea"),
            (1, "freely"),
            (None, None),
            (None, ""),
            (2, " , "),
        ],
    )

    rows = collect_records(scan_licenses(docs, [notice], min_coverage=0.5))

    matched_idf = 2 * (1 + math.log(7 / 3))
    missing_idf = 1 + math.log(7 / 2)
    assert sorted(row["n_words"] for row in rows) == [0, 0, 0, 1, 2, 2]
    assert sorted(row["score"] for row in rows) == pytest.approx(
        [0] * 4 + [matched_idf / (matched_idf + missing_idf)] * 2
    )
    assert [row["matches"] for row in rows if not row["score"]] == [[]] * 4
    assert [row["labels"] for row in collect_records(scan_licenses(docs, []))] == [
        []
    ] * 6
