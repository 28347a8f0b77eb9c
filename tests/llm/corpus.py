"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "!!! ???",
    "two words",
    "Élan ÉLAN Kelvin İi 𝒳y 漢字 nbsp \x00 nul\x1c ",
    "same same same same same same same same same same same same",
    "w" * 5000,
]
_WORDS = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)]


def documents(spark: SparkSession, texts: Iterable[str | None], **columns) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            {"doc_id": doc_id, "text": text} | columns
            for doc_id, text in enumerate(texts)
        ],
    )


def create_documents_df(
    spark: SparkSession, pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
    )


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = len(_WORDS)
) -> list[str]:
    """Sample `num_words` words with replacement from a vocabulary of `vocab_size` words."""
    return rng.choices(_WORDS[:vocab_size], k=num_words)


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one whose name requires quoting."""
    return docs_df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*column_names, "odd.name")]
    )
