from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import shake_128

import numpy as np
import pytest

from riskline.llm.language import (
    identify_languages,
    filter_identified_documents,
    fit_language_profiles,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, frame, collect_records

# Three synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "se"],
    "ak": ["ak", "ot", "im", "ur", "es"],
    "el": ["λο", "γα", "πι", "νε"],
}


def generate_sentence(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def profile(texts, dimensions):
    """Compute a reference profile as the weighted sum of character trigram hypervectors."""

    def encode_char(char, byte_shift):
        bits = np.unpackbits(
            np.frombuffer(shake_128(char.encode()).digest(dimensions // 8), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * byte_shift)

    counts = Counter()
    for text in texts:
        normalized = re.sub(
            " +",
            " ",
            "".join(char.lower()[0] if char.isalpha() else " " for char in f" {text} "),
        )
        counts.update(zip(normalized, normalized[1:], normalized[2:]))
    return sum(
        round(4 * n**0.5) * encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
        for (a, b, c), n in counts.items()
    )


@pytest.fixture(scope="module")
def training() -> list[dict]:
    rng = random.Random(7)
    rows = [
        {"lang": lang, "text": generate_sentence(rng, lang, 40)}
        for lang in SYLLABLES
        for _ in range(20)
    ]
    return [
        *rows,
        rows[0],
        {"lang": None, "text": "unlabelled"},
        {"lang": "mute", "text": "123"},
        {"lang": "mute"},
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return fit_language_profiles(frame(spark, DOCUMENT_SCHEMA, training))


def test_prototypes_and_cosine_similarities_match_brute_force(
    spark, training, profiles
):
    assert profiles.languages == ("ak", "el", "ka")
    for lang, prototype in zip(profiles.languages, profiles.prototypes):
        assert (
            prototype
            == profile([row["text"] for row in training if row["lang"] == lang], 2048)
        ).all()

    texts = [*EDGE_CASE_TEXTS, "Kato, MIRU!", "ΛΟΓΑ πινε", "akot " * 200_000]
    rows_by_id = collect_by_key(
        identify_languages(documents(spark, texts), profiles), "doc_id"
    )

    for doc_id, text in enumerate(texts):
        if not any(map(str.isalpha, text or "")):
            assert [
                rows_by_id[doc_id][name] for name in ("lang_pred", "score", "accepted")
            ] == ["und", 0.0, False]
            continue
        doc_vector = profile([text], 2048)
        cosines = (
            profiles.prototypes
            @ doc_vector
            / np.linalg.norm(doc_vector)
            / np.linalg.norm(profiles.prototypes, axis=1)
        )
        assert rows_by_id[doc_id]["lang_pred"] == profiles.languages[cosines.argmax()]
        assert rows_by_id[doc_id]["score"] == pytest.approx(max(0, cosines.max()))


def test_unseen_texts_are_identified_and_accepted(spark, profiles):
    rng = random.Random(8)
    expected_langs = rng.choices(list(SYLLABLES), k=200)
    docs = documents(
        spark,
        [generate_sentence(rng, lang, rng.randint(4, 60)) for lang in expected_langs],
    )

    rows_by_id = collect_by_key(identify_languages(docs, profiles), "doc_id")

    assert [rows_by_id[doc_id]["lang_pred"] for doc_id in range(200)] == expected_langs
    assert all(row["accepted"] for row in rows_by_id.values())


def test_filters_out_unidentified_documents(spark, profiles):
    noise = "".join(random.Random(1).choices("bcdfghjlnpqvwxyz ", k=2000))
    rows = [
        (None, "kato miru"),
        (1, "kato miru"),
        (1, "kato miru"),
        (2, noise),
        (3, None),
        (4, "42"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "prediction"
    )

    assert collect_records(
        filter_identified_documents(docs, profiles)
    ) == collect_records(docs.filter("text = 'kato miru'"))
    assert collect_records(identify_languages(documents(spark, []), profiles)) == []


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert (
        collect_records(identify_languages(documents(spark, ["kato"]), empty_profiles))[
            0
        ]["lang_pred"]
        == "und"
    )
