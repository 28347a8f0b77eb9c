"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1 values. A trigram's vector binds its letters' vectors, each
rotated by its position, through multiplication. A text's profile is the sum of its trigram vectors, and a
language's prototype is the profile of all its training texts. The predicted language is the one whose prototype has
the highest cosine similarity to the text's profile (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).

A trigram is weighted by the square root of its count, so that a few frequent ones don't dominate. Letters are
lower-cased, and every run of other characters is collapsed to one space. Weights are integers, which makes all sums
exact and the results independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, posexplode, sqrt

from riskline.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    dictionary_encode,
    offsets_to_segment_ids,
    sum_segments,
    to_struct_array,
    make_text_udf,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
# Prototypes are sent to every task, so their number is capped.
MAX_LANGUAGES = 4096
# Cosine similarity threshold for accepting a text. Texts with fewer than FULL_PROFILE_TRIGRAMS trigrams can't cover
# their language's profile, so their threshold scales down with the square root of the trigram count.
MIN_SCORE = 0.25
FULL_PROFILE_TRIGRAMS = 1000

_SPACE = ord(" ")
_LETTER_BITS = 21
_WEIGHT_STEPS = 4
_COUNT_CHUNK_BYTES = 1 << 20
# Profiles are the product of a texts-by-trigrams and a trigrams-by-dimensions matrix. These limits keep both small.
_PROFILE_CHUNK_BYTES = 256 << 10
_PROFILE_CHUNK_ROWS = 64
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned `languages` in ascending order, with one row of `prototypes` each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per `lang` from the full `text` of its rows. Rows with no language or no letters are ignored."""
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def compute_partial_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, rows in _group_by_language(batches):
            bundle = _bundle_vectors(
                rows["trigram"].to_numpy(),
                rows["count"].to_numpy()[None],
                dimensions,
                np.float64,
            )
            yield pa.record_batch(
                {"lang": [lang], "bundle": [bundle[0].astype(np.int64)]}
            )

    sums = (
        labelled_docs.filter(col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(_count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(compute_partial_bundles, "lang string, bundle array<long>")
        .select("lang", posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if sums.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageProfiles(tuple(sums["lang"].unique().to_pylist()), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` (cosine similarity, 0 to 1), `n_trigrams` and `accepted`.

    Predictions use the full text and no other column. A text that is null or has no letters gets `und` with score 0
    and is not accepted, as does every text if `profiles` has no languages. Ties resolve to the first language.
    """
    predictions = docs.select("doc_id", _predict_language(profiles).alias("prediction"))
    return predictions.select(
        "doc_id",
        "prediction.*",
        _is_accepted(col("prediction"), MIN_SCORE).alias("accepted"),
    )


def filter_identified_documents(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` whose text is identified as one of the learned languages."""
    return docs.filter(_is_accepted(_predict_language(profiles), min_score))


def _is_accepted(prediction: Column, min_score: float) -> Column:
    coverage = sqrt(least(lit(1.0), prediction["n_trigrams"] / FULL_PROFILE_TRIGRAMS))
    return prediction["score"] > min_score * coverage


def _predict_language(profiles: LanguageProfiles) -> Column:
    labels = np.array([*profiles.languages, UNDETERMINED])
    prototypes = profiles.prototypes

    def predict(texts: pa.Array) -> pa.Array:
        trigrams, offsets = _extract_trigrams(texts)
        codes, vocabulary = dictionary_encode(trigrams)
        shape = len(texts), len(vocabulary)
        counts = np.bincount(
            offsets_to_segment_ids(offsets) * shape[1] + codes,
            minlength=shape[0] * shape[1],
        ).reshape(shape)
        bundles = _bundle_vectors(
            vocabulary.to_numpy(), counts, prototypes.shape[1], np.float32
        )
        norms = np.outer(
            np.linalg.norm(bundles, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        # The last column is the UNDETERMINED fallback, selected only when no cosine similarity is defined.
        similarities = np.full((len(texts), len(labels)), -np.inf)
        similarities[:, -1] = -2
        np.divide(
            bundles @ prototypes.T, norms, out=similarities[:, :-1], where=norms > 0
        )
        return to_struct_array(
            lang_pred=labels[similarities.argmax(axis=1)],
            score=similarities.max(axis=1).clip(0, 1),
            n_trigrams=np.diff(offsets),
        )

    result_schema = "lang_pred string, score double, n_trigrams long"
    return make_text_udf(
        predict, result_schema, _PROFILE_CHUNK_BYTES, _PROFILE_CHUNK_ROWS
    )("text")


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _group_by_language(batches):
        for chunk in iter_chunks(rows["text"], _COUNT_CHUNK_BYTES):
            trigrams, counts = pc.value_counts(
                _extract_trigrams(rows["text"][chunk])[0]
            ).flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "trigram": trigrams,
                    "count": counts,
                }
            )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams, each as three code points packed into one integer, and the per-text offsets."""
    padded = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    translation_table = np.bincount(code_points)
    alphabet = np.flatnonzero(translation_table)
    translation_table[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, alphabet)
    ]
    symbols = translation_table[code_points]

    is_letter = symbols != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    symbols = symbols[keep_mask]
    lengths = sum_segments(keep_mask, offsets)
    offsets = lengths_to_offsets(lengths)
    is_middle = np.ones(len(symbols), bool)
    is_middle[offsets[:-1]] = is_middle[offsets[1:] - 1] = False
    trigrams = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )
    return trigrams[is_middle[1:-1]], lengths_to_offsets(np.maximum(lengths - 2, 0))


def _bundle_vectors(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int, dtype: type
) -> np.ndarray:
    """Compute the weighted sum of the trigram vectors for each row of `counts`.

    Vectors are bit-packed, with a set bit representing -1, so binding is XOR and each rotation shifts by one byte.
    """
    code_points = [
        trigrams >> (shift * _LETTER_BITS) & (2**_LETTER_BITS - 1) for shift in range(3)
    ]
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    random_bytes = b"".join(
        shake_128(chr(letter).encode()).digest(dimensions // 8) for letter in alphabet
    )
    letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(
        len(alphabet), dimensions // 8
    )
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in range(3)]

    weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts.astype(dtype)))
    negative_sums = np.zeros((len(counts), dimensions))
    for start in range(0, len(trigrams), _VECTOR_BATCH_SIZE):
        batch_slice = slice(start, start + _VECTOR_BATCH_SIZE)
        last, middle, first = (
            vectors[indices[batch_slice]]
            for vectors, indices in zip(rotated, letter_indices.reshape(3, -1))
        )
        negative_sums += weights[:, batch_slice] @ np.unpackbits(
            first ^ middle ^ last, axis=1
        ).astype(dtype)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums
