"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from riskline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    dictionary_encode,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Fibonacci hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text `i` are `codes[bounds[i]:bounds[i + 1]]`, indexing `vocabulary`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize texts on runs of `separators`, optionally lowercasing ASCII letters. A null text has no words."""
        data, text_offsets = flatten_binary_array(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        codes, vocabulary = dictionary_encode(
            to_binary_array(word_bytes, lengths_to_offsets(ends + 1 - starts))
        )
        return cls(codes, np.searchsorted(starts, text_offsets), vocabulary)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each position to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram after appending one word."""
    mixed = ngram_hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + word_hashes
