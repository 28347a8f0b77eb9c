"""Encode text as SentencePiece token ids using unigram segmentation, and decode the ids back to text.

Each text is split into the sequence of pieces with the highest total log score (Kudo, "Subword regularization",
2018), found by the Viterbi algorithm over a double-array trie. Out-of-vocabulary characters use byte fallback.

Spaces map to the marker `▁`, and one is prepended if the model requires it. No other normalization is applied,
and a literal `▁` in the input is encoded as bytes, so the round trip is always lossless.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from riskline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    to_list_array,
    dictionary_encode,
    concat_ranges,
    sum_segments,
    to_struct_array,
    make_text_udf,
)
from riskline.llm.trie import DoubleArrayTrie

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece's space marker, and the penalty subtracted from the lowest score for out-of-vocabulary characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_REPLACEMENT = "�".encode()
_CHUNK_BYTES = 4 << 20
_POSITION_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with `spellings` and `scores` indexed by token id, and `byte_ids` and `byte_scores` by byte.

    `joinable[a, b]` is true if byte `b` follows byte `a` in any piece.
    """

    trie: DoubleArrayTrie
    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_scores: np.ndarray
    joinable: np.ndarray
    leading_space: bool

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
        leading_space: bool = True,
    ) -> PieceModel:
        """Build a model from (piece, log score) pairs by id, the 256 byte ids, and control ids that emit no text."""
        if len(byte_ids) != 256:
            raise ValueError("the model needs a piece for every byte")
        bytes_by_id = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for token_id, (piece, _) in pieces.items()
        }
        joinable = np.zeros((256, 256), bool)
        for piece_bytes in bytes_by_id.values():
            for pair in zip(piece_bytes, piece_bytes[1:]):
                joinable[pair] = True
        trie = DoubleArrayTrie.build(
            {piece_bytes: token_id for token_id, piece_bytes in bytes_by_id.items()}
        )

        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        } | dict.fromkeys(control_ids, b"")
        # The extra trailing entry is used to decode out-of-range ids.
        spellings = pa.array(
            [
                bytes_by_id.get(token_id, _REPLACEMENT)
                for token_id in range(max(bytes_by_id) + 2)
            ]
        )
        scores = np.zeros(len(spellings))
        # Round to float32, as in model files, so float64 sums are exact and ties compare equal.
        scores[list(pieces)] = np.array(
            [score for _, score in pieces.values()], np.float32
        )
        is_leading_byte = np.arange(256) >> 6 != 0b10
        byte_scores = is_leading_byte * (scores.min() - UNKNOWN_PENALTY)
        return cls(
            trie,
            spellings,
            scores,
            np.array(byte_ids),
            byte_scores,
            joinable,
            leading_space,
        )


@lru_cache(maxsize=4)
def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file, from `TOKENIZER_DIR` by default. Executors don't need the file.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
    converted using Zipf's law: the piece of rank r gets a probability proportional to 1 / r.
    """
    processor = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    all_ids = range(processor.get_piece_size())
    special_token_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        token_id
        for token_id in all_ids
        if not any(is_special(token_id) for is_special in special_token_checks)
    ]
    scores = np.array([processor.get_score(token_id) for token_id in ids])
    if (scores == scores.round()).all():
        ranks = np.arange(1, len(ids) + 1)
        scores = -np.log(ranks * (1 / ranks).sum())
    return PieceModel.of(
        {
            token_id: (processor.id_to_piece(token_id), score)
            for token_id, score in zip(ids, scores)
        },
        sorted(filter(processor.is_byte, all_ids), key=processor.id_to_piece),
        list(filter(processor.is_control, all_ids)),
        leading_space=processor.normalize("a").startswith(SPACE_MARKER),
    )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids`, `n_tokens`, `n_byte_tokens` and `round_trip`.

    Produces one row per input row. `round_trip` is true if the ids decode to the original text. Empty text has
    no tokens, and null text has null `token_ids`. Ties between segmentations go to the longer final piece.
    """

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids, offsets = _encode_texts(model, texts)
        token_ids = pc.if_else(texts.is_valid(), to_list_array(ids, offsets), None)
        return to_struct_array(
            token_ids=token_ids,
            n_tokens=np.diff(offsets),
            n_byte_tokens=sum_segments(np.isin(ids, model.byte_ids), offsets),
            round_trip=pc.equal(
                _decode_token_ids(model, token_ids), texts.cast(pa.string())
            ).fill_null(True),
        )

    return_schema = (
        "token_ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    )
    encoded = make_text_udf(encode_and_check, return_schema, _CHUNK_BYTES)("text")
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`. A null array decodes to null.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 bytes decode to the replacement character.
    """

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(model, token_ids)

    return encoded_df.select("doc_id", decode_udf("token_ids").alias("text"))


def _decode_token_ids(model: PieceModel, token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(model.spellings) - 1
    data, piece_offsets = flatten_binary_array(
        model.spellings.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    offsets = piece_offsets[
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    prefix = b" " if model.leading_space else b""
    texts = [
        data[start:stop].removeprefix(prefix).decode(errors="replace")
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )


def _encode_texts(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all texts and the offsets of each text.

    No piece spans a byte pair that isn't joinable, so texts are split at those pairs into independent segments.
    Segments are deduplicated so that each is encoded only once.
    """
    raw, offsets = flatten_binary_array(texts)
    data = np.frombuffer(raw, np.uint8)
    if model.leading_space:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)

    codes, segments = dictionary_encode(to_binary_array(data, segment_offsets))
    ids, id_offsets = _viterbi_encode(model, segments)
    starts = id_offsets[codes]
    stops = id_offsets[codes + 1]
    return (
        ids[concat_ranges(starts, stops)],
        lengths_to_offsets(stops - starts)[np.searchsorted(segment_offsets, offsets)],
    )


def _viterbi_encode(
    model: PieceModel, segments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi vectorized across all segments, returning flattened token ids and per-segment offsets."""
    raw, offsets = flatten_binary_array(segments)
    data = np.frombuffer(raw, np.uint8)
    relative_pos = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    segment_ends = np.repeat(offsets[1:], np.diff(offsets))
    # For the best path ending at each byte (inclusive): its score, its last token id and that token's start.
    best_scores = np.full(len(data), -np.inf)
    best_ids = np.zeros(len(data), np.int32)
    backpointers = np.zeros_like(relative_pos)

    sorted_positions = np.argsort(relative_pos, kind="stable")
    for batch_start in range(0, len(data), _POSITION_BATCH_SIZE):
        positions = sorted_positions[batch_start : batch_start + _POSITION_BATCH_SIZE]
        match_indices, lengths, ids = model.trie.prefixes(
            data, positions, segment_ends[positions]
        )
        edge_starts = np.concatenate([positions, positions[match_indices]])
        edge_ends = np.concatenate([positions, positions[match_indices] + lengths - 1])
        scores = np.concatenate([model.byte_scores[data[positions]], model.scores[ids]])
        ids = np.concatenate([model.byte_ids[data[positions]], ids])
        # Each step handles either the byte fallbacks or the pieces starting at one relative position, so no two
        # edges in a step end at the same byte.
        steps = 2 * relative_pos[edge_starts] + (np.arange(len(ids)) >= len(positions))
        order = np.argsort(steps, kind="stable")
        for edges in np.split(order, np.flatnonzero(np.diff(steps[order])) + 1):
            starts = edge_starts[edges]
            ends = edge_ends[edges]
            path_scores = (
                scores[edges] + best_scores[starts - 1]
                if relative_pos[starts[0]]
                else scores[edges]
            )
            is_better = path_scores > best_scores[ends]
            ends = ends[is_better]
            best_scores[ends], best_ids[ends], backpointers[ends] = (
                path_scores[is_better],
                ids[edges[is_better]],
                starts[is_better],
            )

    on_path = np.zeros(len(data), bool)
    ends = offsets[1:] - 1
    while len(ends):
        on_path[ends] = True
        starts = backpointers[ends]
        ends = starts[relative_pos[starts] > 0] - 1
    token_ends = np.flatnonzero(on_path)
    return best_ids[token_ends], np.searchsorted(token_ends, offsets)
