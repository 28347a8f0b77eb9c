from __future__ import annotations

import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskline.llm.pieces import PieceModel, decode, encode, load_model
from riskline.llm.trie import DoubleArrayTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, frame, collect_records


def build_unigram_model_bytes(pieces: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model with byte fallback in SentencePiece's protobuf wire format."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal, unknown, control, byte = 1, 2, 3, 6
    entries = [
        encode_piece("<unk>", 0, unknown),
        encode_piece("<s>", 0, control),
        encode_piece("</s>", 0, control),
    ]
    entries += [encode_piece(f"<0x{value:02X}>", 0, byte) for value in range(256)]
    entries += [encode_piece(text, score, normal) for text, score in pieces.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x18\x01\x20\x00"
    return (
        b"".join(entries)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


@settings(database=None, deadline=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=4).map(bytes)
    )
)
def test_trie_prefix_search_matches_brute_force(keys):
    values = {key: i for i, key in enumerate(keys)}
    data = b"".join(keys) + b"\x02"
    starts = np.arange(len(data))

    matches = DoubleArrayTrie.build(values).prefixes(
        np.frombuffer(data, np.uint8), starts, starts * 0 + len(data)
    )

    expected = {
        (start, len(key), values[key])
        for key in keys
        for start in starts
        if data.startswith(key, start)
    }
    assert set(zip(*matches)) == expected


def test_unigram_token_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(9)
    vocab = {
        "".join(rng.sample("abcé▁漢", rng.randint(2, 4))) for _ in range(150)
    } | set("abé▁")
    (path := tmp_path / "made-up.model").write_bytes(
        build_unigram_model_bytes({t: -rng.uniform(2, 9) for t in sorted(vocab)})
    )
    samples = [
        "".join(
            rng.choices("abcé 漢z\n", [5, 5, 5, 3, 5, 2, 1, 1], k=rng.randint(0, 60))
        )
        for _ in range(300)
    ]

    rows_by_id = collect_by_key(
        encode(documents(spark, samples), load_model(str(path))), "doc_id"
    )

    expected = SentencePieceProcessor(model_file=str(path)).encode(
        samples, num_threads=1
    )
    assert [
        rows_by_id[doc_id]["token_ids"] for doc_id in range(len(samples))
    ] == expected


def test_encode_decode_round_trip_preserves_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two ▁markers▁  ",
        "<s> <0x41> </s>",
        "-" * 70_000,
        "many words " * 500_000,
    ]
    model = load_model()

    encoded = encode(documents(spark, texts), model).cache()

    assert {
        row["doc_id"]: row["text"] for row in collect_records(decode(encoded, model))
    } == dict(enumerate(texts))
    assert (
        encoded.filter("NOT round_trip OR n_tokens <> nvl(size(token_ids), 0)").count()
        == 0
    )
    assert encoded.filter("doc_id = 12").first()["n_tokens"] == 1_000_001
    encoded.unpersist()


def test_handles_ties_byte_fallback_and_control_or_invalid_ids(spark):
    pieces = {257: ("a", -1.0), 258: ("ab", -2.0), 259: ("bc", -2.0), 260: ("c", -1.0)}
    model = PieceModel.of(pieces, range(256), control_ids=[256], leading_space=False)
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, "abcé"), (None, "abcé")]),
        "encoded",
        "token_ids",
    )
    edge_case_ids_df = frame(
        spark,
        "doc_id long, token_ids array<int>",
        [{"token_ids": [256, 257, None, 999, -1, 0xC3]}],
    )

    assert [
        (row["token_ids"], row["n_byte_tokens"])
        for row in collect_records(encode(docs, model))
    ] == 2 * [([257, 259, 0xC3, 0xA9], 2)]
    assert collect_records(decode(edge_case_ids_df, model))[0]["text"] == "a" + "�" * 4
    assert collect_records(encode(documents(spark, []), model)) == []
    with pytest.raises(ValueError, match="every byte"):
        PieceModel.of(pieces, [])
