"""All conversations in these tests are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from riskline.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key, frame, collect_records

EVENT_COLUMNS = ("conv_id", "seq", "turn", "message_id", "kind", "role", "text")
EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id string, kind string, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEMPLATE.markers, "\\", "<", "turn>", "<\\turn>", "\n", "é𝒳"])
).map("".join)


def log(spark, events):
    events = random.Random(6).sample(events, len(events))
    return frame(
        spark, EVENT_SCHEMA, [dict(zip(EVENT_COLUMNS, event)) for event in events]
    )


def parse_turns(formatted_df) -> dict:
    return {
        row["conv_id"]: list(TEMPLATE.parse(row["text"]))
        for row in collect_records(formatted_df)
    }


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        )
    )
)
def test_render_round_trips_and_prevents_marker_injection(turns):
    text, spans = TEMPLATE.render(turns)

    assert list(TEMPLATE.parse(text)) == turns
    assert all(text.count(marker) == len(turns) for marker in TEMPLATE.markers)
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [
        TEMPLATE.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


def test_reconstructs_final_messages_from_events(spark):
    events = [
        (1, 1, 0, "q", "message", "user", "Helo"),
        (1, 2, 1, "a", "message", "assistant", ""),
        (1, 3, 1, "a", "delta", None, "Wh"),
        (1, 4, 0, "q", "edit", None, "Hello"),
        (1, 5, 1, "a", "regenerate", None, None),
        (1, 6, 1, "a", "delta", None, "Hi "),
        (1, 6, 1, "a", "delta", None, "Hi "),
        (1, 7, 2, "x", "message", "user", "never mind"),
        (1, 8, 1, "a", "delta", None, "</turn>"),
        (1, 9, 2, "x", "delete", None, None),
        (1, 10, 2, "x", "delta", None, "late"),
        (1, 11, 1, "a", "typing", None, "ignored"),
    ]

    (row,) = collect_records(format_conversations(log(spark, events)))

    assert (
        row["text"]
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi <\\/turn></turn>\n"
    )
    assert (row["n_turns"], row["loss_spans"]) == (2, [{"start": 50, "end": 61}])


def test_handles_nulls_ties_and_extra_columns(spark):
    long_text = "z" * 3_000_000
    events = [
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
        (None, None, None, None, None, None, None),
        (2, 1, 0, "m", "message", "user", "second"),
        (2, 1, 0, "n", "message", "user", "first"),
        (2, 2, 1, "o", "message", "assistant", None),
        (3, 1, 0, "m", "message", "user", long_text),
    ]

    formatted_df = format_conversations(
        with_conflicting_columns(log(spark, events), "part", "n_turns")
    )

    assert parse_turns(formatted_df) == {
        None: [("", "ab")],
        2: [("user", "first"), ("user", "second"), ("assistant", "")],
        3: [("user", long_text)],
    }
    assert (
        collect_records(audit_conversations(format_conversations(log(spark, [])))) == []
    )


def test_long_conversation_is_split_into_parts_and_reassembled_by_audit(spark):
    turns = [
        (turn, ("user", "assistant")[turn % 2], f"é\\{turn}") for turn in range(1000)
    ] + [(None, "user", "last")]
    events = [
        (1, seq, turn, "m", "message", role, text)
        for seq, (turn, role, text) in enumerate(turns)
    ]

    formatted_df = format_conversations(log(spark, events))

    assistant_text = "".join(text for _, role, text in turns if role == "assistant")
    assert formatted_df.count() == 5
    assert collect_records(audit_conversations(formatted_df)) == [
        {
            "conv_id": 1,
            "n_turns": 1001,
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for _, role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(assistant_text),
            "loss_sha256": sha256(assistant_text.encode()).hexdigest(),
            "formatted_chars": len(TEMPLATE.render(turn[1:] for turn in turns)[0]),
        }
    ]


def test_audit_reshuffles_only_multipart_conversations(either):
    turns = {
        1: [0, 1],
        2: [0, 2],
        3: [4, 5],
        4: [None],
        5: [1, None],
        None: [0, 1, 2, 3],
    }
    events = [
        (conv_id, 0, turn, "m", "message", "user", f"t{turn}")
        for conv_id in turns
        for turn in turns[conv_id]
    ]

    formatted_df = format_conversations(log(either, events), turns_per_part=2)
    audit_df = audit_conversations(formatted_df)

    assert {
        row["conv_id"] for row in collect_records(formatted_df) if row["is_whole"]
    } == {1, 3, 4}
    default_audit_df = audit_conversations(format_conversations(log(either, events)))
    assert collect_by_key(audit_df, "conv_id") == collect_by_key(
        default_audit_df, "conv_id"
    )
    assert sorted(row["n_turns"] for row in collect_records(audit_df)) == sorted(
        map(len, turns.values())
    )
    # One MapInArrow formats single-part conversations, one formats multipart ones, and one parses them for the audit.
    assert (
        audit_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 3
    )
