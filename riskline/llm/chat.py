"""Reconstruct conversations from event logs and render them as training text with a loss mask.

An event has `conv_id`, `seq`, `turn`, `message_id`, `kind`, `role` and `text`. A message is keyed by its turn
(its position in the conversation) and its ID. The event kinds are:

- `message` and `edit`: set the message text;
- `delta`: append streamed text to the message;
- `regenerate`: discard the existing text and restart with this text;
- `delete`: remove the message and ignore any later deltas for it.

The log is partitioned by conversation, sorted by sequence number and replayed in a single streaming pass, so a task
holds only the latest state of each message, never its history. Long conversations are split into parts of
`turns_per_part` turns, which go to different tasks. Concatenating the parts' texts in order gives the full text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskline.llm.workspace import kept
from riskline.operators.skew import broadcast_or_salted_join

TURNS_PER_PART = 256

_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, the role, `separator`, the text, `closing` and a newline.

    Roles and texts are escaped by doubling every backslash and inserting a backslash after each marker's `<`. This
    prevents marker injection, and removing the escape backslashes restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in self.markers
        ):
            raise ValueError(
                "the markers must differ, and each be a name in angle brackets"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self.markers:
            text = text.replace(marker, f"<\\{marker[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the text and the code point spans of messages from `learned_roles`."""
        rendered, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{self.escape(role)}{self.separator}"
            body = self.escape(text)
            if role in self.learned_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered.append(f"{header}{body}{self.closing}\n")
            offset += len(rendered[-1])
        return "".join(rendered), spans

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text back into (role, text) turns."""
        for turn in rendered.split(f"{self.closing}\n")[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation part: `conv_id`, `part`, `n_turns`, `text`, `loss_spans` and `is_whole`.

    `is_whole` marks single-part conversations, which are identified by an initial scan of the IDs and turns.

    Messages are ordered by turn (nulls last), then by role and text. Each message takes the last non-null role
    from its events. Null roles and texts become empty strings, and a null ID is treated like any other ID.
    A message's events are deduplicated on `seq`, keeping the first by kind, text and role, so redelivery is
    safe. Events with a null `seq` are applied last and are not deduplicated. Unknown event kinds are ignored.
    """

    def replay_and_render(events: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, part), part_events in groupby(events, itemgetter(0, 1)):
            turns = _replay_events(event[2:] for event in part_events)
            yield conv_id, part, len(turns), *template.render(turns)

    numeric_cols = [
        col(name).cast("long").alias(name) for name in ("conv_id", "seq", "turn")
    ]
    log_df = (
        events_df.where(col("kind").isin(*_EVENT_KINDS))
        .select(
            *numeric_cols,
            "message_id",
            "kind",
            make_valid_utf8("text").alias("text"),
            "role",
        )
        .selectExpr(
            "conv_id", f"turn div {turns_per_part} AS part", "* EXCEPT (conv_id)"
        )
    )
    # Use the ID's hash as a null-safe join key: the ID can be null, but its hash cannot.
    keyed_df = log_df.withColumn("conversation", xxhash64("conv_id"))
    is_multipart = expr(
        "min(part) < max(part) OR count(part) BETWEEN 1 AND count(1) - 1 AS is_cut"
    )
    multipart_df = kept(
        keyed_df.groupBy("conversation")
        .agg(is_multipart)
        .where("is_cut")
        .select("conversation")
    )

    def format_branch(is_whole: bool) -> DataFrame:
        branch_df = broadcast_or_salted_join(
            keyed_df,
            multipart_df,
            ["conversation"],
            "left_anti" if is_whole else "left_semi",
        ).select(log_df.columns)
        sorted_df = branch_df.repartition("conv_id", "part").sortWithinPartitions(
            *map(asc_nulls_last, log_df.columns)
        )
        return _map_rows(sorted_df, replay_and_render, _FORMATTED_SCHEMA).withColumn(
            "is_whole", lit(is_whole)
        )

    # Union two branches so that a filter on `is_whole` replays only the matching conversations.
    return format_branch(True).union(format_branch(False))


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests to reconcile against the log's source.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` of each role and text, each followed by a newline; `loss_chars`
    and `loss_sha256` of the unescaped text under the loss mask; and `formatted_chars`. Single-part conversations need
    no shuffle. Hashing is sequential, so a multipart conversation streams through one task, one part at a time.
    """

    def compute_digests(parts: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation_parts in groupby(parts, itemgetter(0)):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in conversation_parts:
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    sorted_df = formatted_df.where("is_whole").union(
        parts_df.sortWithinPartitions("conv_id", asc_nulls_last("part"))
    )
    return _map_rows(
        sorted_df.select("conv_id", "text", "loss_spans"),
        compute_digests,
        _DIGEST_SCHEMA,
    )


@dataclass
class _Message:
    role: str = ""
    pieces: list[str] = field(default_factory=list)
    is_deleted: bool = False
    last_seq: int | None = None


def _replay_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Replay events already sorted by `seq` and return the role and text of each non-deleted message."""
    messages: dict[tuple, _Message] = {}
    for seq, turn, message_id, kind, text, role in events:
        message = messages.setdefault((turn, message_id), _Message())
        if seq is not None and seq == message.last_seq:
            continue
        message.last_seq = seq
        if role is not None:
            message.role = role
        if kind != "delta":
            message.pieces, message.is_deleted = [], kind == "delete"
        if text and not message.is_deleted:
            message.pieces.append(text)
    sorted_messages = sorted(
        (turn is None, turn or 0, message.role, "".join(message.pieces))
        for (turn, _), message in messages.items()
        if not message.is_deleted
    )
    return [(role, text) for *_, role, text in sorted_messages]


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows as tuples through `transform`, which yields tuples matching the `ddl` schema."""
    schema = StructType.fromDDL(ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(transform_batches, schema)
