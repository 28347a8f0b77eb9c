"""Payment message topics, backed by a Kafka broker or by a directory that emulates one.

Both are read as streams with the columns of `schemas.MESSAGE_SCHEMA`. Starting from the latest offset applies
only to a consumer's first run; later runs resume from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riskline.schemas import LONG, MESSAGE_SCHEMA, schema
from riskline.sources.files import Folder

_MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    """The interface that jobs use to consume and publish messages."""

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        """Return a message stream for the consumer that tracks its progress in `checkpoint`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish one message per row, given the columns `message_id`, `received_at` and `payload`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are passed unchanged."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, from_latest: bool) -> dict[str, str]:
        """Return the Kafka source options. Offsets no longer available on the broker don't fail the query."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        records_df = (
            self.spark.readStream.format("kafka")
            .options(**self.source_options(from_latest))
            .load()
        )
        return messages_from_records(records_df)

    def publish(self, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records_from_messages(messages_df).write.format("kafka").options(
            **options
        ).save()


def messages_from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Message IDs are unique within the topic and increase within a partition."""
    return records_df.selectExpr(
        f"`offset` * {_MAX_KAFKA_PARTITIONS} + `partition` AS message_id",
        "bigint(`partition`) AS topic_partition",
        "`offset` AS log_offset",
        "`timestamp` AS received_at",
        "`value` AS payload",
    )


def records_from_messages(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by message ID to avoid partition skew from high-volume users."""
    return messages_df.selectExpr(
        "binary(string(message_id)) AS key", "payload AS value"
    )


class SegmentLog:
    """An append-only directory of numbered Parquet segments that can be read as a stream."""

    def __init__(self, spark: SparkSession, path: str, row_schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._stored_schema = schema(row_schema, segment=LONG)

    def next_segment(self) -> Folder:
        """Return the directory for the next segment."""
        return self.folder / f"segment={self._end()}"

    def read(self) -> DataFrame:
        """Read all segments written so far."""
        return self.folder.read(self._stored_schema).drop("segment")

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        """Read the log as a stream. Partition pruning ensures that a skipped backlog is never scanned."""
        start_segment = self._attach(checkpoint, self._end() if from_latest else 0)
        stream_df = self.spark.readStream.schema(self._stored_schema).parquet(
            self.folder.create().uri
        )
        return stream_df.filter(col("segment") >= start_segment).drop("segment")

    def _end(self) -> int:
        return max(self.folder.numbered_parts("segment"), default=-1) + 1

    def _attach(self, checkpoint: str, segment: int) -> int:
        """Return the consumer's starting segment, initializing it to `segment` on the first run."""
        marker_dir = Folder(self.spark, checkpoint) / "attached"
        if not marker_dir.numbered_parts("segment"):
            (marker_dir / f"segment={segment}").create()
        return marker_dir.numbered_parts("segment")[0]


class FolderTopic(SegmentLog):
    """A file-based topic for running streams without a broker. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGE_SCHEMA)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the messages as a new topic partition, using their IDs as offsets.

        The messages are written to a hidden staging directory that is then renamed. On file systems with atomic
        renames, a running consumer receives all of them in one micro-batch.
        """
        position_cols = {
            "topic_partition": lit(self._end()).cast("long"),
            "log_offset": col("message_id"),
        }
        staging_dir = self.folder / f"_arriving-{uuid4().hex}"
        staging_dir.write(
            messages_df.withColumns(position_cols).select(*MESSAGE_SCHEMA.names)
        )
        staging_dir.move_to(self.next_segment())
