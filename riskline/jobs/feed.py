"""Message feed jobs: replay payments into the feed and quarantine rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskline.functions.payload import encode_payment
from riskline.operators.messages import rejected_messages
from riskline.schemas import MESSAGE_SCHEMA, TEXT, schema
from riskline.sizes import repartition_across_cores
from riskline.sources.scratch import Scratch
from riskline.sources.tables import TableLayout, Table
from riskline.sources.topics import Topic

QUARANTINE = TableLayout(
    schema(MESSAGE_SCHEMA, reason=TEXT),
    cluster_by=("reason", "message_id"),
    date_column="received_date",
    time_column="received_at",
)


def publish_payments(landed_df: DataFrame, topic: Topic) -> None:
    """Publish all landed rows, including invalid rows and duplicates, so the stream sees the original traffic."""
    topic.publish(
        repartition_across_cores(landed_df).select(
            col("ingest_id").alias("message_id"),
            col("ingested_at").alias("received_at"),
            encode_payment().alias("payload"),
        )
    )


def quarantine(messages_df: DataFrame, table: Table) -> int:
    """Append rejected messages not already in the table, with payload and reason, and return the number added."""
    with Scratch(messages_df.sparkSession) as scratch:
        return table.append_missing(
            scratch.store(rejected_messages(messages_df)), ["message_id"]
        )
