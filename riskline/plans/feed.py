"""Named queries on the message feed and raw payments, before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from riskline.analytics import feed
from riskline.functions.payload import PAYLOAD_SCHEMA
from riskline.jobs.feed import QUARANTINE, publish_payments, quarantine
from riskline.operators.dedup import get_first_ingested
from riskline.operators.messages import valid_messages
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch
from riskline.sources.tables import FolderTable
from riskline.sources.topics import FolderTopic


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message that has a transaction ID, a user and a parseable timestamp into a typed payment."""
    return valid_messages(read_table(spark, data_dir, "payment_messages"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that fail decoding to a quarantine table, and return each with its rejection reason."""
    table = FolderTable(spark, Scratch(spark).path("quarantine"), QUARANTINE)
    quarantine(read_table(spark, data_dir, "payment_messages"), table)
    return table.read().drop("payload")


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages that a 10-minute watermark would drop from a stream of hourly batches."""
    late_df = feed.find_late_messages(read_table(spark, data_dir, "payment_messages"))
    return late_df.withColumnRenamed("batch_start", "batch_hour")


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data loss for each candidate watermark delay in a stream of one-minute batches."""
    return feed.compute_losses_by_watermark_delay(
        read_table(spark, data_dir, "payment_messages")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log for each topic partition."""
    return feed.find_offset_gaps(read_table(spark, data_dir, "payment_messages"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's hourly volume and peak rates, for sizing the stream and its batches."""
    return feed.compute_hourly_load(read_table(spark, data_dir, "payment_messages"))


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in message payloads to detect producer schema drift."""
    return feed.profile_payload_fields(read_table(spark, data_dir, "payment_messages"))


def publish_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw payment to a folder topic, and return each message with its parsed payload fields."""
    topic = FolderTopic(spark, Scratch(spark).path("topic"))
    publish_payments(read_table(spark, data_dir, "raw_payments"), topic)
    published_df = topic.read().selectExpr(
        "message_id AS ingest_id", "string(payload) AS payload"
    )
    parsed_df = published_df.withColumn(
        "wire", from_json("payload", PAYLOAD_SCHEMA)
    ).select("ingest_id", "payload", "wire.*")
    return parsed_df.withColumn("amount", col("amount").cast("double"))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, returning the first valid row ingested for each transaction with its copy count."""
    return get_first_ingested(read_table(spark, data_dir, "raw_payments"))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for which deduplication had to choose between conflicting versions."""
    return feed.find_conflicting_versions(read_table(spark, data_dir, "raw_payments"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw payments per arrival date as on time, late (by delay) or future-dated."""
    return feed.profile_arrival_delays(read_table(spark, data_dir, "raw_payments"))


def payment_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each payment field is missing or invalid per date, since rules cannot evaluate such values."""
    return feed.profile_field_quality(read_table(spark, data_dir, "raw_payments"))
