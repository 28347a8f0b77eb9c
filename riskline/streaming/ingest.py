"""Ingestion streams that store raw messages or deduplicated payments without scoring them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.clock import utc_date
from riskline.operators.messages import WATERMARK_DELAY
from riskline.schemas import DATE, MESSAGE_SCHEMA, schema
from riskline.streaming.batches import (
    BatchPartitionedTable,
    Trigger,
    for_each_batch,
    start_query,
)
from riskline.streaming.gate import ACCEPTED, PaymentGate

RAW_MESSAGE_SCHEMA = schema(MESSAGE_SCHEMA, received_date=DATE)


def start_landing(
    messages: DataFrame, path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append every message, undecoded, to a raw table partitioned by `received_date`.

    The file sink's commit log ensures that readers of `path` see each message exactly once.
    """
    raw_df = messages.withColumn("received_date", utc_date("received_at"))
    writer = (
        raw_df.writeStream.format("parquet")
        .partitionBy("received_date")
        .option("path", path)
    )
    return start_query(writer, checkpoint, trigger)


class DeduplicationStream:
    """Writes the first on-time message per transaction to a table at `path`. Seen ids expire after a short time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        delay: int = WATERMARK_DELAY,
    ):
        self.checkpoint = checkpoint
        self.gate = PaymentGate(spark, checkpoint, delay, forget_ids=True)
        self.emitted = BatchPartitionedTable(spark, path, ACCEPTED)

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint."""
        return for_each_batch(messages, self.process, self.checkpoint, trigger)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Deduplicate one micro-batch and write the accepted payments."""
        admission = self.gate.admit(messages, batch_id)
        self.emitted.write(admission.payments, batch_id)
        self.gate.close(admission)
