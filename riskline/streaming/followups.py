"""Track successful payments made shortly after a user's alert, using the alert and scored streams.

Spark's stream-stream outer join requires watermarks, which drop late rows, and emits every alert-payment pair
for a high-volume user. Instead, successful payments are stored in a date-partitioned table, and each micro-batch
recomputes its new alerts and any stored alerts that its payments may follow. Either stream may run ahead.
Replaying a batch is idempotent because only distinct id counts and min/max values are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.clock import MINUTE
from riskline.functions.fields import is_successful, nan_to_null
from riskline.operators.nearby import with_range_aggregates
from riskline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, schema
from riskline.sources.scratch import Scratch
from riskline.sources.tables import FolderTable, TableLayout
from riskline.streaming.batches import (
    TargetTable,
    Trigger,
    for_each_batch,
    read_within_time_offsets,
)

FOLLOWUP_WINDOW = 5 * MINUTE

_EVENT_SCHEMA = schema(transaction_id=TEXT, user_id=TEXT, event_time=TIMESTAMP)
FOLLOWUP_KEY = tuple(_EVENT_SCHEMA.names)
FOLLOWUP_INPUT_COLUMNS = (*_EVENT_SCHEMA.names, "amount", "payment_status")
_SUCCESSES_LAYOUT = TableLayout(schema(_EVENT_SCHEMA, amount=DOUBLE), cluster_by=())
FOLLOWUPS_LAYOUT = TableLayout(
    schema(
        _EVENT_SCHEMA,
        followups=LONG,
        first_followup_at=TIMESTAMP,
        max_followup_amount=DOUBLE,
    ),
    cluster_by=("user_id",),
)


def start_alert_followups(
    alerts: DataFrame,
    scored: DataFrame,
    table: TargetTable,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that upserts one row per alert, with or without follow-ups, into a `FOLLOWUPS_LAYOUT` table."""
    successes_table = FolderTable(
        table.spark, f"{checkpoint}/successes", _SUCCESSES_LAYOUT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = batch_df.filter("is_alert").select(*_EVENT_SCHEMA.names)
        payments_df = batch_df.filter("NOT is_alert")
        if successes_table.append(payments_df) and table.exists():
            affected_df = (
                read_within_time_offsets(table, payments_df, (-FOLLOWUP_WINDOW, -1))
                .select(*_EVENT_SCHEMA.names)
                .unionByName(affected_df)
            )
        with Scratch(table.spark) as scratch:
            affected_df, affected_count = scratch.store_and_count(
                affected_df.distinct()
            )
            if affected_count:
                candidates_df = read_within_time_offsets(
                    successes_table, affected_df, (1, FOLLOWUP_WINDOW)
                )
                table.upsert(
                    scratch.store(count_followups(affected_df, candidates_df, scratch)),
                    FOLLOWUP_KEY,
                )

    alert_events_df = alerts.selectExpr(
        *_EVENT_SCHEMA.names, "double(NULL) AS amount", "true AS is_alert"
    )
    success_events_df = scored.filter(is_successful()).selectExpr(
        *_EVENT_SCHEMA.names, "amount", "false AS is_alert"
    )
    return for_each_batch(
        alert_events_df.unionByName(success_events_df),
        process_batch,
        checkpoint,
        trigger,
    )


def count_followups(
    alerts: DataFrame, successes_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add aggregates of the user's successful payments in (alert time, alert time + 5 minutes] to each alert."""
    return with_range_aggregates(
        alerts,
        successes_df,
        offsets=(1, FOLLOWUP_WINDOW),
        distinct={"followups": col("transaction_id")},
        extremes={
            "first_followup_at": (F.min, col("event_time")),
            "max_followup_amount": (F.max, nan_to_null()),
        },
        scratch=scratch,
    )
