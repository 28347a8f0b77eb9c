"""Incremental per-user sessionization of the scored payment stream.

Spark's session windows emit only closed sessions, require a watermark to do so, and merge all of a user's rows
in one task. Instead, each micro-batch is pre-aggregated into activity spans, which are then merged with the
stored sessions within the session gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, desc, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.fields import is_failed, nan_to_null
from riskline.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from riskline.operators.skew import prefilter_by_keys
from riskline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, schema
from riskline.sources.ledger import Ledger
from riskline.streaming.batches import Trigger, for_each_batch

SESSION_INPUT_COLUMNS = (
    "user_id",
    "event_time",
    "payment_status",
    "risk_score",
    "amount",
)
SESSION_SCHEMA = schema(
    user_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    transactions=LONG,
    failures=LONG,
    max_risk_score=LONG,
    total_amount=DOUBLE,
)


class SessionTable:
    """Stores sessions at `path`. Each batch appends new or extended sessions, superseding the versions they contain."""

    def __init__(self, spark: SparkSession, path: str, gap: int = SESSION_GAP):
        self.gap = gap
        self._versions = Ledger(spark, path, SESSION_SCHEMA)

    def start(
        self, scored_df: DataFrame, checkpoint: str, trigger: Trigger = None
    ) -> StreamingQuery:
        """Consume a stream of scored payments. A late row may merge two sessions into one."""
        return for_each_batch(
            scored_df.select(*SESSION_INPUT_COLUMNS), self.process, checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions, as of the last completed batch."""
        return _get_current_versions(self._versions.read()).drop("batch_id")

    def process(self, scored_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. It reads state from earlier batches only, so a replay produces the same rows."""
        (min_event_micros,) = scored_df.agg(unix_micros(F.min("event_time"))).first()
        if min_event_micros is None:
            return
        new_spans_df = build_activity_spans(
            scored_df,
            self.gap,
            transactions=count("*"),
            failures=count_if(is_failed()),
            max_risk_score=F.max("risk_score"),
            total_amount=F.sum(nan_to_null()),
            is_fresh=lit(True),
        )
        candidates_df = self._versions.read(before=batch_id).filter(
            f"ended_at >= timestamp_micros({min_event_micros - self.gap})"
        )
        sessions_df = merge_spans(
            new_spans_df.unionByName(
                _get_current_versions(
                    prefilter_by_keys(candidates_df, scored_df.select("user_id"))
                ),
                allowMissingColumns=True,
            ),
            self.gap,
            transactions=F.sum("transactions"),
            failures=F.sum("failures"),
            max_risk_score=F.max("max_risk_score"),
            total_amount=F.sum("total_amount"),
            is_fresh=bool_or("is_fresh"),
        )
        self._versions.add(
            sessions_df.filter("is_fresh"), batch_id, _get_current_versions
        )


def _get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the versions not contained in a newer one. Sessions only grow, so overlapping versions are nested."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", desc("batch_id"))
    covered_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("covered_until", covered_until)
        .filter("covered_until IS NULL OR covered_until < started_at")
        .drop("covered_until")
    )
