"""Velocity and failure-burst signals per user, over five-minute sliding windows with a one-minute slide.

Exact distinct counts without a watermark would keep ten state store entries per payment indefinitely. Instead,
the stream stores one narrow Parquet row per payment and recomputes the windows affected by each micro-batch.
Replaying a batch is idempotent because the counts are over distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.clock import HOUR, MINUTE, round_down
from riskline.functions.fields import is_failed, is_valid
from riskline.functions.rules import FAILURE_LIMIT, VELOCITY_LIMIT
from riskline.operators.skew import with_group_aggregates
from riskline.operators.trailing import COUNT_WINDOW
from riskline.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, schema
from riskline.sources.tables import FolderTable, TableLayout
from riskline.streaming.batches import (
    TargetTable,
    Trigger,
    cached,
    for_each_batch,
    read_within_time_offsets,
)

VELOCITY_INPUT_COLUMNS = ("user_id", "transaction_id", "event_time", "payment_status")
SIGNAL_KEY = ("user_id", "window_start")
SIGNALS_LAYOUT = TableLayout(
    schema(user_id=TEXT, window_start=TIMESTAMP, payments=LONG, failed_payments=LONG),
    cluster_by=SIGNAL_KEY,
    time_column="window_start",
)
_OBSERVATIONS_LAYOUT = TableLayout(
    schema(
        user_id=TEXT,
        transaction_id=TEXT,
        event_time=TIMESTAMP,
        failed=BOOLEAN,
        batch_id=LONG,
    ),
    cluster_by=(),
)


def start_velocity_signals(
    landed: DataFrame, table: TargetTable, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain a `SIGNALS_LAYOUT` table of the windows in which a user reaches the velocity or failure limit."""
    observations_table = FolderTable(
        table.spark, f"{checkpoint}/sightings", _OBSERVATIONS_LAYOUT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if observations_table.append(
            batch_df.withColumns(
                {"failed": is_failed(), "batch_id": lit(batch_id).cast("long")}
            )
        ):
            observations_df = read_within_time_offsets(
                observations_table, batch_df, (-COUNT_WINDOW, COUNT_WINDOW)
            )
            candidates_df = _find_candidate_hours(
                observations_df.withColumn("is_fresh", col("batch_id") == batch_id)
            )
            with cached(_compute_signals(candidates_df)) as signals_df:
                table.upsert(signals_df, SIGNAL_KEY)

    return for_each_batch(
        landed.select(*VELOCITY_INPUT_COLUMNS).filter(is_valid()),
        process_batch,
        checkpoint,
        trigger,
    )


def _find_candidate_hours(observations_df: DataFrame) -> DataFrame:
    """Explode observations by the `hour` their windows start in, keeping user-hours that may contain a new signal.

    Most user-hours have too few rows for a signal, so few observations need to be expanded into five windows.
    """
    minute_start = round_down(unix_micros("event_time"), MINUTE)
    hours = array_distinct(
        array(
            round_down(minute_start - (COUNT_WINDOW - MINUTE), HOUR),
            round_down(minute_start, HOUR),
        )
    )
    aggregates = {"size": count("*"), "touched": bool_or("is_fresh")}
    with_counts_df = with_group_aggregates(
        observations_df.withColumn("hour", explode(hours)),
        ["user_id", "hour"],
        **aggregates,
    )
    return with_counts_df.filter(
        f"touched AND size >= {min(VELOCITY_LIMIT, FAILURE_LIMIT)}"
    )


def _compute_signals(candidates_df: DataFrame) -> DataFrame:
    """Return the windows that reach a limit and contain an observation from the current batch.

    A transaction's windows within an hour are encoded as a bitmask, where bit n is the window starting at
    minute n. Deduplication therefore shuffles one row per transaction instead of one per window.
    """
    minute_sql = f"int(floor((unix_micros(event_time) - hour) / {MINUTE}))"
    window_masks_df = candidates_df.selectExpr(
        "*",
        f"greatest({minute_sql} - {COUNT_WINDOW // MINUTE - 1}, 0) AS first",
        f"least({minute_sql}, 59) AS last",
    ).withColumn("windows", expr("shiftleft(2L, last) - shiftleft(1L, first)"))
    transaction_aggregates = [
        "min(first) AS first",
        "max(last) AS last",
        "bit_or(windows) AS seen_in",
        "bit_or(IF(failed, windows, 0)) AS failed_in",
        "bit_or(IF(is_fresh, windows, 0)) AS fresh_in",
    ]
    window_aggregates = [
        "sum(getbit(seen_in, minute)) AS payments",
        "sum(getbit(failed_in, minute)) AS failed_payments",
        "sum(getbit(fresh_in, minute)) > 0 AS is_fresh",
    ]
    return (
        window_masks_df.groupBy("user_id", "hour", "transaction_id")
        .agg(*map(expr, transaction_aggregates))
        .withColumn("minute", explode(sequence("first", "last")))
        .groupBy(
            "user_id",
            expr(f"timestamp_micros(hour + minute * {MINUTE}L) AS window_start"),
        )
        .agg(*map(expr, window_aggregates))
        .filter(
            f"is_fresh AND (payments >= {VELOCITY_LIMIT} OR failed_payments >= {FAILURE_LIMIT})"
        )
        .drop("is_fresh")
    )
