"""Named queries that replay a table through a streaming job and return the job's output.

The scoring jobs keep running between input batches. The others restart from their checkpoint for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, octet_length, sha2
from pyspark.sql.streaming import StreamingQuery

from riskline.analytics.audits import tier_totals
from riskline.functions.clock import HOUR, as_utc, start_of_day, period_start
from riskline.jobs.backfill import score_landed
from riskline.jobs.nightly import run_nightly
from riskline.jobs.outputs import ScoreTables
from riskline.jobs.warehouse import compact, expire, merge_scores
from riskline.operators.profiles import USER_DAY
from riskline.plans.inputs import make_scratch_score_tables
from riskline.schemas import BOOLEAN, REQUIRED_FIELDS, schema
from riskline.sources.archive import Archive
from riskline.sources.buffered import BufferedTable
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch
from riskline.sources.tables import PROFILES_LAYOUT, FolderTable, TableLayout
from riskline.streaming import rollups
from riskline.streaming.batches import AVAILABLE_NOW
from riskline.streaming.drill import score_with_injected_failure
from riskline.streaming.followups import (
    FOLLOWUP_INPUT_COLUMNS,
    FOLLOWUP_KEY,
    FOLLOWUPS_LAYOUT,
    start_alert_followups,
)
from riskline.streaming.ingest import (
    RAW_MESSAGE_SCHEMA,
    DeduplicationStream,
    start_landing,
)
from riskline.streaming.replay import Replay, run_batches, run_replay
from riskline.streaming.scoring import ScoringStream
from riskline.streaming.serving import PREDICTIONS_LAYOUT, ModelService
from riskline.streaming.sessions import SESSION_INPUT_COLUMNS, SessionTable
from riskline.streaming.velocity import (
    SIGNAL_KEY,
    SIGNALS_LAYOUT,
    VELOCITY_INPUT_COLUMNS,
    start_velocity_signals,
)

# Number of input batches for jobs whose result doesn't depend on batch boundaries.
NUM_REPLAY_BATCHES = 3
# Default times at which the consumer in `stream_start_at_latest` first subscribes and then stops.
ATTACH_TIME = datetime(2025, 4, 1, 22, tzinfo=timezone.utc)
STOP_TIME = datetime(2025, 4, 2, tzinfo=timezone.utc)
# Nightly run times for `hot_table_lifecycle` (the second follows a long downtime), and model retraining dates.
NIGHTLY_RUN_TIMES = (
    datetime(2025, 4, 3, 2, tzinfo=timezone.utc),
    datetime(2025, 5, 1, 2, tzinfo=timezone.utc),
)
RETRAIN_DATES = tuple(date(2025, 3, day) for day in (10, 17, 24, 31))


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream over the topic log, one micro-batch per arrival hour. Return the scored table."""
    _, tables = _run_hourly_scoring(spark, data_dir)
    return tables.scored.read()


def stream_score_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `stream_score_payments`, but use trailing event-time windows that span micro-batches."""
    _, tables = _run_hourly_scoring(spark, data_dir, trailing_windows=True)
    return tables.scored.read()


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `stream_score_payments` job, and return its recorded message counts per micro-batch and outcome."""
    stream, _ = _run_hourly_scoring(spark, data_dir)
    counts_df = stream.gate.batch_counts().withColumn(
        "batch_hour", period_start("first_received_at", HOUR)
    )
    return counts_df.selectExpr(
        "batch_hour",
        "received",
        "invalid",
        "late",
        "repeated",
        "accepted AS scored",
        "alerts",
    )


def stream_score_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the scoring stream between the two writes of its second micro-batch and restart it. Return the alerts."""
    scratch = Scratch(spark)
    tables = make_scratch_score_tables(spark, scratch)
    with _build_hourly_replay(spark, data_dir) as replay:
        score_with_injected_failure(
            replay,
            tables,
            scratch.path("checkpoint"),
            stop_in_batch=min(1, len(replay.pending) - 1),
        )
    return tables.alerts.read()


def stream_score_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the long-running scoring job at the latest offset, replay the log while it runs, and return its scores.

    A directory simulates the broker, and the job is stopped once the log is fully consumed.
    """
    scratch = Scratch(spark)
    tables = make_scratch_score_tables(spark, scratch)
    checkpoint = scratch.path("checkpoint")
    with _build_hourly_replay(spark, data_dir) as replay:
        messages_df = replay.log.stream(checkpoint, from_latest=True)
        _feed_running_query(
            ScoringStream(spark, tables, checkpoint).start(messages_df),
            replay,
            len(replay.pending),
        )
    return tables.scored.read()


def stream_score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic using time windows and per-user first-seen flags, with a restart halfway. Return the scores.

    The log is replayed in 15-minute batches while the job runs.
    """
    scratch = Scratch(spark)
    tables = make_scratch_score_tables(spark, scratch)
    checkpoint = scratch.path("checkpoint")
    with Replay.by_period(
        read_table(spark, data_dir, "payment_messages"), "received_at", HOUR // 4
    ) as replay:
        batches_before_restart = len(replay.pending) // 2
        for num_batches in (
            batches_before_restart,
            len(replay.pending) - batches_before_restart,
        ):
            stream = ScoringStream(spark, tables, checkpoint, user_history=True)
            _feed_running_query(
                stream.start(replay.log.stream(checkpoint)), replay, num_batches
            )
    return tables.scored.read()


def hot_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = NIGHTLY_RUN_TIMES,
) -> DataFrame:
    """Stream into a copy of the hot table, merge a backfill, compact, then run nightly archival and retention.

    All steps use the same hot table directory. Return totals per date for the hot table, archive and profiles.
    """
    scratch = Scratch(spark)
    tables = make_scratch_score_tables(spark, scratch)
    archive = Archive(spark, scratch.path("archive"))
    hot_table = tables.scored
    profile_table = FolderTable(
        spark, scratch.path("user_daily_profiles"), PROFILES_LAYOUT
    )
    hot_table.append(read_table(spark, data_dir, "scored_transactions"))
    stream = ScoringStream(spark, tables, scratch.path("checkpoint"))
    with _build_hourly_replay(spark, data_dir) as replay:
        run_batches(stream.process, stream.checkpoint, replay)
    with Scratch(spark) as staging:
        merge_scores(
            hot_table,
            score_landed(read_table(spark, data_dir, "raw_payments"), staging),
            staging,
        )
    compact(hot_table)
    for run_time in run_times:
        run_nightly(hot_table.scan(), [archive], profile_table, run_time)
        expire(hot_table, as_utc(run_time).date())
    return tier_totals(hot_table.read(), archive.read(), profile_table.read())


def retrain_and_serve_model(
    spark: SparkSession, data_dir: str, schedule: Sequence[date] = RETRAIN_DATES
) -> DataFrame:
    """Serve a fraud model on the scored stream and retrain it on schedule. Return each payment's fraud probability."""
    scratch = Scratch(spark)
    prediction_table = FolderTable(
        spark, scratch.path("predictions"), PREDICTIONS_LAYOUT
    )
    read_labels = partial(read_table, spark, data_dir, "fraud_labels")
    service = ModelService(
        read_labels,
        schedule,
        scratch.path("models"),
        prediction_table,
        scratch.path("checkpoint"),
    )
    split_times = [lit(start_of_day(day)) for day in sorted(schedule)]
    with Replay.split_at(
        read_table(spark, data_dir, "scored_transactions"), "event_time", split_times
    ) as replay:
        run_replay(service.start, service.checkpoint, replay)
    return prediction_table.read()


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic in hourly batches, evicting state as the watermark advances. Return the emitted rows."""
    scratch = Scratch(spark)
    stream = DeduplicationStream(
        spark, scratch.path("emitted"), scratch.path("checkpoint")
    )
    with _build_hourly_replay(spark, data_dir) as replay:
        run_replay(stream.start, stream.checkpoint, replay)
    batch_hour = period_start("received_at", HOUR).alias("batch_hour")
    return stream.emitted.read().select(
        "message_id", *REQUIRED_FIELDS, "amount", batch_hour
    )


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in a raw table, with a restart halfway. Return each stored payload's length and digest."""
    raw_dir = Scratch(spark).new_folder()
    with Replay.in_parts(
        read_table(spark, data_dir, "payment_messages"), "received_at", 2
    ) as replay:
        _run_with_replays(partial(start_landing, path=raw_dir.uri), replay)
    digest_columns = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_sha256": sha2("payload", 256),
    }
    return (
        raw_dir.read_if_present(RAW_MESSAGE_SCHEMA)
        .withColumns(digest_columns)
        .drop("payload")
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    attach_time: datetime = ATTACH_TIME,
    stop_time: datetime = STOP_TIME,
) -> DataFrame:
    """Start a consumer at the latest offset, stop it, and restart it. Return offset ranges and counts per partition.

    The backlog is skipped on the first start only: messages that arrive during the downtime are still consumed.
    """
    scratch = Scratch(spark)
    output_dir = scratch.new_folder()
    checkpoint = scratch.path("checkpoint")
    split_times = [lit(as_utc(attach_time)), lit(as_utc(stop_time))]
    with Replay.split_at(
        read_table(spark, data_dir, "payment_messages"), "received_at", split_times
    ) as replay:
        replay.deliver()
        first_run_df = replay.log.stream(checkpoint, from_latest=True).withColumn(
            "restarted", lit(False)
        )
        replay.deliver()
        start_landing(
            first_run_df, output_dir.uri, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        replay.deliver()
        second_run_df = replay.log.stream(checkpoint, from_latest=True).withColumn(
            "restarted", lit(True)
        )
        start_landing(
            second_run_df, output_dir.uri, checkpoint, AVAILABLE_NOW
        ).awaitTermination()

    agg_exprs = [
        "min(log_offset) AS first_offset",
        "max(log_offset) AS last_offset",
        "count_if(NOT restarted) AS before_stop",
        "count_if(restarted) AS after_restart",
    ]
    messages_df = output_dir.read_if_present(
        schema(RAW_MESSAGE_SCHEMA, restarted=BOOLEAN)
    )
    return messages_df.groupBy("topic_partition").agg(*map(expr, agg_exprs))


def stream_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk metrics per country and five-minute window, updated incrementally from the scored stream."""
    table = _make_output_table(
        spark, rollups.RISK_WINDOWS_LAYOUT, rollups.RISK_WINDOW_KEY
    )
    with _build_batched_replay(
        spark, data_dir, "scored_transactions", rollups.RISK_WINDOW_INPUT_COLUMNS
    ) as replay:
        _run_with_replays(partial(rollups.start_risk_windows, table=table), replay)
    return table.read()


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user profiles, upserted from the scored stream rather than by the nightly job."""
    table = _make_output_table(spark, rollups.LIVE_PROFILES_LAYOUT, USER_DAY)
    with _build_batched_replay(
        spark, data_dir, "scored_transactions", rollups.LIVE_PROFILE_INPUT_COLUMNS
    ) as replay:
        _run_with_replays(partial(rollups.start_live_profiles, table=table), replay)
    return table.read()


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding five-minute windows in which a user has at least six payments or three failed payments."""
    table = _make_output_table(spark, SIGNALS_LAYOUT, SIGNAL_KEY)
    with _build_batched_replay(
        spark, data_dir, "raw_payments", VELOCITY_INPUT_COLUMNS, "ingested_at"
    ) as replay:
        _run_with_replays(partial(start_velocity_signals, table=table), replay)
    return table.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the scored stream by user. An inactivity gap of more than 30 minutes starts a new session."""
    session_table = SessionTable(spark, Scratch(spark).path("sessions"))
    with _build_batched_replay(
        spark, data_dir, "scored_transactions", SESSION_INPUT_COLUMNS
    ) as replay:
        _run_with_replays(session_table.start, replay)
    return session_table.read()


def stream_device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's known devices, updated incrementally from the stream of landed payments."""
    registry = rollups.DeviceRegistry(spark, Scratch(spark).path("registry"))
    with _build_batched_replay(
        spark, data_dir, "raw_payments", rollups.REGISTRY_INPUT_COLUMNS, "ingested_at"
    ) as replay:
        _run_with_replays(registry.start, replay)
    return registry.read()


def stream_alert_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, summarize the user's successful payments in the following five minutes."""
    table = _make_output_table(spark, FOLLOWUPS_LAYOUT, FOLLOWUP_KEY)
    with (
        _build_batched_replay(
            spark, data_dir, "fraud_alerts", FOLLOWUP_INPUT_COLUMNS
        ) as alerts_replay,
        _build_batched_replay(
            spark, data_dir, "scored_transactions", FOLLOWUP_INPUT_COLUMNS
        ) as scored_replay,
    ):
        _run_with_replays(
            partial(start_alert_followups, table=table), alerts_replay, scored_replay
        )
    return table.read()


def _build_hourly_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.by_period(
        read_table(spark, data_dir, "payment_messages"), "received_at", HOUR
    )


def _build_batched_replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    time_column: str = "event_time",
) -> Replay:
    source_df = read_table(spark, data_dir, table_name).select(
        *dict.fromkeys([*columns, time_column])
    )
    return Replay.in_parts(source_df, time_column, NUM_REPLAY_BATCHES)


def _make_output_table(
    spark: SparkSession, layout: TableLayout, key_columns: Sequence[str]
) -> BufferedTable:
    return BufferedTable(spark, Scratch(spark).path("result"), layout, key_columns)


def _feed_running_query(
    query: StreamingQuery, replay: Replay, num_batches: int
) -> None:
    """Deliver `num_batches` batches, waiting for the running query to process each one, then stop the query."""
    try:
        for _ in range(num_batches):
            replay.deliver()
            # Wait twice: a poll that started before the batch arrived may report no new data, but the next will see it.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()


def _run_with_replays(
    start_query: Callable[..., StreamingQuery], *replays: Replay
) -> None:
    """Run a job over the replays from a new checkpoint. `start_query` must accept a `checkpoint` keyword argument."""
    checkpoint = Scratch(replays[0].log.spark).path("checkpoint")
    run_replay(partial(start_query, checkpoint=checkpoint), checkpoint, *replays)


def _run_hourly_scoring(
    spark: SparkSession, data_dir: str, trailing_windows: bool = False
) -> tuple[ScoringStream, ScoreTables]:
    scratch = Scratch(spark)
    tables = make_scratch_score_tables(spark, scratch)
    stream = ScoringStream(
        spark, tables, scratch.path("checkpoint"), trailing_windows=trailing_windows
    )
    with _build_hourly_replay(spark, data_dir) as replay:
        run_batches(stream.process, stream.checkpoint, replay)
    return stream, tables
