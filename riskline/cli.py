"""Command-line interface with one subcommand per job.

Specify a table by its directory path, which must contain a slash, or by its Spark catalog name. Each job prints
a one-line JSON summary on completion and exits with a non-zero status on failure, so any scheduler can retry it.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskline import schemas
from riskline.functions.clock import MINUTE, as_utc
from riskline.functions.rules import ALERT_THRESHOLD
from riskline.jobs import backfill, dashboard, feed, nightly, warehouse
from riskline.jobs.outputs import ScoreTables
from riskline.jobs.rollout import roll_out
from riskline.operators.messages import WATERMARK_DELAY
from riskline.operators.scoring import SCORING_MODES
from riskline.operators.tiers import ARCHIVE_AFTER_DAYS, RETENTION_DAYS
from riskline.plans import get_named_queries
from riskline.session import build_session
from riskline.sources.archive import Archive
from riskline.sources.datasets import read_location
from riskline.sources.files import Folder
from riskline.sources.scratch import Scratch
from riskline.sources.tables import PROFILES_LAYOUT, SCORED_LAYOUT, open_table
from riskline.sources.topics import FolderTopic, KafkaTopic, Topic
from riskline.streaming.batches import AVAILABLE_NOW, Trigger
from riskline.streaming.ingest import start_landing
from riskline.streaming.scoring import ScoringStream, start_live_scoring

Job = Callable[[SparkSession, Namespace], dict]


def _parse_utc_datetime(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_minutes(text: str) -> int:
    return round(float(text) * MINUTE)


# Options for all subcommands, as keyword arguments to `ArgumentParser.add_argument`.
_OPTIONS: dict[str, dict] = {
    "name": {"help": "the query; see the subcommand 'queries'"},
    "--data-dir": {"required": True, "help": "the folder with the input tables"},
    "--output": {
        "help": "a new folder for the result; without one, its first rows are shown"
    },
    "--database": {"required": True, "help": "a database in Spark's catalog"},
    "--location": {"help": "the folder of the database, if it has to be created"},
    "--landed": {"required": True, "help": "the table of landed payments"},
    "--messages": {"required": True, "help": "the table of raw topic messages"},
    "--scored": {"required": True, "help": "the hot table of scored payments"},
    "--alerts": {"required": True, "help": "the alert table"},
    "--profiles": {"required": True, "help": "the table of daily user profiles"},
    "--quarantine": {"required": True, "help": "the table of rejected messages"},
    "--archive": {
        "required": True,
        "action": "append",
        "help": "the archive's folder or URI; repeat for more copies",
    },
    "--verify-in": {
        "metavar": "ARCHIVE",
        "help": "keep each date until this archive holds all of its rows",
    },
    "--from-archive": {"required": True, "help": "the archive's folder or URI"},
    "--first-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first UTC date, as YYYY-MM-DD",
    },
    "--last-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last UTC date, which is included",
    },
    "--topic": {
        "required": True,
        "help": "the Kafka topic or, without --servers, a folder that stands in for one",
    },
    "--servers": {"help": "the Kafka bootstrap servers"},
    "--kafka-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a connector setting",
    },
    "--checkpoint": {
        "required": True,
        "help": "the shared folder in which the stream keeps its progress",
    },
    "--from-earliest": {
        "action": "store_true",
        "help": "on the first start, read the backlog instead of skipping it",
    },
    "--drain": {"action": "store_true", "help": "handle what has arrived, then stop"},
    "--interval": {"help": "the least time between batches, such as '5 seconds'"},
    "--delay-minutes": {
        "type": _parse_minutes,
        "default": WATERMARK_DELAY,
        "dest": "delay",
        "help": "the watermark delay",
    },
    "--batch-minutes": {
        "type": _parse_minutes,
        "required": True,
        "dest": "batch_length",
        "help": "the length of a batch",
    },
    "--forget-ids": {
        "action": "store_true",
        "help": "release the ids that the watermark has passed",
    },
    "--trailing-windows": {
        "action": "store_true",
        "help": "score on time windows that reach back across batches",
    },
    "--user-history": {
        "action": "store_true",
        "help": "also judge countries and devices by each user's history",
    },
    "--restore-from": {
        "metavar": "ARCHIVE",
        "help": "refill an expired date from this archive before writing to it",
    },
    "--rule-weights": {"required": True, "help": "the table of candidate weightings"},
    "--rule-set": {
        "required": True,
        "help": "the name of the weighting to put into effect",
    },
    "--mode": {
        "choices": list(SCORING_MODES),
        "default": "batch",
        "help": "how the rules' inputs are found",
    },
    "--threshold": {
        "type": int,
        "default": ALERT_THRESHOLD,
        "help": "the least score of an alert",
    },
    "--run-time": {
        "type": _parse_utc_datetime,
        "help": "the time of the run in ISO 8601, UTC without an offset; default: now",
    },
    "--days": {
        "type": int,
        "default": ARCHIVE_AFTER_DAYS,
        "help": "the age in days beyond which rows are archived",
    },
    "--retention-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "the age in days beyond which rows expire",
    },
    "--hours": {
        "type": float,
        "default": dashboard.RECENT_HOURS,
        "help": "how far back the dashboard looks",
    },
    "--row-limit": {
        "type": int,
        "default": dashboard.RECENT_ROW_LIMIT,
        "help": "how many of the newest rows it uses",
    },
}
_TOPIC_OPTIONS = ("--topic", "--servers", "--kafka-option")
_STREAM_OPTIONS = (
    *_TOPIC_OPTIONS,
    "--checkpoint",
    "--from-earliest",
    "--drain",
    "--interval",
)
_SCORE_TABLE_OPTIONS = ("--scored", "--alerts", "--threshold")

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


@_command("set-up", "--database", "--location")
def _set_up(spark: SparkSession, args: Namespace) -> dict:
    """Recreate the scored and alert tables EMPTY, and create the profile table if it does not exist."""
    tables = warehouse.Warehouse(spark, args.database)
    tables.create_database(args.location)
    tables.set_up()
    return {"tables": [tables.scored.name, tables.alerts.name, tables.profiles.name]}


@_command("publish", "--landed", *_TOPIC_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish landed payments to the topic as JSON messages."""
    feed.publish_payments(
        read_location(spark, args.landed, schemas.LANDED_PAYMENT_SCHEMA),
        _build_topic(spark, args),
    )
    return {"topic": args.topic}


@_command(
    "stream",
    *_STREAM_OPTIONS,
    *_SCORE_TABLE_OPTIONS,
    "--delay-minutes",
    "--forget-ids",
    "--trailing-windows",
    "--user-history",
)
def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Score the topic reproducibly, with per-batch counts that account for every message."""
    tables = _build_score_tables(spark, args)
    options = {
        "trailing_windows": args.trailing_windows,
        "forget_ids": args.forget_ids,
        "delay": args.delay,
    }
    stream = ScoringStream(
        spark, tables, args.checkpoint, user_history=args.user_history, **options
    )
    stream.start(
        _read_message_stream(spark, args), _build_trigger(args)
    ).awaitTermination()
    counts_df = stream.gate.batch_counts().drop("batch_id", "first_received_at")
    return (
        counts_df.selectExpr(
            *[f"coalesce(sum({name}), 0) AS {name}" for name in counts_df.columns]
        )
        .first()
        .asDict()
    )


@_command(
    "live", *_STREAM_OPTIONS, *_SCORE_TABLE_OPTIONS, "--delay-minutes", "--forget-ids"
)
def _live(spark: SparkSession, args: Namespace) -> dict:
    """Score the topic in short micro-batches, deduplicating IDs with Spark's state store."""
    messages_df = _read_message_stream(spark, args)
    tables = _build_score_tables(spark, args)
    options = {
        "forget_ids": args.forget_ids,
        "delay": args.delay,
        "trigger": _build_trigger(args),
    }
    start_live_scoring(
        messages_df, tables, args.checkpoint, **options
    ).awaitTermination()
    return {"checkpoint": args.checkpoint}


@_command("land", *_STREAM_OPTIONS, "--messages")
def _land(spark: SparkSession, args: Namespace) -> dict:
    """Write every topic message to a landing directory without decoding it."""
    start_landing(
        _read_message_stream(spark, args),
        args.messages,
        args.checkpoint,
        _build_trigger(args),
    ).awaitTermination()
    return {"checkpoint": args.checkpoint}


@_command("quarantine", "--messages", "--quarantine")
def _quarantine(spark: SparkSession, args: Namespace) -> dict:
    """Quarantine raw messages that fail validation, each with its rejection reason."""
    messages_df = read_location(spark, args.messages, schemas.MESSAGE_SCHEMA)
    return {
        "quarantined": feed.quarantine(
            messages_df, open_table(spark, args.quarantine, feed.QUARANTINE)
        )
    }


@_command("backfill", "--landed", *_SCORE_TABLE_OPTIONS, "--restore-from", "--mode")
def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Validate, deduplicate and score landed payments in one run."""
    landed_df = read_location(spark, args.landed, schemas.LANDED_PAYMENT_SCHEMA)
    return asdict(
        backfill.backfill(landed_df, _build_score_tables(spark, args), args.mode)
    )


@_command("merge", "--landed", "--scored", "--mode")
def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Score landed payments and upsert them into the hot table by transaction ID."""
    landed_df = read_location(spark, args.landed, schemas.LANDED_PAYMENT_SCHEMA)
    hot_table = open_table(spark, args.scored, SCORED_LAYOUT)
    with Scratch(spark) as scratch:
        actions_df = warehouse.merge_scores(
            hot_table, backfill.score_landed(landed_df, scratch, args.mode), scratch
        )
        return {"updated": 0, "inserted": 0} | dict(
            actions_df.groupBy("merge_action").count().collect()
        )


@_command(
    "recover-late",
    "--messages",
    *_SCORE_TABLE_OPTIONS,
    "--restore-from",
    "--batch-minutes",
    "--delay-minutes",
)
def _recover_late(spark: SparkSession, args: Namespace) -> dict:
    """Score late payments that were dropped by the stream's watermark."""
    messages_df = read_location(spark, args.messages, schemas.MESSAGE_SCHEMA)
    return asdict(
        backfill.recover_late(
            messages_df, _build_score_tables(spark, args), args.batch_length, args.delay
        )
    )


@_command(
    "replay",
    "--messages",
    *_SCORE_TABLE_OPTIONS,
    "--restore-from",
    "--profiles",
    "--run-time",
)
def _replay(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild scores, alerts and daily profiles from the raw messages."""
    messages_df = read_location(spark, args.messages, schemas.MESSAGE_SCHEMA)
    profiles_table = open_table(spark, args.profiles, PROFILES_LAYOUT)
    return asdict(
        backfill.replay_log(
            messages_df,
            _build_score_tables(spark, args),
            profiles_table,
            _get_run_time(args),
        )
    )


@_command(
    "nightly",
    "--scored",
    "--archive",
    "--profiles",
    "--run-time",
    "--days",
    "--threshold",
)
def _nightly(spark: SparkSession, args: Namespace) -> dict:
    """Archive old rows from the hot table, then aggregate them into daily profiles."""
    hot_df = open_table(spark, args.scored, SCORED_LAYOUT).scan()
    profiles_table = open_table(spark, args.profiles, PROFILES_LAYOUT)
    archives = [Archive(spark, root) for root in args.archive]
    return asdict(
        nightly.run_nightly(
            hot_df,
            archives,
            profiles_table,
            _get_run_time(args),
            args.days,
            args.threshold,
        )
    )


@_command("expire", "--scored", "--run-time", "--retention-days", "--verify-in")
def _expire(spark: SparkSession, args: Namespace) -> dict:
    """Drop the hot table's date partitions that are older than the retention period."""
    archived_df = Archive(spark, args.verify_in).read() if args.verify_in else None
    hot_table = open_table(spark, args.scored, SCORED_LAYOUT)
    return {
        "expired": warehouse.expire(
            hot_table, _get_run_time(args).date(), args.retention_days, archived_df
        )
    }


@_command("restore", "--scored", "--from-archive", "--first-date", "--last-date")
def _restore(spark: SparkSession, args: Namespace) -> dict:
    """Restore archived date partitions that are missing from the hot table."""
    hot_table = open_table(spark, args.scored, SCORED_LAYOUT)
    archive = Archive(spark, args.from_archive)
    return {
        "restored": warehouse.restore(
            hot_table, archive, args.first_date, args.last_date
        )
    }


@_command("compact", "--scored")
def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Deduplicate the hot table by transaction ID and compact its files."""
    hot_table = open_table(spark, args.scored, SCORED_LAYOUT)
    warehouse.compact(hot_table)
    return {"dates": len(hot_table.dates())}


@_command(
    "roll-out",
    "--rule-weights",
    "--rule-set",
    *_SCORE_TABLE_OPTIONS,
    "--archive",
    "--profiles",
    "--run-time",
)
def _roll_out(spark: SparkSession, args: Namespace) -> dict:
    """Rescore stored payments with new rule weights, raise any new alerts, and refresh the profiles."""
    weights_df = read_location(spark, args.rule_weights, schemas.RULE_WEIGHT_SCHEMA)
    archives = [Archive(spark, root) for root in args.archive]
    profiles_table = open_table(spark, args.profiles, PROFILES_LAYOUT)
    return asdict(
        roll_out(
            weights_df,
            args.rule_set,
            _build_score_tables(spark, args),
            archives,
            profiles_table,
            _get_run_time(args),
        )
    )


@_command(
    "dashboard",
    "--scored",
    "--run-time",
    "--hours",
    "--row-limit",
    "--threshold",
    "--output",
)
def _dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Compute KPIs and reports over the most recent scored payments."""
    hot_df = open_table(spark, args.scored, SCORED_LAYOUT).scan()
    with Scratch(spark) as scratch:
        snapshot = dashboard.refresh(
            hot_df,
            _get_run_time(args),
            scratch,
            args.hours,
            args.row_limit,
            args.threshold,
        )
        if args.output:
            snapshot.deliver(args.output)
        else:
            for report_df in snapshot.reports.values():
                report_df.show(truncate=False)
        return snapshot.key_figures.first().asDict() | {"notice": snapshot.notice}


@_command("query", "name", "--data-dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query over a data directory."""
    result_df = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        return {"rows": Folder(spark, args.output).write_and_count(result_df)[1]}
    result_df.show(truncate=False)
    return {"columns": result_df.columns}


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.servers:
        return KafkaTopic(
            spark,
            args.servers,
            args.topic,
            dict(option.split("=", 1) for option in args.kafka_option),
        )
    return FolderTopic(spark, args.topic)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _build_topic(spark, args).stream(
        args.checkpoint, from_latest=not args.from_earliest
    )


def _build_trigger(args: Namespace) -> Trigger:
    if args.drain:
        return AVAILABLE_NOW
    return {"processingTime": args.interval} if args.interval else None


def _build_score_tables(spark: SparkSession, args: Namespace) -> ScoreTables:
    tables, archive_root = ScoreTables.open(
        spark, args.scored, args.alerts, args.threshold
    ), vars(args).get("restore_from")
    return (
        replace(tables, archive=Archive(spark, archive_root))
        if archive_root
        else tables
    )


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(timezone.utc)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="riskline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if args.command == "query" and args.name not in get_named_queries():
        parser.error(f"there is no query named {args.name}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskline").setLevel(logging.INFO)
    job, _ = _COMMANDS[args.command]
    print(
        json.dumps(
            job(build_session(f"riskline {args.command}", args.master), args),
            default=str,
        )
    )
