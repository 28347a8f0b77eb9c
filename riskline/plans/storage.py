"""Named queries that run table lifecycle operations on scratch copies of the tables in the data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from riskline.analytics.audits import (
    alert_mismatches,
    archive_coverage,
    score_faults,
    store_totals,
    stored_dates,
)
from riskline.jobs import nightly
from riskline.jobs.backfill import score_landed
from riskline.jobs.rollout import roll_out
from riskline.jobs.warehouse import Warehouse, compact, expire, merge_scores, restore
from riskline.operators.tiers import RETENTION_DAYS, cutoff_date
from riskline.plans.inputs import (
    RUN_TIME,
    read_scored_history,
    make_scratch_score_tables,
)
from riskline.sources.archive import Archive
from riskline.sources.datasets import read_table
from riskline.sources.scratch import Scratch
from riskline.sources.tables import PROFILES_LAYOUT, CatalogTable, FolderTable


def create_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the three tables, rerun setup and reload. Return row and user counts per table and date.

    The second setup empties the scored and alert tables but preserves the profiles, so only the first two are
    reloaded, and each table ends up with exactly its input rows.
    """
    with _scratch_warehouse(spark) as warehouse:
        recreated_tables = {
            "scored_transactions": warehouse.scored,
            "fraud_alerts": warehouse.alerts,
        }
        tables = recreated_tables | {"user_daily_profiles": warehouse.profiles}
        for tables_to_load in (tables, recreated_tables):
            warehouse.set_up()
            for name, table in tables_to_load.items():
                table.append(read_table(spark, data_dir, name))
        count_dfs = [
            table.scan()
            .groupBy(
                lit(name).alias("table_name"),
                col(table.layout.date_column).alias("partition_date"),
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct("user_id").alias("user_count"),
            )
            for name, table in tables.items()
        ]
        return Scratch(spark).store(reduce(DataFrame.unionByName, count_dfs))


def archive_cold_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the hot table's cold rows to an empty archive, and return the archive."""
    archive = Archive(spark, Scratch(spark).path("archive"))
    nightly.archive_cold_rows(
        read_table(spark, data_dir, "scored_transactions"),
        [archive],
        cutoff_date(run_time),
    )
    return archive.read()


def upsert_user_daily_profiles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate the hot table's cold rows, upsert them into a copy of the profile table, and return that table."""
    hot_df = read_table(spark, data_dir, "scored_transactions")
    profile_table = _copy_profile_table(spark, data_dir)
    nightly.roll_up_cold_rows(hot_df, profile_table, cutoff_date(run_time), run_time)
    return profile_table.read()


def nightly_archive_and_profiles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly job on copies of the archive and the profile table. Return counts per date for both."""
    hot_df = read_table(spark, data_dir, "scored_transactions")
    archive = _copy_archive(spark, data_dir)
    profile_table = _copy_profile_table(spark, data_dir)
    report = nightly.run_nightly(hot_df, [archive], profile_table, run_time)
    return stored_dates(archive.read(), profile_table.read()).withColumn(
        "replaced", col("event_date").isin(report.dates)
    )


def rebuild_profiles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a new profile table from both the hot table and the archive. Return the profile metrics."""
    profile_table = FolderTable(
        spark, Scratch(spark).path("user_daily_profiles"), PROFILES_LAYOUT
    )
    nightly.replace_profiles(
        read_scored_history(spark, data_dir), profile_table, run_time
    )
    return profile_table.read().drop("created_at")


def expire_hot_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply the 30-day retention policy to a copy of the hot table, and return the remaining rows."""
    with _copy_hot_table(spark, data_dir) as hot_table:
        expire(hot_table, run_time.date())
        return Scratch(spark).store(hot_table.read())


def expire_verified_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Like `expire_hot_dates`, but retain partitions that are not fully archived. Return row counts per date."""
    with _copy_hot_table(spark, data_dir) as hot_table:
        expire(
            hot_table,
            run_time.date(),
            archived=read_table(spark, data_dir, "archived_transactions"),
        )
        daily_counts_df = (
            hot_table.scan().groupBy("event_date").agg(count("*").alias("transactions"))
        )
        return Scratch(spark).store(
            daily_counts_df.withColumn(
                "held_back", col("event_date") < cutoff_date(run_time, RETENTION_DAYS)
            )
        )


def restore_archived_dates(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    lookback_days: int = 2 * RETENTION_DAYS,
) -> DataFrame:
    """Restore archived partitions from the last `lookback_days` to a hot table copy. Return row counts per date."""
    with _copy_hot_table(spark, data_dir) as hot_table:
        existing_dates = sorted(hot_table.dates())
        restore(
            hot_table,
            _copy_archive(spark, data_dir),
            cutoff_date(run_time, lookback_days),
            cutoff_date(run_time, 0),
        )
        daily_counts_df = (
            hot_table.scan().groupBy("event_date").agg(count("*").alias("transactions"))
        )
        return Scratch(spark).store(
            daily_counts_df.withColumn(
                "restored", ~col("event_date").isin(existing_dates)
            )
        )


def compact_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the hot table, deduplicating by transaction ID, and return it."""
    with _copy_hot_table(spark, data_dir) as hot_table:
        compact(hot_table)
        return Scratch(spark).store(hot_table.read())


def merge_backfill_into_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed payments and upsert them into a copy of the hot table. Return each row with its merge action."""
    scratch = Scratch(spark)
    with _copy_hot_table(spark, data_dir) as hot_table:
        backfill_df = score_landed(read_table(spark, data_dir, "raw_payments"), scratch)
        return scratch.store(
            merge_scores(hot_table, backfill_df, scratch, whole_table=True)
        )


def roll_out_rule_set(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = "burst_first",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply a rule set's weights to copies of all four stores. Return each store's totals per date."""
    tables = make_scratch_score_tables(spark, Scratch(spark))
    tables.scored.append(read_table(spark, data_dir, "scored_transactions"))
    tables.alerts.append(read_table(spark, data_dir, "fraud_alerts"))
    archive = _copy_archive(spark, data_dir)
    profile_table = _copy_profile_table(spark, data_dir)
    roll_out(
        read_table(spark, data_dir, "rule_weights"),
        rule_set,
        tables,
        [archive],
        profile_table,
        run_time,
    )
    return store_totals(
        profile_table.read(),
        hot=tables.scored.read(),
        archive=archive.read(),
        alerts=tables.alerts.read(),
    )


def verify_archive(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report whether each cold partition of the hot table is fully archived and therefore safe to expire."""
    hot_df = read_table(spark, data_dir, "scored_transactions")
    return archive_coverage(
        hot_df,
        read_table(spark, data_dir, "archived_transactions"),
        cutoff_date(run_time),
    )


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with missing, orphaned or duplicate alerts, checked against the scores in both tiers."""
    return alert_mismatches(
        read_scored_history(spark, data_dir),
        read_table(spark, data_dir, "fraud_alerts"),
    )


def audit_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date in the hot table, count rows whose score, band or reasons don't match the current rules."""
    return score_faults(read_table(spark, data_dir, "scored_transactions"))


@contextmanager
def _scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary warehouse. Its database is dropped on exit, so results must be materialized elsewhere."""
    with Scratch(spark) as scratch:
        warehouse = Warehouse(spark, f"riskline_{uuid4().hex}")
        warehouse.create_database(scratch.path("warehouse"))
        try:
            yield warehouse
        finally:
            spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")


@contextmanager
def _copy_hot_table(spark: SparkSession, data_dir: str) -> Iterator[CatalogTable]:
    with _scratch_warehouse(spark) as warehouse:
        warehouse.scored.append(read_table(spark, data_dir, "scored_transactions"))
        yield warehouse.scored


def _copy_archive(spark: SparkSession, data_dir: str) -> Archive:
    archive = Archive(spark, Scratch(spark).path("archive"))
    archive.replace_dates(read_table(spark, data_dir, "archived_transactions"))
    return archive


def _copy_profile_table(spark: SparkSession, data_dir: str) -> FolderTable:
    profile_table = FolderTable(
        spark, Scratch(spark).path("user_daily_profiles"), PROFILES_LAYOUT
    )
    profile_table.append(read_table(spark, data_dir, "user_daily_profiles"))
    return profile_table
