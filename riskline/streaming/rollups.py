"""Incrementally updated streaming aggregations.

Spark's state store holds the running aggregates and emits those updated by each micro-batch. They overwrite
the stored values rather than incrementing them, so replaying a batch does not double count. There is no
watermark, so late rows are always included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.clock import MINUTE, period_start
from riskline.functions.fields import has_device, is_successful, is_valid, percentage
from riskline.functions.rules import ALERT_THRESHOLD, is_alert
from riskline.operators.profiles import USER_DAY, daily_figures
from riskline.schemas import (
    BOOLEAN,
    DAILY_METRICS_SCHEMA,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    schema,
)
from riskline.sources.buffered import BufferedTable
from riskline.sources.scratch import Scratch
from riskline.sources.tables import BucketLayout, TableLayout
from riskline.streaming.batches import TargetTable, Trigger, for_each_batch

RISK_WINDOW = 5 * MINUTE

# Columns that each job reads from its input stream.
RISK_WINDOW_INPUT_COLUMNS = ("event_time", "country", "risk_score")
LIVE_PROFILE_INPUT_COLUMNS = (
    "user_id",
    "event_time",
    "country",
    "amount",
    "risk_score",
)
REGISTRY_INPUT_COLUMNS = (
    "ingest_id",
    "transaction_id",
    "user_id",
    "event_time",
    "device_id",
    "country",
    "payment_status",
)

RISK_WINDOW_KEY = ("window_start", "country")
RISK_WINDOWS_LAYOUT = TableLayout(
    schema(
        window_start=TIMESTAMP,
        country=TEXT,
        transactions=LONG,
        high_risk=LONG,
        high_risk_rate=DOUBLE,
        avg_risk_score=DOUBLE,
        max_risk_score=LONG,
    ),
    cluster_by=RISK_WINDOW_KEY,
    time_column="window_start",
)
LIVE_PROFILES_LAYOUT = TableLayout(
    DAILY_METRICS_SCHEMA,
    cluster_by=("user_id",),
    date_column="profile_date",
    time_column=None,
)
KNOWN_DEVICE_SCHEMA = schema(
    user_id=TEXT,
    device_id=TEXT,
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    first_transaction_id=TEXT,
    first_country=TEXT,
    ever_succeeded=BOOLEAN,
)


def start_risk_windows(
    scored: DataFrame,
    table: TargetTable,
    checkpoint: str,
    trigger: Trigger = None,
    threshold: int = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain dashboard KPIs per country and five-minute window in a `RISK_WINDOWS_LAYOUT` table."""
    total_count = count("*")
    high_risk_count = count_if(is_alert(threshold))
    windows_df = scored.groupBy(
        period_start("event_time", RISK_WINDOW).alias("window_start"), "country"
    ).agg(
        total_count.alias("transactions"),
        high_risk_count.alias("high_risk"),
        percentage(high_risk_count, total_count).alias("high_risk_rate"),
        avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return _upsert_changes(windows_df, table, RISK_WINDOW_KEY, checkpoint, trigger)


def start_live_profiles(
    scored: DataFrame,
    table: TargetTable,
    checkpoint: str,
    trigger: Trigger = None,
    threshold: int = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain daily metrics per user in a `LIVE_PROFILES_LAYOUT` table."""
    return _upsert_changes(
        daily_figures(scored, threshold), table, USER_DAY, checkpoint, trigger
    )


class DeviceRegistry:
    """Tracks each user's known devices in a table at `path`, bucketed by user."""

    _KEY = ("user_id", "device_id")

    def __init__(self, spark: SparkSession, path: str):
        self.table = BufferedTable(
            spark,
            path,
            BucketLayout(KNOWN_DEVICE_SCHEMA, cluster_by=self._KEY),
            self._KEY,
        )

    def start(
        self, landed_df: DataFrame, checkpoint: str, trigger: Trigger = None
    ) -> StreamingQuery:
        """Consume a stream of landed payments. A late row with an earlier event time updates the first-seen fields."""
        first_event = F.min(
            struct("event_time", "ingest_id", "transaction_id", "country")
        )
        user_devices_df = (
            landed_df.filter(is_valid() & has_device())
            .groupBy(*self._KEY)
            .agg(
                first_event["event_time"].alias("first_seen_at"),
                F.max("event_time").alias("last_seen_at"),
                first_event["transaction_id"].alias("first_transaction_id"),
                first_event["country"].alias("first_country"),
                bool_or(is_successful()).alias("ever_succeeded"),
            )
        )
        return _upsert_changes(
            user_devices_df, self.table, self._KEY, checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return one row per user and device, as of the last completed batch."""
        return self.table.read()


def _upsert_changes(
    aggregates_df: DataFrame,
    table: TargetTable,
    key_columns: Sequence[str],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark) as scratch:
            table.upsert(scratch.store(updates_df), key_columns)

    return for_each_batch(aggregates_df, upsert_batch, checkpoint, trigger, "update")
