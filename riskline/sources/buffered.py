"""A merge-on-read table for streams that update a few rows of large date partitions in each micro-batch."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskline.operators.dedup import first_per_key
from riskline.sizes import estimate_input_bytes, is_small
from riskline.sources.ledger import Ledger
from riskline.sources.tables import FolderTable, TableLayout, anti_join_by_key

# Compact once the affected partitions are at most this many times the size of the pending changes.
COMPACTION_RATIO = 8


class BufferedTable:
    """A table with one row per `key`, where the cost of an upsert is proportional to the rows upserted.

    Upserts that would cause high write amplification are buffered in the hidden `_changes` directory and
    compacted once enough accumulate. `read` always includes pending changes. The base directory is a plain
    table with one row per key, which `fold` brings up to date for external readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, key: Sequence[str]
    ):
        self.spark = spark
        self.layout = layout
        self.key = list(key)
        self.folded = FolderTable(spark, path, layout)
        self._changes = Ledger(spark, f"{path}/_changes", layout.schema)

    def exists(self) -> bool:
        return self.folded.exists()

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the base table merged with pending changes, optionally filtered to `dates`."""
        base_df = self.folded.read(dates)
        if not self._changes.folder.exists():
            return base_df
        changes_df = self._changes.read()
        if dates is not None:
            changes_df = changes_df.filter(self.layout.date().isin(sorted(dates)))
        return anti_join_by_key(base_df, changes_df, self.key).unionByName(
            self._newest(changes_df).drop("batch_id")
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        if list(key) != self.key:
            raise ValueError(f"the table's key is {self.key}")
        self.folded.finish_rewrite()
        if not self.exists() or (
            not self._changes.folder.exists() and is_small(self.folded.scan())
        ):
            self.folded.upsert(df, key)
            return
        self._changes.add(df, self._changes.last_batch() + 1, self._newest)
        pending_df = self._changes.read()
        if self.folded.stored_bytes(
            self.layout.dates_of(pending_df)
        ) <= COMPACTION_RATIO * estimate_input_bytes(pending_df):
            self.fold()

    def fold(self) -> None:
        """Compact pending changes into the base table. Idempotent, so it is safe to retry after an interruption."""
        self.folded.upsert(
            self._newest(self._changes.read()).drop("batch_id"), self.key
        )
        self._changes.clear(self._changes.last_batch() + 1)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self.key, -col("batch_id"))
