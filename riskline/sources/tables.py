"""Parquet tables, partitioned by UTC date and sorted within each file.

A table is either a plain directory or a Spark catalog table. Both support reads, appends, and overwriting,
rewriting or dropping date partitions. The library never deletes a user-supplied directory: a managed catalog
table deletes a dropped partition's files itself, while a path-based table only moves them to a hidden directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from riskline import schemas
from riskline.functions.clock import utc_date
from riskline.sources.files import (
    Folder,
    is_path,
    empty_dataframe,
    table_settings,
    write_settings,
)
from riskline.sources.placement import repartition_by_date
from riskline.sources.staging import StagingArea


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    `date_column` is the partition column. It is the UTC date of `time_column` or, if that is None, an existing
    schema column. Rows are sorted by `cluster_by` within each file, so filters on those columns skip row groups.
    """

    schema: StructType
    cluster_by: tuple[str, ...]
    date_column: str = "event_date"
    time_column: str | None = "event_time"

    @property
    def stored_schema(self) -> StructType:
        """The schema with the partition column last, matching Spark's column order."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.date_column]
        )
        return schemas.schema(data_schema, **{self.date_column: schemas.DATE})

    def date(self) -> Column:
        """Return the expression for a row's partition value."""
        return utc_date(self.time_column) if self.time_column else col(self.date_column)

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the partition column and project to the stored schema."""
        return df.withColumn(self.date_column, self.date()).selectExpr(
            *self.stored_schema.names
        )

    def rows_per_date(self, df: DataFrame) -> dict[date, int]:
        """Return the row count for each partition date in `df`."""
        return dict(df.groupBy(self.date()).count().collect())

    def dates_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition dates in `df`."""
        return set(self.rows_per_date(df))


@dataclass(frozen=True)
class BucketLayout(TableLayout):
    """Layout for a path-based table partitioned by hash bucket of the first clustering column instead of by date."""

    date_column: str = "bucket"
    time_column: str | None = None
    buckets: int = 16

    @property
    def stored_schema(self) -> StructType:
        return schemas.schema(self.schema, bucket=schemas.LONG)

    def date(self) -> Column:
        return pmod(xxhash64(self.cluster_by[0]), lit(self.buckets))


SCORED_LAYOUT = TableLayout(
    schemas.SCORED_PAYMENT_SCHEMA, cluster_by=("risk_band", "country", "user_id")
)
ALERTS_LAYOUT = TableLayout(
    schemas.SCORED_PAYMENT_SCHEMA, cluster_by=("risk_score", "country", "user_id")
)
PROFILES_LAYOUT = TableLayout(
    schemas.PROFILE_SCHEMA,
    cluster_by=("user_id",),
    date_column="profile_date",
    time_column=None,
)


class Table(ABC):
    """A persisted table, created on first write. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, layout: TableLayout):
        self.spark = spark
        self.layout = layout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def scan(self) -> DataFrame:
        """Read all rows, including the partition column. Fails if the table doesn't exist."""

    @abstractmethod
    def _save(self, sorted_df: DataFrame, replace: bool) -> None:
        """Append the rows, or overwrite their date partitions if `replace` is set."""

    @abstractmethod
    def dates(self) -> set[date]:
        """List the table's partition dates without scanning any data."""

    @abstractmethod
    def drop_dates(self, dates: Collection[date]) -> None:
        """Drop the given date partitions."""

    @abstractmethod
    def rewrite(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions in `df`, which may be derived from this table, and drop any `dates` not in `df`.

        Partition overwrites are not atomic, so the rows are staged first and kept until all partitions have
        been replaced. Call `finish_rewrite` before computing `df`.
        """

    @abstractmethod
    def finish_rewrite(self) -> None:
        """Complete a rewrite that was interrupted after staging; ignore one that was not fully staged."""

    def register_dates(self, dates: Collection[date]) -> None:
        """Register partitions before a write so all their rows are visible, including those of an interrupted write."""

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read rows in the declared schema, optionally filtered to `dates`. Empty if the table doesn't exist."""
        if not self.exists():
            return empty_dataframe(self.spark, self.layout.schema)
        df = self.scan()
        if dates is not None:
            df = df.filter(col(self.layout.date_column).isin(sorted(dates)))
        return df.selectExpr(*self.layout.schema.names)

    def append(self, df: DataFrame, *, few_dates: bool = False) -> int:
        """Append `df` and return the number of rows written.

        Set `few_dates` to skip the shuffle by date when `df`, like a micro-batch, spans few dates and so yields few files.
        """
        self.finish_rewrite()
        return self._write(df, replace=False, rebalance=not few_dates)

    def replace_dates(self, df: DataFrame) -> int:
        """Overwrite only the date partitions present in `df` and return the number of rows written."""
        return self._write(df, replace=True)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> int:
        """Append rows whose key is not already in their date partition and return the count. Scans `df` twice."""
        self.finish_rewrite()
        if self.exists():
            dates = self.layout.dates_of(df)
            self.register_dates(dates)
            df = _exclude_keys(df, _select_keys(self.read(dates), key).distinct(), key)
        return self.append(df)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> int:
        """Upsert rows by key and date and return the number upserted. Scans `df` three times."""
        if not self.exists():
            return self.replace_dates(df)
        self.finish_rewrite()
        counts_by_date = self.layout.rows_per_date(df)
        if counts_by_date:
            self.rewrite(
                anti_join_by_key(self.read(counts_by_date), df, key).unionByName(df)
            )
        return sum(counts_by_date.values())

    def _apply_rewrite(self, df: DataFrame, dates: list[str]) -> None:
        self.replace_dates(df)
        if dates:
            self.drop_dates(
                set(map(date.fromisoformat, dates)) - self.layout.dates_of(df)
            )

    def _write(self, df: DataFrame, replace: bool, rebalance: bool = True) -> int:
        output_df = self.layout.dated(df)
        observation = Observation()
        with table_settings(df), write_settings(df, rebalanced=rebalance):
            if rebalance:
                output_df = repartition_by_date(output_df, self.layout.date_column)
            # Observe the count in the final stage, where Spark counts each partition once even if its task is retried.
            observed_df = output_df.observe(observation, expr("count(1) AS rows"))
            self._save(
                observed_df.sortWithinPartitions(
                    self.layout.date_column, *self.layout.cluster_by
                ),
                replace,
            )
        return observation.get["rows"]


class FolderTable(Table):
    """A path-based table on any file system or object store."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        super().__init__(spark, layout)
        self.folder = Folder(spark, path)
        self._staging = StagingArea(self.folder, layout.schema, self._apply_rewrite)

    def exists(self) -> bool:
        return self.folder.exists()

    def scan(self) -> DataFrame:
        return self.folder.read(self.layout.stored_schema)

    def dates(self) -> set[date]:
        return set(map(date.fromisoformat, self.folder.parts(self.layout.date_column)))

    def drop_dates(self, dates: Collection[date]) -> None:
        """Soft-delete partitions by moving them to the hidden `_dropped` directory, which readers ignore."""
        trash_dir = self.folder / f"_dropped/{uuid4().hex}"
        for day in self.dates().intersection(dates):
            self._partition(day).move_to(
                trash_dir.create() / f"{self.layout.date_column}={day}"
            )

    def rewrite(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        self._staging.rewrite(df, dates)

    def finish_rewrite(self) -> None:
        self._staging.recover()

    def stored_bytes(self, dates: Collection[date]) -> int:
        """Return the total size in bytes of the given date partitions."""
        partition_dirs = filter(Folder.exists, map(self._partition, dates))
        return sum(
            folder.file_system.getContentSummary(folder.hadoop_path).getLength()
            for folder in partition_dirs
        )

    def _partition(self, day: date) -> Folder:
        return self.folder / f"{self.layout.date_column}={day}"

    def _save(self, sorted_df: DataFrame, replace: bool) -> None:
        writer = sorted_df.write.partitionBy(self.layout.date_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite" if replace else "append").parquet(self.folder.uri)


class CatalogTable(Table):
    """A table in Spark's catalog."""

    _STAGED_DATES = "riskline.staged_dates"

    def __init__(self, spark: SparkSession, name: str, layout: TableLayout):
        super().__init__(spark, layout)
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def scan(self) -> DataFrame:
        # Streaming queries write through their own sessions, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def create_if_absent(self) -> None:
        columns = self.layout.stored_schema.toDDL()
        partitioning = f"PARTITIONED BY ({self.layout.date_column})"
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns}) USING parquet {partitioning}"
        )

    def recreate(self) -> None:
        """Drop the table and recreate it empty."""
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:staging)")
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:table)")
        self.create_if_absent()

    def dates(self) -> set[date]:
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:table)").collect()
        return {
            date.fromisoformat(partition.partition("=")[2])
            for (partition,) in partitions
        }

    def register_dates(self, dates: Collection[date]) -> None:
        # Spark commits a new partition's files before registering the partition in the catalog.
        if dates:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {' '.join(self._partitions(dates))}"
            )

    def drop_dates(self, dates: Collection[date]) -> None:
        """Drop the given date partitions. Their files are deleted only if the table is managed."""
        if dates:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {', '.join(self._partitions(dates))}"
            )

    def rewrite(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        self._sql(
            f"CREATE TABLE IDENTIFIER(:staging) ({self.layout.schema.toDDL()}) USING parquet"
        )
        with table_settings(df), write_settings(df):
            df.selectExpr(*self.layout.schema.names).write.insertInto(self._staging)
        staged_dates = ",".join(day.isoformat() for day in sorted(dates))
        self._sql(
            f"ALTER TABLE IDENTIFIER(:staging) SET TBLPROPERTIES ('{self._STAGED_DATES}' = '{staged_dates}')"
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        if not self.spark.catalog.tableExists(self._staging):
            return
        staged_dates = dict(
            self._sql("SHOW TBLPROPERTIES IDENTIFIER(:staging)").collect()
        ).get(self._STAGED_DATES)
        if staged_dates is not None:
            self._apply_rewrite(
                self.spark.table(self._staging),
                staged_dates.split(",") if staged_dates else [],
            )
        self._sql("DROP TABLE IDENTIFIER(:staging)")

    @property
    def _staging(self) -> str:
        return f"{self.name}__rewrite"

    def _save(self, sorted_df: DataFrame, replace: bool) -> None:
        self.create_if_absent()
        if replace:
            # A static overwrite would truncate the whole table. The table option overrides the session setting.
            self._sql(
                "ALTER TABLE IDENTIFIER(:table) SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )
            sorted_df.sparkSession.catalog.refreshTable(self.name)
        sorted_df.write.insertInto(self.name, overwrite=replace)

    def _partitions(self, dates: Collection[date]) -> list[str]:
        return [
            f"PARTITION ({self.layout.date_column} = '{day}')" for day in sorted(dates)
        ]

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(
            statement, args={"table": self.name, "staging": self._staging}
        )


def open_table(spark: SparkSession, location: str, layout: TableLayout) -> Table:
    """Return a `FolderTable` if `location` contains a slash, otherwise a `CatalogTable` with that name."""
    return (
        FolderTable(spark, location, layout)
        if is_path(location)
        else CatalogTable(spark, location, layout)
    )


def anti_join_by_key(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no matching key in `other_df`, using null-safe equality."""
    return _exclude_keys(df, _select_keys(other_df, key), key)


def _select_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the join key as a struct for null-safe comparison, preceded by its hash for faster sorting."""
    return df.select(xxhash64(*key).alias("_hash"), struct(*key).alias("_key"))


def _exclude_keys(
    df: DataFrame, excluded_keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    join_condition = (xxhash64(*key) == col("_hash")) & (struct(*key) == col("_key"))
    return df.join(excluded_keys_df, join_condition, "left_anti")
