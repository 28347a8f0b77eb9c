"""Utilities for Parquet directories on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import AbstractContextManager
from secrets import randbelow

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from riskline.session import default_settings
from riskline.sizes import bytes_per_writer

_WRITE_SETTINGS = {
    # Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_TABLE_SETTINGS = {
    # Random IDs make up most of each row, and the default codec can't compress them.
    "spark.sql.parquet.compression.codec": "zstd",
    # Without a shuffle, each write task sorts its entire input split, which is far larger in memory than on disk.
    "spark.sql.files.maxPartitionBytes": str(32 << 20),
}


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str, file_system=None):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self.file_system = file_system or self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}", self.file_system)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> Folder:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self, pattern: str) -> list[str]:
        """List the basenames of paths under this directory that match a glob pattern."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path)
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def parts(self, column: str) -> list[str]:
        """List the partition values of the `column=value` subdirectories."""
        return [name.partition("=")[2] for name in self.names(f"{column}=*")]

    def numbered_parts(self, column: str) -> list[int]:
        """List the integer partition values of `column` in ascending order."""
        return sorted(map(int, self.parts(column)))

    def move_to(self, target: Folder) -> None:
        """Rename this directory to `target`, which must not exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read(self, schema: StructType) -> DataFrame:
        """Read the Parquet files in this directory, which must exist."""
        return self.spark.read.schema(schema).parquet(self.uri)

    def read_if_present(self, schema: StructType) -> DataFrame:
        """Read this directory, or return an empty DataFrame if it doesn't exist."""
        return (
            self.read(schema) if self.exists() else empty_dataframe(self.spark, schema)
        )

    def write(self, df: DataFrame, mode: str = "errorifexists") -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        with write_settings(df):
            df.write.mode(mode).parquet(self.uri)
        return self.read(df.schema)

    def write_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `write`, but also return the row count observed during the write."""
        observation = Observation()
        written_df = self.write(df.observe(observation, expr("count(1) AS rows")))
        return written_df, observation.get["rows"]


def is_path(location: str) -> bool:
    """Return whether `location` is a path or URI rather than a catalog table name."""
    return "/" in location


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def table_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily apply the additional session settings for partitioning, sorting and writing table data."""
    return default_settings(df.sparkSession, _TABLE_SETTINGS)


def write_settings(
    df: DataFrame, rebalanced: bool = False
) -> AbstractContextManager[None]:
    """Temporarily apply the session settings for Parquet writes, with AQE tuning if `df` is `rebalanced` by date."""
    # Jobs with the same attempt ID share a temporary directory, so an append would also commit a failed job's files.
    settings = _WRITE_SETTINGS | {
        "mapreduce.job.application.attempt.id": str(randbelow(2**31))
    }
    if rebalanced:
        # Split large dates across tasks, and avoid coalescing many small dates into one task, as each file adds overhead.
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
            bytes_per_writer(df)
        )
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "8k"
    return default_settings(df.sparkSession, settings)
