"""Intermediate results, materialized in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from functools import reduce
from itertools import count
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskline.session import default_settings
from riskline.sizes import is_small
from riskline.sources.files import Folder, write_settings

# Each task writes a single `part` value. Without concurrent writers, Spark would still sort its rows by `part`.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Scratch:
    """A new folder of its own below `spark.checkpoint.dir`.

    The folder is removed at the end of a `with` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.folder = Folder(
            spark, f"{_get_shared_root(spark)}/riskline-{uuid4().hex}"
        ).create()
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)
        self._numbers = count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately, invalidating any DataFrames that read from it."""
        self.folder.file_system.delete(self.folder.hadoop_path, True)
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)

    def path(self, name: str) -> str:
        """Return the path of `name` within the directory."""
        return f"{self.folder.uri}/{name}"

    def new_folder(self) -> Folder:
        """Return a handle to an unused subdirectory."""
        return self.folder / f"step-{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage."""
        return self.new_folder().write(df)

    def store_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count observed during the write."""
        return self.new_folder().write_and_count(df)

    def store_together(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several DataFrames in a single plan, so shared broadcasts and shuffles run only once.

        Columns with the same name must have the same type in every DataFrame.
        """
        folder = self.new_folder()
        tagged_dfs = [
            df.selectExpr("*", f"{index} AS part") for index, df in enumerate(dfs)
        ]
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        with write_settings(union_df), default_settings(
            union_df.sparkSession, _UNSORTED_WRITE
        ):
            union_df.write.partitionBy("part").parquet(folder.uri)
        return [
            (folder / f"part={index}").read_if_present(df.schema)
            for index, df in enumerate(dfs)
        ]

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for repeated scans, unless it is small enough that recomputing is cheaper."""
        return df if is_small(df) else self.store(df)


def reusable(df: DataFrame) -> DataFrame:
    """Like `Scratch.reusable`, for data that backs a returned result and must last until the application ends."""
    return df if is_small(df) else Scratch(df.sparkSession).store(df)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
