"""Scratch storage for multi-step operators with large intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskline.session import default_settings
from riskline.sources.scratch import Scratch

# Each step materializes its output, so keeping its shuffle files would only waste executor disk space.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Space below `spark.checkpoint.dir` that is removed at the end of the block."""
    with Scratch(spark) as scratch, default_settings(spark, _SETTINGS):
        yield scratch


def kept(df: DataFrame) -> DataFrame:
    """Materialize `df` for the lifetime of the application so that its source workspace can be deleted."""
    return Scratch(df.sparkSession).store(df)
