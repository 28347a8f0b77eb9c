"""Crash-safe, in-place rewrites of a directory's date partitions.

Spark overwrites a partition by deleting it and then moving the new one in. To prevent data loss, the new rows
are first written in full to a hidden staging directory and kept until all partitions have been replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskline.sources.files import Folder, table_settings


class StagingArea:
    """Stages rows under `folder` and passes them and their partition dates to `apply_fn`, which must be idempotent."""

    def __init__(
        self,
        folder: Folder,
        row_schema: StructType,
        apply_fn: Callable[[DataFrame, list[str]], None],
    ):
        self._rewrites = folder / "_rewrites"
        self._row_schema = row_schema
        self._apply = apply_fn

    def rewrite(self, df: DataFrame, dates: Collection = ()) -> None:
        """Stage the rows, apply them, and delete the staged copy."""
        staging_dir = (self._rewrites / f"id={uuid4().hex}").create()
        with table_settings(df):
            (staging_dir / "rows").write(df.selectExpr(*self._row_schema.names))
        for day in dates:
            (staging_dir / f"date={day}").create()
        (staging_dir / "pending").create()
        self._finish(staging_dir)
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)

    def recover(self) -> None:
        """Complete any rewrite interrupted after staging. Its files belong to another run, so they are not deleted."""
        for rewrite_id in self._rewrites.parts("id"):
            if (self._rewrites / f"id={rewrite_id}/pending").exists():
                self._finish(self._rewrites / f"id={rewrite_id}")

    def _finish(self, staging_dir: Folder) -> None:
        self._apply(
            (staging_dir / "rows").read(self._row_schema), staging_dir.parts("date")
        )
        (staging_dir / "pending").move_to(staging_dir / "applied")
