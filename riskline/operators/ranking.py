"""Top-k reports. Each task keeps only its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def get_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows by `order`, overall or within each `per` group, with a 1-based rank in `place`."""
    if not per:
        df = df.orderBy(*order).limit(n)
    rank_col = (
        row_number().over(Window.partitionBy(*per).orderBy(*order)).alias("place")
    )
    other_cols = [column for column in df.columns if column not in per]
    return df.select(*per, rank_col, *other_cols).filter(col("place") <= n)
