"""Per-user aggregates around given timestamps: a range join and aggregation without materializing the pairs.

A hot user has many alerts, each with many nearby payments, so a direct join is quadratic. Instead, time is
bucketed into blocks of one window length. A row is in range from some timestamp to the end of that block,
and from the start of the next block to the same offset within it. Each interval becomes a marker, and a probe
aggregates the opening markers at or before it and the closing markers after it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, when

from riskline.functions.clock import round_down
from riskline.operators.running import Frame, Running, with_running_aggregates
from riskline.operators.skew import skew_aware_join
from riskline.sources.scratch import Scratch

_BLOCK_KEYS = ["user_id", "_block"]


def with_range_aggregates(
    probes_df: DataFrame,
    events_df: DataFrame,
    offsets: tuple[int, int],
    distinct: Mapping[str, Column],
    extremes: Mapping[str, tuple[Callable[[Column], Column], Column]],
    scratch: Scratch,
) -> DataFrame:
    """For each probe row, add aggregates over the same user's events within `offsets`, with inclusive bounds.

    Both inputs need `user_id` and `event_time`. Offsets are in microseconds, negative for the past. `distinct`
    maps output names to string expressions whose distinct non-null values are counted. `extremes` maps output
    names to (`F.min` or `F.max`, expression) pairs. The result reads from `scratch`.
    """
    start_offset, end_offset = offsets
    window_length = end_offset - start_offset + 1
    bucketed_df = probes_df.withColumn("_at", unix_micros("event_time"))
    bucketed_df = bucketed_df.withColumn(
        "_block", round_down(col("_at"), window_length)
    )

    value_cols = dict(distinct) | {name: value for name, (_, value) in extremes.items()}
    markers_df = (
        events_df.select(
            "user_id",
            (unix_micros("event_time") - end_offset).alias("_from"),
            *[value.alias(name) for name, value in value_cols.items()],
        )
        .selectExpr(
            "user_id",
            *value_cols,
            f"stack(2, true, _from, false, _from + {window_length}) AS (_opens, _at)",
        )
        .withColumn("_block", round_down(col("_at"), window_length))
    )
    markers_df = scratch.reusable(
        skew_aware_join(
            markers_df,
            bucketed_df.select(*_BLOCK_KEYS).distinct(),
            _BLOCK_KEYS,
            "left_semi",
        )
    )
    timeline_df = bucketed_df.unionByName(
        markers_df.drop(*distinct), allowMissingColumns=True
    ).unionByName(
        scratch.reusable(_build_value_markers(markers_df, list(distinct))),
        allowMissingColumns=True,
    )

    agg_specs = {
        name: (F.sum, (col("_counted") == name).cast("int")) for name in distinct
    }
    agg_specs |= {
        name: (agg_func, col(name)) for name, (agg_func, _) in extremes.items()
    }
    running_aggs, output_cols = {}, []
    for name, (agg_func, value) in agg_specs.items():
        opening_agg = running_aggs[f"{name}_opened"] = Running(
            agg_func, when(col("_opens"), value), Frame.SO_FAR
        )
        running_aggs[f"{name}_closing"] = Running(
            agg_func, when(~col("_opens"), value), Frame.LATER
        )
        output_cols.append(
            opening_agg.merge(col(f"{name}_opened"), col(f"{name}_closing")).alias(name)
        )
    aggregated_df = with_running_aggregates(
        timeline_df, _BLOCK_KEYS, ["_at"], **running_aggs
    ).filter("_opens IS NULL")
    return aggregated_df.select(*probes_df.columns, *output_cols).fillna(
        0, list(distinct)
    )


def _build_value_markers(markers_df: DataFrame, columns: list[str]) -> DataFrame:
    """Build at most one opening and one closing marker per block and value, clamped to avoid double counting."""
    return (
        markers_df.unpivot(
            [*_BLOCK_KEYS, "_opens", "_at"], columns, "_counted", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy(*_BLOCK_KEYS, "_counted", "value")
        .agg(
            expr("min(IF(_opens, _at, NULL)) AS opening"),
            expr("max(IF(_opens, NULL, _at)) AS closing"),
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "_counted",
            "stack(2, true, opening, false, IF(opening < closing, opening, closing)) AS (_opens, _at)",
        )
        .filter("_at IS NOT NULL")
    )
