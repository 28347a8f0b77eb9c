"""Skew-aware running aggregates over each key's ordered rows.

A window partitioned by user sorts all of that user's rows in one task. Instead, hot keys are range-partitioned into
slices at sampled boundaries. Each slice is scanned independently, and its totals are propagated to the key's
other slices through a small broadcast table. Rows exactly on a boundary form a separate slice that needs no
scan, so even large numbers of tied rows are spread across tasks. All other keys use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from riskline.operators.skew import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    HotKeys,
    group_window,
    row_hash,
    sample_fraction,
)
from riskline.sizes import repartition_for_sort


class Frame(Enum):
    """Window frame within a key, relative to the current row."""

    EARLIER = auto()
    SO_FAR = auto()
    LATER = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. `EARLIER` and `LATER` exclude the current row and its ties; `SO_FAR` includes them."""
        direction = desc if self is Frame.LATER else asc
        ordered_window = group_window(keys).orderBy(*map(direction, order))
        if self is Frame.SO_FAR:
            return ordered_window.rangeBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        frame_between = (
            ordered_window.rangeBetween
            if len(order) == 1
            else ordered_window.rowsBetween
        )
        return frame_between(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Running:
    """An `aggregate` (`F.sum`, `F.min` or `F.max`) of `value` over a window frame; null if there are no values."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    frame: Frame

    def merge(self, left: Column, right: Column) -> Column:
        """Combine the partial aggregates of two disjoint sets of rows."""
        if self.aggregate is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.aggregate](left, right)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add the named running aggregates to every row. Key and order columns must not be null.

    For the `EARLIER` and `LATER` frames, `order` must be either one integer column or columns that are unique
    within a key. `rows` is scanned several times, so materialize it if it is expensive to compute.
    """
    hot_keys = HotKeys.find(rows, keys)
    if hot_keys.table is None:
        return repartition_for_sort(rows, keys).withColumns(
            {
                name: spec.aggregate(spec.value).over(spec.frame.window(keys, order))
                for name, spec in aggregates.items()
            }
        )

    sliced_df = _with_slices(rows, hot_keys, order)
    is_boundary = col("_slice") % 2 == 1
    salted_df = sliced_df.withColumn(
        "_salt",
        when(is_boundary, pmod(row_hash(rows.columns), lit(MAX_SLICES))).otherwise(0),
    )
    slice_keys = [*keys, "_slice", "_salt"]
    within_slice_df = repartition_for_sort(salted_df, slice_keys).withColumns(
        {
            name: spec.aggregate(when(~is_boundary, spec.value)).over(
                spec.frame.window(slice_keys, order)
            )
            for name, spec in aggregates.items()
        }
    )

    def aggregate_across_slices(name: str, spec: Running) -> Column:
        def aggregate_over(frame: Frame) -> Column:
            return spec.aggregate(name).over(frame.window(keys, ["_slice"]))

        if spec.frame is Frame.SO_FAR:
            return when(is_boundary, aggregate_over(Frame.SO_FAR)).otherwise(
                aggregate_over(Frame.EARLIER)
            )
        return aggregate_over(spec.frame)

    # Safe to broadcast: at most two rows per boundary plus one per hot key, regardless of input size.
    cross_slice_df = (
        sliced_df.filter("_is_hot")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        .select(
            *keys,
            "_slice",
            *[
                aggregate_across_slices(name, spec).alias(f"_{name}")
                for name, spec in aggregates.items()
            ],
        )
    )
    merged_cols = [
        spec.merge(col(f"_{name}"), col(name)).alias(name)
        for name, spec in aggregates.items()
    ]
    return within_slice_df.join(
        broadcast(cross_slice_df), [*keys, "_slice"], "left"
    ).select(*rows.columns, *merged_cols)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `order` and `columns` from the key's preceding row, or null for its first row."""
    return with_running_aggregates(
        rows,
        keys,
        order,
        previous=Running(F.max, struct(*order, *columns), Frame.EARLIER),
    )


def _with_slices(rows: DataFrame, hot_keys: HotKeys, order: Sequence[str]) -> DataFrame:
    """Add `_is_hot` and `_slice`: 2n for a row past n of its key's boundaries, or 2n + 1 if it is on the next one."""
    positioned_df = rows.withColumn(
        "_position", struct(*order) if len(order) > 1 else col(order[0])
    )
    stride = min(SAMPLES_PER_SLICE, hot_keys.slice_rows)
    sorted_sample = sort_array(collect_list("_position"))
    # `slice_rows` scales with the data, so the sample is capped at roughly MAX_SLICES * SAMPLES_PER_SLICE rows.
    boundaries_df = (
        positioned_df.select(*hot_keys.keys, "_position")
        .sample(sample_fraction(hot_keys.slice_rows), seed=1)
        .join(hot_keys.table, hot_keys.keys, "left_semi")
        .groupBy(*hot_keys.keys)
        .agg(
            array_distinct(
                F.filter(sorted_sample, lambda _, index: index % stride == stride - 1)
            ).alias("_cuts")
        )
    )
    # Collect the boundaries to the driver so that every scan and task retry uses the same slices.
    boundaries_table = boundaries_df.toArrow()
    max_boundaries = max(map(len, boundaries_table["_cuts"]), default=0)

    search_df = positioned_df.join(
        broadcast(
            rows.sparkSession.createDataFrame(boundaries_table, boundaries_df.schema)
        ),
        hot_keys.keys,
        "left",
    )
    search_df = search_df.withColumn("_below", lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        binary_search_step = f"_below + IF(get(_cuts, _below + {2**power - 1}) < _position, {2**power}, 0)"
        search_df = search_df.withColumn("_below", expr(binary_search_step))
    return search_df.select(
        *rows.columns,
        expr("_cuts IS NOT NULL AS _is_hot"),
        expr("2 * _below + int(get(_cuts, _below) <=> _position) AS _slice"),
    )
