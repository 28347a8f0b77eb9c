"""Skew-aware joins and group aggregates that distribute hot keys across many tasks.

Guest accounts, shared terminals and resent payments all produce hot keys. Adaptive query execution is not
enough: it splits neither windows nor joins against an aggregate on the same key. Hot keys are detected
by sampling, which affects only partitioning and never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from riskline.sizes import is_small, repartition_for_sort, estimate_sort_partitions

# Rows per slice when splitting hot groups. If set in the session config, every group above that size is split.
SLICE_ROWS_SETTING = "spark.riskline.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 32
# Otherwise a group is hot if it would cause a straggler: above this row count and this share of a shuffle partition.
LEAST_HOT_ROWS = 150_000
LEAST_HOT_SHARE = 0.25
# Limits on collected and broadcast data. The first two scale up with the number of shuffle partitions.
MAX_HOT_KEYS = 4_096
MAX_SLICES = 16_384
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20
FILTER_WORDS = 1 << 21

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame, with the number of slices of `slice_rows` rows to split each into.

    `table` has the key columns and `_slices`, or is None if no group needs splitting. A hot group takes up at least
    a fixed share of a shuffle partition, so the table can hold every hot key and still be broadcast.
    """

    keys: list[str]
    table: DataFrame | None
    slice_rows: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling the key columns. Skip sampling if `rows` is too small to need splitting."""
        spark = rows.sparkSession
        configured_slice_rows = spark.conf.get(SLICE_ROWS_SETTING, None)
        min_rows = int(configured_slice_rows or DEFAULT_SLICE_ROWS)
        no_hot_keys = cls(list(keys), None, min_rows)
        if is_small(rows):
            return no_hot_keys
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_hot_groups = math.ceil(num_partitions / LEAST_HOT_SHARE)
        largest_groups = (
            _estimate_group_sizes(rows, keys, min_rows)
            .orderBy(desc("_is_total"), desc("_rows"))
            .limit(max(MAX_HOT_KEYS, max_hot_groups) + 1)
            .toArrow()
        )
        total_rows, *group_sizes = largest_groups["_rows"].to_pylist() or [0]
        if not configured_slice_rows:
            group_sizes = [
                size
                for size in group_sizes
                if size
                > max(LEAST_HOT_ROWS, LEAST_HOT_SHARE * total_rows / num_partitions)
            ]
        if not group_sizes:
            return no_hot_keys
        slice_rows = max(
            min_rows, math.ceil(sum(group_sizes) / max(MAX_SLICES, max_hot_groups))
        )
        num_slices = ceil(col("_rows") / slice_rows).alias("_slices")
        hot_keys_df = spark.createDataFrame(
            largest_groups.slice(1, len(group_sizes))
        ).select(*keys, num_slices)
        return cls(list(keys), broadcast(hot_keys_df), slice_rows)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to `lookup_df`, which must have at most one row per key, salting the hot keys.

        `how` must be an inner or left join type. A small `lookup_df` needs no salting, since Spark broadcasts it.
        """
        if self.table is None or is_small(lookup_df):
            return rows.join(lookup_df, self.keys, how)
        num_slices = coalesce("_slices", lit(1))
        salt = pmod(row_hash(rows.columns), num_slices).alias("_salt")
        exploded_salts = explode(sequence(lit(0), num_slices - 1)).alias("_salt")
        salted_df = rows.join(self.table, self.keys, "left").select(*rows.columns, salt)
        replicated_df = lookup_df.join(self.table, self.keys, "left").select(
            *lookup_df.columns, exploded_salts
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def sample_fraction(slice_rows: int) -> float:
    """Return the sampling fraction that yields about `SAMPLES_PER_SLICE` rows per slice."""
    return min(1.0, SAMPLES_PER_SLICE / slice_rows)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash that distinguishes duplicates in different partitions and is stable across retries."""
    return xxhash64(spark_partition_id(), *columns)


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys`.

    Spark sorts on an eight-byte prefix of the first key before comparing full rows. IDs often share
    a prefix, so a hash is used as the leading key.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed and is scanned twice, to `lookup_df`, which has at most one row per key."""
    if is_small(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    return HotKeys.find(rows, keys).join(rows, lookup_df, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named per-key aggregates to every row. Keys must not be null.

    Regular groups need one shuffle. Hot groups need none: their totals are pre-aggregated and broadcast.
    `rows` is scanned several times, so materialize it if it is expensive to compute.
    """
    hot_keys = HotKeys.find(rows, keys)
    window_cols = {
        name: agg_expr.over(group_window(keys)) for name, agg_expr in aggregates.items()
    }
    if hot_keys.table is None:
        return rows.withColumns(window_cols)
    hot_totals_df = (
        rows.join(hot_keys.table, hot_keys.keys, "left_semi")
        .groupBy(*keys)
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
    )
    regular_df = rows.join(hot_keys.table, hot_keys.keys, "left_anti").withColumns(
        window_cols
    )
    return regular_df.unionByName(
        rows.join(broadcast(hot_totals_df), hot_keys.keys)
    ).select(*rows.columns, *aggregates)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` is within the broadcast row and byte limits. Measuring it costs a scan."""
    if is_small(rows):
        return True
    row_count, size_bytes = rows.selectExpr(
        "count(1)", "sum(octet_length(to_json(struct(*))))"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a `lookup_df` that is expected to be small, falling back to a salted join if it is too large."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return skew_aware_join(rows, lookup_df, keys, how)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `rows` before a shuffle by matching on all columns of `keys_df`, allowing some false positives.

    The keys are broadcast as a Bloom filter of at most `FILTER_WORDS` rows, whose false positive rate
    climbs once there are tens of millions of keys. Small inputs are returned unfiltered.
    """
    if is_small(rows):
        return rows
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    transform_regular: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply `transform_regular` to groups of up to about `max_rows` rows, and `transform_large` to the rest.

    Both must produce the same result: the first is cheap but runs each group in one task, while the second handles
    any group size. If there are too many large groups to broadcast their key hashes, all rows use `transform_large`.
    """
    spark = rows.sparkSession
    max_rows = min(max_rows, int(spark.conf.get(SLICE_ROWS_SETTING, str(max_rows))))
    group_sizes_df = _estimate_group_sizes(rows, keys, max_rows).filter("NOT _is_total")
    large_key_hashes = (
        group_sizes_df.select(xxhash64(*keys).alias("_large"))
        .limit(MAX_BROADCAST_ROWS + 1)
        .toArrow()
    )
    if not large_key_hashes.num_rows:
        return transform_regular(rows)
    if large_key_hashes.num_rows > MAX_BROADCAST_ROWS:
        return transform_large(rows)
    large_keys_df = broadcast(spark.createDataFrame(large_key_hashes))
    is_large = xxhash64(*keys) == col("_large")
    large_df, regular_df = (
        rows.join(large_keys_df, is_large, how) for how in ("left_semi", "left_anti")
    )
    return transform_large(large_df).unionByName(transform_regular(regular_df))


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Apply `aggregate`, which groups by nearly unique `keys`, scaling the task count for large inputs.

    The aggregation state is as large as the input, so a fixed task count would need ever more memory per task. Only
    hot keys are aggregated before the shuffle, and detecting them costs a scan of the key columns on large inputs.
    """
    if rows.isStreaming or not estimate_sort_partitions(rows):
        return aggregate(rows)

    def repartition_and_aggregate(df: DataFrame) -> DataFrame:
        return aggregate(repartition_for_sort(df, keys))

    return apply_by_group_size(
        rows, keys, DEFAULT_SLICE_ROWS, repartition_and_aggregate, aggregate
    )


def _estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Estimate row counts (`_rows`) per group and overall (`_is_total`), keeping only those above `min_rows`."""
    fraction = sample_fraction(min_rows)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(
            expr("grouping_id() > 0 AS _is_total"),
            (count("*") / fraction).alias("_rows"),
        )
        .filter(col("_rows") > min_rows)
    )
