"""Deduplicate rows and compare tables that contain duplicates.

These operators use map-side partial aggregation, reducing duplicates to one row per key and task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, struct

from riskline.functions.fields import is_valid, nan_to_null
from riskline.operators.skew import (
    MAX_BROADCAST_ROWS,
    aggregate_high_cardinality,
    fits_broadcast,
)
from riskline.schemas import PAYMENT_FIELDS, SCORED_FIELDS
from riskline.sizes import estimate_input_bytes, is_small
from riskline.sources.scratch import Scratch

# Above this input size, assume there are too many duplicate transactions to broadcast and skip counting them.
_FEW_RESENDS_BYTES = 1 << 30


def first_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest non-null `rank` per key, plus the named aggregates over all rows for that key."""
    value_columns = [column for column in rows.columns if column not in keys]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    first_df = rows.groupBy(*keys).agg(
        min_by(struct(*value_columns), rank).alias("_first"), *agg_exprs
    )
    return first_df.selectExpr(
        *[name if name in keys else f"_first.{name}" for name in rows.columns],
        *aggregates,
    )


def filter_valid_payments(landed: DataFrame) -> DataFrame:
    """Return the ingested payments that have all required fields, replacing NaN amounts with null."""
    return landed.filter(is_valid()).withColumn("amount", nan_to_null())


def get_first_ingested(
    landed: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Return the first valid row ingested per transaction, with `ingest_id`, `fields` and a `copies` count."""
    valid = filter_valid_payments(landed).selectExpr(
        *dict.fromkeys(["ingest_id", "transaction_id", *fields])
    )
    select_first = partial(
        first_per_key, keys=["transaction_id"], rank="ingest_id", copies=count("*")
    )
    return aggregate_high_cardinality(valid, ["transaction_id"], select_first)


def deduplicate_payments(
    landed: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Deduplicate valid payments by transaction ID. Pass only the `fields` needed to reduce scan and shuffle size."""
    return get_first_ingested(landed, fields).selectExpr(*fields)


def materialize_unique_payments(
    landed: DataFrame, scratch: Scratch, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Return the rows of `deduplicate_payments` in a form that is cheap to rescan. The result depends on `scratch`.

    If the duplicate transactions are few enough to broadcast, only IDs are shuffled and an anti join removes the
    later copies on each scan. Otherwise, full rows are deduplicated once and materialized.
    """
    if is_small(landed):
        return deduplicate_payments(landed, fields)
    if estimate_input_bytes(landed) <= _FEW_RESENDS_BYTES:
        valid = filter_valid_payments(landed)
        duplicates_df, duplicate_count = scratch.store_and_count(
            aggregate_high_cardinality(
                valid, ["transaction_id"], _find_duplicate_transactions
            )
        )
        if duplicate_count <= MAX_BROADCAST_ROWS and fits_broadcast(duplicates_df):
            is_later_copy = F.expr(
                "transaction_id = resent_id AND ingest_id > first_landing"
            )
            return valid.join(
                broadcast(duplicates_df), is_later_copy, "left_anti"
            ).selectExpr(*fields)
    return scratch.store(deduplicate_payments(landed, fields))


def deduplicate_scores(scored: DataFrame) -> DataFrame:
    """Keep the highest-scoring row per transaction, breaking ties by earliest time, then by columns in schema order."""
    tiebreakers = [
        field
        for field in SCORED_FIELDS
        if field not in ("transaction_id", "risk_score")
    ]
    nulls_last = ", ".join(f"{field} IS NULL, {field}" for field in tiebreakers)
    best_row = F.expr(f"min(struct(-risk_score, {nulls_last}, risk_score)) AS best")
    return (
        scored.groupBy("transaction_id")
        .agg(best_row)
        .select("transaction_id", "best.*")
        .selectExpr(*SCORED_FIELDS)
    )


def count_copies(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Count each distinct row per side as `left_copies` and `right_copies`. Null equals null and NaN equals NaN."""
    combined_df = left_df.withColumn("_is_left", lit(True)).unionByName(
        right_df.withColumn("_is_left", lit(False))
    )
    return combined_df.groupBy(*left_df.columns).agg(
        F.expr("count_if(_is_left) AS left_copies"),
        F.expr("count_if(NOT _is_left) AS right_copies"),
    )


def _find_duplicate_transactions(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy(col("transaction_id").alias("resent_id"))
        .agg(F.min("ingest_id").alias("first_landing"), count("*").alias("copies"))
        .filter("copies > 1")
    )
