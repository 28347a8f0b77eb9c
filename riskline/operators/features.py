"""Input features for the risk rules.

The rules use the activity features (`avg_amount_30m` with `is_amount_spike`, `tx_count_5m`, `failed_count_5m`)
and two flags (`is_new_country`, `is_new_device`). Each set has a cheap approximation and an exact implementation.
All functions take one row per valid payment and scan the input more than once, so it should be materialized. To save
a scan, pass `amounts` computed from any superset of the payments, such as the rows before deduplication.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from riskline.functions.clock import period_start
from riskline.functions.fields import is_failed
from riskline.operators import novelty, trailing
from riskline.operators.exact import ExactAmounts
from riskline.operators.skew import (
    Transform,
    apply_by_group_size,
    with_group_aggregates,
)
from riskline.operators.timelines import on_timelines
from riskline.sizes import is_small
from riskline.sources.scratch import reusable

# Up to this many payments per user, sliding frames outperform running totals even if all fall in one window.
HOT_USER_ROWS = 5_000
# Up to this many payments overall, using running totals for every user is cheaper than detecting hot users.
SMALL_INPUT_ROWS = 150_000

# Without user history, any non-home country and any device ID with this suffix is treated as new.
HOME_COUNTRY = "VN"
NEW_DEVICE_SUFFIX = "99"


def with_batch_activity(
    payments: DataFrame, period: int | None = None, amounts: ExactAmounts | None = None
) -> DataFrame:
    """Add activity features over all of the user's payments in the same batch, including later ones.

    A batch is a UTC-aligned `period` of event time, or the whole DataFrame if no period is given.
    """
    if period:
        payments = payments.withColumn("_batch", period_start("event_time", period))
    amounts = amounts or ExactAmounts.of(payments)
    term_sums = {f"_total{term}": F.sum(term) for term in amounts.terms}
    aggregated_df = with_group_aggregates(
        amounts.with_terms(payments),
        ["user_id", "_batch"] if period else ["user_id"],
        **term_sums,
        tx_count_5m=count("*"),
        failed_count_5m=count_if(is_failed()),
    )
    return aggregated_df.withColumns(amounts.features("_total{}".format)).drop(
        "_batch", *amounts.terms, *term_sums
    )


def with_trailing_activity(
    payments: DataFrame, amounts: ExactAmounts | None = None
) -> DataFrame:
    """Add activity features over each user's trailing 30-minute and 5-minute windows, with inclusive bounds."""
    amounts = amounts or ExactAmounts.of(payments)
    from_frames, from_running_totals = _get_trailing_transforms(amounts)
    if _can_skip_skew_handling(payments, amounts):
        return on_timelines(payments, from_frames)
    if is_small(payments) and amounts.count <= SMALL_INPUT_ROWS:
        return from_running_totals(payments)
    return _apply_per_user(payments, quiet=[from_frames], busy=from_running_totals)


def with_fixed_flags(
    payments: DataFrame,
    home_country: str = HOME_COUNTRY,
    new_device_suffix: str = NEW_DEVICE_SUFFIX,
) -> DataFrame:
    """Add the novelty flags without using history. A null country counts as new; a null device does not."""
    return payments.withColumns(
        {
            "is_new_country": ~col("country").eqNullSafe(home_country),
            "is_new_device": coalesce(
                col("device_id").endswith(new_device_suffix), lit(False)
            ),
        }
    )


def with_activity_and_novelty(
    payments: DataFrame,
    amounts: ExactAmounts | None = None,
    first_seen_df: DataFrame | None = None,
) -> DataFrame:
    """Add trailing activity features, plus novelty flags based on the user's strictly earlier payments.

    If `payments` covers only recent history, pass `novelty.firsts_since` of the full history as `first_seen_df`.
    """
    if first_seen_df is not None:
        return novelty.flags_from_firsts(
            with_trailing_activity(payments, amounts), first_seen_df
        )
    amounts = amounts or ExactAmounts.of(payments)
    from_frames, from_running_totals = _get_trailing_transforms(amounts)
    if _can_skip_skew_handling(payments, amounts):
        return on_timelines(payments, novelty.flags_from_windows, from_frames)
    if is_small(payments):
        return from_running_totals(on_timelines(payments, novelty.flags_from_windows))

    def transform_hot_users(df: DataFrame) -> DataFrame:
        df = reusable(df)
        return novelty.flags_from_sightings(from_running_totals(df), df)

    return _apply_per_user(
        payments,
        quiet=[novelty.flags_from_windows, from_frames],
        busy=transform_hot_users,
    )


def with_user_history(payments: DataFrame) -> DataFrame:
    """Add novelty flags from the user's history, along with its size and its distinct countries and devices."""
    if is_small(payments):
        return on_timelines(payments, novelty.history_from_windows)

    def transform_hot_users(df: DataFrame) -> DataFrame:
        return novelty.history_from_sightings(reusable(df))

    return _apply_per_user(
        payments, quiet=[novelty.history_from_windows], busy=transform_hot_users
    )


def _can_skip_skew_handling(payments: DataFrame, amounts: ExactAmounts) -> bool:
    return amounts.count <= HOT_USER_ROWS and is_small(payments)


def _get_trailing_transforms(amounts: ExactAmounts) -> tuple[Transform, Transform]:
    return partial(trailing.from_frames, amounts=amounts), partial(
        trailing.from_running_totals, amounts=amounts
    )


def _apply_per_user(
    payments: DataFrame, quiet: list[Transform], busy: Transform
) -> DataFrame:
    """Apply the `quiet` window transforms to regular users in one shuffle, and the skew-safe `busy` to hot users."""
    return apply_by_group_size(
        payments, ["user_id"], HOT_USER_ROWS, lambda df: on_timelines(df, *quiet), busy
    )
