"""Per-user baselines, computed from daily profiles or directly from payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    date_add,
    flatten,
    lag,
    last,
    size,
    sort_array,
    struct,
    unix_date,
)

from riskline.functions.clock import utc_date
from riskline.functions.fields import finite_or_null, parse_country_list, nan_to_null
from riskline.functions.rules import SPIKE_FACTOR
from riskline.operators.exact import ExactAmounts
from riskline.operators.profiles import current_profiles
from riskline.operators.running import Frame, Running, with_running_aggregates
from riskline.operators.skew import skew_aware_join
from riskline.sources.scratch import Scratch

LEVELS_PER_CHUNK = 100_000
_CHUNKS_PER_STORE = 8


def compute_rolling_features(profiles: DataFrame) -> DataFrame:
    """Compute trailing 7- and 30-day metrics per user-day. A user has one row per date, so the window is small."""
    metric_cols = [
        "total_transactions",
        "total_amount",
        "fraud_alert_count",
        "max_risk_score",
        "countries_used",
    ]
    user_window = Window.partitionBy("user_id").orderBy("day")
    window_7d = user_window.rangeBetween(-6, 0)
    window_30d = user_window.rangeBetween(-29, 0)
    countries = array_distinct(
        flatten(collect_list(parse_country_list()).over(window_30d))
    )
    return (
        current_profiles(profiles, metric_cols)
        .withColumn("day", unix_date("profile_date"))
        .select(
            "user_id",
            "profile_date",
            F.sum("total_transactions").over(window_7d).alias("transactions_7d"),
            F.sum("total_transactions").over(window_30d).alias("transactions_30d"),
            F.sum(nan_to_null("total_amount")).over(window_30d).alias("amount_30d"),
            F.sum("fraud_alert_count").over(window_30d).alias("alerts_30d"),
            F.max("max_risk_score").over(window_30d).alias("max_risk_30d"),
            size(countries).cast("long").alias("countries_30d"),
            (col("day") - lag("day").over(user_window)).alias("days_since_previous"),
        )
    )


def compare_to_latest_profile(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each stored payment with its user's latest profile from before the payment date.

    The as-of lookup runs once per user and date, not per payment, and is then joined back.
    """
    dated_payments = payments.withColumn("day", utc_date("event_time"))
    baseline = struct(
        "profile_date", nan_to_null("avg_amount").alias("amount"), "countries_used"
    )
    effective_profiles = current_profiles(
        profiles, ["avg_amount", "countries_used"]
    ).select(
        "user_id", date_add("profile_date", 1).alias("day"), baseline.alias("profile")
    )
    baselines = (
        dated_payments.select("user_id", "day")
        .distinct()
        .unionByName(effective_profiles, allowMissingColumns=True)
        .withColumn(
            "baseline",
            last("profile", ignorenulls=True).over(
                Window.partitionBy("user_id").orderBy("day")
            ),
        )
        .filter("profile IS NULL AND baseline IS NOT NULL")
        .drop("profile")
    )
    return skew_aware_join(
        dated_payments, baselines, ["user_id", "day"], "left"
    ).selectExpr(
        "transaction_id",
        "user_id",
        "amount",
        "baseline.profile_date AS baseline_date",
        "baseline.amount AS baseline_amount",
        f"(baseline.amount > 0 AND amount > {SPIKE_FACTOR} * baseline.amount) IS TRUE AS is_spike",
        "array_contains(split(baseline.countries_used, ','), country) IS FALSE AS is_other_country",
    )


def compute_spike_free_baselines(
    payments: DataFrame, scratch: Scratch, levels_per_chunk: int = LEVELS_PER_CHUNK
) -> DataFrame:
    """Compute each user's mean positive amount before and after iteratively removing spikes until none remain.

    Each round removes only the largest amounts, so the remainder is always every payment up to some level (distinct
    amount). With the running mean at each level precomputed, the iteration reduces to one descending scan. The scan
    processes levels in chunks of bounded size; only users with very many distinct amounts have more than one.
    """
    levels = scratch.store(_count_amount_levels(payments))
    amounts = ExactAmounts.of(levels)
    spike = struct("payments", "own", "totals", "below")
    chunks = scratch.store(
        _find_spike_levels(levels, amounts)
        .groupBy("user_id", F.expr(f"levels_below div {levels_per_chunk} AS chunk"))
        .agg(sort_array(collect_list(spike), asc=False).alias("spikes"))
    )
    zero_totals_sql = ", ".join(f"0L AS {term}" for term in amounts.terms)
    scan_states = (
        levels.groupBy("user_id")
        .agg(
            F.expr(
                "struct(sum(count) AS payments, sum(amount * count) / sum(count) AS mean) AS start"
            )
        )
        .selectExpr(
            "*",
            f"struct(start AS rest, struct({zero_totals_sql}) AS totals, 0 AS removals) AS walk",
        )
    )
    chunk_ids_desc = sorted(
        (row.chunk for row in chunks.select("chunk").distinct().collect()), reverse=True
    )
    for step, chunk_id in enumerate(chunk_ids_desc, start=1):
        scan_states = scan_states.join(
            chunks.filter(f"chunk = {chunk_id}"), "user_id", "left"
        )
        scan_states = scan_states.selectExpr(
            "user_id", "start", _build_spike_removal_sql(amounts)
        )
        if step % _CHUNKS_PER_STORE == 0:
            scan_states = scratch.store(scan_states)
    return scan_states.selectExpr(
        "user_id",
        "start.payments AS payments",
        "start.mean AS plain_mean",
        "walk.rest.mean AS baseline",
        "start.payments - walk.rest.payments AS spikes",
        "walk.removals AS rounds",
    )


def _count_amount_levels(payments: DataFrame) -> DataFrame:
    """Count payments per user and distinct positive amount, rounded to whole cents."""
    # round() converts through a decimal, so skip it for the many amounts that are already whole cents.
    rounded_amount = F.expr(
        "IF(rint(amount * 100) / 100 = amount, amount, round(amount, 2)) AS amount"
    )
    return (
        payments.filter(finite_or_null() > 0)
        .groupBy("user_id", rounded_amount)
        .count()
        .filter("amount > 0")
    )


def _find_spike_levels(levels: DataFrame, amounts: ExactAmounts) -> DataFrame:
    """Return the levels that are spikes relative to the `payments` at or below them. Only these can be removed.

    `own` holds the exact terms of the level's amount, and `totals` their running sums over those payments. `below`
    holds the count and mean of the payments strictly below the level.
    """
    sum_exprs = {
        "levels_below": "1",
        "payments_below": "count",
        "sum_below": "amount * count",
    }
    running_aggs = {
        name: Running(F.sum, F.expr(expr), Frame.EARLIER)
        for name, expr in sum_exprs.items()
    }
    running_aggs |= {
        f"total{term}": Running(F.sum, F.expr(f"{term} * count"), Frame.SO_FAR)
        for term in amounts.terms
    }
    return (
        with_running_aggregates(
            amounts.with_terms(levels), ["user_id"], ["amount", "count"], **running_aggs
        )
        .filter(amounts.is_spike("{}".format, "total{}".format))
        .select(
            "user_id",
            "levels_below",
            F.expr("payments_below + count AS payments"),
            struct(*amounts.terms).alias("own"),
            struct(*[col(f"total{term}").alias(term) for term in amounts.terms]).alias(
                "totals"
            ),
            F.expr(
                "struct(payments_below AS payments, sum_below / payments_below AS mean) AS below"
            ),
        )
    )


def _build_spike_removal_sql(amounts: ExactAmounts) -> str:
    """Build SQL that folds a user's `spikes`, in descending order, into the scan state column `walk`.

    A level that is a spike against the totals from the start of the current round is removed in that round; any
    other starts the next. If a spike isn't the highest remaining amount, a non-spike has already ended the scan.
    """
    in_current_round = amounts.is_spike(
        "spike.own.{}".format, "so_far.totals.{}".format
    )
    return f"""aggregate(coalesce(spikes, array()), walk, (so_far, spike) -> CASE
        WHEN spike.payments <> so_far.rest.payments THEN so_far
        WHEN {in_current_round} THEN struct(spike.below AS rest, so_far.totals AS totals, so_far.removals AS removals)
        ELSE struct(spike.below AS rest, spike.totals AS totals, so_far.removals + 1 AS removals)
    END) AS walk"""
