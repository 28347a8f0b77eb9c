"""Detect suspicious payment patterns per user or merchant. Inputs have one row per valid payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
    when,
)

from riskline.functions.clock import HOUR, MINUTE, period_start, utc_date
from riskline.functions.fields import is_failed, is_successful
from riskline.functions.rules import (
    FAILURE_LIMIT,
    HIGH_AMOUNT,
    INTERNATIONAL_AMOUNT,
    NONTRIVIAL_AMOUNT,
)
from riskline.operators.running import (
    Frame,
    Running,
    with_previous_row,
    with_running_aggregates,
)
from riskline.operators.skew import skew_aware_join, prefilter_by_keys

COUNTRY_CHANGE_WINDOW = 30 * MINUTE
REPEATED_CHARGE_WINDOW = 2 * MINUTE

_PAYMENT_ORDER = ("event_time", "transaction_id")


def find_failure_streaks(
    payments: DataFrame, min_failures: int = FAILURE_LIMIT
) -> DataFrame:
    """Find streaks of consecutive failed payments, a sign of card testing, and the payment that ended each one."""
    # Gaps and islands: a streak's failures and the payment that ends it have the same count of earlier non-failures.
    with_streak_ids = with_running_aggregates(
        payments.withColumn("failed", is_failed()),
        ["user_id"],
        _PAYMENT_ORDER,
        run=Running(F.sum, expr("int(NOT failed)"), Frame.EARLIER),
        previous=Running(F.max, struct(*_PAYMENT_ORDER, "failed"), Frame.EARLIER),
    )
    agg_exprs = [
        "min(struct(event_time, transaction_id)) AS first",
        "max(IF(failed, event_time, NULL)) AS ended_at",
        "count_if(failed) AS failures",
        "count(DISTINCT IF(failed, merchant_id, NULL)) AS merchants",
        "max(IF(failed, NULL, payment_status)) AS next_status",
        "max(IF(failed, NULL, amount)) AS next_amount",
    ]
    return (
        with_streak_ids.filter("failed OR previous.failed")
        .groupBy("user_id", coalesce("run", lit(0)))
        .agg(*map(expr, agg_exprs))
        .filter(col("failures") >= min_failures)
        .selectExpr(
            "user_id",
            "first.transaction_id AS first_transaction_id",
            "first.event_time AS started_at",
            "ended_at",
            "failures",
            "merchants",
            "next_status",
            "next_amount",
        )
    )


def find_country_changes(
    payments: DataFrame, max_gap_micros: int = COUNTRY_CHANGE_WINDOW
) -> DataFrame:
    """Find payments made within `max_gap_micros` of the user's previous payment but from a different country.

    Only two-letter country codes are considered, ignoring case and surrounding spaces.
    """
    with_country = payments.filter(col("country").rlike(r"\A *[A-Za-z]{2} *\z")).select(
        "user_id", *_PAYMENT_ORDER, upper(trim("country")).alias("country")
    )
    return (
        with_previous_row(with_country, ["user_id"], _PAYMENT_ORDER, ["country"])
        .selectExpr(
            "transaction_id",
            "user_id",
            "event_time",
            "previous.transaction_id AS previous_transaction_id",
            "previous.country AS from_country",
            "country AS to_country",
            "unix_micros(event_time) - unix_micros(previous.event_time) AS gap_micros",
        )
        .filter(f"from_country <> to_country AND gap_micros <= {max_gap_micros}")
    )


def find_repeated_charges(
    payments: DataFrame, max_gap_micros: int = REPEATED_CHARGE_WINDOW
) -> DataFrame:
    """Find successful charges repeated within `max_gap_micros` with the same user, merchant, amount and currency.

    They have distinct transaction ids, so deduplication misses them and the user pays twice.
    """
    charge_keys = ["user_id", "merchant_id", "amount", "currency"]
    charges = payments.filter(is_successful() & expr("amount > 0")).dropna(
        subset=charge_keys
    )
    return (
        with_previous_row(
            charges.select(*charge_keys, *_PAYMENT_ORDER),
            charge_keys,
            _PAYMENT_ORDER,
            [],
        )
        .selectExpr(
            "transaction_id",
            "event_time",
            *charge_keys,
            "previous.transaction_id AS previous_transaction_id",
            "unix_micros(event_time) - unix_micros(previous.event_time) AS gap_micros",
        )
        .filter(col("gap_micros") <= max_gap_micros)
    )


def find_refunds_without_charge(payments: DataFrame) -> DataFrame:
    """Find users whom a merchant refunded before ever charging them, a way of cashing out stolen funds.

    A refund is a successful payment with a negative amount. Only refunds before the first charge in any currency
    are counted, with one row per user, merchant and currency. `first_charge_at` is null if no charge followed.
    """
    join_keys = ["user_id", "merchant_id"]
    successful = payments.filter(is_successful() & isnotnull("merchant_id"))
    refunds = successful.filter("amount < 0")
    charges = prefilter_by_keys(
        successful.filter("amount > 0"), refunds.select(*join_keys)
    )
    agg_exprs = [
        "count(1) AS refunds",
        "-sum(amount) AS refunded_amount",
        "min(event_time) AS first_refund_at",
    ]
    return (
        skew_aware_join(
            refunds,
            charges.groupBy(*join_keys).agg(
                F.min("event_time").alias("first_charge_at")
            ),
            join_keys,
            "left",
        )
        .filter("first_charge_at IS NULL OR event_time < first_charge_at")
        .groupBy(*join_keys, "currency")
        .agg(*map(expr, agg_exprs), F.min("first_charge_at").alias("first_charge_at"))
    )


def find_amounts_just_under_limits(
    payments: DataFrame, margin_percent: int = 5, min_payments: int = 2
) -> DataFrame:
    """Find user-days with several payments just under one of the rules' amount limits, a sign of structuring."""
    amount = col("amount")
    near_limit_exprs = [
        when((amount >= limit * (100 - margin_percent) / 100) & (amount < limit), limit)
        for limit in (NONTRIVIAL_AMOUNT, INTERNATIONAL_AMOUNT, HIGH_AMOUNT)
    ]
    return (
        payments.withColumn("amount_limit", coalesce(*near_limit_exprs))
        .filter("amount_limit IS NOT NULL")
        .groupBy("user_id", utc_date("event_time").alias("event_date"), "amount_limit")
        .agg(count("*").alias("payments"), F.sum("amount").alias("total_amount"))
        .filter(col("payments") >= min_payments)
    )


def find_failure_spikes(
    payments: DataFrame, min_failures: int = 5, min_z_score: float = 4.0
) -> DataFrame:
    """Find the hours in which a merchant has far more failed payments than expected from its other hours.

    This catches card testing that evades the per-user rules by using many accounts. `deviations` is the
    z-score of the failure count under a binomial model with the merchant's smoothed `usual_rate`.
    """
    hourly_counts = (
        payments.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("payments"), count_if(is_failed()).alias("failures"))
    )

    # Window partitions stay small: a merchant has one row per hour, regardless of payment volume.
    def sum_other_hours(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("merchant_id")) - col(col_name)

    z_score_sql = "(failures - payments * usual_rate) / sqrt(payments * usual_rate * (1 - usual_rate))"
    return (
        hourly_counts.withColumn(
            "usual_rate",
            (sum_other_hours("failures") + 1) / (sum_other_hours("payments") + 2),
        )
        .withColumn("deviations", expr(z_score_sql))
        .filter((col("failures") >= min_failures) & (col("deviations") >= min_z_score))
    )
