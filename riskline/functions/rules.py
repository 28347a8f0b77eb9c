"""Risk rules and the column expressions for risk score, band and reason codes."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    bround,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A rule that adds `points` and the reason `code` to payments matching `condition`, a Spark SQL predicate.

    A condition that evaluates to null does not match.
    """

    code: str
    points: float
    condition: str


# Rule thresholds: a multiplier on the user's mean amount, two counts, and three amounts.
SPIKE_FACTOR = 3
VELOCITY_LIMIT = 6
FAILURE_LIMIT = 3
NONTRIVIAL_AMOUNT = 300
INTERNATIONAL_AMOUNT = 500
HIGH_AMOUNT = 2000

# Definition of `is_amount_spike`. The feature itself is computed from exact sums, since the mean is rounded.
SPIKE_CONDITION = f"avg_amount_30m > 0 AND amount > {SPIKE_FACTOR} * avg_amount_30m"

# Active rules (reason code, points, condition), in the order their reasons are reported.
RULES = (
    Rule("amount_spike_vs_user_baseline", 30, "is_amount_spike"),
    Rule(
        "high_transaction_amount",
        20,
        f"amount >= {HIGH_AMOUNT} AND is_amount_spike IS NOT TRUE",
    ),
    Rule("high_velocity_transactions", 25, f"tx_count_5m >= {VELOCITY_LIMIT}"),
    Rule("failed_payment_burst", 20, f"failed_count_5m >= {FAILURE_LIMIT}"),
    Rule(
        "new_country_with_nontrivial_amount",
        15,
        f"is_new_country AND amount >= {NONTRIVIAL_AMOUNT}",
    ),
    Rule(
        "new_device_with_nontrivial_amount",
        10,
        f"is_new_device AND amount >= {NONTRIVIAL_AMOUNT}",
    ),
    Rule(
        "international_payment_risk",
        10,
        f"is_international AND amount >= {INTERNATIONAL_AMOUNT}",
    ),
)
# Rules that depend only on the payment itself once its flags are fixed.
SINGLE_PAYMENT_RULES = RULES[-3:]

# Minimum score of each risk band, the maximum score, and the minimum score that triggers an alert.
BANDS = {"low": 0, "medium": 40, "high": 70, "critical": 85}
MAX_SCORE = 100
ALERT_THRESHOLD = 75


def clamp_score(points: Column) -> Column:
    """Round points half to even and clamp them to an integer score from 0 to 100."""
    return greatest(lit(0), least(lit(MAX_SCORE), bround(points))).cast("long")


def risk_score(rules: Sequence[Rule] = RULES) -> Column:
    """Return the clamped sum of points for all rules that a row matches."""
    terms = [f"IF({rule.condition}, {rule.points}, 0)" for rule in rules]
    return clamp_score(expr(" + ".join(["0", *terms])))


def sum_reason_points(codes: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Sum the points for an array of reason codes, without clamping. Unknown codes contribute 0."""
    return sum(
        (
            when(array_contains(codes, rule.code), rule.points).otherwise(0)
            for rule in rules
        ),
        lit(0),
    )


def risk_band(score_col: str = "risk_score") -> Column:
    """Return the name of the risk band for `score_col`."""
    cases = " ".join(
        f"WHEN `{score_col}` >= {min_score} THEN '{band}'"
        for band, min_score in reversed(BANDS.items())
    )
    return expr(f"CASE {cases} END")


def risk_reasons(rules: Sequence[Rule] = RULES) -> Column:
    """Return the codes of the rules that a row matches as a JSON string, e.g. `["a", "b"]`."""
    codes = [when(expr(rule.condition), json.dumps(rule.code)) for rule in rules]
    return concat(lit("["), concat_ws(", ", *codes), lit("]"))


def is_alert(threshold: int = ALERT_THRESHOLD, score_col: str = "risk_score") -> Column:
    """Return whether `score_col` is at or above the alert threshold."""
    return col(score_col) >= threshold
