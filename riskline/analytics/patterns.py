"""Mine candidate rules: minimal itemsets of payment attributes that identify confirmed fraud which raised no alert.

Patterns grow one item at a time, as in Apriori. A pattern is extended only if it has enough frauds, is still below
the minimum precision, and matches fewer payments than each of its subsets; otherwise no superset can be minimal.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from riskline.functions.fields import reason_codes, nan_to_null
from riskline.functions.rules import (
    ALERT_THRESHOLD,
    HIGH_AMOUNT,
    INTERNATIONAL_AMOUNT,
    NONTRIVIAL_AMOUNT,
    is_alert,
)
from riskline.operators.dedup import deduplicate_scores
from riskline.operators.skew import broadcast_or_salted_join, prefilter_by_keys
from riskline.operators.verdicts import verdicts
from riskline.sources.scratch import Scratch

# To qualify, a pattern needs this fraud count, this recall of missed frauds, and this precision among its matches.
MIN_FRAUDS = 5
MIN_RECALL = Fraction(1, 100)
MIN_PRECISION = Fraction(4, 5)

_ATTRIBUTE_FIELDS = ("country", "device_id", "merchant_id", "payment_status")
_AMOUNT_LIMITS = (10, NONTRIVIAL_AMOUNT, INTERNATIONAL_AMOUNT, HIGH_AMOUNT)


def mine_missed_fraud_patterns(
    scored: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return each qualifying `pattern` that has no qualifying subset, with its `payments`, `frauds` and `fraud_recall`.

    Only payments with a verdict and a deduplicated score below `threshold` are considered.
    """
    payment_verdicts = scratch.reusable(verdicts(labels))
    matches = scratch.store(
        deduplicate_scores(
            prefilter_by_keys(scored, payment_verdicts.select("transaction_id"))
        )
        .filter(~is_alert(threshold))
        .join(payment_verdicts, "transaction_id")
        .groupBy(_build_itemset().alias("traits"))
        .agg(F.count("*").alias("payments"), count_if("is_fraud").alias("frauds"))
        .withColumn("pattern", array().cast("array<string>"))
    )
    missed_fraud_count = matches.agg(F.sum("frauds")).first()[0] or 0
    is_frequent = col("frauds") >= max(
        MIN_FRAUDS, math.ceil(MIN_RECALL * missed_fraud_count)
    )
    meets_precision = (
        col("frauds") * MIN_PRECISION.denominator
        >= col("payments") * MIN_PRECISION.numerator
    )

    results, extendable = [], None
    for pattern_size in count(1):
        # `traits` holds only items that sort after the pattern's last item, so each pattern is generated once.
        matches = matches.select("*", posexplode("traits")).selectExpr(
            "slice(traits, pos + 2, size(traits)) AS traits",
            "payments",
            "frauds",
            "pattern || array(col) AS pattern",
        )
        candidates = matches.groupBy("pattern").agg(
            *[F.sum(name).alias(name) for name in ("payments", "frauds")]
        )
        candidates = candidates.filter(is_frequent)
        candidates, candidate_count = scratch.store_and_count(
            candidates
            if pattern_size == 1
            else _prune_candidates(candidates, extendable)
        )
        results.append(candidates.filter(meets_precision))
        if candidate_count <= pattern_size:
            break
        extendable = candidates.filter(~meets_precision)
        matches = scratch.store(
            broadcast_or_salted_join(matches, extendable, ["pattern"], "left_semi")
        )
    return reduce(DataFrame.union, results).selectExpr(
        "array_join(pattern, ',') AS pattern",
        "payments",
        "frauds",
        f"frauds / {max(missed_fraud_count, 1)} AS fraud_recall",
    )


def _build_itemset() -> Column:
    amount = nan_to_null()
    bucket_exprs = [when(amount < limit, f"amount<{limit}") for limit in _AMOUNT_LIMITS]
    amount_bucket = coalesce(
        *bucket_exprs, when(amount >= HIGH_AMOUNT, f"amount>={HIGH_AMOUNT}")
    )
    field_items = array(
        amount_bucket, *[concat(lit(f"{field}="), field) for field in _ATTRIBUTE_FIELDS]
    )
    reason_items = transform(reason_codes(), lambda code: concat(lit("reason="), code))
    return sort_array(concat(array_compact(field_items), reason_items))


def _prune_candidates(candidates: DataFrame, extendable: DataFrame) -> DataFrame:
    """Keep the candidates for which every subset with one item removed is in `extendable` and matches more payments."""
    subsets = extendable.selectExpr("pattern AS part", "payments AS part_payments")
    return (
        candidates.selectExpr(
            "*",
            "explode(transform(pattern, trait -> array_remove(pattern, trait))) AS part",
        )
        .join(subsets, "part")
        .filter("payments < part_payments")
        .groupBy(*candidates.columns)
        .count()
        .filter("count = size(pattern)")
        .drop("count")
    )
