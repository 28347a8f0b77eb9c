"""Rule tuning reports: hit rates, precision and recall, and backtests of rule changes.

`risk_reasons` has low cardinality, so rows are aggregated by it before it is parsed or exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from riskline.functions.clock import DAY, utc_date
from riskline.functions.fields import reason_codes
from riskline.functions.rules import (
    ALERT_THRESHOLD,
    MAX_SCORE,
    clamp_score,
    is_alert,
    sum_reason_points,
    risk_band,
    risk_score,
)
from riskline.operators.features import (
    with_batch_activity,
    with_fixed_flags,
    with_trailing_activity,
)
from riskline.operators.verdicts import reason_patterns, verdicts
from riskline.sources.scratch import reusable

CANDIDATE_THRESHOLDS = tuple(range(0, MAX_SCORE + 1, 5))


def count_daily_rule_hits(
    scored_df: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Count each rule's daily hits, hits where no other rule fired, hits on alerts, and distinct users."""
    dated_df = scored_df.withColumn("event_date", utc_date("event_time"))
    patterns_df = (
        dated_df.filter("risk_reasons <> '[]'")
        .groupBy("event_date", "risk_reasons", "user_id")
        .agg(count("*").alias("rows"), count_if(is_alert(threshold)).alias("alerts"))
        .withColumn("reasons", reason_codes())
    )
    hits_df = (
        _explode_reasons(patterns_df, "reason_code")
        .groupBy("event_date", "reason_code")
        .agg(
            F.sum("rows").alias("hits"),
            expr("sum(IF(size(reasons) = 1, rows, 0)) AS sole_hits"),
            F.sum("alerts").alias("alert_hits"),
            count_distinct("user_id").alias("users"),
        )
    )
    return hits_df.join(
        dated_df.groupBy("event_date").count(), "event_date"
    ).selectExpr(*hits_df.columns, "hits / count AS hit_share")


def compute_rule_cooccurrence(scored_df: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity and lift for each pair of rules that fire together."""
    patterns_df = (
        scored_df.groupBy("risk_reasons")
        .count()
        .select(reason_codes().alias("reasons"), "count")
    )
    total_rows = patterns_df.agg(F.sum("count")).scalar()
    exploded_df = _explode_reasons(patterns_df, "reason")
    hits_df = exploded_df.groupBy("reason").agg(F.sum("count").alias("hits"))
    pairs_df = (
        exploded_df.selectExpr(
            "count",
            "reason AS reason_a",
            "explode(filter(reasons, other -> other > reason)) AS reason_b",
        )
        .groupBy("reason_a", "reason_b")
        .agg(F.sum("count").alias("both_hits"))
        .join(hits_df.toDF("reason_a", "hits_a"), "reason_a")
        .join(hits_df.toDF("reason_b", "hits_b"), "reason_b")
    )
    return pairs_df.select(
        "reason_a",
        "reason_b",
        "both_hits",
        "hits_a",
        "hits_b",
        expr("both_hits / (hits_a + hits_b - both_hits) AS overlap"),
        (
            expr("double(both_hits)") * total_rows / expr("double(hits_a) * hits_b")
        ).alias("lift"),
    )


def compute_rule_precision_recall(
    scored_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall against the verdicts, counting every transaction once."""
    patterns_df = reusable(reason_patterns(scored_df, labels_df))
    total_frauds = patterns_df.agg(F.sum("frauds")).scalar()
    return (
        patterns_df.withColumn("reason_code", explode("reasons"))
        .groupBy("reason_code")
        .agg(
            F.sum("payments").alias("hits"),
            F.sum("frauds").alias("fraud_hits"),
            F.sum("honest").alias("honest_hits"),
            expr("sum(IF(size(reasons) = 1, frauds, 0)) AS sole_fraud_hits"),
        )
        .withColumn(
            "hit_precision", expr("try_divide(fraud_hits, fraud_hits + honest_hits)")
        )
        .withColumn("fraud_recall", try_divide("fraud_hits", total_frauds))
    )


def compute_rule_alert_impact(
    alerts_df: DataFrame, labels_df: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Count the distinct alerts with each reason code, and those that would fall below the threshold without it.

    A rule that is decisive for many false positives and few frauds is a candidate for a lower weight.
    """
    patterns_df = (
        alerts_df.groupBy("transaction_id")
        .agg(expr("max(struct(risk_score, risk_reasons)).risk_reasons AS risk_reasons"))
        .join(verdicts(labels_df), "transaction_id", "left")
        .groupBy("risk_reasons", "is_fraud")
        .count()
        .withColumn("reasons", reason_codes())
    )
    metric_conditions = {
        "alerts": "true",
        "decided": "decides",
        "decided_frauds": "decides AND is_fraud",
        "decided_honest": "decides AND NOT is_fraud",
    }
    score_without_rule = sum_reason_points(expr("array_remove(reasons, reason_code)"))
    return (
        _explode_reasons(patterns_df, "reason_code")
        .withColumn(
            "decides",
            (sum_reason_points("reasons") >= threshold)
            & (score_without_rule < threshold),
        )
        .groupBy("reason_code")
        .agg(
            *[
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ]
        )
    )


def evaluate_thresholds(
    scored_df: DataFrame,
    labels_df: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute the alert count, precision and recall at each candidate threshold."""
    max_scores_df = scored_df.groupBy("transaction_id").agg(
        F.max("risk_score").alias("score")
    )
    histogram_df = (
        max_scores_df.join(verdicts(labels_df), "transaction_id", "left")
        .groupBy("score", "is_fraud")
        .count()
    )
    # Add an empty bin so every threshold gets an output row even when there are no payments.
    empty_bin_df = scored_df.sparkSession.range(1).selectExpr("0L AS count")
    metric_conditions = {
        "alerts": "score >= threshold",
        "true_alerts": "score >= threshold AND is_fraud",
        "false_alerts": "score >= threshold AND NOT is_fraud",
        "missed_frauds": "score < threshold AND is_fraud",
    }
    return (
        histogram_df.unionByName(empty_bin_df, allowMissingColumns=True)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            *[
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ]
        )
        .selectExpr(
            "*",
            "try_divide(true_alerts, true_alerts + false_alerts) AS alert_precision",
            "try_divide(true_alerts, true_alerts + missed_frauds) AS alert_recall",
        )
    )


def backtest(
    scored_df: DataFrame, rule_weights_df: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Rescore rows with each rule set's weights and report the band distribution and alerts gained or lost."""
    patterns_df = scored_df.groupBy("risk_reasons").agg(
        count("*").alias("rows"), count_if(is_alert(threshold)).alias("old_alerts")
    )
    # Add a zero-weight null reason to every pattern and rule set, so the null-safe join keeps unmatched patterns.
    exploded_df = patterns_df.withColumn(
        "code", explode(array_append(reason_codes(), None))
    )
    zero_weights_df = rule_weights_df.selectExpr(
        "rule_set", "string(NULL) AS reason_code", "0 AS weight"
    ).distinct()
    rescored_df = (
        exploded_df.join(
            rule_weights_df.unionByName(zero_weights_df), expr("code <=> reason_code")
        )
        .groupBy("rule_set", *patterns_df.columns)
        .agg(clamp_score(F.sum("weight")).alias("new_score"))
        .withColumn("is_alert", is_alert(threshold, "new_score"))
    )
    agg_exprs = [
        "sum(rows) AS transactions",
        "sum(IF(is_alert, rows, 0)) AS alerts",
        "sum(IF(is_alert, rows - old_alerts, 0)) AS alerts_gained",
        "sum(IF(is_alert, 0, old_alerts)) AS alerts_lost",
        "sum(new_score * rows) / sum(rows) AS avg_new_score",
    ]
    return rescored_df.groupBy(
        "rule_set", risk_band("new_score").alias("new_band")
    ).agg(*map(expr, agg_exprs))


def mode_changes(payments_df: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Summarize band transitions for stored payments when trailing windows replace daily batch features.

    The batch score is carried as a column through the second scoring pass to avoid a join.
    """
    batch_scored_df = with_fixed_flags(
        with_batch_activity(payments_df, DAY)
    ).withColumn("batch_score", risk_score())
    flag_cols = ["is_international", "is_new_country", "is_new_device"]
    input_cols = ["user_id", "event_time", "amount", "payment_status", *flag_cols]
    window_features_df = with_trailing_activity(
        reusable(batch_scored_df.select(*input_cols, "batch_score"))
    )
    is_batch_alert = is_alert(threshold, "batch_score")
    is_window_alert = is_alert(threshold, "window_score")
    return (
        window_features_df.withColumn("window_score", risk_score())
        .groupBy(
            risk_band("batch_score").alias("batch_band"),
            risk_band("window_score").alias("window_band"),
        )
        .agg(
            count("*").alias("payments"),
            count_if(is_window_alert & ~is_batch_alert).alias("alerts_gained"),
            count_if(is_batch_alert & ~is_window_alert).alias("alerts_lost"),
            expr("avg(window_score - batch_score) AS avg_score_change"),
        )
    )


def _explode_reasons(patterns_df: DataFrame, output_col: str) -> DataFrame:
    """Return one row per reason. A plain `explode` would make Spark infer a filter that parses every raw row."""
    return patterns_df.withColumn(output_col, explode_outer("reasons")).filter(
        isnotnull(output_col)
    )
