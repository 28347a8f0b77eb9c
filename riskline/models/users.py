"""User models trained only on daily profiles, so they can use more history than the hot table retains."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    expr,
    greatest,
    lit,
    log1p,
    size,
    stddev_pop,
    try_divide,
)

from riskline.functions.fields import finite_or_null, parse_country_list
from riskline.functions.rules import BANDS
from riskline.models.logistic import with_predicted_probability
from riskline.operators.profiles import USER_DAY, current_profiles
from riskline.sources.scratch import Scratch

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

# Retry with a new seed if a cluster is empty or the fraction of unexplained variance exceeds this value.
_ACCEPTED_RESIDUAL = 0.4
_CLUSTERING_SEEDS = 5


def forecast_alerts(
    profiles_df: DataFrame, start_date: date, scratch: Scratch, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability of an alert within `horizon_days` of `start_date` for each user with earlier profiles.

    The model is trained with a cutoff one horizon earlier, so its labels are fully observed by `start_date`.
    """
    metric_columns = ["total_transactions", "fraud_alert_count", "max_risk_score"]
    history_df = scratch.store(
        current_profiles(
            profiles_df.filter(col("profile_date") < start_date), metric_columns
        )
    )
    train_cutoff = start_date - timedelta(days=horizon_days)
    train_df = scratch.store(
        _build_user_examples(history_df, train_cutoff).select("features", "label")
    )
    forecast_df = with_predicted_probability(
        train_df,
        _build_user_examples(history_df, start_date),
        "alert_probability",
        LogisticRegression(regParam=0.05),
        scratch,
    )
    return forecast_df.select(
        "user_id", "active_days", "past_alerts", "alert_probability"
    )


def _build_user_examples(profiles_df: DataFrame, cutoff: date) -> DataFrame:
    """Build `features` per user from profiles before `cutoff`, with a `label` marking any alert on or after it."""
    before_cutoff = f"profile_date < DATE '{cutoff}'"
    agg_exprs = [
        f"count_if({before_cutoff}) AS active_days",
        f"sum(fraud_alert_count) FILTER (WHERE {before_cutoff}) AS past_alerts",
        f"count_if({before_cutoff} AND max_risk_score >= {BANDS['medium']}) AS risky_days",
        f"avg(total_transactions) FILTER (WHERE {before_cutoff}) AS daily_payments",
        f"avg(max_risk_score) FILTER (WHERE {before_cutoff}) AS usual_peak",
        f"max(max_risk_score) FILTER (WHERE {before_cutoff}) AS highest_peak",
        f"double(bool_or(NOT {before_cutoff} AND fraud_alert_count > 0)) AS label",
    ]
    count_columns = ["active_days", "past_alerts", "risky_days", "daily_payments"]
    features = array(*map(_log_scale, count_columns), "usual_peak", "highest_peak")
    users_df = (
        profiles_df.groupBy("user_id")
        .agg(*map(expr, agg_exprs))
        .filter("active_days > 0")
    )
    return users_df.withColumn("features", array_to_vector(features))


def cluster_users(
    profiles_df: DataFrame, scratch: Scratch, num_clusters: int = 5
) -> DataFrame:
    """Cluster users by standardized volume, average amount, mean peak score and fraction of days with alerts."""
    metric_columns = [
        "total_transactions",
        "total_amount",
        "max_risk_score",
        "fraud_alert_count",
    ]
    users_df, user_count = scratch.store_and_count(
        current_profiles(profiles_df, metric_columns)
        .groupBy("user_id")
        .agg(
            F.sum("total_transactions").alias("transactions"),
            greatest(F.sum(finite_or_null("total_amount")), lit(0.0)).alias("spend"),
            avg("max_risk_score").alias("mean_peak_score"),
            expr("avg(int(fraud_alert_count > 0)) AS alert_day_share"),
        )
    )
    features = [
        _log_scale("transactions"),
        _log_scale(try_divide("spend", "transactions")),
        col("mean_peak_score"),
        col("alert_day_share"),
    ]
    means, stddevs = users_df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddevs):
        return users_df.withColumn("segment", lit(0))

    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = users_df.withColumn("features", array_to_vector(array(*scaled)))

    total_variance = user_count * np.count_nonzero(stddevs)

    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - np.count_nonzero(model.summary.clusterSizes),
            model.summary.trainingCost / total_variance,
        )

    models = []
    for seed in range(_CLUSTERING_SEEDS):
        models.append(
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=100,
                tol=0.01,
                predictionCol="segment",
            ).fit(features_df)
        )
        if compute_loss(models[-1]) <= (0, _ACCEPTED_RESIDUAL):
            break
    return min(models, key=compute_loss).transform(features_df).drop("features")


def score_daily_anomalies(
    profiles_df: DataFrame, start_date: date, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score user-days on or after `start_date` by squared Mahalanobis distance from the baseline of earlier days.

    The score is null if the baseline has too few rows or too little variation for an invertible covariance matrix.
    """
    features = {
        "volume": _log_scale("total_transactions"),
        "spend": _log_scale(finite_or_null("total_amount")),
        "peak": col("max_risk_score").cast("double"),
        "countries": size(parse_country_list()).cast("double"),
    }
    metric_columns = [
        "total_transactions",
        "total_amount",
        "max_risk_score",
        "countries_used",
    ]
    features_df = current_profiles(profiles_df, metric_columns).withColumns(features)
    is_baseline = col("profile_date") < start_date
    covariance_exprs = [
        array(*[covar_pop(row, column) for column in features]) for row in features
    ]
    means, covariance = (
        features_df.filter(is_baseline)
        .agg(array(*map(avg, features)), array(*covariance_exprs))
        .first()
    )

    score = lit(None).cast("double")
    whitening = _compute_whitening_matrix(np.array(covariance, dtype=float))
    if whitening is not None:
        centered = [col(feature) - mean for feature, mean in zip(features, means)]
        score = sum(
            sum(weight * value for weight, value in zip(row, centered)) ** 2
            for row in whitening.tolist()
        )
    scored_df = features_df.filter(~is_baseline).select(
        *USER_DAY, score.alias("anomaly_score")
    )
    return scored_df.withColumn("is_anomaly", col("anomaly_score") > threshold)


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return a matrix W such that `W.T @ W` is the inverse of `covariance`, or None if it is not invertible.

    The rank check uses the correlation matrix so that it doesn't depend on feature scale.
    """
    stddevs = np.sqrt(np.diag(covariance))
    if not np.all(stddevs > 0):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    return (
        (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
        if eigenvalues.min() > 1e-12
        else None
    )


def _log_scale(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0.0)))
