"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the
smallest determinant. A concentration step (C-step) refits on the points closest to the current estimate, which
lowers the determinant (Rousseeuw and Van Driessen, 1999). Two deterministic initializations replace random
subsets: all points, and the points around the medians (Olive and Hawkins, 2010). A variance floor keeps the
covariance nonsingular when most points share a coordinate value (Boudt et al., "The minimum regularized
covariance determinant", 2020).

Each step is one aggregation: moments are summed per narrow distance bucket (`shell`), then the innermost buckets
are combined. This reduces a group of any size to a few hundred rows before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log2, min_by, struct

from riskline.operators.skew import broadcast_or_salted_join
from riskline.sources.scratch import Scratch

SUPPORT = 0.75
MAX_STEPS = 30
# An estimate has converged once its log determinant decreases by less than this.
TOLERANCE = 0.01

_STACK_STARTS_SQL = "stack(2, 'all', 'medians') AS start"
_SHELLS_PER_DOUBLING = 16
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_ESTIMATE_SCHEMA = "group string, start string, center array<double>, whitening array<double>, log_determinant double, settled boolean"


def fit_mcd(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    scratch: Scratch,
    min_points: int,
    support: float = SUPPORT,
) -> DataFrame:
    """Return `group`, `center` and `whitening` for each `group` with at least `min_points` rows of `point` data.

    Coordinates must lie on a bounded grid, which limits the memory used by exact medians. `min_stddevs` is the
    minimum standard deviation per coordinate. `points_df` is scanned once per step, and the result reads from
    `scratch`.
    """
    axes = range(len(min_stddevs))
    moments = [
        "double(count(1))",
        *[f"sum(point[{axis}])" for axis in axes],
        *[
            f"sum(point[{row}] * point[{column}])"
            for row, column in combinations_with_replacement(axes, 2)
        ],
    ]
    distance_bucket = floor(
        _SHELLS_PER_DOUBLING * log2(1 + squared_distance(len(min_stddevs)))
    ).alias("shell")

    def update_estimate(buckets: pa.Table) -> pa.Table:
        return _run_concentration_step(buckets, np.array(min_stddevs), support)

    unconverged_df = scratch.store(
        _build_initial_estimates(points_df, min_stddevs, min_points)
    )
    points_by_start_df = points_df.selectExpr("group", "point", _STACK_STARTS_SQL)
    converged_dfs = []
    for _ in range(MAX_STEPS):
        estimates_df = scratch.store(
            broadcast_or_salted_join(
                points_by_start_df, unconverged_df, ["group", "start"]
            )
            .groupBy("group", "start", distance_bucket)
            .agg(
                expr(f"array({', '.join(moments)}) AS moments"),
                F.min("log_determinant").alias("log_determinant"),
            )
            .groupBy("group", "start")
            .applyInArrow(update_estimate, _ESTIMATE_SCHEMA)
        )
        converged_dfs.append(estimates_df.filter("settled"))
        unconverged_df = estimates_df.filter("NOT settled")
        if not unconverged_df.count():
            break
    best_estimate = min_by(
        struct("center", "whitening"), struct("log_determinant", "start")
    ).alias("best")
    return (
        reduce(DataFrame.union, converged_dfs, unconverged_df)
        .groupBy("group")
        .agg(best_estimate)
        .select("group", "best.*")
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point`, using the `center` and `whitening` columns."""

    def build_whitening_sql(row: int) -> str:
        terms = (
            f"whitening[{row * dimensions + axis}] * (point[{axis}] - center[{axis}])"
            for axis in range(row + 1)
        )
        return " + ".join(terms)

    return expr(
        " + ".join(f"pow({build_whitening_sql(row)}, 2)" for row in range(dimensions))
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 10.0 * degrees_of_freedom + 200
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    half = value / 2
    probability = math.erf(math.sqrt(half)) if degrees_of_freedom % 2 else 1.0
    for k in range(degrees_of_freedom % 2, degrees_of_freedom, 2):
        probability -= math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
    return probability


def _build_initial_estimates(
    points_df: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Build two initial estimates per group. A zero whitening matrix makes the next step weight all points equally."""
    axes = range(len(min_stddevs))
    quartiles = [
        expr(f"percentile(point[{axis}], array(0.25, 0.5, 0.75)) AS quartiles_{axis}")
        for axis in axes
    ]
    robust_stddevs = [
        f"(quartiles_{axis}[2] - quartiles_{axis}[0]) / {_NORMAL_IQR}" for axis in axes
    ]
    diagonal = [
        f"1 / hypot({robust_stddevs[row]}, {min_stddevs[row]})" if row == axis else "0D"
        for row in axes
        for axis in axes
    ]
    return (
        points_df.groupBy("group")
        .agg(count("*").alias("points"), *quartiles)
        .filter(col("points") >= min_points)
        .selectExpr("*", _STACK_STARTS_SQL)
        .selectExpr(
            "group",
            f"array({', '.join(f'quartiles_{axis}[1]' for axis in axes)}) AS center",
            "start",
            f"IF(start = 'all', array_repeat(0D, {len(diagonal)}), array({', '.join(diagonal)})) AS whitening",
            "double('inf') AS log_determinant",
        )
    )


def _run_concentration_step(
    buckets: pa.Table, min_stddevs: np.ndarray, support: float
) -> pa.Table:
    """Refit on the closest `support` fraction of a group's points. The boundary bucket gets a fractional weight."""
    dimensions = len(min_stddevs)
    moments = (
        buckets.sort_by("shell")["moments"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(buckets.num_rows, -1)
    )
    counts = moments[:, 0]
    support_size = support * counts.sum()
    means = (
        ((support_size - (counts.cumsum() - counts)) / counts).clip(0, 1)
        @ moments
        / support_size
    )
    center = means[1 : dimensions + 1]
    second_moments = np.zeros((dimensions, dimensions))
    second_moments[np.triu_indices(dimensions)] = second_moments.T[
        np.triu_indices(dimensions)
    ] = means[dimensions + 1 :]

    # Trimming a normal distribution to its central points reduces the variance by this factor.
    consistency_factor = (
        _chi_square_cdf(chi_square_quantile(support, dimensions), dimensions + 2)
        / support
    )
    cholesky_factor = np.linalg.cholesky(
        (second_moments - np.outer(center, center)) / consistency_factor
        + np.diag(min_stddevs**2)
    )
    log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
    return pa.table(
        {
            "group": buckets["group"][:1],
            "start": buckets["start"][:1],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "settled": [
                log_determinant > buckets["log_determinant"][0].as_py() - TOLERANCE
            ],
        }
    )
