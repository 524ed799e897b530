"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the subset of a group with the smallest covariance determinant, so it is
robust to outliers in the rest. It is fitted by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select
the points nearest to the current estimate, then refit. Groups are never collected or sorted. Points are aggregated into
narrow distance bins (shells) before the shuffle, at most a few thousand per group, and the nearest bins are selected.
"""

import logging
import math
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventspans.operators.keys import lookup
from eventspans.scratch import materialize

log = logging.getLogger(__name__)

# Width of a distance bin on a log scale. Squared distances in the same bin are treated as ties.
_SHELL_WIDTH = 1 / 32
# Fraction of normally distributed points included in the final, reweighted estimate.
_INLIER_QUANTILE = 0.975
_RUN_KEYS = ["cohort", "start"]


def fit_robust_estimates(
    points: DataFrame,
    dim: int,
    support: float = 0.75,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Fit a robust `centre` and `precision` matrix for each `cohort`, where `point` is a vector of length `dim`.

    `support` is the fraction of each cohort used for the fit. Points tied at the cutoff get equal fractional weights.
    C-steps run from two initial estimates, the mean and the medians, until the log-determinant decreases by less than
    `tolerance`. The better result is then refitted on all of its inliers.

    Each covariance is regularised by adding the identity, so it stays invertible when a coordinate is nearly constant.
    Each coordinate should therefore be scaled to units of its minimum assumed standard deviation.
    """
    active = materialize(_starts(points, dim))
    converged = []
    for _ in range(max_steps):
        updated = materialize(_run_concentration_step(points, active, dim, support))
        is_improving = F.col("gain") >= tolerance
        converged.append(updated.filter(~is_improving))
        active = updated.filter(is_improving)
        if active.isEmpty():
            break
    else:
        log.warning("some estimates were still improving after %d steps", max_steps)

    best_moments = F.min_by("moments", F.struct("log_determinant", "start")).alias(
        "moments"
    )
    best = (
        reduce(DataFrame.union, converged, active).groupBy("cohort").agg(best_moments)
    )
    raw = materialize(
        _estimate_from_moments(best, dim, _consistency_factor(support, dim)).drop(
            "moments"
        )
    )
    inliers = lookup(points, raw, ["cohort"], "inner").filter(
        _squared_distance_column(dim) <= chi_squared_quantile(_INLIER_QUANTILE, dim)
    )
    refitted = _estimate_from_moments(
        inliers.groupBy("cohort").agg(_aggregate_moments(dim)),
        dim,
        _consistency_factor(_INLIER_QUANTILE, dim),
    )
    return refitted.select("cohort", "centre", "precision")


def squared_mahalanobis_distance(
    point: Column, centre: Column, precision: Column, dim: int
) -> Column:
    """Return the squared Mahalanobis distance. `precision` is the inverse covariance in row-major order."""
    deltas = [point[axis] - centre[axis] for axis in range(dim)]
    row_products = (
        sum(precision[row * dim + axis] * deltas[axis] for axis in range(dim))
        for row in range(dim)
    )
    return F.abs(
        sum(delta * row_product for delta, row_product in zip(deltas, row_products))
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile at `probability` for `dof` degrees of freedom, using bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the power series of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(fraction: float, dim: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central `fraction`."""
    return fraction / _chi_squared_cdf(chi_squared_quantile(fraction, dim), dim + 2)


def _squared_distance_column(dim: int) -> Column:
    return squared_mahalanobis_distance(
        F.col("point"), F.col("centre"), F.col("precision"), dim
    )


def _upper_triangle_indices(dim: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dim), 2))


def _aggregate_moments(dim: int) -> Column:
    """Aggregate the count, coordinate sums and sums of products into a single array."""
    terms = [
        "1D",
        *(f"point[{i}]" for i in range(dim)),
        *(f"point[{i}] * point[{j}]" for i, j in _upper_triangle_indices(dim)),
    ]
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS moments")


def _estimate_from_moments(
    moments_df: DataFrame, dim: int, scale: float = 1.0
) -> DataFrame:
    """Add `centre`, `precision` and `log_determinant` from `moments`, using the sweep operator for matrix inversion."""
    moment_indices = (
        _upper_triangle_indices(dim).index((min(pair), max(pair))) + dim + 1
        for pair in product(range(dim), repeat=2)
    )
    row = f"int(at DIV {dim})"
    column = f"at % {dim}"
    pivot = f"state.matrix[k * {dim + 1}]"
    covariance_sql = f"""transform(array({", ".join(map(str, moment_indices))}), (cell, at) ->
        {scale}D * (moments[cell] / moments[0] - centre[{row}] * centre[{column}]) + int({row} = {column}))"""
    sweep_sql = f"""aggregate(sequence(0, {dim - 1}), named_struct('matrix', {covariance_sql}, 'logs', 0D), (state, k) ->
        named_struct('matrix', transform(state.matrix, (cell, at) -> CASE
            WHEN {row} = k AND {column} = k THEN -1 / cell
            WHEN {row} = k OR {column} = k THEN cell / {pivot}
            ELSE cell - state.matrix[{row} * {dim} + k] * state.matrix[k * {dim} + {column}] / {pivot} END),
        'logs', state.logs + ln({pivot})))"""
    inverse_sql = "transform(swept.matrix, cell -> -cell)"
    return (
        moments_df.selectExpr(
            "*",
            f"transform(slice(moments, 2, {dim}), total -> total / moments[0]) AS centre",
        )
        .selectExpr("*", f"{sweep_sql} AS swept")
        .selectExpr(
            "* EXCEPT (swept)",
            f"{inverse_sql} AS precision",
            "swept.logs AS log_determinant",
        )
    )


def _starts(points: DataFrame, dim: int) -> DataFrame:
    """Return two initial estimates per cohort: the empirical one and a spherical one centred on the medians.

    The second keeps a tight cluster of outliers from attracting the fit.
    """
    empirical = _estimate_from_moments(
        points.groupBy("cohort").agg(_aggregate_moments(dim)), dim
    )
    by_axis = Window.partitionBy("cohort", "pos")
    medians = (
        points.selectExpr("cohort", "posexplode(point)")
        .groupBy("cohort", "pos", F.rint("col").alias("value"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(by_axis.orderBy("value"))
            / F.sum("count").over(by_axis),
        )
        .groupBy("cohort")
        .agg(
            F.array(
                *(
                    F.expr(f"min(value) FILTER (WHERE pos = {axis} AND reached >= 0.5)")
                    for axis in range(dim)
                )
            )
        )
    )
    identity = F.lit(
        [float(row == column) for row, column in product(range(dim), repeat=2)]
    )
    spherical = medians.select("*", identity, F.lit(1))
    initial_estimates = empirical.selectExpr(
        "cohort", "centre", "precision", "0 AS start"
    ).union(spherical)
    return initial_estimates.withColumn("log_determinant", F.lit(math.inf))


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dim: int, support: float
) -> DataFrame:
    """Run one C-step for each estimate. `gain` is the decrease in the log-determinant."""
    by_run = Window.partitionBy(*_RUN_KEYS)
    bin_size = F.col("moments")[0]
    remaining = (
        support * F.sum(bin_size).over(by_run)
        - F.sum(bin_size).over(by_run.orderBy("shell"))
        + bin_size
    )
    weighted_sums = ", ".join(
        f"sum(taken * moments[{i}])"
        for i in range(1 + dim + len(_upper_triangle_indices(dim)))
    )
    support_moments = (
        lookup(points, estimates, ["cohort"], "inner")
        .groupBy(
            *_RUN_KEYS,
            F.floor(F.log1p(_squared_distance_column(dim)) / _SHELL_WIDTH).alias(
                "shell"
            ),
        )
        .agg(_aggregate_moments(dim), F.expr("max(log_determinant) AS before"))
        .withColumn("taken", F.least(remaining / bin_size, F.lit(1.0)))
        .filter("taken > 0")
        .groupBy(*_RUN_KEYS)
        .agg(
            F.expr(f"array({weighted_sums}) AS moments"),
            F.expr("max(before) AS before"),
        )
    )
    return _estimate_from_moments(support_moments, dim).selectExpr(
        "* EXCEPT (before)", "before - log_determinant AS gain"
    )
