"""Least absolute deviations (LAD) regression, which is robust to outliers.

The fit uses a cutting-plane method. The mean absolute error is convex in the intercept and slope,
so evaluating a candidate line also yields a plane that bounds the error from below. Each plane
excludes lines that cannot improve on the best one so far. Each pass over the data evaluates many
candidates from the remaining search region; once the region is empty, the best line is guaranteed
to be within the tolerance. This takes a few passes, whereas iteratively reweighted least squares
takes dozens and gives no such guarantee.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from skyledger.operators.scatter import scatter_points
from skyledger.plans.literals import create_literal_df
from skyledger.plans.reuse import materialize

LINES_PER_PASS = 24
MAX_PASSES = 200
ABSOLUTE_TOLERANCE = 5e-10

_SCHEMA = "n bigint, intercept double, slope double, mean_abs_error double"


class _CandidateLine(NamedTuple):
    """An evaluated line and its cutting plane.

    ``offset + gradient @ (intercept, slope)`` is a lower bound on the error of any line.
    """

    error: float
    line: np.ndarray
    offset: float
    gradient: np.ndarray


def fit_robust_line(
    readings: DataFrame, x: str, y: str, tolerance: float = 5e-5
) -> DataFrame:
    """Return one row with the pair count ``n``, the LAD coefficients and ``mean_abs_error``.

    The coefficients and error are null unless x varies. The error is minimal to within the
    relative ``tolerance``.
    """
    points = materialize(scatter_points(readings, x, y))
    n, x_varies, mean_x, y_min, y_max = points.selectExpr(
        "coalesce(sum(n), 0)",
        "min(x) < max(x)",
        "sum(n * x) / sum(n)",
        "min(y)",
        "max(y)",
    ).first()
    if not x_varies:
        return create_literal_df(
            readings.sparkSession, [(n, None, None, None)], _SCHEMA
        )

    x_mean_abs_dev = (
        points.agg(F.sum(col("n") * F.abs(col("x") - mean_x))).first()[0] / n
    )
    region = _initial_search_region(mean_x, x_mean_abs_dev, y_min, y_max)
    rng = np.random.default_rng(0)
    candidates: list[_CandidateLine] = []
    for _ in range(MAX_PASSES):
        weights = rng.dirichlet(np.full(len(region), 0.7), LINES_PER_PASS - 1)
        candidates += _evaluate_lines(
            points, n, np.vstack([region.mean(axis=0), weights @ region])
        )
        best = min(candidates, key=lambda candidate: candidate.error)
        target_error = best.error * (1 - tolerance) - ABSOLUTE_TOLERANCE
        region = _clip_search_region(target_error, region, candidates)
        if target_error <= 0 or len(region) == 0:
            return create_literal_df(
                readings.sparkSession, [(n, *best.line, best.error)], _SCHEMA
            )
    raise ArithmeticError(f"no line within the tolerance after {MAX_PASSES} passes")


def _initial_search_region(
    mean_x: float, x_mean_abs_dev: float, y_min: float, y_max: float
) -> np.ndarray:
    """Return the vertices of a parallelogram in (intercept, slope) space containing the optimum.

    The horizontal line at the midrange of y has an error of at most half the range of y. The mean
    distance from it to any line that fits at least as well is at most the full range, which bounds
    that line's slope and its value at ``mean_x``.
    """
    y_mid = (y_min + y_max) / 2
    y_range = y_max - y_min
    y_at_mean_x = y_mid + y_range * np.array([-1, 1, 1, -1])
    slopes = 2 * y_range / x_mean_abs_dev * np.array([-1, -1, 1, 1])
    return np.column_stack([y_at_mean_x - slopes * mean_x, slopes])


def _evaluate_lines(
    points: DataFrame, n: int, lines: np.ndarray
) -> list[_CandidateLine]:
    intercepts, slopes = (lit(np.ascontiguousarray(column)) for column in lines.T)
    residual = col("y") - col("intercept") - slopes[col("trial")] * col("x")
    sums = (
        points.select("*", posexplode(intercepts).alias("trial", "intercept"))
        .withColumn("residual", residual)
        .withColumn("pull", expr("n * sign(residual)"))
        .groupBy("trial")
        .agg(
            *[
                expr(f"sum(pull * {term}) / {n}")
                for term in ("residual", "y", "-1", "-x")
            ]
        )
        .collect()
    )
    return [
        _CandidateLine(error, lines[line_idx], offset, np.array(gradient))
        for line_idx, error, offset, *gradient in sorted(sums)
    ]


def _clip_search_region(
    target_error: float, region: np.ndarray, candidates: Sequence[_CandidateLine]
) -> np.ndarray:
    """Clip a convex polygon to the area where no cutting plane exceeds ``target_error``."""
    for candidate in candidates:
        excess = candidate.offset + region @ candidate.gradient - target_error
        vertices = []
        for curr in range(len(region)):
            prev = curr - 1
            if (excess[prev] <= 0) != (excess[curr] <= 0):
                fraction = excess[prev] / (excess[prev] - excess[curr])
                vertices.append(region[prev] + fraction * (region[curr] - region[prev]))
            if excess[curr] <= 0:
                vertices.append(region[curr])
        region = np.reshape(vertices, (-1, 2))
    return region
