"""Multiple linear regression by ordinary least squares, in a single pass over the data."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from skyledger.functions.statistics import varies
from skyledger.operators.selection import select_complete_rows
from skyledger.plans.literals import create_literal_df

# Predictors count as collinear if an eigenvalue of their correlation matrix is this close to zero.
COLLINEARITY_THRESHOLD = 1e-12


def fit_linear_model(
    readings: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit the ``n`` complete rows and return each ``term``'s ``coefficient``, intercept first.

    Coefficients are in the measures' original units. They are all null if the solution is not
    unique, whereas a general-purpose solver would silently return an arbitrary one.
    """
    columns = [*predictors, target]
    n, means, covariances, has_variance = (
        select_complete_rows(readings, *columns)
        .agg(
            count("*"),
            array(*map(avg, columns)),
            array(
                *[covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]
            ),
            array(*map(varies, predictors)),
        )
        .first()
    )
    coefficients = [None] * len(columns)
    if n > len(predictors) and all(has_variance) and np.isfinite(covariances).all():
        slopes = _solve_slopes(_build_symmetric_matrix(covariances, len(columns)))
        if slopes is not None:
            coefficients = [means[-1] - slopes @ means[:-1], *slopes]
    rows = [
        (term, value, n)
        for term, value in zip(["intercept", *predictors], coefficients)
    ]
    return create_literal_df(
        readings.sparkSession, rows, "term string, coefficient double, n bigint"
    )


def _build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_slopes(covariance: np.ndarray) -> np.ndarray | None:
    """Regress the last variable on the others, returning None if they are collinear.

    Predictors are standardised so that different scales, such as pressure and wind, are comparable.
    """
    scale = np.sqrt(covariance.diagonal()[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_THRESHOLD:
        return None
    return np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
