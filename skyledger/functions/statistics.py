"""Aggregate expressions shared by the batch and streaming jobs.

When Spark merges the partial aggregates of a constant column, rounding error leaves a tiny variance
that makes skewness, kurtosis and slope arbitrary. These expressions therefore check ``min < max``
instead of relying on the variance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_count,
    regr_intercept,
    regr_slope,
    stddev_samp,
    when,
)


def varies(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation: exactly 0 for equal values, null for fewer than two."""
    return when(varies(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def fit_least_squares_line(x: str, y: str) -> list[Column]:
    """Return ``n``, ``intercept`` and ``slope`` aggregates over the non-null pairs.

    The coefficients are null unless ``x`` varies across those pairs.
    """
    x_varies = varies(when(col(y).isNotNull(), col(x)))
    return [
        regr_count(y, x).alias("n"),
        when(x_varies, regr_intercept(y, x)).alias("intercept"),
        when(x_varies, regr_slope(y, x)).alias("slope"),
    ]


def evaluate_line(x: Column | float) -> Column:
    """Evaluate the line defined by the ``intercept`` and ``slope`` columns at ``x``."""
    return col("intercept") + col("slope") * x
