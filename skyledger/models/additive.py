"""Additive models: a sum of piecewise-linear curves, one per input, fitted with MLlib.

Each curve has fixed knots and is constant beyond the outer ones, which bounds the effect of an
input outlier on the prediction. A missing input gets its own learned constant. Fitting iterates
until the coefficients converge, and logs a warning if they do not. A fitted model is a plain column
expression that can score both batch and streaming DataFrames.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, lit, when

from skyledger.plans.reuse import cached, checkpoint_bounded_partitions

logger = logging.getLogger(__name__)

# Maps each input, an SQL expression over the DataFrame's columns, to its knots in ascending order.
Knots = Mapping[str, Sequence[float]]

# A small ridge penalty, just enough to stabilise the fit for collinear or constant inputs.
RIDGE = 1e-4

# A fit has converged when no coefficient changes by more than this in one training iteration.
TOLERANCE = 1e-3
MAX_PASSES = 50


def fit_regressor(
    training_df: DataFrame, label: str, inputs: Knots, gross_error: float
) -> Column:
    """Fit a regressor and return an expression predicting ``label``; null without training rows.

    Uses Huber loss: quadratic for residuals up to ``gross_error`` and linear beyond, so outlier
    labels contribute but cannot dominate. An infinite ``gross_error`` gives least squares.
    """
    estimator = GeneralizedLinearRegression(regParam=RIDGE, weightCol="weight")
    abs_residual = F.abs(col("label") - col("prediction"))
    weight = when(abs_residual > gross_error, gross_error / abs_residual).otherwise(1.0)
    with cached(_prepare_training_data(training_df, label, inputs)) as examples:
        if examples.isEmpty():
            return lit(None).cast("double")
        scored_df, previous_coefficients = (
            examples.withColumn("prediction", lit(0.0)),
            np.inf,
        )
        for _ in range(MAX_PASSES):
            model = estimator.fit(
                scored_df.withColumn("weight", weight).drop("prediction")
            )
            coefficients = np.append(model.coefficients.toArray(), model.intercept)
            if np.abs(coefficients - previous_coefficients).max() < TOLERANCE:
                break
            scored_df, previous_coefficients = model.transform(examples), coefficients
        else:
            _warn_not_converged(label)
    return _build_model_expression(model, inputs)


def fit_classifier(training_df: DataFrame, label: str, inputs: Knots) -> Column:
    """Fit a classifier and return an expression for the probability that ``label`` is true.

    The expression is null if there are no training rows.
    """
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE, maxIter=MAX_PASSES, tol=TOLERANCE
    )
    with cached(_prepare_training_data(training_df, label, inputs)) as examples:
        positive_rate = examples.agg(avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return lit(positive_rate).cast("double")
        model = estimator.fit(examples)
    if model.summary.numIterations >= MAX_PASSES:
        _warn_not_converged(label)
    return 1 / (1 + exp(-_build_model_expression(model, inputs)))


def _warn_not_converged(label: str) -> None:
    logger.warning("the fit of %s has not converged after %d passes", label, MAX_PASSES)


def _prepare_training_data(
    training_df: DataFrame, label: str, inputs: Knots
) -> DataFrame:
    """Return ``label`` and ``features``, partitioning rows before feature expansion widens them."""
    knots_by_alias = {
        f"input_{index}": knots for index, knots in enumerate(inputs.values())
    }
    input_columns = [
        expr(input_expr).alias(alias)
        for input_expr, alias in zip(inputs, knots_by_alias)
    ]
    partitioned_df = checkpoint_bounded_partitions(
        training_df.select(expr(f"double({label}) AS label"), *input_columns)
    )
    features = array_to_vector(
        expr(f"array({', '.join(_build_feature_expressions(knots_by_alias))})")
    )
    return partitioned_df.select("label", features.alias("features"))


def _build_model_expression(
    model: GeneralizedLinearRegressionModel, inputs: Knots
) -> Column:
    terms = zip(model.coefficients, _build_feature_expressions(inputs))
    return (
        expr(" + ".join(f"{weight:.17e} * {term}" for weight, term in terms))
        + model.intercept
    )


def _build_feature_expressions(inputs: Knots) -> list[str]:
    """Return SQL features per input: a null indicator and a 0-to-1 ramp for each knot interval."""
    features = []
    for input_expr, knots in inputs.items():
        features.append(f"double(isnull({input_expr}))")
        features += [
            f"least(greatest(({input_expr} - {low}D) * {1 / (high - low)}D, 0D), 1D)"
            for low, high in pairwise(knots)
        ]
    return features
