"""Exploratory analysis of a measure: summary statistics, mean series, histograms and predictions.

Each function takes raw or typed observations and unparsed user arguments. Invalid arguments raise
``ValueError`` before any Spark job runs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.bins import DEFAULT_BINS
from skyledger.functions.parsing import parse_number
from skyledger.functions.statistics import evaluate_line
from skyledger.operators.distribution import histogram
from skyledger.operators.regression import fit_line_with_endpoints, prediction
from skyledger.operators.scatter import scatter_points
from skyledger.operators.selection import select_interval, to_readings
from skyledger.operators.summary import describe, compute_mean_series
from skyledger.operators.tally import tally
from skyledger.schema import require_measures


class PredictionChart(NamedTuple):
    """Scatter ``points`` and a one-row fitted ``line`` with endpoints and prediction for ``at``."""

    line: DataFrame
    points: DataFrame
    at: float

    def layers(self) -> DataFrame:
        """Return one table for plotting: ``layer``, ``x``, ``y``, ``n`` and the ``fitted`` value.

        The layers are ``point``, ``line_start``, ``line_end`` and ``prediction``.
        """
        stack_args = (
            f"'line_start', x_min, 'line_end', x_max, 'prediction', {self.at!r}D"
        )
        points_df = self.points.selectExpr("'point' AS layer", "*")
        layers_df = points_df.unionByName(
            self.line.selectExpr(f"stack(3, {stack_args}) AS (layer, x)"), True
        )
        return layers_df.withColumn("fitted", prediction(self.line, "x"))


def describe_measure(
    observations: DataFrame, measure: str, by: str = "all", interval: str | None = None
) -> DataFrame:
    """Compute a measure's summary statistics per period within an interval, in calendar order."""
    require_measures(measure)
    return describe(to_readings(select_interval(observations, interval)), measure, by)


def chart_means(
    observations: DataFrame, measure: str, by: str = "year", interval: str | None = None
) -> DataFrame:
    """Compute a measure's mean per period within an interval, in calendar order."""
    require_measures(measure)
    filtered_df = select_interval(observations, interval)
    return compute_mean_series(filtered_df, by, [measure]).drop("measure")


def chart_histogram(
    observations: DataFrame,
    measure: str,
    bins: int = DEFAULT_BINS,
    interval: str | None = None,
) -> DataFrame:
    """Compute a measure's histogram within an interval."""
    require_measures(measure)
    value_counts_df = tally(select_interval(observations, interval), [measure])
    return histogram(value_counts_df, bins=bins).drop("measure")


def chart_prediction(
    observations: DataFrame,
    target: str,
    predictor: str,
    value: str | float,
    interval: str | None = None,
) -> PredictionChart:
    """Regress ``target`` on ``predictor`` within an interval and predict it at ``value``."""
    require_measures(target, predictor)
    x = parse_number(value)
    readings_df = to_readings(select_interval(observations, interval))
    line_df = fit_line_with_endpoints(readings_df, predictor, target).withColumn(
        "predicted", evaluate_line(x)
    )
    return PredictionChart(line_df, scatter_points(readings_df, predictor, target), x)
