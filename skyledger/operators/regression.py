"""Least-squares regression between two measures: fitting, plotting, prediction and validation.

A line is fitted to the rows where both values are non-null and requires at least two distinct
predictor values. Otherwise its coefficients, and all values derived from them, are null.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    expr,
    greatest,
    grouping,
    least,
    lit,
    struct,
    var_pop,
    when,
)

from skyledger.functions.statistics import fit_least_squares_line, evaluate_line
from skyledger.operators.pair_moments import (
    overall_pair_moments,
    with_regression_coefficients,
    with_pair_id,
)
from skyledger.operators.selection import select_complete_pairs, with_periods
from skyledger.plans.literals import create_literal_df
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize
from skyledger.schema import MEASURES


def fit_line(
    readings: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Regress y on x, overall or per ``keys``, returning ``n``, ``intercept`` and ``slope``.

    Supports streaming.
    """
    return readings.groupBy(*keys).agg(*fit_least_squares_line(x, y))


def fit_line_with_endpoints(readings: DataFrame, x: str, y: str) -> DataFrame:
    """Compute the overall fit and endpoints ``(x_min, y0)`` and ``(x_max, y1)`` in one aggregation.

    The endpoints span the full range of x, including rows where y is null.
    """
    fit = readings.agg(
        *fit_least_squares_line(x, y), F.min(x).alias("x_min"), F.max(x).alias("x_max")
    )
    return fit.withColumns(
        {"y0": evaluate_line(col("x_min")), "y1": evaluate_line(col("x_max"))}
    )


def prediction(fit: DataFrame, x: str) -> Column:
    """Return an expression that applies a single-row ``fit`` to column ``x`` of another DataFrame."""
    coefficients = fit.select(struct("intercept", "slope")).scalar()
    return coefficients["intercept"] + coefficients["slope"] * col(x)


def fit_requested_pairs(
    measure_pairs: DataFrame, readings: DataFrame, predictor: str, target: str
) -> DataFrame:
    """Add ``n, intercept, slope, r2`` to rows that each name two of the twelve measures.

    The readings are scanned once, and at most 78 rows of pair moments are broadcast.
    """
    moments = broadcast(overall_pair_moments(readings))
    return with_regression_coefficients(
        with_pair_id(measure_pairs, predictor, target).join(moments, "pair", "left")
    )


def fit_all_pairs(readings: DataFrame) -> DataFrame:
    """Compute regression coefficients and R-squared for all 144 ordered pairs of measures."""
    measure_pairs = create_literal_df(
        readings.sparkSession,
        list(product(MEASURES, repeat=2)),
        "predictor string, target string",
    )
    fits = fit_requested_pairs(measure_pairs, readings, "predictor", "target")
    return fits.select("predictor", "target", "n", "intercept", "slope", "r2")


def cross_validate_by_year(readings: DataFrame, x: str, y: str) -> DataFrame:
    """Run leave-one-year-out cross-validation, returning each fold's fit, ``bias`` and ``rmse``.

    Both the fits and their errors are derived from per-year moments, so the input is scanned only
    once and the windows below run over one row per year.
    """
    pairs = select_complete_pairs(with_periods(readings), x, y, ["year"]).filter(
        "year IS NOT NULL"
    )
    yearly_moments = pairs.groupBy("year").agg(
        count("*").alias("n"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        var_pop("x").alias("var_x"),
        var_pop("y").alias("var_y"),
        covar_pop("x", "y").alias("cov"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )
    earlier_years = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    later_years = Window.orderBy(desc("year")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over_other_years(term_sql: str) -> Column:
        total = F.sum(expr(term_sql))
        return coalesce(total.over(earlier_years), lit(0)) + coalesce(
            total.over(later_years), lit(0)
        )

    # Centre on the median of the yearly means to avoid losing precision when subtracting sums.
    centred = yearly_moments.selectExpr(
        "*",
        "mean_x - median(mean_x) OVER () AS dx",
        "mean_y - median(mean_y) OVER () AS dy",
    )
    training_stats = centred.withColumns(
        {
            "n_train": sum_over_other_years("n"),
            "sx": sum_over_other_years("n * dx"),
            "sy": sum_over_other_years("n * dy"),
            "sxx": sum_over_other_years("n * (var_x + dx * dx)"),
            "sxy": sum_over_other_years("n * (cov + dx * dy)"),
            "lo": least(
                F.min("min_x").over(earlier_years), F.min("min_x").over(later_years)
            ),
            "hi": greatest(
                F.max("max_x").over(earlier_years), F.max("max_x").over(later_years)
            ),
        }
    )
    slope_sql = "if(lo < hi, try_divide(sxy - sx * sy / n_train, sxx - sx * sx / n_train), NULL)"
    fold_metrics = training_stats.withColumn("slope", expr(slope_sql)).selectExpr(
        "*",
        "dy - try_divide(sy, n_train) - slope * (dx - try_divide(sx, n_train)) AS bias",
        "var_y - 2 * slope * cov + slope * slope * var_x AS error_variance",
    )
    return fold_metrics.selectExpr(
        "year",
        "n AS n_test",
        "n_train",
        "mean_y - slope * mean_x - bias AS intercept",
        "slope",
        "bias",
        "sqrt(bias * bias + greatest(error_variance, 0)) AS rmse",
    ).orderBy("year")


def impute_from_station_fits(readings: DataFrame, x: str, y: str) -> DataFrame:
    """Impute missing ``y`` values from ``x`` and record each value's provenance in ``source``.

    The source is ``observed``, ``station`` (the per-station fit), ``overall`` (the global fit,
    used as a fallback for stations without their own) or ``none``.
    """
    is_overall = (grouping("station") == 1).alias("is_overall")
    fits = materialize(
        readings.rollup("station").agg(is_overall, *fit_least_squares_line(x, y))
    )
    station_fits = fits.dropna(subset=["station", "slope"]).select(
        col("station").alias("gap_at"), "intercept", "slope"
    )
    # Rows that need no imputation get a null join key, so they match no station fit.
    needs_imputation = col(y).isNull() & col(x).isNotNull()
    keyed_readings = readings.withColumn(
        "gap_at", when(needs_imputation, col("station"))
    )
    values_by_source = {
        "observed": col(y),
        "station": evaluate_line(col(x)),
        "overall": prediction(fits.filter("is_overall"), x),
    }
    source_labels = [
        when(value.isNotNull(), name) for name, value in values_by_source.items()
    ]
    imputed_columns = {
        y: coalesce(*values_by_source.values()),
        "source": coalesce(*source_labels, lit("none")),
    }
    imputed = (
        LookupTable(station_fits, ["gap_at"])
        .join(keyed_readings)
        .withColumns(imputed_columns)
    )
    return imputed.select(*readings.columns, "source")
