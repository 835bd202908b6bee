"""Batch processing of user-entered requests in a single pass over the observations.

Requests may be malformed, so an invalid one yields no result instead of failing the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    year,
)

from skyledger.functions.intervals import with_interval_bounds
from skyledger.functions.parsing import parse_numeric_columns
from skyledger.functions.statistics import evaluate_line
from skyledger.operators.moments import (
    merge_moments,
    moments_from_readings,
    statistics_from_moments,
)
from skyledger.operators.pair_moments import (
    block_pair_moments,
    merge_pair_moments,
    with_regression_coefficients,
    with_pair_id,
)
from skyledger.operators.regression import fit_requested_pairs
from skyledger.plans.date_blocks import (
    BLOCK_KEYS,
    answer_ranges,
    day_number,
    explode_to_blocks,
)
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import pushdown_barrier, materialize
from skyledger.schema import MEASURES


def validate_intervals(requests: DataFrame) -> DataFrame:
    """Return the text format, date bounds and length in days for each ``interval_id``."""
    n_days = expr("if(end_date < begin_date, 0, datediff(end_date, begin_date) + 1)")
    return with_interval_bounds(requests).select(
        "interval_id", "form", "begin_date", "end_date", n_days.alias("n_days")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add each request's date bounds and its ``measure``, which is null for invalid requests."""
    is_valid = (col("form") != "invalid") & col("measure_name").isin(*MEASURES)
    measure = when(is_valid, col("measure_name"))
    return with_interval_bounds(requests).withColumn("measure", measure)


def describe_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the seven summary statistics of ``measure_name`` over ``interval_text`` per request."""
    daily_moments = moments_from_readings(
        readings.withColumn("day", day_number("obs_date")), ["day"]
    )
    block_moments = merge_moments(
        explode_to_blocks(daily_moments.filter("n > 0")), ["measure", *BLOCK_KEYS]
    )

    request_moments = answer_ranges(
        parse_requests(requests), block_moments, ["measure"], merge_moments
    ).withColumns(
        {
            "valid": col("measure").isNotNull(),
            "n": expr("if(measure IS NULL, NULL, coalesce(n, 0))"),
        }
    )
    return statistics_from_moments(request_moments, ["interval_id", "valid"])


def compute_request_yearly_means(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each request's yearly means, with one row per ``year`` that has values in its interval.

    Partially covered years use only the days within the interval. Invalid requests produce no rows.
    """
    total_exprs = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n"),
            F.sum(name).alias("total"),
        )
        for name in MEASURES
    ]
    totals_by_date = materialize(
        readings.groupBy("obs_date").agg(array(total_exprs).alias("totals"))
    )
    daily_measure_totals = totals_by_date.select(
        day_number("obs_date").alias("day"), inline("totals")
    )
    block_totals = _sum_partial_totals(
        explode_to_blocks(daily_measure_totals), ["measure", *BLOCK_KEYS]
    )

    # Deduplicate requests, then expand each to only the observed years within its interval.
    request_key = struct("measure", "begin_date", "end_date").alias("wish")
    valid_requests = materialize(
        parse_requests(requests)
        .dropna(subset="measure")
        .select("interval_id", request_key)
    )
    observed_years = totals_by_date.agg(collect_set(year("obs_date"))).scalar()
    years_in_interval_sql = """filter(reported, y -> wish.begin_date IS NULL
                          OR y BETWEEN year(wish.begin_date) AND year(wish.end_date))"""
    yearly_ranges = (
        pushdown_barrier(
            valid_requests.select("wish")
            .distinct()
            .withColumn("reported", observed_years)
        )
        .selectExpr("wish", f"explode({years_in_interval_sql}) AS year")
        .selectExpr(
            "*",
            "wish.measure",
            "greatest(wish.begin_date, make_date(year, 1, 1)) AS begin_date",
            "least(wish.end_date, make_date(year, 12, 31)) AS end_date",
        )
    )
    yearly_totals = answer_ranges(
        yearly_ranges, block_totals, ["measure"], _sum_partial_totals
    ).filter("n > 0")
    points = expr("collect_list(struct(year, n, total / n AS mean)) AS points")
    series_lookup = LookupTable(yearly_totals.groupBy("wish").agg(points), ["wish"])
    return series_lookup.join(valid_requests, "inner").select(
        "interval_id", inline("points")
    )


def predict_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Predict from each request's ``value_text`` using its measure pair's fit over all readings."""
    fits = fit_requested_pairs(requests, readings, "predictor_name", "target_name")
    return _with_predictions(fits).select("request_id", "n", "value", "predicted")


def predict_requests_in_intervals(
    requests: DataFrame, intervals: DataFrame, readings: DataFrame
) -> DataFrame:
    """Predict each request's target using a fit over the interval referenced by ``interval_id``.

    A null ID or null interval text selects all rows.
    """
    bounds = with_interval_bounds(intervals).select(
        "interval_id", "form", "begin_date", "end_date"
    )
    requests_with_bounds = LookupTable(bounds, ["interval_id"]).join(requests)
    has_valid_interval = col("interval_id").isNull() | (col("form") != "invalid")
    range_queries = with_pair_id(
        requests_with_bounds, "predictor_name", "target_name"
    ).withColumn("pair", when(has_valid_interval, col("pair")))
    request_moments = answer_ranges(
        range_queries, block_pair_moments(readings), ["pair"], merge_pair_moments
    )
    return _with_predictions(with_regression_coefficients(request_moments)).select(
        "request_id", "n", "intercept", "slope", "predicted"
    )


def _sum_partial_totals(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _with_predictions(fits: DataFrame) -> DataFrame:
    parsed = parse_numeric_columns(
        fits.withColumn("value", col("value_text")), {"value": None}
    )
    return parsed.withColumn("predicted", evaluate_line(col("value")))
