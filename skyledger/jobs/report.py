"""Write all exploratory analyses for one interval and measure to a directory of tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.intervals import Interval
from skyledger.functions.parsing import parse_number
from skyledger.jobs.explore import chart_histogram, chart_prediction
from skyledger.jobs.load import open_observations
from skyledger.operators.moments import (
    merge_moments,
    moments_from_readings,
    statistics_from_moments,
)
from skyledger.operators.selection import (
    PERIOD_KEYS,
    select_interval,
    to_readings,
    with_periods,
)
from skyledger.operators.summary import describe
from skyledger.plans.ordering import sort_by_period
from skyledger.plans.reuse import cached, materialize
from skyledger.schema import require_measures
from skyledger.sources.tables import Table

# Maps each overview section to (source table, item expression, value expression).
_SECTIONS = {
    "all": ("describe_all", "0", "mean"),
    "year": ("mean_by_year", "year", "mean"),
    "year_month": ("describe_by_year_month", "year * 100 + month", "mean"),
    "month": ("mean_by_month_of_year", "month", "mean"),
    "histogram": ("histogram", "bin", "bin_lo"),
    "prediction": ("prediction", "0", "predicted"),
}


def write_report(
    observations: DataFrame,
    interval: str | None,
    measure: str,
    predictor: str,
    predictor_value: str | float,
    report_dir: str,
) -> None:
    """Write the statistics, mean series, histogram, prediction and data points to ``report_dir``.

    Arguments are validated before anything is written. The observations are scanned once. Each
    table is replaced atomically, so rerunning after a failure leaves no partial output.
    """
    require_measures(measure, predictor)
    parse_number(predictor_value)
    readings = to_readings(select_interval(observations, interval))

    with cached(readings.select("obs_date", *sorted({measure, predictor}))) as selected:
        monthly_moments = materialize(
            moments_from_readings(
                with_periods(selected), PERIOD_KEYS["year_month"], [measure]
            )
        )
        chart = chart_prediction(selected, measure, predictor, predictor_value)
        yearly = _roll_up_monthly_moments(monthly_moments, "year")
        seasonal = _roll_up_monthly_moments(monthly_moments, "month_of_year")
        tables = {
            "describe_all": describe(selected, measure),
            "describe_by_year": yearly,
            "describe_by_year_month": _roll_up_monthly_moments(
                monthly_moments, "year_month"
            ),
            "mean_by_year": yearly.select("year", "n", "mean"),
            "mean_by_month_of_year": seasonal.select("month", "n", "mean"),
            "histogram": chart_histogram(selected, measure),
            "prediction": chart.line,
            "points": chart.points,
        }
        _write_tables_concurrently(observations.sparkSession, tables, report_dir)


def write_prediction(
    spark: SparkSession,
    source: str,
    measure: str,
    predictor: str,
    predictor_value: str | float,
    report_dir: str,
    interval: str | None = None,
    by_name: bool = False,
) -> None:
    """Validate the arguments, then write the prediction chart data to ``report_dir``.

    ``prediction`` holds the regression coefficients and ``chart`` the ``PredictionChart`` layers.
    If ``source`` is an archive, ``rejected`` holds its rejected files and malformed lines.
    """
    require_measures(measure, predictor)
    parse_number(predictor_value)
    if interval is not None:
        Interval.parse(interval)
    observations = open_observations(
        spark, source, by_name=by_name, report=f"{report_dir}/rejected"
    )
    chart = chart_prediction(
        observations, measure, predictor, predictor_value, interval
    )
    prediction_table = Table(spark, f"{report_dir}/prediction")
    prediction_table.replace(chart.line)
    Table(spark, f"{report_dir}/chart").replace(
        chart._replace(line=prediction_table.read()).layers()
    )


def read_report(spark: SparkSession, report_dir: str, table_name: str) -> DataFrame:
    """Read one table from a saved report."""
    return Table(spark, f"{report_dir}/{table_name}").read()


def report_overview(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return a saved report's key metrics as ``section``, ``item``, ``n`` and ``value`` columns."""
    sections = [
        read_report(spark, report_dir, table_name).selectExpr(
            f"'{section}' AS section",
            f"{item_expr} AS item",
            "n",
            f"{value_expr} AS value",
        )
        for section, (table_name, item_expr, value_expr) in _SECTIONS.items()
    ]
    return reduce(DataFrame.unionByName, sections)


def _roll_up_monthly_moments(monthly_moments: DataFrame, period: str) -> DataFrame:
    keys = PERIOD_KEYS[period]
    return sort_by_period(
        statistics_from_moments(merge_moments(monthly_moments, keys), keys), *keys
    )


def _write_tables_concurrently(
    spark: SparkSession, tables: dict[str, DataFrame], report_dir: str
) -> None:
    """Submit the write jobs concurrently, since most tables are too small to saturate a cluster."""

    def write_table(name: str) -> None:
        Table(spark, f"{report_dir}/{name}").replace(tables[name])

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in tables
        ]
        for future in futures:
            future.result()
