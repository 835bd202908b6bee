"""Queries for ordinary least squares (OLS) regressions between measures."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.explore import chart_prediction
from skyledger.jobs.report import read_report, write_prediction
from skyledger.operators import regression
from skyledger.plans.reuse import create_scratch_dir
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import create_local_archive, observations, load_readings


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of dew point on temperature."""
    return regression.fit_line(load_readings(spark, data_dir), "temp_mean", "dewp")


OLS_FIT_SQL = f"SELECT {sql.line('x', 'y')} FROM {sql.PAIRS}"


def ols_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dew point regression line's endpoints at the minimum and maximum temperature."""
    fit = regression.fit_line_with_endpoints(
        load_readings(spark, data_dir), "temp_mean", "dewp"
    )
    return fit.select("x_min", "x_max", "y0", "y1")


OLS_LINE_SQL = f"""
    SELECT x_min, x_max, intercept + slope * x_min AS y0, intercept + slope * x_max AS y1
    FROM (SELECT {sql.line("temp_mean", "dewp")}, min(temp_mean) AS x_min, max(temp_mean) AS x_max
          FROM {sql.READINGS})"""


def predict_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the temperature at a visibility of 2 miles and return it with the fitted line."""
    return chart_prediction(observations(spark, data_dir), "temp_mean", "visib", 2).line


PREDICT_VALUE_SQL = f"""
    SELECT *, intercept + slope * x_min AS y0, intercept + slope * x_max AS y1,
           intercept + slope * 2 AS predicted
    FROM (SELECT {sql.line("visib", "temp_mean")}, min(visib) AS x_min, max(visib) AS x_max
          FROM {sql.READINGS})"""


def prediction_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all chart layers for the ``predict_value`` prediction directly from the CSV archive."""
    chart_dir = create_scratch_dir(spark, "chart")
    write_prediction(
        spark, create_local_archive(spark, data_dir), "temp_mean", "visib", 2, chart_dir
    )
    return read_report(spark, chart_dir, "chart")


PREDICTION_CHART_SQL = f"""
    WITH records AS (SELECT visib AS x, temp_mean AS y FROM {sql.file_readings("station_files")}),
    line AS (SELECT {sql.line("x", "y")} FROM records),
    layers AS (
        SELECT 'point' AS layer, x, y, count(*) AS n
        FROM records WHERE x + y IS NOT NULL GROUP BY x, y
        UNION ALL SELECT 'line_start', min(x), NULL, NULL FROM records
        UNION ALL SELECT 'line_end', max(x), NULL, NULL FROM records
        UNION ALL SELECT 'prediction', 2, NULL, NULL)
    SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * x AS fitted FROM layers"""


def ols_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS regressions for all 144 ordered pairs of measures to identify useful predictors."""
    return regression.fit_all_pairs(load_readings(spark, data_dir))


OLS_ALL_PAIRS_SQL = f"""
    SELECT predictor, target, {sql.line("x", "y")},
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r2
    FROM (SELECT measure AS predictor, unnest({sql.MEASURE_LIST}) AS target
          FROM {sql.MEASURE_NAMES})
    LEFT JOIN {sql.MEASURE_PAIRS} USING (predictor, target)
    GROUP BY predictor, target"""


def ols_year_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dew point regression with leave-one-year-out cross-validation."""
    return regression.cross_validate_by_year(
        load_readings(spark, data_dir), "temp_mean", "dewp"
    )


OLS_YEAR_HOLDOUT_SQL = f"""
    WITH pairs AS (SELECT year, x, y FROM {sql.PAIRS} WHERE year IS NOT NULL),
    fits AS (SELECT held.year, {sql.line("x", "y")} FROM (SELECT DISTINCT year FROM pairs) AS held
             LEFT JOIN pairs ON pairs.year <> held.year GROUP BY held.year)
    SELECT year, count(*) AS n_test, n AS n_train, intercept, slope,
           avg(y - intercept - slope * x) AS bias,
           sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
    FROM pairs JOIN fits USING (year) GROUP BY year, n, intercept, slope"""


def fill_missing_by_station_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dew points from per-station regressions, falling back to the overall fit."""
    readings = load_readings(spark, data_dir).select(
        "station", "obs_date", "temp_mean", "dewp"
    )
    return regression.impute_from_station_fits(readings, "temp_mean", "dewp")


FILL_MISSING_BY_STATION_FIT_SQL = f"""
    WITH readings AS {sql.READINGS},
    lines AS (SELECT station, {sql.line("temp_mean", "dewp")} FROM readings GROUP BY station),
    overall AS (SELECT {sql.line("temp_mean", "dewp")} FROM readings)
    SELECT station, obs_date, temp_mean, coalesce(observed, own, pooled) AS dewp,
           CASE WHEN observed IS NOT NULL THEN 'observed' WHEN own IS NOT NULL THEN 'station'
                WHEN pooled IS NOT NULL THEN 'overall' ELSE 'none' END AS source
    FROM (SELECT station, obs_date, temp_mean, dewp AS observed,
                 intercept + slope * temp_mean AS own,
                 (SELECT intercept FROM overall) + (SELECT slope FROM overall) * temp_mean AS pooled
          FROM readings LEFT JOIN lines USING (station))"""
