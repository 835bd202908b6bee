"""Data quality and coverage queries for the observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.clean import publish_clean_table
from skyledger.operators import coverage, quality
from skyledger.plans.reuse import create_scratch_dir
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    load_dated_observations,
    observations,
    load_readings,
)
from skyledger.schema import MEASURES, MISSING_CODES


def measure_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, unparsable, sentinel and valid values per measure and year."""
    return quality.profile_cell_quality(observations(spark, data_dir), "year")


MEASURE_QUALITY_BY_YEAR_SQL = f"""
    SELECT measure, year, count(*) FILTER (blank) AS n_blank,
           count(*) FILTER (NOT blank AND number IS NULL) AS n_unparsable,
           count(*) FILTER (number = code) AS n_coded, count(*) FILTER (number <> code) AS n_valid
    FROM (SELECT *, regexp_full_match(coalesce(value, ''), ' *') AS blank,
                 {sql.number("value")} AS number, (MAP {MISSING_CODES})[measure] AS code
          FROM {sql.unpivot_measures(sql.with_calendar(sql.DATED_OBSERVATIONS))})
    GROUP BY measure, year"""


def station_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with exact or conflicting duplicates, which the statistics overcount."""
    return quality.station_day_duplicates(load_readings(spark, data_dir))


STATION_DAY_DUPLICATES_SQL = f"""
    SELECT station, obs_date, count(*) AS n_rows,
           count(DISTINCT [{sql.MEASURE_COLUMNS}]) AS n_versions
    FROM {sql.READINGS} WHERE station IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY station, obs_date HAVING n_rows > 1"""


def outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than three standard deviations from their station's seasonal mean."""
    return quality.find_seasonal_outliers(load_readings(spark, data_dir), "temp_mean")


OUTLIER_DAYS_SQL = f"""
    SELECT station, obs_date, value,
           (value - avg(value) OVER season) / stddev_samp(value) OVER season AS z
    FROM {sql.STATION_TEMPERATURES} WINDOW season AS (PARTITION BY station, month)
    QUALIFY min(value) OVER season < max(value) OVER season AND abs(z) > 3"""


def contradictions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordering violations between measures per year, such as a minimum above the mean."""
    return quality.count_ordering_violations(load_readings(spark, data_dir), "year")


CONTRADICTIONS_BY_YEAR_SQL = f"WITH readings AS {sql.READINGS}" + " UNION ALL ".join(
    f"""
    SELECT year, '{lower}' AS lower, '{upper}' AS upper, count({lower} + {upper}) AS n_checked,
           count(*) FILTER ({lower} > {upper}) AS n_violations
    FROM readings GROUP BY year""" for lower, upper in quality.ORDERED_MEASURES
)


def stuck_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive days with a constant temperature at a station."""
    return quality.find_constant_runs(
        load_readings(spark, data_dir), "temp_mean", min_days=5
    )


STUCK_THERMOMETERS_SQL = f"""
    WITH days AS (
        SELECT station, obs_date, min(value) AS value FROM {sql.STATION_TEMPERATURES}
        GROUP BY station, obs_date HAVING count(DISTINCT value) = 1),
    marked AS (
        SELECT *, (lag(obs_date) OVER record = obs_date - 1 AND lag(value) OVER record = value)
                  IS NOT TRUE AS starts_run
        FROM days WINDOW record AS (PARTITION BY station ORDER BY obs_date))
    SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_days,
           value
    FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY station ORDER BY obs_date) AS run
          FROM marked)
    GROUP BY station, run, value HAVING n_days >= 5"""


def clean_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table deduplicated by station and date, with inconsistent values set to null."""
    return publish_clean_table(
        observations(spark, data_dir), create_scratch_dir(spark, "table")
    )


CLEAN_DAILY_TABLE_SQL = f"""
    WITH chains AS (
        SELECT *, [v FOR v IN [temp_min, temp_mean, temp_max] IF v IS NOT NULL] AS temperatures,
               [v FOR v IN [wdsp, mxspd, gust] IF v IS NOT NULL] AS winds,
               temperatures = list_sort(temperatures) AS t_ok, winds = list_sort(winds) AS w_ok
        FROM {sql.READINGS} WHERE station IS NOT NULL AND obs_date IS NOT NULL),
    kept AS (
        SELECT * REPLACE (
            if(t_ok, temp_min, NULL) AS temp_min, if(t_ok, temp_mean, NULL) AS temp_mean,
            if(t_ok, temp_max, NULL) AS temp_max, if(w_ok, wdsp, NULL) AS wdsp,
            if(w_ok, mxspd, NULL) AS mxspd, if(w_ok, gust, NULL) AS gust)
        FROM chains)
    SELECT station, obs_date, year, count(*) AS n_rows,
           count(*) FILTER (NOT (t_ok AND w_ok)) AS n_faulty,
           {", ".join(f"median(DISTINCT {name}) AS {name}" for name in MEASURES)}
    FROM kept GROUP BY station, obs_date, year"""


def station_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per station and measure to identify missing sensors."""
    return coverage.compute_sensor_coverage(load_readings(spark, data_dir))


STATION_SENSOR_COVERAGE_SQL = f"""
    SELECT station, measure, count(*) AS n_rows, count(value) AS n_values
    FROM {sql.MEASURE_VALUES} WHERE station IS NOT NULL GROUP BY station, measure"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's date range and longest gap, to help choose an interval."""
    return coverage.station_coverage(load_dated_observations(spark, data_dir))


STATION_COVERAGE_SQL = f"""
    SELECT station, count(*) AS n_rows, count(DISTINCT obs_date) AS n_days,
           min(obs_date) AS first_date, max(obs_date) AS last_date,
           if(n_days > 0, greatest(max(step) - 1, 0), NULL)::INT AS longest_gap
    FROM (SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS step
          FROM {sql.DATED_OBSERVATIONS} WHERE station IS NOT NULL)
    GROUP BY station"""


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts per month, per year and overall."""
    return coverage.estimate_station_counts(load_dated_observations(spark, data_dir))
