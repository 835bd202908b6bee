"""Queries for measure selection and date range filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import selection
from skyledger.operators.selection import WorkingSet
from skyledger.operators.summary import summarise_stages
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import observations, load_readings


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select temperature and dew point as numbers, without nulling the 9999.9 sentinel."""
    observations_df = observations(spark, data_dir)
    return selection.select_measures(
        observations_df, ["temp_mean", "dewp"], keep=["station", "obs_date"]
    )


SELECT_MEASURES_SQL = f"""
    SELECT station, obs_date, {sql.number("temp_mean")} AS temp_mean, {sql.number("dewp")} AS dewp
    FROM observations"""


def interval_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the calendar years 1929 and 1930."""
    return selection.select_interval(observations(spark, data_dir), "1929-1930")


INTERVAL_YEARS_SQL = (
    f"FROM {sql.DATED_OBSERVATIONS} WHERE year(obs_date) IN (1929, 1930)"
)


def interval_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to 1929-01-01 through 1930-03-03, given in dd/MM/yyyy format."""
    return selection.select_interval(
        observations(spark, data_dir), "01/01/1929-03/03/1930"
    )


INTERVAL_DATES_SQL = f"FROM {sql.DATED_OBSERVATIONS} WHERE obs_date BETWEEN '1929-01-01' AND '1930-03-03'"


def between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect 1929-1930 with July 1929 through June 1931; rows from 1931 stay excluded."""
    working_set = WorkingSet(observations(spark, data_dir)).set("1929-1930")
    return working_set.narrow(date(1929, 7, 1), date(1931, 6, 30)).rows


BETWEEN_DATES_SQL = f"""
    FROM ({INTERVAL_YEARS_SQL}) WHERE obs_date BETWEEN '1929-07-01' AND '1931-06-30'"""


def interval_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set and reset an interval filter, returning all rows, including those with null dates."""
    return WorkingSet(observations(spark, data_dir)).set("1929-1930").reset().rows


INTERVAL_RESET_SQL = f"FROM {sql.DATED_OBSERVATIONS}"


def working_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row count and temperature after an interval is set, replaced and reset."""
    initial_set = WorkingSet(load_readings(spark, data_dir)).set("1929-1930")
    updated_set = initial_set.set("1930-1935")
    stages = [initial_set, updated_set, updated_set.reset()]
    return summarise_stages(
        initial_set.base, "temp_mean", [stage.interval for stage in stages]
    )


_STAGE_SUMMARY = """count(*) AS n_rows, avg(temp_mean) AS mean, stddev_samp(temp_mean) AS stddev,
    min(temp_mean) AS min, max(temp_mean) AS max FROM readings"""
WORKING_SET_SUMMARY_SQL = f"""
    WITH readings AS {sql.READINGS}
    SELECT 1 AS stage, {_STAGE_SUMMARY} WHERE year BETWEEN 1929 AND 1930
    UNION ALL SELECT 2, {_STAGE_SUMMARY} WHERE year BETWEEN 1930 AND 1935
    UNION ALL SELECT 3, {_STAGE_SUMMARY}"""
