"""Descriptive statistics and mean series."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.explore import describe_measure
from skyledger.jobs.report import report_overview, write_report
from skyledger.jobs.yearly_summary import YearlySummary
from skyledger.operators import summary
from skyledger.operators.selection import with_periods
from skyledger.plans.reuse import create_scratch_dir
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import observations, load_readings
from skyledger.sources.datasets import read_dataset


def interval_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature summary statistics for each month of 1929 and 1930."""
    return describe_measure(
        observations(spark, data_dir), "temp_mean", "year_month", "1929-1930"
    )


INTERVAL_DESCRIBE_SQL = sql.statistics(
    f"(FROM {sql.READINGS} WHERE year IN (1929, 1930))", "year, month", "temp_mean"
)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure over all observations."""
    return summary.describe_measures(observations(spark, data_dir), "all")


DESCRIBE_ALL_SQL = sql.statistics(
    f"{sql.MEASURE_NAMES} LEFT JOIN {sql.MEASURE_VALUES} USING (measure)", "measure"
)


def describe_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure by year."""
    return summary.describe_measures(observations(spark, data_dir), "year")


DESCRIBE_BY_YEAR_SQL = sql.statistics(sql.MEASURE_VALUES, "measure, year")


def describe_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure by year and month."""
    return summary.describe_measures(observations(spark, data_dir), "year_month")


DESCRIBE_BY_YEAR_MONTH_SQL = sql.statistics(sql.MEASURE_VALUES, "measure, year, month")


def describe_by_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature summary statistics by station and year, the grain of the source files."""
    readings_df = with_periods(load_readings(spark, data_dir))
    return summary.describe_groups(readings_df, "temp_mean", ["station", "year"])


DESCRIBE_BY_STATION_YEAR_SQL = sql.statistics(
    sql.READINGS, "station, year", "temp_mean"
)


def mean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measure by year."""
    return summary.compute_mean_series(observations(spark, data_dir), "year")


MEAN_BY_YEAR_SQL = (
    f"SELECT measure, year, avg(value) AS mean FROM {sql.MEASURE_VALUES} GROUP BY ALL"
)


def mean_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's seasonal profile: its mean by calendar month across all years."""
    return summary.compute_mean_series(observations(spark, data_dir), "month_of_year")


MEAN_BY_MONTH_OF_YEAR_SQL = f"""
    SELECT measure, month, avg(value) AS mean FROM {sql.MEASURE_VALUES} GROUP BY ALL"""


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean dew point."""
    return summary.column_mean(load_readings(spark, data_dir), "dewp")


COLUMN_MEAN_SQL = f"SELECT avg(dewp) AS mean FROM {sql.READINGS}"


def column_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the dew point."""
    return summary.column_stddev(load_readings(spark, data_dir), "dewp")


COLUMN_STDDEV_SQL = f"SELECT stddev_samp(dewp) AS stddev FROM {sql.READINGS}"


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum temperature, using numeric rather than string ordering."""
    return summary.value_range(load_readings(spark, data_dir), "temp_mean")


VALUE_RANGE_SQL = (
    f"SELECT min(temp_mean) AS min, max(temp_mean) AS max FROM {sql.READINGS}"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all observations, including those with null or invalid values."""
    return summary.row_count(observations(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM observations"


def summary_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly statistics, update them incrementally from the feed and return the result."""
    yearly_summary = YearlySummary(spark, create_scratch_dir(spark, "summary"))
    yearly_summary.create(observations(spark, data_dir))
    yearly_summary.update(read_dataset(spark, data_dir, "observation_feed"))
    return yearly_summary.statistics()


SUMMARY_INCREMENTAL_UPDATE_SQL = sql.statistics(
    sql.unpivot_measures(
        f"(FROM {sql.READINGS} UNION ALL BY NAME FROM {sql.DELIVERIES})"
    ),
    "measure, year",
)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temperature report for 1929-01-01 through 1930-03-03 and return its key metrics."""
    output_dir = create_scratch_dir(spark, "report")
    observations_df = observations(spark, data_dir)
    write_report(
        observations_df, "01/01/1929-03/03/1930", "temp_mean", "visib", 2, output_dir
    )
    return report_overview(spark, output_dir)


_COUNT_AND_MEAN = "count(temp_mean) AS n, avg(temp_mean) AS value FROM selected"
EXPLORATION_REPORT_SQL = f"""
    WITH selected AS (FROM {sql.READINGS} WHERE obs_date BETWEEN '1929-01-01' AND '1930-03-03')
    SELECT 'all' AS section, 0 AS item, {_COUNT_AND_MEAN}
    UNION ALL SELECT 'year', year, {_COUNT_AND_MEAN} GROUP BY year
    UNION ALL SELECT 'year_month', year * 100 + month, {_COUNT_AND_MEAN} GROUP BY year, month
    UNION ALL SELECT 'month', month, {_COUNT_AND_MEAN} GROUP BY month
    UNION ALL SELECT 'histogram', bin, count(temp_mean), bin_lo
        FROM {sql.bin_edges("selected", "temp_mean")} AS bins
        LEFT JOIN selected ON {sql.in_bin("temp_mean", "bins")} GROUP BY bin, bin_lo
    UNION ALL SELECT 'prediction', 0, n, intercept + slope * 2
        FROM (SELECT {sql.line("visib", "temp_mean")} FROM selected)"""
