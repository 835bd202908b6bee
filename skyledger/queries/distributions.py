"""Queries for histograms, quantiles, rankings and scatter plot data."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.intervals import Interval
from skyledger.operators import distribution, ranking, scatter
from skyledger.operators.selection import to_readings, with_periods
from skyledger.operators.tally import tally
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    load_dated_observations,
    observations,
    load_readings,
)
from skyledger.sources.datasets import file_position


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each measure."""
    return distribution.histogram(tally(observations(spark, data_dir)))


HISTOGRAM_SQL = f"""
    WITH cells AS {sql.MEASURE_VALUES}
    SELECT key AS measure, bin, bin_lo, bin_hi, count(value) AS n
    FROM {sql.bin_edges("cells", "value", "measure")} AS bins
    LEFT JOIN cells ON key = measure AND {sql.in_bin("value", "bins")}
    GROUP BY key, bin, bin_lo, bin_hi"""


def histogram_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a temperature histogram per year, using shared bins so years are comparable."""
    counts = tally(
        with_periods(load_dated_observations(spark, data_dir)), ["temp_mean"], ["year"]
    )
    return distribution.histogram(counts.filter("year IS NOT NULL"), ["year"]).drop(
        "measure"
    )


HISTOGRAM_BY_YEAR_SQL = f"""
    WITH known AS (FROM {sql.READINGS} WHERE year IS NOT NULL AND temp_mean IS NOT NULL)
    SELECT year, bin, bin_lo, bin_hi, count(*) FILTER {sql.in_bin("temp_mean", "bins")} AS n
    FROM known JOIN {sql.bin_edges("known", "temp_mean")} AS bins ON true
    GROUP BY ALL"""


def approx_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, quartiles and tail percentiles per measure and year."""
    counts = tally(
        with_periods(load_dated_observations(spark, data_dir)), keys=["year"]
    ).filter("year IS NOT NULL")
    return distribution.compute_quantiles(counts, [1, 5, 25, 50, 75, 95, 99], ["year"])


APPROX_QUANTILES_BY_YEAR_SQL = f"""
    SELECT measure, year, percent, len(sorted) AS n, sorted[(percent * n + 99) // 100] AS value
    FROM (SELECT measure, year, list(value ORDER BY value) AS sorted,
                 unnest([1, 5, 25, 50, 75, 95, 99]) AS percent
          FROM {sql.MEASURE_VALUES} WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY measure, year)"""


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a measure, such as sentinels and rounded readings."""
    counts = tally(observations(spark, data_dir), missing={})
    return distribution.find_frequent_values(counts).withColumnRenamed(
        "occurrences", "estimate"
    )


APPROX_FREQUENT_VALUES_SQL = f"""
    SELECT measure, value, sum(count(*)) OVER (PARTITION BY measure)::BIGINT AS n,
           count(*) AS estimate
    FROM (SELECT measure, {sql.number("value")} AS value FROM {sql.unpivot_measures("observations")})
    WHERE value IS NOT NULL GROUP BY measure, value QUALIFY estimate * 100 >= n"""


def interval_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean and distribution between 1929-1932 and 1933-1937."""
    early = Interval.parse("1929-1932")
    late = Interval.parse("1933-1937")
    return distribution.compare_intervals(observations(spark, data_dir), early, late)


INTERVAL_COMPARISON_SQL = f"""
    WITH sided AS (
        SELECT measure, value, if(year BETWEEN 1929 AND 1932, value, NULL) AS early,
               if(year BETWEEN 1933 AND 1937, value, NULL) AS late
        FROM {sql.MEASURE_NAMES} LEFT JOIN {sql.MEASURE_VALUES} USING (measure)),
    shares AS (
        SELECT *, count(early) OVER up_to / nullif(count(early) OVER whole, 0)
                - count(late) OVER up_to / nullif(count(late) OVER whole, 0) AS gap
        FROM sided WINDOW whole AS (PARTITION BY measure),
                          up_to AS (PARTITION BY measure ORDER BY value))
    SELECT measure, count(early) AS n_early, count(late) AS n_late, avg(early) AS mean_early,
           avg(late) AS mean_late, max(abs(gap)) AS distance
    FROM shares GROUP BY measure"""


def sorted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all temperatures in ascending order, nulls first, and assign row numbers."""
    temperatures = load_readings(spark, data_dir).selectExpr("temp_mean AS value")
    return ranking.sort_columns(temperatures, ["value"])


SORTED_VALUES_SQL = f"""
    SELECT row_number() OVER (ORDER BY temp_mean NULLS FIRST) AS pos, temp_mean AS value
    FROM {sql.READINGS}"""


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest and ten highest station-days per measure and year."""
    return ranking.find_extreme_days(load_readings(spark, data_dir))


EXTREME_DAYS_SQL = f"""
    SELECT measure, year, side,
           row_number() OVER (PARTITION BY measure, year, side
               ORDER BY if(side = 'low', value, -value), obs_date, station)::INT AS rank,
           station, obs_date, value
    FROM (SELECT DISTINCT measure, year, station, obs_date, value, unnest(['low', 'high']) AS side
          FROM {sql.MEASURE_VALUES} WHERE station IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL)
    QUALIFY rank <= 10"""


def rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort temperatures and dew points independently and pair them by row number."""
    return scatter.rank_pairs(load_readings(spark, data_dir), "temp_mean", "dewp")


RANK_PAIRS_SQL = f"""
    WITH pairs AS {sql.PAIRS}
    SELECT pos, x, y FROM (SELECT row_number() OVER (ORDER BY x) AS pos, x FROM pairs)
    JOIN (SELECT row_number() OVER (ORDER BY y) AS pos, y FROM pairs) USING (pos)"""


def approx_rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Q-Q table of temperature and dew point with one row per integer percentile."""
    return scatter.percentile_pairs(load_readings(spark, data_dir), "temp_mean", "dewp")


APPROX_RANK_PAIRS_SQL = f"""
    SELECT percent, n, x, y
    FROM (SELECT count(*) AS n, unnest(range(101))::INT AS percent FROM {sql.PAIRS})
    JOIN ({RANK_PAIRS_SQL}) ON pos = greatest((percent * n + 99) // 100, 1)"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct (temperature, dew point) pair."""
    return scatter.scatter_points(load_readings(spark, data_dir), "temp_mean", "dewp")


SCATTER_POINTS_SQL = f"SELECT x, y, count(*) AS n FROM {sql.PAIRS} GROUP BY x, y"


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of dew point against temperature on a 50 by 50 grid."""
    return scatter.scatter_density(load_readings(spark, data_dir), "temp_mean", "dewp")


SCATTER_DENSITY_SQL = f"""
    WITH pairs AS {sql.PAIRS}
    SELECT across.bin AS x_bin, up.bin AS y_bin, across.bin_lo AS x_lo, up.bin_lo AS y_lo,
           count(*) AS n
    FROM pairs JOIN {sql.bin_edges("pairs", "x")} AS across ON {sql.in_bin("x", "across")}
    JOIN {sql.bin_edges("pairs", "y")} AS up ON {sql.in_bin("y", "up")}
    GROUP BY ALL"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic uniform sample of 10,000 (temperature, dew point) pairs for plotting."""
    readings = to_readings(
        observations(spark, data_dir).withColumn("position", file_position())
    )
    return scatter.sample_pairs(
        readings, "temp_mean", "dewp", "position", keep=["station", "obs_date"]
    )
