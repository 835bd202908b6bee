"""Temperature series and profiles adjusted for station and seasonal effects."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate
from skyledger.operators.clipping import sigma_clip
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import load_readings

_MONTHLY_MEANS = f"""(
    SELECT station, year, month, avg(value) AS mean FROM {sql.STATION_TEMPERATURES} GROUP BY ALL)"""


def monthly_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature anomalies from monthly station normals, weighting stations equally."""
    return climate.compute_monthly_anomalies(
        load_readings(spark, data_dir), "temp_mean"
    )


MONTHLY_ANOMALY_SERIES_SQL = f"""
    WITH monthly AS {_MONTHLY_MEANS}
    SELECT year, month, count(*) AS n_stations, avg(mean - normal) AS anomaly
    FROM monthly JOIN (SELECT station, month, avg(mean) AS normal FROM monthly GROUP BY ALL)
    USING (station, month) GROUP BY year, month"""


def seasonal_profile_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature by month and latitude band, so the hemispheres do not cancel out."""
    return climate.seasonal_profile_by_latitude(
        load_readings(spark, data_dir), "temp_mean"
    )


SEASONAL_PROFILE_BY_LATITUDE_SQL = f"""
    SELECT CASE WHEN north = 90 THEN 80
                WHEN north BETWEEN -90 AND 90 THEN floor(north / 10) * 10 END::INT AS band,
           month, count(*) AS n, avg(temp_mean) AS mean
    FROM (SELECT *, {sql.number("latitude")} AS north FROM {sql.READINGS})
    WHERE month IS NOT NULL AND temp_mean IS NOT NULL GROUP BY band, month"""


def daily_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-day moving average of each station's daily temperature."""
    return climate.compute_moving_means(
        load_readings(spark, data_dir), "temp_mean", days=30
    )


DAILY_MOVING_MEAN_SQL = f"""
    SELECT *, count(*) OVER recent AS n_days, avg(day_mean) OVER recent AS moving_mean
    FROM (SELECT station, obs_date, avg(value) AS day_mean
          FROM {sql.STATION_TEMPERATURES} GROUP BY ALL)
    WINDOW recent AS (PARTITION BY station ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)"""


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's seasonally adjusted temperature trend in degrees per year."""
    return climate.station_trends(load_readings(spark, data_dir), "temp_mean")


STATION_TRENDS_SQL = f"""
    SELECT station, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
           sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope
    FROM (SELECT *, year - avg(year) OVER season AS dx, mean - avg(mean) OVER season AS dy
          FROM {_MONTHLY_MEANS} WINDOW season AS (PARTITION BY station, month))
    GROUP BY station"""


def station_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost days, wet days, total precipitation and longest dry spell per station-year."""
    return climate.compute_climate_indices(load_readings(spark, data_dir))


STATION_CLIMATE_INDICES_SQL = f"""
    WITH days AS (
        SELECT station, year, obs_date, min(temp_min) AS low, max(prcp) AS rain FROM {sql.READINGS}
        WHERE station IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL),
    spells AS (
        SELECT station, year, count(*) AS spell
        FROM (SELECT *, dayofyear(obs_date) - row_number() OVER (
                  PARTITION BY station, year ORDER BY obs_date) AS run FROM days WHERE rain <= 0)
        GROUP BY station, year, run)
    SELECT station, year, count(low) AS n_low_days, count(*) FILTER (low < 32) AS frost_days,
           count(rain) AS n_prcp_days, count(*) FILTER (rain > 0) AS wet_days,
           sum(rain) AS total_prcp,
           if(n_prcp_days > 0, coalesce(max(longest), 0), NULL)::INT AS longest_dry_spell
    FROM days LEFT JOIN (SELECT station, year, max(spell) AS longest FROM spells GROUP BY ALL)
    USING (station, year) GROUP BY station, year"""


def sigma_clipped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics per station and month after iterative 3-sigma clipping."""
    values = climate.select_station_values(load_readings(spark, data_dir), "temp_mean")
    return sigma_clip(values, ["station", "month"])
