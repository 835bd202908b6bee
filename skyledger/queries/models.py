"""Queries for models beyond simple OLS. Predictive models use 1937 and later as the test set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import weather
from skyledger.models.clusters import cluster_stations
from skyledger.models.linear import fit_linear_model
from skyledger.models.robust_line import fit_robust_line
from skyledger.models.year_effects import fit_year_effects
from skyledger.queries.inputs import observations, load_readings

FIRST_TEST_DAY = date(1937, 1, 1)


def robust_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression of dew point on temperature."""
    return fit_robust_line(load_readings(spark, data_dir), "temp_mean", "dewp")


def multi_measure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of temperature on dew point, pressure, visibility and wind speed."""
    predictors = ["dewp", "slp", "visib", "wdsp"]
    return fit_linear_model(load_readings(spark, data_dir), "temp_mean", predictors)


def station_adjusted_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly temperature effects, adjusted for changes in station and seasonal coverage."""
    return fit_year_effects(load_readings(spark, data_dir), "temp_mean")


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types by their seasonal temperature profiles."""
    return cluster_stations(load_readings(spark, data_dir), "temp_mean", k=5)


def dew_point_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dew points from all other measures."""
    return weather.predict_dew_points(observations(spark, data_dir), FIRST_TEST_DAY)


def wet_day_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of precipitation, a zero-inflated measure unsuited to a linear fit."""
    return weather.predict_wet_days(observations(spark, data_dir), FIRST_TEST_DAY)


def next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's temperature one day ahead."""
    return weather.forecast_next_day(observations(spark, data_dir), FIRST_TEST_DAY)
