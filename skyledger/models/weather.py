"""Models for dew point, precipitation and next-day temperature.

Each model trains on observations before ``first_test_day`` and scores those from that day on, so
its output also serves as a holdout evaluation. Temperatures are fitted with a loss that grows only
linearly beyond ``gross_error`` degrees.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from skyledger.models.additive import fit_classifier, fit_regressor
from skyledger.operators.climate import compute_daily_means, trailing_days_window
from skyledger.operators.selection import (
    filter_date_range,
    select_complete_rows,
    to_readings,
)
from skyledger.plans.reuse import pushdown_barrier, checkpoint_bounded_partitions
from skyledger.schema import MEASURES

GROSS_ERROR_THRESHOLD = 25.0

# Knots span each feature's typical range, in degrees Fahrenheit, hPa, miles, knots and inches.
_WEATHER_FEATURES = {
    "temp_mean": (-20, 32, 60, 100),
    "temp_max - temp_mean": (0, 8, 20),
    "temp_mean - temp_min": (0, 8, 20),
    "slp": (990, 1014, 1040),
    "stp": (800, 1050),
    "visib": (0, 6, 20),
    "wdsp": (0, 25),
    "mxspd": (0, 40),
    "gust": (10, 60),
    "sndp": (0, 20),
}
DEW_POINT_FEATURES = _WEATHER_FEATURES | {"prcp": (0, 0.01, 1)}
WET_DAY_FEATURES = _WEATHER_FEATURES | {"temp_mean - dewp": (0, 3, 7, 20)}

# The next day's temperature reverts towards the recent means, almost fully after an outlier.
LOOKBACK_DAYS = (2, 7, 30)
NEXT_DAY_FEATURES = {
    f"mean_of_{days} - previous": (-100, -15, 15, 100) for days in LOOKBACK_DAYS
}


def predict_dew_points(
    observations: DataFrame,
    first_test_day: date,
    gross_error: float = GROSS_ERROR_THRESHOLD,
) -> DataFrame:
    """Return the test rows that have a temperature, with a ``predicted`` dew point.

    The model predicts dew point depression (temperature minus dew point) from the other measures.
    """
    train_df, test_df = _train_test_split(observations, first_test_day)
    labelled_df = select_complete_rows(train_df, "temp_mean", "dewp", keep=MEASURES)
    depression = fit_regressor(
        labelled_df, "temp_mean - dewp", DEW_POINT_FEATURES, gross_error
    )
    scoring_df = select_complete_rows(
        test_df, "temp_mean", keep=["station", "obs_date", *MEASURES]
    )
    predicted = (col("temp_mean") - depression).alias("predicted")
    return scoring_df.select("station", "obs_date", "temp_mean", "dewp", predicted)


def predict_wet_days(observations: DataFrame, first_test_day: date) -> DataFrame:
    """Return each test row's ``wet`` label and wet-day ``probability`` given the other measures."""
    train_df, test_df = _train_test_split(observations, first_test_day)
    labelled_df = select_complete_rows(train_df, "prcp", keep=MEASURES)
    probability = fit_classifier(labelled_df, "prcp > 0", WET_DAY_FEATURES)
    return pushdown_barrier(test_df.select("station", "obs_date", *MEASURES)).select(
        "station", "obs_date", expr("prcp > 0 AS wet"), probability.alias("probability")
    )


def forecast_next_day(
    observations: DataFrame,
    first_test_day: date,
    gross_error: float = GROSS_ERROR_THRESHOLD,
) -> DataFrame:
    """Forecast the mean temperature for each test station-day whose previous day was reported.

    Returns ``actual``, ``previous`` and ``predicted``. Features use only the station's earlier
    days. Without training data, the forecast falls back to ``previous``.
    """
    trailing_means = {
        f"mean_of_{n}": avg("day_mean").over(trailing_days_window(n, 1))
        for n in LOOKBACK_DAYS
    }
    daily_df = compute_daily_means(to_readings(observations), "temp_mean").withColumns(
        {"previous": avg("day_mean").over(trailing_days_window(1, 1)), **trailing_means}
    )
    train_df, test_df = _train_test_split(
        checkpoint_bounded_partitions(daily_df.filter("previous IS NOT NULL")),
        first_test_day,
    )
    predicted_change = fit_regressor(
        train_df, "day_mean - previous", NEXT_DAY_FEATURES, gross_error
    )
    return test_df.select(
        "station",
        "obs_date",
        col("day_mean").alias("actual"),
        "previous",
        (col("previous") + coalesce(predicted_change, lit(0.0))).alias("predicted"),
    )


def _train_test_split(
    df: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    train_df = filter_date_range(df, date.min, first_test_day - timedelta(days=1))
    return to_readings(train_df), to_readings(
        filter_date_range(df, first_test_day, date.max)
    )
