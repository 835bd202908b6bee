"""Climate time series and profiles that account for station location and reporting periods.

Rows are aggregated per station and day or month before any window function, so window partition
size is bounded by the number of calendar periods, even for heavily skewed stations.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    regr_sxx,
    regr_sxy,
    unix_date,
    when,
)

from skyledger.functions.parsing import parse_numeric_columns
from skyledger.operators.selection import select_complete_rows, with_periods

FREEZING_POINT_F = 32


def select_station_values(readings: DataFrame, measure: str) -> DataFrame:
    """Select ``station``, ``obs_date``, ``year``, ``month`` and ``value`` where none is null."""
    complete_df = select_complete_rows(readings, "station", "obs_date", measure)
    return with_periods(complete_df.withColumnRenamed(measure, "value"))


def compute_daily_means(readings: DataFrame, measure: str) -> DataFrame:
    """Return the ``day_mean`` for each station and date that has values."""
    grouped = select_station_values(readings, measure).groupBy("station", "obs_date")
    return grouped.agg(avg("value").alias("day_mean"))


def compute_monthly_means(readings: DataFrame, measure: str) -> DataFrame:
    """Return the count ``n`` and ``mean`` of each station's values per year and month."""
    grouped = select_station_values(readings, measure).groupBy(
        "station", "year", "month"
    )
    return grouped.agg(count("*").alias("n"), avg("value").alias("mean"))


def trailing_days_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-station window from ``max_lag`` to ``min_lag`` calendar days before each row."""
    station_window = Window.partitionBy("station").orderBy(unix_date("obs_date"))
    return station_window.rangeBetween(-max_lag, -min_lag)


def compute_moving_means(
    readings: DataFrame, measure: str, days: int = 30
) -> DataFrame:
    """Return each station's daily means and their moving average over ``days`` calendar days.

    The window ends on the current day. Missing days are not filled and do not extend the window;
    ``n_days`` counts the days in it that have data.
    """
    if days < 1:
        raise ValueError(f"a moving mean needs at least one day, not {days}")
    window = trailing_days_window(days - 1, 0)
    return compute_daily_means(readings, measure).withColumns(
        {"n_days": count("*").over(window), "moving_mean": avg("day_mean").over(window)}
    )


def compute_monthly_anomalies(readings: DataFrame, measure: str) -> DataFrame:
    """Return the mean anomaly per year and month, relative to each station's monthly normal.

    Stations are weighted equally, and a station joining or leaving does not shift the baseline.
    """
    monthly_normal = avg("mean").over(Window.partitionBy("station", "month"))
    return (
        compute_monthly_means(readings, measure)
        .withColumn("anomaly", col("mean") - monthly_normal)
        .groupBy("year", "month")
        .agg(count("*").alias("n_stations"), avg("anomaly").alias("anomaly"))
        .orderBy("year", "month")
    )


def station_trends(readings: DataFrame, measure: str) -> DataFrame:
    """Fit a ``slope`` per year to each station's monthly means, with an intercept for each month.

    Each calendar month is compared only with itself, so missing seasons cause no spurious trend.
    """
    monthly_stats = (
        compute_monthly_means(readings, measure)
        .groupBy("station", "month")
        .agg(
            count("*").alias("points"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            regr_sxy("mean", "year").alias("sxy"),
            regr_sxx("mean", "year").alias("sxx"),
        )
    )
    return monthly_stats.groupBy("station").agg(
        F.sum("points").alias("n_months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        when(F.max("points") > 1, F.sum("sxy") / F.sum("sxx")).alias("slope"),
    )


def seasonal_profile_by_latitude(readings: DataFrame, measure: str) -> DataFrame:
    """Return the count and mean per calendar month and 10-degree latitude ``band``.

    Bands are labelled by their southern edge, and the North Pole belongs to band 80. Rows with a
    missing or invalid latitude have a null band.
    """
    parsed_df = parse_numeric_columns(readings, {"latitude": None})
    complete_df = with_periods(
        select_complete_rows(parsed_df, "obs_date", measure, keep=["latitude"])
    )
    band = expr(
        "if(abs(latitude) <= 90, int(least(floor(floor(latitude) / 10) * 10, 80)), NULL)"
    )
    return (
        complete_df.groupBy(band.alias("band"), "month")
        .agg(count("*").alias("n"), avg(measure).alias("mean"))
        .orderBy("band", "month")
    )


def compute_climate_indices(readings: DataFrame) -> DataFrame:
    """Return frost days, wet days, total precipitation and longest dry spell per station and year.

    A day's low is its minimum ``temp_min`` and its precipitation is its maximum ``prcp``. A missing
    day or missing precipitation value ends a dry spell, as does the end of the year.
    """
    complete_df = select_complete_rows(
        readings, "station", "obs_date", keep=["temp_min", "prcp"]
    )
    daily_df = complete_df.groupBy("station", "obs_date").agg(
        F.min("temp_min").alias("low"), F.max("prcp").alias("prcp")
    )
    window = Window.partitionBy("station", "year").orderBy("obs_date")
    epoch_day = unix_date("obs_date")
    is_dry = col("prcp") <= 0
    follows_dry_day = (
        lag(when(is_dry, epoch_day)).over(window).eqNullSafe(epoch_day - 1)
    )
    spells = with_periods(daily_df).withColumn(
        "start", when(~follows_dry_day, epoch_day)
    )
    spell_length = when(is_dry, epoch_day - F.max("start").over(window) + 1).when(
        ~is_dry, 0
    )
    return (
        spells.withColumn("spell", spell_length)
        .groupBy("station", "year")
        .agg(
            count("low").alias("n_low_days"),
            count_if(col("low") < FREEZING_POINT_F).alias("frost_days"),
            count("prcp").alias("n_prcp_days"),
            count_if(~is_dry).alias("wet_days"),
            F.sum("prcp").alias("total_prcp"),
            F.max("spell").alias("longest_dry_spell"),
        )
    )
