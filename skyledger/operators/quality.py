"""Data quality checks for observations: invalid cells, duplicate station-days and anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    regr_count,
    struct,
    trim,
    unix_date,
    when,
)

from skyledger.functions.statistics import sample_stddev
from skyledger.operators.climate import select_station_values
from skyledger.operators.selection import (
    select_complete_rows,
    period_keys,
    with_dates,
    with_periods,
)
from skyledger.operators.tally import count_cell_values
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import checkpoint_bounded_partitions, materialize
from skyledger.schema import MEASURES
from skyledger.session import overridden

# (lower, upper) measure pairs, where lower must not exceed upper on the same day.
ORDERED_MEASURES = (
    ("temp_min", "temp_mean"),
    ("temp_mean", "temp_max"),
    ("dewp", "temp_mean"),
    ("wdsp", "mxspd"),
    ("mxspd", "gust"),
)


def profile_cell_quality(
    observations: DataFrame, by: str = "year", measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count blank, unparsable, missing-value sentinel and valid cells per measure and period."""
    keys = period_keys(by)
    cell_counts = count_cell_values(
        with_periods(with_dates(observations)), measures, keys
    )
    category = (
        when(col("is_code"), "coded")
        .when(col("number").isNotNull(), "valid")
        .when(trim("cell") != "", "unparsable")
        .otherwise("blank")
    )
    count_exprs = [
        expr(f"sum(if(kind = '{name}', n, 0)) AS n_{name}")
        for name in ("blank", "unparsable", "coded", "valid")
    ]
    return (
        cell_counts.withColumn("kind", category)
        .groupBy("measure", *keys)
        .agg(*count_exprs)
    )


def station_day_duplicates(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Find station-days with multiple rows; ``n_versions`` is 1 if their values are identical.

    The grouping key is nearly unique, so a task's aggregation state grows with its input rows.
    Partitions are therefore sized by row count, both before and after the shuffles.
    """
    spark = readings.sparkSession
    station_day_keys = ["station", "obs_date"]
    checkpointed = checkpoint_bounded_partitions(
        select_complete_rows(readings, *station_day_keys, keep=measures)
    )
    versions = checkpointed.groupBy(*station_day_keys, *measures).count()
    duplicates = (
        versions.groupBy(*station_day_keys)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )
    num_partitions = max(
        len(checkpointed.inputFiles()), spark.sparkContext.defaultParallelism
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        return materialize(duplicates)


def find_seasonal_outliers(
    readings: DataFrame, measure: str, z_threshold: float = 3.0
) -> DataFrame:
    """Find rows whose absolute z-score (``z``) per station and month exceeds ``z_threshold``.

    The mean and standard deviation are computed across all years and include the row itself.
    """
    station_month_keys = ["station", "month"]
    values = select_station_values(readings, measure)
    monthly_stats = (
        values.groupBy(*station_month_keys)
        .agg(avg("value").alias("mean"), sample_stddev("value").alias("stddev"))
        .filter("stddev > 0")
    )
    joined = LookupTable(monthly_stats, station_month_keys).join(values, "inner")
    scored = joined.selectExpr(
        "station", "obs_date", "value", "(value - mean) / stddev AS z"
    )
    return scored.filter(F.abs("z") > z_threshold)


def count_ordering_violations(readings: DataFrame, by: str = "year") -> DataFrame:
    """Count rows with both values, and those out of order, per period and ``ORDERED_MEASURES`` pair."""
    keys = period_keys(by)
    checks = [
        struct(
            lit(lower).alias("lower"),
            lit(upper).alias("upper"),
            regr_count(lower, upper).alias("n_checked"),
            count_if(col(lower) > col(upper)).alias("n_violations"),
        )
        for lower, upper in ORDERED_MEASURES
    ]
    checks_by_period = (
        with_periods(readings).groupBy(*keys).agg(array(*checks).alias("checks"))
    )
    return checks_by_period.select(*keys, inline("checks"))


def find_constant_runs(
    readings: DataFrame, measure: str, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days where a station's ``value`` is constant.

    A day with no value, or with conflicting values, ends a run.
    """
    daily_values = (
        select_station_values(readings, measure)
        .groupBy("station", "obs_date")
        .agg(F.min("value").alias("value"), F.max("value").alias("highest"))
        .filter("value = highest")
    )
    # Gaps and islands: for a given station and value, date minus row number identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("station", "value").orderBy("obs_date")
    )
    return (
        daily_values.withColumn("run", unix_date("obs_date") - row_number)
        .groupBy("station", "value", "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("n_days"),
        )
        .filter(col("n_days") >= min_days)
        .select("station", "first_date", "last_date", "n_days", "value")
    )
