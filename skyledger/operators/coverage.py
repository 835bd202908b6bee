"""Data coverage metrics for the stations and days underlying the statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    trunc,
    xxhash64,
)

from skyledger.operators.selection import select_complete_rows, with_periods
from skyledger.schema import MEASURES

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def station_coverage(dated_df: DataFrame) -> DataFrame:
    """Return each station's row count, distinct days, first and last date, and longest gap in days.

    Each station-month is shuffled as a single bitmask of days rather than as one row per day.
    """
    monthly_masks = (
        dated_df.filter(col("station").isNotNull())
        .groupBy("station", trunc("obs_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            expr("bit_or(shiftleft(1L, day(obs_date) - 1)) AS mask"),
        )
    )
    # The mask's binary string runs from the last reported day back to the first of the month.
    spans = monthly_masks.withColumn(
        "span", expr("trim(TRAILING '0' FROM bin(mask))")
    ).withColumns(
        {
            "first_date": expr("date_add(month, length(bin(mask)) - length(span))"),
            "last_date": expr("date_add(month, length(bin(mask)) - 1)"),
            "gap_within": expr("length(array_max(split(span, '1')))"),
        }
    )
    prev_last_date = lag("last_date").over(
        Window.partitionBy("station").orderBy("month")
    )
    gaps = spans.withColumn("gap_before", datediff("first_date", prev_last_date) - 1)
    return gaps.groupBy("station").agg(
        F.sum("n_rows").alias("n_rows"),
        coalesce(F.sum(bit_count("mask")), lit(0)).alias("n_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max(greatest("gap_within", "gap_before")).alias("longest_gap"),
    )


def estimate_station_counts(dated_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and station-days per month, per year and overall.

    HyperLogLog sketches are built per month, then merged for the yearly and overall estimates.
    """
    complete_df = with_periods(select_complete_rows(dated_df, "station", "obs_date"))
    monthly_sketches = complete_df.groupBy("year", "month").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("station"), HLL_LG_CONFIG_K).alias("stations"),
        hll_sketch_agg(xxhash64("station", "obs_date"), HLL_LG_CONFIG_K).alias(
            "station_days"
        ),
    )
    return monthly_sketches.rollup("year", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_cardinality(hll_union_agg("stations")).alias("n_stations"),
        _estimate_cardinality(hll_union_agg("station_days")).alias("n_station_days"),
    )


def compute_sensor_coverage(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count rows (``n_rows``) and non-null values (``n_values``) per station and ``measure``."""
    counts = (
        readings.filter(col("station").isNotNull())
        .groupBy("station")
        .agg(
            count("*").alias("n_rows"), *[count(name).alias(name) for name in measures]
        )
    )
    unpivoted_df = counts.unpivot(
        ["station", "n_rows"], list(measures), "measure", "n_values"
    )
    return unpivoted_df.select("station", "measure", "n_rows", "n_values")


def summarise_year_table(year_table: DataFrame, measure: str) -> DataFrame:
    """Return each year's file count, row count and date range, and a measure's count and mean."""
    return year_table.groupBy("year").agg(
        count_distinct("url").alias("n_files"),
        count("*").alias("n_rows"),
        count(measure).alias("n"),
        avg(measure).alias("mean"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # A sketch built by a single task uses an estimator that depends on row order. A union with
    # itself forces the order-independent estimator, which depends only on the values seen.
    return hll_sketch_estimate(hll_union(sketch, sketch))
