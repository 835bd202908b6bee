"""Value distributions per measure: histograms, quantiles, frequent values and comparisons.

Functions that take ``counts`` expect a frequency table from ``operators.tally``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    try_element_at,
)

from skyledger.functions.bins import DEFAULT_BINS, Bins, bin_range
from skyledger.functions.intervals import Interval
from skyledger.operators.selection import with_dates, is_in_interval
from skyledger.operators.tally import distinct_values, tally
from skyledger.plans.literals import create_literal_df
from skyledger.plans.ordering import with_running_totals
from skyledger.schema import MEASURES


def histogram(
    counts: DataFrame, keys: Sequence[str] = (), bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count each measure's values in equal-width bins between its minimum and maximum.

    With calendar ``keys`` there is one histogram per period, all sharing the measure's bin edges.
    Empty bins are kept; a group without values produces no rows.
    """
    non_null_df = counts.filter(col("value").isNotNull())
    ranges = non_null_df.groupBy("measure").agg(bin_range("value").alias("range"))
    joined_df = non_null_df.join(
        broadcast(ranges.select("measure", "range.*")), "measure"
    )
    bin_spec = Bins(col("lo"), col("hi"), bins)
    group_cols = ["measure", *keys, "lo", "hi"]
    grouped = joined_df.groupBy(
        *group_cols, bin_spec.index_of(col("value")).alias("filled")
    )
    # There are at most bins x measures x periods rows, so one task can add empty bins and sort.
    bin_counts = grouped.agg(F.sum("n").alias("n")).repartition(1)
    count_maps = bin_counts.groupBy(*group_cols).agg(
        expr("map_from_entries(collect_list((filled, n))) filled")
    )
    all_bins = count_maps.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.select(
        "measure",
        *keys,
        "bin",
        bin_spec.lower_edge(col("bin")).alias("bin_lo"),
        bin_spec.upper_edge(col("bin")).alias("bin_hi"),
        coalesce(try_element_at("filled", "bin"), lit(0)).alias("n"),
    ).sortWithinPartitions("measure", *keys, "bin")


def compute_quantiles(
    counts: DataFrame, percents: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the nearest-rank percentile ``value`` for each ``percent``, per measure and period.

    Percent 0 is the minimum. Looking up ranks in the frequency table is exact, costs less than
    adding every value to a sketch, and avoids merging all the sketches in a single task.
    """
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie from 0 to 100, not {percents}")
    cumulative_counts = with_running_totals(
        distinct_values(counts, keys), ["measure", *keys], "value", ["n"]
    )
    target_rank = expr("greatest((percent * total_n + 99) DIV 100, 1)")
    return (
        cumulative_counts.withColumn("percent", explode(lit(list(percents))))
        .filter(target_rank.between(col("running_n") - col("n") + 1, col("running_n")))
        .select("measure", *keys, "percent", col("total_n").alias("n"), "value")
    )


def find_frequent_values(counts: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return values whose ``occurrences`` are at least ``min_percent`` of their measure's ``n``."""
    value_counts = distinct_values(counts).withColumnRenamed("n", "occurrences")
    totals = value_counts.groupBy("measure").agg(F.sum("occurrences").alias("n"))
    return (
        value_counts.join(broadcast(totals), "measure")
        .filter(col("occurrences") * 100 >= col("n") * min_percent)
        .select("measure", "value", "n", "occurrences")
    )


def compare_intervals(
    observations: DataFrame,
    early: Interval,
    late: Interval,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return each measure's count and mean in two intervals, and its distribution shift.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic, or null if a sample is empty.
    """
    interval_flags = {
        "in_early": is_in_interval(early),
        "in_late": is_in_interval(late),
    }
    counts = (
        tally(
            with_dates(observations).withColumns(interval_flags),
            measures,
            list(interval_flags),
        )
        .filter("value IS NOT NULL AND (in_early OR in_late)")
        .groupBy("measure", "value")
        .agg(
            expr("sum(if(in_early, n, 0)) AS early"),
            expr("sum(if(in_late, n, 0)) AS late"),
        )
    )
    cdf_diff = (
        "try_divide(running_early, total_early) - try_divide(running_late, total_late)"
    )
    comparison_df = (
        with_running_totals(counts, ["measure"], "value", ["early", "late"])
        .groupBy("measure")
        .agg(
            F.sum("early").alias("n_early"),
            F.sum("late").alias("n_late"),
            expr("try_divide(sum(value * early), sum(early)) AS mean_early"),
            expr("try_divide(sum(value * late), sum(late)) AS mean_late"),
            expr(f"max(abs({cdf_diff})) AS distance"),
        )
    )
    measures_df = create_literal_df(
        observations.sparkSession, [(m,) for m in measures], "measure string"
    )
    return measures_df.join(broadcast(comparison_df), "measure", "left").fillna(
        0, ["n_early", "n_late"]
    )
