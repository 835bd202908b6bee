"""Descriptive statistics and mean series, overall or by calendar period.

All rows are weighted equally, including duplicates. Rows with null dates form a separate period
with null keys, and empty periods are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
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
    struct,
    when,
)

from skyledger.functions.intervals import Interval
from skyledger.functions.statistics import sample_stddev
from skyledger.operators.moments import (
    moments_from_value_counts,
    moments_from_values,
    statistics_from_moments,
)
from skyledger.operators.selection import (
    period_keys,
    to_readings,
    with_dates,
    with_periods,
    is_in_interval,
)
from skyledger.operators.tally import tally
from skyledger.plans.literals import create_literal_df
from skyledger.plans.ordering import sort_by_period
from skyledger.schema import MEASURES


def describe_groups(
    readings: DataFrame, measure: str, keys: Sequence[str]
) -> DataFrame:
    """Compute a measure's seven summary statistics per ``keys``. Supports streaming input."""
    values = readings.select(*keys, col(measure).alias("value"))
    return statistics_from_moments(moments_from_values(values, keys), keys)


def describe(readings: DataFrame, measure: str, by: str = "all") -> DataFrame:
    """Compute a measure's seven summary statistics per period, in calendar order."""
    keys = period_keys(by)
    if not keys:
        return describe_groups(readings, measure, keys)
    return sort_by_period(describe_groups(with_periods(readings), measure, keys), *keys)


def describe_measures(
    observations: DataFrame, by: str = "all", measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the seven summary statistics per measure and period in a single scan."""
    keys = ["measure", *period_keys(by)]
    moments = moments_from_value_counts(
        _count_values_by_period(observations, by, measures), keys
    )
    return sort_by_period(statistics_from_moments(moments, keys), *keys)


def compute_mean_series(
    observations: DataFrame, by: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each measure's ``mean`` per period, e.g. a yearly series or a seasonal profile."""
    keys = period_keys(by)
    readings = with_periods(to_readings(observations.select("obs_date", *measures)))
    structs_sql = ", ".join(
        f"named_struct('measure', '{name}', 'mean', avg({name}))" for name in measures
    )
    means = readings.groupBy(*keys).agg(expr(f"array({structs_sql}) AS means"))
    series = means.select(*keys, inline("means")).select("measure", *keys, "mean")
    return sort_by_period(series, "measure", *keys)


def column_mean(readings: DataFrame, measure: str) -> DataFrame:
    """Return one row with a measure's ``mean``."""
    return readings.agg(avg(measure).alias("mean"))


def column_stddev(readings: DataFrame, measure: str) -> DataFrame:
    """Return one row with a measure's sample standard deviation, ``stddev``."""
    return readings.agg(sample_stddev(measure).alias("stddev"))


def value_range(readings: DataFrame, measure: str) -> DataFrame:
    """Return one row with a measure's ``min`` and ``max``."""
    return readings.agg(F.min(measure).alias("min"), F.max(measure).alias("max"))


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the total row count, ``n``, including rows with nulls."""
    return df.agg(count("*").alias("n"))


def summarise_stages(
    readings: DataFrame, measure: str, selections: Sequence[Interval | None]
) -> DataFrame:
    """Compute row count, mean, stddev, min and max per selection (``stage``) in a single scan."""
    stages = []
    for stage, selection in enumerate(selections, start=1):
        value = when(is_in_interval(selection), col(measure))
        stages.append(
            struct(
                lit(stage).alias("stage"),
                count_if(is_in_interval(selection)).alias("n_rows"),
                avg(value).alias("mean"),
                sample_stddev(value).alias("stddev"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
            )
        )
    return readings.agg(array(*stages).alias("stages")).select(inline("stages"))


def _count_values_by_period(
    observations: DataFrame, by: str, measures: Sequence[str]
) -> DataFrame:
    if keys := period_keys(by):
        return tally(with_periods(with_dates(observations)), measures, keys)
    # Add zero counts so the overall summary has a row for every measure, even on empty input.
    zero_counts = [(name, None, 0) for name in measures]
    zero_counts_df = create_literal_df(
        observations.sparkSession, zero_counts, "measure string, value double, n bigint"
    )
    return tally(observations, measures).unionByName(zero_counts_df.coalesce(1))
