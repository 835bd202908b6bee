"""Validate raw reports and deduplicate them to one row per station and day."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    size,
    sort_array,
    when,
    year,
)

from skyledger.plans.lookup import LookupTable
from skyledger.plans.ordering import with_positions
from skyledger.plans.reuse import materialize
from skyledger.schema import MEASURES, STATION_DAY_KEYS
from skyledger.sources.observations import repartition_by_year

# Each rule lists measures that must be in non-decreasing order on any given day.
ORDERING_RULES = {
    "temperatures_out_of_order": ("temp_min", "temp_mean", "temp_max"),
    "winds_out_of_order": ("wdsp", "mxspd", "gust"),
}

# Station-days with more rows than this use a distributed sort instead of collect_set.
MAX_GATHERED_ROWS = 50_000


def with_rule_violations(readings: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the ``ORDERING_RULES`` that each row violates."""
    violations = [
        when(_is_out_of_order(measures), rule)
        for rule, measures in ORDERING_RULES.items()
    ]
    return readings.withColumn("faults", array_compact(array(violations)))


def merge_reports(checked: DataFrame, tasks: int | None = None) -> DataFrame:
    """Merge reports into one row per station-day, using the median of distinct values per measure.

    ``checked`` is the output of ``with_rule_violations``; every row must have a station and a date.
    If a row violates a rule, its values for that rule's measures are ignored. Duplicate rows do not
    affect the medians. The result also includes the counts ``n_rows`` and ``n_faulty``.

    ``tasks`` optionally sets the merge parallelism. The output is partitioned by year for writing.
    """
    cleaned_df = checked.withColumns(
        {
            measure: when(~array_contains("faults", rule), col(measure))
            for rule, measures in ORDERING_RULES.items()
            for measure in measures
        }
    ).withColumn("is_faulty", size("faults") > 0)
    count_aggs = [count("*").alias("n_rows"), count_if("is_faulty").alias("n_faulty")]
    group_sizes = cleaned_df.groupBy(*STATION_DAY_KEYS).agg(*count_aggs)
    skewed_keys = LookupTable(
        group_sizes.filter(col("n_rows") > MAX_GATHERED_ROWS), STATION_DAY_KEYS
    )

    # A day's value sets are larger than its input rows, so collect them after the shuffle.
    year_column = {"year": year("obs_date")}
    partitioned_df = repartition_by_year(
        skewed_keys.join(cleaned_df, "left_anti").withColumns(year_column),
        STATION_DAY_KEYS,
        tasks,
    )
    value_aggs = [sort_array(collect_set(name)).alias(name) for name in MEASURES]
    aggregated_df = (
        partitioned_df.groupBy("year", *STATION_DAY_KEYS)
        .agg(*count_aggs, *value_aggs)
        .drop("year")
    )
    merged_df = aggregated_df.withColumns(
        {name: _array_median(name) for name in MEASURES}
    )
    if skewed_keys.is_empty:
        return merged_df
    medians = _distributed_medians(skewed_keys.join(cleaned_df, "left_semi"))
    skewed_df = skewed_keys.table.join(
        medians, list(STATION_DAY_KEYS), "left"
    ).withColumns(year_column)
    return merged_df.unionByName(repartition_by_year(skewed_df).drop("year"))


def _is_out_of_order(measures: tuple[str, ...]) -> Column:
    return reduce(
        or_, (col(low) > col(high) for low, high in combinations(measures, 2))
    )


def _array_median(array_col: str) -> Column:
    lower, upper = (
        f"get({array_col}, shiftright(size({array_col}) - {offset}, 1))"
        for offset in (1, 0)
    )
    return expr(f"{lower} / 2 + {upper} / 2")


def _distributed_medians(df: DataFrame) -> DataFrame:
    keys = [*STATION_DAY_KEYS, "measure"]
    unpivoted_df = df.unpivot(
        list(STATION_DAY_KEYS), list(MEASURES), "measure", "value"
    )
    distinct_df = materialize(unpivoted_df.dropna().distinct())
    group_sizes = LookupTable(
        distinct_df.groupBy(keys).agg(count("*").alias("n")), keys
    )
    ranked_df = group_sizes.join(with_positions(distinct_df, keys, ["value"]))
    grouped = ranked_df.filter("position IN ((n - 1) DIV 2, n DIV 2)").groupBy(
        *STATION_DAY_KEYS
    )
    return grouped.pivot("measure", list(MEASURES)).agg(avg("value"))
