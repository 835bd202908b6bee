"""Mergeable central moments of a single measure, used to derive the seven summary statistics.

Each summary holds ``n, mean, min, max`` and ``m2, m3, m4``, the sums of powers of deviations from
its mean. Raw power sums would be simpler to merge but are numerically unstable: for pressures near
1,000 hPa, catastrophic cancellation in the fourth powers makes the kurtosis unusable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    try_divide,
)

from skyledger.schema import MEASURES

# Spark's built-in skewness fails the job if the cubed variance underflows, which only happens for
# values below this threshold. They bypass the built-in and are included via raw power sums instead.
_IS_NEAR_ZERO_SQL = "value != 0 AND abs(value) < 1e-30D"


def moments_from_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the moments of ``value`` per ``keys`` in a single aggregation. Supports streaming."""
    split_values = values.selectExpr(
        *keys,
        "value",
        f"if({_IS_NEAR_ZERO_SQL}, NULL, value) AS usual",
        f"if({_IS_NEAR_ZERO_SQL}, value, NULL) AS tiny",
    )
    aggregates = split_values.groupBy(*keys).agg(
        expr(
            """named_struct(
            'n', count(value), 'mean', avg(value), 'min', min(value), 'max', max(value),
            'u', count(usual), 'v', nvl(var_pop(usual), 0),
            'skew', nvl(skewness(usual), 0), 'kurt', nvl(kurtosis(usual), 0) + 3,
            't1', nvl(sum(tiny), 0), 't2', nvl(sum(pow(tiny, 2)), 0),
            't3', nvl(sum(pow(tiny, 3)), 0), 't4', nvl(sum(pow(tiny, 4)), 0)) AS sums"""
        )
    )
    # Re-centre on the combined mean: regular values by d from their mean, near-zero ones by e from 0.
    offset_exprs = [
        "nvl(try_divide((sums.n - sums.u) * sums.mean - sums.t1, sums.u), 0) AS d",
        "-sums.mean AS e",
    ]
    return aggregates.selectExpr(*keys, "sums.*", *offset_exprs).selectExpr(
        *keys,
        "n",
        "mean",
        "min",
        "max",
        "if(min < max, u * (v + d * d) + t2 + e * (2 * t1 + e * (n - u)), 0) AS m2",
        """if(min < max, u * (skew * pow(v, 1.5) + d * (3 * v + d * d))
            + t3 + e * (3 * t2 + e * (3 * t1 + e * (n - u))), 0) AS m3""",
        """if(min < max, u * (kurt * v * v + d * (4 * skew * pow(v, 1.5) + d * (6 * v + d * d)))
            + t4 + e * (4 * t3 + e * (6 * t2 + e * (4 * t1 + e * (n - u)))), 0) AS m4""",
    )


def moments_from_readings(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute moments grouped by ``measure`` and ``keys``."""
    values = readings.select(
        *keys, posexplode(array(*measures)).alias("measure", "value")
    )
    measure_name = lit(list(measures))[col("measure")]
    return moments_from_values(values, ["measure", *keys]).withColumn(
        "measure", measure_name
    )


def moments_from_value_counts(
    value_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute moments per ``keys`` from a frequency table of ``value`` and ``n``.

    Group means are broadcast, so ``keys`` must be low-cardinality: measures and calendar periods.
    """
    weighted_values = value_counts.selectExpr(
        *keys,
        f"struct({', '.join(keys)}) AS group",
        "value",
        "if(isnull(value), 0, n) AS n",
    )
    means = weighted_values.groupBy("group").agg(
        expr("try_divide(sum(value * n), sum(n)) AS mean")
    )
    centred = weighted_values.join(broadcast(means), "group").selectExpr(
        "*", "value - mean AS d"
    )
    agg_exprs = ["sum(n) n", "max(mean) mean", "min(value) min", "max(value) max"]
    agg_exprs += [f"nvl(sum(n{' * d' * power}), 0) m{power}" for power in (2, 3, 4)]
    return centred.groupBy(*keys).agg(*map(expr, agg_exprs))


def merge_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments per ``keys`` by re-centring each on its group mean.

    Each group is processed by a single task, so ``parts`` should be pre-aggregated by day, month
    or partition rather than contain individual rows.
    """
    group_window = Window.partitionBy(*keys)
    group_mean = try_divide(
        F.sum(col("n") * col("mean")).over(group_window), F.sum("n").over(group_window)
    )
    centred = parts.withColumn("centre", group_mean).withColumn(
        "d", expr("mean - centre")
    )
    return centred.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.max("centre").alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        expr("sum(m2 + n * d * d) AS m2"),
        expr("sum(m3 + 3 * m2 * d + n * d * d * d) AS m3"),
        expr("sum(m4 + 4 * m3 * d + 6 * m2 * d * d + n * d * d * d * d) AS m4"),
    )


def statistics_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and the seven summary statistics for each row of moments."""
    return moments.selectExpr(
        *keys,
        "n",
        "mean",
        "min",
        "max",
        "if(min < max, try_divide(m3 / n, pow(m2 / n, 1.5)), NULL) AS skewness",
        "if(min < max, try_divide(m4 / n, pow(m2 / n, 2)) - 3, NULL) AS kurtosis",
        "CASE WHEN min < max THEN sqrt(m2 / (n - 1)) WHEN n > 1 THEN 0 END AS stddev",
    )
