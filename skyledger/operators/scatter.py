"""Data preparation for scatter plots and quantile-quantile (Q-Q) plots of two measures.

All functions use only the rows where both values are non-null, aliased as ``x`` and ``y``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from skyledger.functions.bins import DEFAULT_BINS, Bins, bin_range
from skyledger.operators.distribution import compute_quantiles
from skyledger.operators.ranking import sort_columns
from skyledger.operators.selection import select_complete_pairs
from skyledger.operators.tally import tally
from skyledger.plans.reuse import pushdown_barrier, materialize


def scatter_points(readings: DataFrame, x: str, y: str) -> DataFrame:
    """Return each distinct (x, y) pair with its row count ``n``."""
    return (
        select_complete_pairs(readings, x, y)
        .groupBy("x", "y")
        .agg(count("*").alias("n"))
    )


def scatter_density(
    readings: DataFrame, x: str, y: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the non-empty cells of a ``bins`` by ``bins`` 2D histogram, with their lower edges."""
    points = pushdown_barrier(scatter_points(readings, x, y))
    ranges = points.agg(struct(bin_range("x").alias("x"), bin_range("y").alias("y")))
    points_with_range = pushdown_barrier(points.withColumn("range", ranges.scalar()))
    x_bins = Bins(col("range.x.lo"), col("range.x.hi"), bins)
    y_bins = Bins(col("range.y.lo"), col("range.y.hi"), bins)
    binned_points = points_with_range.withColumns(
        {"x_bin": x_bins.index_of(col("x")), "y_bin": y_bins.index_of(col("y"))}
    )
    return binned_points.groupBy(
        "x_bin",
        "y_bin",
        x_bins.lower_edge(col("x_bin")).alias("x_lo"),
        y_bins.lower_edge(col("y_bin")).alias("y_lo"),
    ).agg(F.sum("n").alias("n"))


def rank_pairs(readings: DataFrame, x: str, y: str) -> DataFrame:
    """Sort x and y independently and pair their values by rank ``pos``."""
    return sort_columns(select_complete_pairs(readings, x, y), ["x", "y"])


def percentile_pairs(readings: DataFrame, x: str, y: str) -> DataFrame:
    """Return the ``n`` pairs of ``rank_pairs`` downsampled to one per integer ``percent``, 0 to 100."""
    value_counts = tally(select_complete_pairs(readings, x, y), ["x", "y"])
    by_percent = compute_quantiles(value_counts, range(101)).groupBy("percent", "n")
    return by_percent.pivot("measure", ["x", "y"]).max("value").orderBy("percent")


def sample_pairs(
    readings: DataFrame,
    x: str,
    y: str,
    row_id: str,
    size: int = 10_000,
    keep: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` pairs uniformly without replacement, or return all pairs if there are fewer.

    Uses bottom-k sampling on a hash of ``row_id``, which must be unique even across duplicate rows.
    The sample is therefore deterministic regardless of partitioning or task retries. Only rows
    that hash below a threshold are parsed and sorted. The threshold initially admits a few times
    ``size`` rows and is raised until they include enough complete pairs.
    """
    hashed = readings.withColumn("ticket", xxhash64(lit(seed), row_id) / 2.0**64 + 0.5)
    threshold = 3 * size / max(readings.count(), 1)
    while True:
        below_threshold = hashed.filter(col("ticket") <= threshold)
        candidates = materialize(
            select_complete_pairs(below_threshold, x, y, [*keep, "ticket"])
        )
        if threshold >= 1 or candidates.count() >= size:
            return candidates.orderBy("ticket").limit(size).drop("ticket")
        threshold *= 10
