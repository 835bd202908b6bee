"""Sigma clipping: means and standard deviations after iterative outlier removal."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
)

from skyledger.operators.moments import (
    moments_from_value_counts,
    statistics_from_moments,
)
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize

# Keep values this close to the threshold, so that rounding errors never cause a removal.
CLIP_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    max_local_rows: int = 100_000,
) -> DataFrame:
    """Return the input count ``n`` and the clipped ``n_kept, mean, stddev``, grouped by ``keys``.

    Each pass removes every ``value`` more than ``sigmas`` sample standard deviations from the mean
    of the remaining values, until a pass removes nothing. Keys and values must not be null.

    Group sizes are computed first. Groups of up to ``max_local_rows`` are shuffled once and clipped
    within a single task. Larger groups stay distributed and need one aggregation per pass.
    """
    if sigmas < 1:
        raise ValueError(
            "a limit below one standard deviation could remove every value"
        )
    keys = list(keys)
    group_sizes = df.groupBy(*keys).agg(count("*").alias("n"))
    large_groups = materialize(group_sizes.filter(col("n") > max_local_rows))
    if large_groups.isEmpty():
        return _clip_locally(df, keys, sigmas)
    large_group_lookup = LookupTable(large_groups, keys)
    small_group_stats = _clip_locally(
        large_group_lookup.join(df, "left_anti"), keys, sigmas
    )
    large_group_stats = _clip_distributed(
        large_group_lookup.join(df, "left_semi"), keys, sigmas
    )
    return small_group_stats.unionByName(large_group_stats.join(large_groups, keys))


def _clip_distributed(df: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    remaining_df = materialize(df.groupBy(*keys, "value").agg(count("*").alias("n")))
    threshold = sigmas * coalesce("stddev", lit(0.0)) + CLIP_TOLERANCE
    has_outlier = (
        greatest(col("max") - col("mean"), col("mean") - col("min")) > threshold
    )
    converged_dfs = []
    while True:
        group_stats = materialize(
            statistics_from_moments(moments_from_value_counts(remaining_df, keys), keys)
        )
        converged_dfs.append(group_stats.filter(~has_outlier))
        unconverged_df = group_stats.filter(has_outlier).select(*keys, "mean", "stddev")
        if unconverged_df.isEmpty():
            result = reduce(DataFrame.unionByName, converged_dfs)
            return result.select(*keys, col("n").alias("n_kept"), "mean", "stddev")
        joined_df = LookupTable(unconverged_df, keys).join(remaining_df, "inner")
        inliers = joined_df.filter(expr("abs(value - mean)") <= threshold)
        remaining_df = materialize(inliers.select(remaining_df.columns))


def _clip_locally(df: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    groups = df.groupBy(*keys).agg(collect_list("value").alias("values"))
    key_ddl = df.select(*keys).schema.toDDL()
    schema = f"{key_ddl}, n bigint, n_kept bigint, mean double, stddev double"
    return groups.mapInArrow(partial(_clip_batches, sigmas=sigmas), schema)


def _clip_batches(
    batches: Iterable[pa.RecordBatch], sigmas: float
) -> Iterator[pa.RecordBatch]:
    """Clip all groups in a batch at once, using flat arrays of values and group indices."""
    for batch in batches:
        group_sizes = batch["values"].value_lengths().to_numpy().astype(np.int64)
        values = batch["values"].flatten().to_numpy()
        group_idx = np.arange(len(batch)).repeat(group_sizes)
        while True:
            n_kept = np.bincount(group_idx)
            mean = np.bincount(group_idx, values) / n_kept
            deviation = np.abs(values - mean[group_idx])
            stddev = np.sqrt(
                np.bincount(group_idx, deviation**2) / np.maximum(n_kept - 1, 1)
            )
            is_outlier = deviation > sigmas * stddev[group_idx] + CLIP_TOLERANCE
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            group_idx = group_idx[~is_outlier]
        keys = batch.drop_columns("values")
        yield pa.record_batch(
            [
                *keys.columns,
                group_sizes,
                n_kept,
                mean,
                pa.array(stddev, mask=n_kept < 2),
            ],
            names=[*keys.column_names, "n", "n_kept", "mean", "stddev"],
        )
