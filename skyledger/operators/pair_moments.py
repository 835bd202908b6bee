"""Mergeable bivariate moments for fitting a linear regression between any two measures.

Each summary covers the rows where both values are non-null and holds their count, means, centred
sums of squares and cross-products, and ranges. Each task pre-aggregates its partition with NumPy
and Spark merges the results, which is many times faster than exploding each row into 78 pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, nullif, when

from skyledger.plans.chunks import iter_chunks
from skyledger.plans.date_blocks import BLOCK_KEYS, BLOCK_SIZES, day_number
from skyledger.schema import MEASURES

# A task flushes its buffered summaries early once their count exceeds this limit.
MAX_HELD_SUMMARIES = 2_000_000


class _Summaries(NamedTuple):
    """Pair moments stored as parallel arrays, with one summary per index."""

    block_index: np.ndarray
    n: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    syy: np.ndarray
    min_x: np.ndarray
    max_x: np.ndarray
    min_y: np.ndarray
    max_y: np.ndarray


_SCHEMA = "pair int, block_size int, block_index int, n bigint, " + ", ".join(
    f"{name} double" for name in _Summaries._fields[2:]
)


def overall_pair_moments(readings: DataFrame) -> DataFrame:
    """Compute moments over all readings for each ``pair`` present in at least one row."""
    return merge_pair_moments(_compute_partial_moments(readings, lit(0), [1]), ["pair"])


def block_pair_moments(readings: DataFrame) -> DataFrame:
    """Compute moments per ``pair`` and date block; see ``plans.date_blocks``."""
    partial_moments = _compute_partial_moments(
        readings, day_number("obs_date"), BLOCK_SIZES
    )
    return merge_pair_moments(partial_moments, ["pair", *BLOCK_KEYS])


def merge_pair_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial pair moments per ``keys`` by re-centring each on its group means."""
    group_window = Window.partitionBy(*keys)
    n = col("n")
    centred = parts.withColumns(
        {
            f"centre_{axis}": F.sum(n * col(f"mean_{axis}")).over(group_window)
            / F.sum(n).over(group_window)
            for axis in "xy"
        }
    ).selectExpr("*", "mean_x - centre_x AS dx", "mean_y - centre_y AS dy")
    return centred.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.max("centre_x").alias("mean_x"),
        F.max("centre_y").alias("mean_y"),
        expr("sum(sxx + n * dx * dx) AS sxx"),
        expr("sum(sxy + n * dx * dy) AS sxy"),
        expr("sum(syy + n * dy * dy) AS syy"),
        *[F.min(name).alias(name) for name in ("min_x", "min_y")],
        *[F.max(name).alias(name) for name in ("max_x", "max_y")],
    )


def with_pair_id(df: DataFrame, predictor: str, target: str) -> DataFrame:
    """Add the ``pair`` ID for two columns of measure names, or null if either name is unknown.

    Each pair is aggregated once, with the earlier entry of ``MEASURES`` as x. ``swapped`` flags
    rows that use the reverse order.
    """
    x_index, y_index = (
        nullif(array_position(lit(list(MEASURES)), col(name)), lit(0)) - 1
        for name in (predictor, target)
    )
    num_measures = len(MEASURES)
    pair_id = when(x_index > y_index, y_index * num_measures + x_index).otherwise(
        x_index * num_measures + y_index
    )
    return df.withColumns({"pair": pair_id.cast("int"), "swapped": x_index > y_index})


def with_regression_coefficients(moments: DataFrame) -> DataFrame:
    """Add ``intercept``, ``slope`` and ``r2`` to ``with_pair_id`` rows joined to their moments.

    ``n`` is 0 for a valid pair with no matching moments.
    """
    slope_sql = """
        CASE WHEN swapped AND min_y < max_y THEN try_divide(sxy, syy)
             WHEN NOT swapped AND min_x < max_x THEN try_divide(sxy, sxx) END"""
    r2_sql = "if(min_x < max_x AND min_y < max_y, try_divide(sxy, sxx) * try_divide(sxy, syy), NULL)"
    fits = moments.withColumns({"slope": expr(slope_sql), "r2": expr(r2_sql)})
    return fits.withColumns(
        {
            "intercept": expr(
                "if(swapped, mean_x - slope * mean_y, mean_y - slope * mean_x)"
            ),
            "n": expr("if(pair IS NULL, NULL, coalesce(n, 0))"),
            "r2": expr("if(r2 > 1, 1, r2)"),
        }
    )


def _compute_partial_moments(
    readings: DataFrame, day: Column, block_sizes: Sequence[int]
) -> DataFrame:
    projected = readings.select(day.alias("day"), *MEASURES)
    return projected.mapInArrow(
        partial(_summarise_partition, block_sizes=block_sizes), _SCHEMA
    )


def _summarise_partition(
    batches: Iterable[pa.RecordBatch], block_sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, _Summaries] = {}
    for chunk in iter_chunks(batches):
        for pair_id, daily in _daily_summaries(chunk):
            buffer[pair_id] = (
                _merge_summaries([buffer[pair_id], daily])
                if pair_id in buffer
                else daily
            )
        if sum(len(daily.n) for daily in buffer.values()) > MAX_HELD_SUMMARIES:
            yield from _block_batches(buffer, block_sizes)
            buffer = {}
    yield from _block_batches(buffer, block_sizes)


def _daily_summaries(chunk: pa.Table) -> Iterator[tuple[int, _Summaries]]:
    days, *values = (column.to_numpy() for column in chunk.sort_by("day").columns)
    valid_masks = [~np.isnan(column) for column in values]
    for x_index, y_index in combinations_with_replacement(range(len(values)), 2):
        valid_indices = np.flatnonzero(valid_masks[x_index] & valid_masks[y_index])
        if len(valid_indices):
            x = values[x_index][valid_indices]
            y = values[y_index][valid_indices]
            row_summaries = _Summaries(
                days[valid_indices],
                np.ones(len(valid_indices)),
                x,
                y,
                0,
                0,
                0,
                x,
                x,
                y,
                y,
            )
            yield x_index * len(values) + y_index, _merge_adjacent_summaries(
                row_summaries
            )


def _merge_summaries(parts: Sequence[_Summaries]) -> _Summaries:
    concatenated = _Summaries(*map(np.concatenate, zip(*parts)))
    sort_indices = np.argsort(concatenated.block_index, kind="stable")
    return _merge_adjacent_summaries(
        _Summaries(*(column[sort_indices] for column in concatenated))
    )


def _merge_adjacent_summaries(parts: _Summaries) -> _Summaries:
    """Merge consecutive summaries that share a block index."""
    starts = np.flatnonzero(np.diff(parts.block_index, prepend=-1))
    lengths = np.diff(starts, append=len(parts.block_index))
    sum_by_block = partial(np.add.reduceat, indices=starts)
    n = sum_by_block(parts.n)
    mean_x = sum_by_block(parts.n * parts.mean_x) / n
    mean_y = sum_by_block(parts.n * parts.mean_y) / n
    dx = parts.mean_x - mean_x.repeat(lengths)
    dy = parts.mean_y - mean_y.repeat(lengths)
    return _Summaries(
        parts.block_index[starts],
        n,
        mean_x,
        mean_y,
        sum_by_block(parts.sxx + parts.n * dx * dx),
        sum_by_block(parts.sxy + parts.n * dx * dy),
        sum_by_block(parts.syy + parts.n * dy * dy),
        np.minimum.reduceat(parts.min_x, starts),
        np.maximum.reduceat(parts.max_x, starts),
        np.minimum.reduceat(parts.min_y, starts),
        np.maximum.reduceat(parts.max_y, starts),
    )


def _block_batches(
    summaries_by_pair: dict[int, _Summaries], block_sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for pair_id, daily in summaries_by_pair.items():
        for block_size in block_sizes:
            blocks = _merge_adjacent_summaries(
                daily._replace(block_index=daily.block_index // block_size)
            )
            key_values = {"pair": pair_id, "block_size": block_size}
            key_columns = {
                name: np.full(len(blocks.n), v, np.int32)
                for name, v in key_values.items()
            }
            yield pa.record_batch(
                key_columns | blocks._replace(n=blocks.n.astype(np.int64))._asdict()
            )
