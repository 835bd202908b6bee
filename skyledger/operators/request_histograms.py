"""Batch computation of histograms for a table of requests, each with its own bin edges.

Values are counted and sorted within each date block (``plans.date_blocks``). A binary search then
finds the number of values in the block below each requested bin edge. This avoids exploding the
edges into rows and scanning all of a block's values for each request.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.bins import DEFAULT_BINS, Bins, bin_range
from skyledger.operators.requests import parse_requests
from skyledger.operators.selection import with_dates
from skyledger.operators.tally import distinct_values, tally
from skyledger.plans.date_blocks import (
    BLOCK_KEYS,
    RANGE_KEYS,
    day_number,
    explode_to_blocks,
    split_ranges_into_tiles,
    with_day_range,
)
from skyledger.plans.lookup import LookupTable
from skyledger.plans.ordering import with_running_totals
from skyledger.plans.reuse import materialize
from skyledger.schema import MEASURES

# Blocks exceeding these limits are salted into parts; each value part joins with each tile part.
VALUES_PER_PART = 100_000
TILES_PER_PART = 20_000

_MEASURE_BLOCK_KEYS = ["measure", *BLOCK_KEYS]
_MEASURE_RANGE_KEYS = ["measure", *RANGE_KEYS]


def compute_request_histograms(
    requests: DataFrame, observations: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute each request's histogram of ``measure_name`` over ``interval_text``, one row per bin.

    A request with no values gets one row with a null bin; ``n`` is 0 if the request is ``valid``.
    """
    request_ranges = materialize(
        with_day_range(parse_requests(requests)).select(
            "interval_id", *_MEASURE_RANGE_KEYS
        )
    )
    tiles = split_ranges_into_tiles(
        request_ranges.select(_MEASURE_RANGE_KEYS).distinct()
    )
    required_blocks = LookupTable(
        tiles.select(_MEASURE_BLOCK_KEYS).distinct(), _MEASURE_BLOCK_KEYS
    )
    value_counts = materialize(_count_block_values(observations, required_blocks))

    block_stats = value_counts.groupBy(_MEASURE_BLOCK_KEYS).agg(
        array(F.min("value"), F.max("value")).alias("ends"),
        _num_parts(VALUES_PER_PART).alias("value_parts"),
    )
    tiles = LookupTable(block_stats, _MEASURE_BLOCK_KEYS).join(tiles, "inner")
    extremes_by_range = tiles.select(
        *_MEASURE_RANGE_KEYS, explode("ends").alias("value")
    ).groupBy(_MEASURE_RANGE_KEYS)
    bin_ranges = extremes_by_range.agg(bin_range("value").alias("span")).select(
        *_MEASURE_RANGE_KEYS, "span.*"
    )
    tiles = materialize(
        LookupTable(bin_ranges, _MEASURE_RANGE_KEYS).join(tiles.drop("ends"))
    )

    bin_spec = Bins(col("lo"), col("hi"), bins)
    bin_totals = [expr(f"sum(counts[{index}])") for index in range(bins)]
    counts_by_range = _tile_histograms(value_counts, tiles, bins).groupBy(
        *_MEASURE_RANGE_KEYS, "lo", "hi"
    )
    histograms = LookupTable(
        counts_by_range.agg(array(bin_totals).alias("counts")), _MEASURE_RANGE_KEYS
    ).join(request_ranges)
    is_valid = col("measure").isNotNull()
    return histograms.select("*", posexplode_outer("counts").alias("bin", "n")).select(
        "interval_id",
        is_valid.alias("valid"),
        "bin",
        bin_spec.lower_edge(col("bin")).alias("bin_lo"),
        bin_spec.upper_edge(col("bin")).alias("bin_hi"),
        when(is_valid, coalesce("n", lit(0))).alias("n"),
    )


def _count_block_values(
    observations: DataFrame, required_blocks: LookupTable
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` in each of the ``required_blocks``.

    A task keeps aggregation state for every group it sees, and on unordered input nearly every
    cell creates a new group. Rows of the same group are therefore co-located first, by
    repartitioning on date for the daily counts and on value for the block counts.
    """
    conf = observations.sparkSession.conf
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    # Up to this many shuffle buckets, a scan streams its rows; above it, it buffers and sorts its split.
    # AQE assigns buckets to tasks by size, so tasks scale with the data and skewed dates are split.
    bypass_threshold = (
        int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        or shuffle_partitions
    )
    num_buckets = min(shuffle_partitions * len(MEASURES), bypass_threshold)
    by_date = with_dates(observations).hint("rebalance", num_buckets, "obs_date")
    daily_counts = tally(
        by_date.withColumn("day", day_number("obs_date")), keys=["day"]
    )
    # Double the partition count because these tasks hold both partial and final aggregation state.
    by_value = daily_counts.repartition(2 * shuffle_partitions, "measure", "value")
    return distinct_values(
        required_blocks.join(explode_to_blocks(by_value), "left_semi"), BLOCK_KEYS
    )


def _tile_histograms(value_counts: DataFrame, tiles: DataFrame, bins: int) -> DataFrame:
    """Compute partial bin ``counts`` per tile and value part, using the bins of the tile's range."""
    tiles_by_block = tiles.groupBy(*_MEASURE_BLOCK_KEYS, "value_parts")
    part_counts = LookupTable(
        tiles_by_block.agg(_num_parts(TILES_PER_PART).alias("tile_parts")),
        _MEASURE_BLOCK_KEYS,
    )
    join_keys = [*_MEASURE_BLOCK_KEYS, "value_part", "tile_part"]
    range_columns = [*_MEASURE_RANGE_KEYS, "lo", "hi"]

    def salt_and_group(
        df: DataFrame, side: str, fields: list[str], other_side: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*fields), col(f"{side}_parts"))
        other_salts = explode(sequence(lit(0), col(f"{other_side}_parts") - 1))
        joined = part_counts.join(df, "inner")
        salted = joined.withColumn(f"{side}_part", salt).withColumn(
            f"{other_side}_part", other_salts
        )
        # collect_list does not shrink the data, so repartition first to avoid an extra map-side sort.
        grouped = salted.repartition(*join_keys).groupBy(join_keys)
        return grouped.agg(collect_list(struct(fields)).alias(side))

    value_lists = salt_and_group(value_counts, "value", ["value", "n"], "tile")
    tile_lists = salt_and_group(
        tiles.drop("value_parts"), "tile", range_columns, "value"
    )
    part_pairs = tile_lists.join(value_lists.hint("merge"), join_keys)
    schema = f"{tiles.select(range_columns).schema.toDDL()}, counts array<bigint>"
    return part_pairs.select("tile", "value").mapInArrow(
        partial(_count_in_bins, bins=bins), schema
    )


def _num_parts(rows_per_part: int) -> Column:
    return ceil(count("*") / rows_per_part)


def _count_in_bins(
    batches: Iterable[pa.RecordBatch], bins: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered_rows = [], 0
    for tiles, value_counts in (
        pair for batch in batches for pair in zip(*batch.columns)
    ):
        buffer.append(_with_bin_counts(tiles.values, value_counts.values, bins))
        num_buffered_rows += len(tiles)
        if num_buffered_rows >= TILES_PER_PART:
            yield pa.concat_batches(buffer)
            buffer, num_buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _with_bin_counts(
    tiles: pa.StructArray, value_counts: pa.StructArray, bins: int
) -> pa.RecordBatch:
    values, frequencies = (
        value_counts.field(name).to_numpy() for name in ("value", "n")
    )
    sort_indices = np.argsort(values)
    cumulative_counts = np.append(0, np.cumsum(frequencies[sort_indices]))
    lo, hi = (tiles.field(name).to_numpy()[:, None] for name in ("lo", "hi"))
    with np.errstate(over="ignore", invalid="ignore"):
        edges = Bins(lo, hi, bins).lower_edge(np.arange(bins + 1))
    # The last bin includes its upper edge.
    edges[:, -1] = np.inf
    bin_counts = np.diff(
        cumulative_counts[np.searchsorted(values[sort_indices], edges)]
    ).ravel()
    counts_per_tile = pa.ListArray.from_arrays(
        np.arange(0, len(bin_counts) + 1, bins, np.int32), bin_counts
    )
    return pa.RecordBatch.from_struct_array(tiles).append_column(
        "counts", counts_per_tile
    )
