"""Evaluate many date range queries with an equi-join instead of a range join.

Days are numbered from 1 January of year 1 and grouped into aligned blocks of 1, 8, 64, ... days.
The data is pre-aggregated per block. Any date range decomposes exactly into a few dozen blocks,
so a query costs the same whether it covers a week or a century, regardless of row count.
Unlike subtracting prefix sums, this also works for minima and loses no precision.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, explode, expr, lit, unix_date

from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize

BLOCK_SIZES = tuple(8**level for level in range(6))
BLOCK_KEYS = ("block_size", "block_index")
RANGE_KEYS = ("first_day", "stop_day")

# Null dates map to a sentinel day after the maximum date, which only an unbounded range includes.
_STOP_DAY = (date.max.toordinal() // BLOCK_SIZES[-1] + 1) * BLOCK_SIZES[-1]
_UNDATED_DAY = _STOP_DAY - 1
_EPOCH_DAY = date(1970, 1, 1).toordinal()


def day_number(date_col: str) -> Column:
    """Return the ordinal day number used for aggregation, or the sentinel day for a null date."""
    return coalesce(unix_date(date_col) + _EPOCH_DAY, lit(_UNDATED_DAY))


def explode_to_blocks(daily: DataFrame) -> DataFrame:
    """Explode each daily aggregate to the blocks containing its ``day``, one per block size."""
    exploded = daily.withColumn("block_size", explode(lit(list(BLOCK_SIZES))))
    return exploded.withColumn("block_index", expr("int(day DIV block_size)")).drop(
        "day"
    )


def answer_ranges(
    questions: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Join each range query in ``questions`` to its aggregate from ``begin_date`` to ``end_date``.

    Null bounds select all rows, including those with null dates. ``blocks`` has one partial
    aggregate per ``keys`` and ``BLOCK_KEYS``; ``merge(parts, group_keys)`` reduces them to one row
    per group. Queries that match no data get nulls. Duplicate queries are evaluated once.
    """
    queries = materialize(with_day_range(questions))
    group_keys = [*keys, *RANGE_KEYS]
    tiles = split_ranges_into_tiles(queries.select(*group_keys).distinct())
    results = merge(
        LookupTable(blocks, [*keys, *BLOCK_KEYS]).join(tiles, "inner"), group_keys
    )
    return LookupTable(results, group_keys).join(queries).drop(*RANGE_KEYS)


def with_day_range(questions: DataFrame) -> DataFrame:
    """Add non-null ``RANGE_KEYS`` columns derived from ``begin_date`` and ``end_date``."""
    first_day = coalesce(unix_date("begin_date") + _EPOCH_DAY, lit(0))
    stop_day = coalesce(unix_date("end_date") + _EPOCH_DAY + 1, lit(_STOP_DAY))
    return questions.withColumns({"first_day": first_day, "stop_day": stop_day})


def split_ranges_into_tiles(ranges: DataFrame) -> DataFrame:
    """Decompose each range into the largest aligned blocks that it fully contains."""
    exploded = ranges.withColumn("block_size", explode(lit(list(BLOCK_SIZES))))
    contained = exploded.withColumns(
        {
            "lo": expr("int((first_day + block_size - 1) DIV block_size)"),
            "hi": expr("int(stop_day DIV block_size)"),
        }
    ).filter("lo < hi")
    # Larger blocks cover the first multiple of 8 to the last, leaving a remainder at each end.
    edges = contained.withColumn(
        "left_stop",
        expr(f"if(block_size = {BLOCK_SIZES[-1]}, hi, least(hi, lo + pmod(-lo, 8)))"),
    ).withColumn("right_start", expr("greatest(left_stop, hi - hi % 8)"))
    indexes = concat(
        _half_open_sequence("lo", "left_stop"), _half_open_sequence("right_start", "hi")
    )
    return edges.select(
        *ranges.columns, "block_size", explode(indexes).alias("block_index")
    )


def _half_open_sequence(start: str, stop: str) -> Column:
    return expr(f"if({start} < {stop}, sequence({start}, {stop} - 1), array())")
