"""Replay session logs in which users set, narrow and reset their row selection.

A ``set`` or ``reset`` discards earlier bounds. From then on, the selection runs from the latest
begin date to the earliest end date seen. A sequence of steps therefore reduces to a single step,
so a long session can be split into blocks that are replayed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, struct, when

from skyledger.functions.intervals import with_interval_bounds
from skyledger.functions.parsing import parse_iso_date
from skyledger.plans.date_blocks import (
    BLOCK_KEYS,
    answer_ranges,
    day_number,
    explode_to_blocks,
)
from skyledger.plans.ordering import assign_ordered_blocks, repartition_by_block


def replay_sessions(steps: DataFrame, dated_df: DataFrame) -> DataFrame:
    """Return each step with its resulting bounds and the count of ``dated_df`` rows within them."""
    daily = dated_df.groupBy(day_number("obs_date").alias("day")).agg(
        count("*").alias("n_rows")
    )
    block_counts = _sum_row_counts(explode_to_blocks(daily), BLOCK_KEYS)
    with_counts = answer_ranges(
        compute_step_bounds(steps), block_counts, [], _sum_row_counts
    )
    return with_counts.fillna(0, "n_rows").select(
        "step_id", "session_id", "accepted", "begin_date", "end_date", "n_rows"
    )


def compute_step_bounds(steps: DataFrame) -> DataFrame:
    """Compute ``begin_date`` and ``end_date`` after each step; null means no date filter.

    A step of an unknown kind or with invalid text is not ``accepted`` and has no effect.
    """
    blocks = assign_ordered_blocks(_parse_steps(steps), "session_id", "step_id")
    local_bounds = _accumulate_steps(
        repartition_by_block(blocks), ["block", "session_id"], "step_id"
    )

    # Only a block's last session can continue into the next block, so carry over one row per block.
    last_step = F.max(
        struct("session_id", "step_id", "afresh", "begin_date", "end_date")
    )
    block_ends = (
        local_bounds.groupBy("block")
        .agg(last_step.alias("last"))
        .select("block", "last.*")
    )
    carryover = _accumulate_steps(block_ends, ["session_id"], "block").selectExpr(
        "block + 1 AS block",
        "session_id",
        "begin_date AS old_begin",
        "end_date AS old_end",
    )
    return local_bounds.join(
        broadcast(carryover), ["block", "session_id"], "left"
    ).selectExpr(
        "step_id",
        "session_id",
        "accepted",
        "if(afresh, begin_date, greatest(begin_date, old_begin)) AS begin_date",
        "if(afresh, end_date, least(end_date, old_end)) AS end_date",
    )


def _parse_steps(steps: DataFrame) -> DataFrame:
    """Parse each step's bounds and flag whether it discards earlier bounds (``afresh``)."""
    is_set, is_narrow, is_reset = (
        col("step_kind").eqNullSafe(k) for k in ("set", "narrow", "reset")
    )
    parsed = with_interval_bounds(steps).withColumns(
        {
            "begin_date": when(is_set, col("begin_date")).when(
                is_narrow, parse_iso_date("begin_text")
            ),
            "end_date": when(is_set, col("end_date")).when(
                is_narrow, parse_iso_date("end_text")
            ),
        }
    )
    has_bounds = col("begin_date").isNotNull() & col("end_date").isNotNull()
    return parsed.select(
        "session_id",
        "step_id",
        (is_reset | has_bounds).alias("accepted"),
        (is_reset | (is_set & has_bounds)).alias("afresh"),
        when(has_bounds, col("begin_date")).alias("begin_date"),
        when(has_bounds, col("end_date")).alias("end_date"),
    )


def _accumulate_steps(
    steps: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Replace each step with the cumulative effect of its group's steps up to and including it."""
    running_window = Window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segmented = steps.withColumn(
        "starts", count_if("afresh").over(running_window.partitionBy(*keys))
    )
    segment_window = running_window.partitionBy(*keys, "starts")
    return segmented.withColumns(
        {
            "afresh": col("starts") > 0,
            "begin_date": F.max("begin_date").over(segment_window),
            "end_date": F.min("end_date").over(segment_window),
        }
    ).drop("starts")


def _sum_row_counts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"))
