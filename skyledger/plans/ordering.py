"""Cumulative calculations over sorted rows without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from skyledger.plans.reuse import materialize


def sort_by_period(summary: DataFrame, *keys: str) -> DataFrame:
    """Sort a small per-period result in the single task that runs its final aggregation.

    ``orderBy`` would add a sampling job and a shuffle for only a few rows.
    """
    return summary.coalesce(1).sortWithinPartitions(*keys) if keys else summary


def assign_ordered_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition ``df`` into evenly sized blocks, numbered by ``block``.

    Rows must be unique on ``order_cols``. Block numbers are consecutive and follow the sort order,
    with at most one block per shuffle partition. The boundaries come from a sample, so the result
    is checkpointed before anything depends on them.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("block", spark_partition_id())
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Give each ``block`` its own partition for windowing, avoiding skew from hash collisions."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartitionById(num_partitions, "block")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<count>``, including the current row, and ``total_<count>`` per group.

    ``keys`` must have low, bounded cardinality, such as measures or years: the broadcast offsets
    have one row per group plus one per block boundary.
    """
    blocks = assign_ordered_blocks(df, *keys, order_col)
    group_window = Window.partitionBy(*keys)
    block_totals = blocks.groupBy(*keys, "block").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = block_totals.select(
        *keys,
        "block",
        *[
            (F.sum(name).over(group_window.orderBy("block")) - col(name)).alias(
                f"running_{name}"
            )
            for name in count_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in count_cols],
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in count_cols
    }
    return (
        _with_offsets(blocks, offsets, keys).withColumns(running_totals).drop("block")
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, for any number of groups of any size.

    Nulls sort first. Only a group that continues from an earlier block needs an offset, so the
    broadcast offsets have at most one row per block.
    """
    blocks = assign_ordered_blocks(df, *keys, *order_cols)
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("block")) - col(
        "count"
    )
    block_counts = blocks.groupBy(*keys, "block").count()
    offsets = block_counts.select(*keys, "block", offset.alias("position")).filter(
        "position > 0"
    )
    local_position = (
        row_number().over(Window.partitionBy(*keys, "block").orderBy(*order_cols)) - 1
    )
    position = coalesce("position", lit(0)) + local_position
    return (
        _with_offsets(blocks, offsets, keys)
        .withColumn("position", position)
        .drop("block")
    )


def _with_offsets(
    blocks: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join offsets on group and block, using a struct join key to make the join null-safe."""
    join_key = struct(*keys, "block")
    keyed_offsets = broadcast(
        offsets.withColumn("_place", join_key).drop(*keys, "block")
    )
    keyed_blocks = repartition_by_block(blocks).withColumn("_place", join_key)
    return keyed_blocks.join(keyed_offsets, "_place", "left").drop("_place")
