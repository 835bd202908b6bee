"""Split fingerprint subtries into comparison jobs small enough for a single task.

A subtrie holds the fingerprints that share a ``prefix`` under a ``mask``. Near-duplicate texts
differ only in the few bits on which their shingles are evenly split, so subtrie sizes are heavily
skewed. Self-joining a large subtrie in parts replicates each leaf once for every other part.

Oversized subtries are therefore first split again by the same pigeonhole rule that created them:
with more bit blocks than allowed bit differences, two matching leaves agree on a whole block. Bits
are now assigned to blocks by how evenly they split the subtrie's own leaves. Splitting affects only
the cost, never which pairs match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    call_function,
    ceil,
    col,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize

SUBTRIE_KEYS = ["mask", "prefix"]
JOB_KEYS = [*SUBTRIE_KEYS, "first_part", "second_part"]


def assign_jobs(
    fingerprints: DataFrame, masks: list[int], max_distance: int, leaves_per_part: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the ``JOB_KEYS`` of every job that needs it.

    Two fingerprints that are within ``max_distance`` and agree under one of ``masks`` share a job.
    A job covers a whole subtrie, or two of its parts of up to roughly ``leaves_per_part`` leaves.
    """
    leaves = _with_partition_counts(
        fingerprints, masks, max_distance + 1, leaves_per_part
    )
    num_parts = col("parts")
    own_part = pmod(xxhash64("fingerprint"), num_parts)
    other_part = (own_part + col("step")) % num_parts
    steps = explode(sequence(lit(1), greatest(num_parts - 1, lit(1))))
    return leaves.withColumn("step", steps).select(
        *SUBTRIE_KEYS,
        least(own_part, other_part).alias("first_part"),
        greatest(own_part, other_part).alias("second_part"),
        "fingerprint",
    )


def _with_partition_counts(
    fingerprints: DataFrame, masks: list[int], num_blocks: int, leaves_per_part: int
) -> DataFrame:
    """Return one row per fingerprint and subtrie, with the subtrie's part count in ``parts``."""
    num_parts = ceil(count("*") / leaves_per_part).alias("parts")
    # A split replicates each leaf once per block and shuffles the copies twice.
    is_oversized = col("parts") > 2 * num_blocks

    leaves = _explode_by_mask(fingerprints, lit(masks).cast("array<bigint>"))
    finalized_dfs = []
    while True:
        part_counts = LookupTable(
            leaves.groupBy(SUBTRIE_KEYS).agg(num_parts).filter("parts > 1"),
            SUBTRIE_KEYS,
        )
        counted_df = part_counts.join(leaves).fillna({"parts": 1})
        if part_counts.is_empty or part_counts.table.filter(is_oversized).isEmpty():
            break
        oversized_df = counted_df.filter(is_oversized)
        split_masks = LookupTable(
            _select_split_masks(oversized_df, num_blocks), SUBTRIE_KEYS
        )
        finalized_dfs.append(split_masks.join(counted_df, "left_anti"))
        leaves = materialize(
            _explode_by_mask(
                split_masks.join(oversized_df, "inner"), col("masks")
            ).distinct()
        )

    for finalized_df in finalized_dfs:
        counted_df = counted_df.unionByName(finalized_df)
    return counted_df


def _explode_by_mask(fingerprints: DataFrame, masks: Column) -> DataFrame:
    leaves = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return leaves.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))


def _select_split_masks(leaves: DataFrame, num_blocks: int) -> DataFrame:
    """Return the split ``masks`` for each subtrie where splitting reduces the candidate pairs.

    ``agreement`` is the probability that two leaves agree under a mask. If these sum to less than 1
    over the blocks, every block has a varying bit, so each child subtrie is strictly smaller and
    splitting terminates.
    """

    def score_bit(bit_frequency: Column, position: Column) -> Column:
        mask = call_function("shiftleft", lit(1).cast("long"), position)
        return _build_mask_candidate(1 - 2 * bit_frequency * (1 - bit_frequency), mask)

    def merge_candidates(left: Column, right: Column) -> Column:
        return _build_mask_candidate(
            left.agreement * right.agreement, left.mask.bitwiseOR(right.mask)
        )

    def build_block(block_index: Column) -> Column:
        # Assign bits in snake order so the first block does not get the best bit of every round.
        slots = [block_index, 2 * num_blocks - 1 - block_index]
        block_bits = F.filter(
            "bits", lambda _, rank: (rank % (2 * num_blocks)).isin(slots)
        )
        return aggregate(
            block_bits, _build_mask_candidate(lit(1.0), col("mask")), merge_candidates
        )

    bit_frequencies = array(
        [avg(getbit("fingerprint", lit(position))) for position in range(64)]
    )
    return (
        leaves.groupBy(SUBTRIE_KEYS)
        .agg(bit_frequencies.alias("shares"))
        .withColumn("bits", sort_array(transform("shares", score_bit)))
        .withColumn("blocks", transform(lit(list(range(num_blocks))), build_block))
        .filter(aggregate("blocks.agreement", lit(0.0), lambda acc, x: acc + x) < 1)
        .select(*SUBTRIE_KEYS, col("blocks.mask").alias("masks"))
    )


def _build_mask_candidate(agreement: Column, mask: Column) -> Column:
    return struct(agreement.alias("agreement"), mask.alias("mask"))
