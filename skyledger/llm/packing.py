"""Pack document pieces into training sequences with little padding."""

import math
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.cutting_stock import Pattern, plan_patterns
from skyledger.llm.tokens import ID_BYTES, pack_token_id
from skyledger.plans.literals import create_literal_df
from skyledger.plans.ordering import with_positions
from skyledger.plans.reuse import materialize

# Lengths are rounded up into this many buckets to bound the histogram and the linear program.
# This wastes half a bucket per piece on average: 3.5 tokens at a capacity of 2048.
LENGTH_CLASSES = 256


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``id_column``, ``start`` and a ``length`` from 1 to ``capacity``, as
    produced by ``tokens.tokenize_into_pieces``; any other length raises ``ValueError``. Only the
    length histogram is collected to the driver. ``cutting_stock`` converts it to packing patterns,
    and the n-th piece in a length bucket gets that bucket's n-th slot. Pieces are ranked by a hash
    of their id and start, so sequences mix the corpus deterministically.

    Every row is assigned, including duplicates and rows with a null id. Empty input returns no
    rows. Other columns pass through and are shuffled once; existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    bucket_width = math.ceil(capacity / length_classes)
    indexed_df = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("piece")
        )
    )
    length = col("row.length")
    # If the bucket width does not divide the capacity, the longest pieces use the full-bin bucket.
    bucket = least(ceil(length / bucket_width), lit(capacity // bucket_width))
    bucketed_df = indexed_df.select(
        "piece",
        length,
        when(length.between(1, capacity), bucket).alias("size"),
        xxhash64(col("row")[id_column], "row.start").alias("lot"),
    )
    histogram = dict(bucketed_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    slot_ranges = create_literal_df(
        pieces.sparkSession,
        _build_slot_ranges(plan_patterns(histogram, capacity // bucket_width)),
        "size bigint, first bigint, stop bigint, sequences bigint, first_sequence bigint",
    )
    ranked_df = with_positions(bucketed_df, ["size"], ["lot", "piece"])
    matched_df = ranked_df.join(broadcast(slot_ranges), "size").filter(
        "first <= position AND position < stop"
    )
    # Assign round-robin to spread duplicate documents, which have adjacent ranks, across sequences.
    sequence_id = expr("first_sequence + (position - first) % sequences")
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "position"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    assignments = matched_df.withColumn("sequence_id", sequence_id).withColumn(
        "offset", offset
    )

    row = col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, col(name))
    packed_df = indexed_df.join(
        assignments.select("piece", "sequence_id", "offset"), "piece"
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, piece ``lengths`` and padded ``ids``.

    The lengths tell a trainer where to reset attention masks and position ids.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            rpad(concatenated_ids, capacity * ID_BYTES, pack_token_id(pad_id)).alias(
                "ids"
            ),
        )
    )


def _build_slot_ranges(pattern_counts: Counter[Pattern]) -> list[tuple]:
    """For each pattern and size, return the range of piece ranks that fills its sequences."""
    slot_ranges = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, num_sequences in sorted(pattern_counts.items(), reverse=True):
        for size, slots in Counter(pattern).items():
            slot_ranges.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + slots * num_sequences,
                    num_sequences,
                    next_sequence_id,
                )
            )
            next_rank[size] += slots * num_sequences
        next_sequence_id += num_sequences
    return slot_ranges
