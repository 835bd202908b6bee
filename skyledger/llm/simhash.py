"""Near-duplicate detection using SimHash (Charikar, 2002) and a binary trie self-join.

Fingerprints are deduplicated first, so a group of exact copies costs as much as one document. The
64 bits are then split into more blocks than the maximum Hamming distance, so matching fingerprints
agree on some subset of whole blocks (Manku, Jain and Das Sarma, 2007). Each subset has a trie with
those blocks as its prefix. The subtries below the prefix are independent and are distributed across
Spark tasks. Within each, ``hamming_trie`` traverses node pairs and prunes on the distance limit.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    xxhash64,
)

from skyledger.llm.components import connected_components, map_to_components
from skyledger.llm.hamming_trie import HammingTries
from skyledger.llm.subtries import JOB_KEYS, assign_jobs
from skyledger.plans.chunks import iter_chunks
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# More blocks are used as the corpus grows, so that an average subtrie stays below this many leaves.
MEAN_LEAVES = 64
MAX_TRIES = 200

# A subtrie with more leaves is joined in parts of this size, or split further (see ``subtries``).
PART_LEAVES = 2**15

_SHINGLES_PER_BATCH = 2**15


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: a bit is 1 if set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and have A to Z lower-cased. Shingles are not deduplicated.
    A text shorter than ``shingle_words`` is one shingle; null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_texts(coalesce(text, lit("")).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``id_column``, ``fingerprint`` and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Null and blank texts have fingerprint 0 and match
    like any other. Duplicate rows are preserved. Rows with a null id also match, but
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col(id_column).alias("id"), fingerprint))
    components = connected_components(
        materialize(find_spanning_edges(fingerprints, max_distance))
    )
    members = map_to_components(
        fingerprints.withColumn("component", col("fingerprint")),
        "component",
        components,
    )
    component_stats = members.groupBy("component").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    labelled = LookupTable(
        component_stats.filter("n > 1").drop("n"), ["component"]
    ).join(members)
    return labelled.select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id, including null, count as one document: one is kept if any of them is its
    group's representative. Text is shuffled only in that case, or when there are too many dropped
    ids to broadcast.
    """
    groups = find_near_duplicate_groups(
        docs, id_column, text, shingle_words, max_distance
    )
    key = struct(col(id_column).alias("id")).alias("key")
    is_first = bool_or(col(id_column).eqNullSafe(col("component_id"))).alias("is_first")
    id_stats = groups.groupBy(key).agg(is_first, F.count("*").alias("n"))
    duplicate_ids = LookupTable(
        id_stats.filter("NOT is_first OR n > 1").drop("n"), ["key"]
    )
    keyed_docs = docs.select(key, struct("*").alias("row"))
    deduped = duplicate_ids.join(keyed_docs).filter("is_first IS NOT FALSE")
    if not duplicate_ids.table.filter("is_first").isEmpty():
        deduped = deduped.groupBy("key").agg(
            min_by("row", xxhash64(col("row")[text])).alias("row")
        )
    return deduped.select("row.*")


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) transitively connecting matching ``fingerprint`` values.

    Each task reduces its matches to a spanning forest, so it never emits more edges than leaves.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    masks = _build_prefix_masks(distinct_fingerprints.count(), max_distance)
    jobs = assign_jobs(distinct_fingerprints, masks, max_distance, PART_LEAVES)

    def join_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_job(batches):
            yield _find_edges_within_jobs(table, max_distance)

    partitioned_jobs = jobs.repartition(*JOB_KEYS).sortWithinPartitions(*JOB_KEYS)
    return partitioned_jobs.mapInArrow(
        join_subtries, "one bigint, other bigint"
    ).distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _build_prefix_masks(count: int, max_distance: int) -> list[int]:
    """Return one trie prefix bitmask for each way to omit ``max_distance`` of the blocks."""
    num_blocks = max_distance + 1
    while (
        count > MEAN_LEAVES * 2 ** (64 * (1 - max_distance / num_blocks))
        and math.comb(num_blocks + 1, max_distance) <= MAX_TRIES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_job_ids(table: pa.Table) -> np.ndarray:
    keys = np.column_stack([table[name].to_numpy() for name in JOB_KEYS])
    return np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1)))


def _rebatch_by_job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by job so that no job is split across tables."""
    pending = []
    for chunk in iter_chunks(batches):
        table = pa.concat_tables([*pending, chunk])
        job_ids = _assign_job_ids(table)
        last_job_start = np.searchsorted(job_ids, job_ids[-1])
        if last_job_start:
            yield table[:last_job_start]
        pending = [table[last_job_start:]]
    yield from pending


def _find_edges_within_jobs(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Build one trie from each job's leaves (one or two parts) and self-join it to find edges."""
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    job_ids = _assign_job_ids(table)
    fingerprints = fingerprints[np.lexsort((fingerprints, job_ids))]
    roots = HammingTries(
        fingerprints, np.flatnonzero(np.diff(job_ids, prepend=-1))
    ).classes(max_distance)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = fingerprints.view(np.int64)
    return pa.record_batch(
        {"one": signed[roots[non_roots]], "other": signed[non_roots]}
    )
