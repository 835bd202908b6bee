"""Skew-tolerant joins against a lookup table of any size with one row per join key."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.plans.reuse import (
    pushdown_barrier,
    checkpoint_bounded_partitions,
    materialize,
)

MAX_BROADCAST_BYTES = 64 * 2**20

# Fraction of rows sampled to detect hot keys. The sample affects the plan, not the result.
SAMPLE_SHARE = 0.002

# A key is spread over this many salts for each shuffle partition that it would fill.
SALTS_PER_PARTITION = 4

# The sieve is a blocked Bloom filter: each key sets a few bits in one 64-bit word. Its size is
# capped so it can always be broadcast; beyond the cap, more keys only send more false positives
# to the exact join.
KEYS_PER_WORD = 4
MAX_SIEVE_WORDS = 2**21

# This many keys set half of a word's bits. Beyond that, too many rows pass to checkpoint them.
MAX_KEYS_PER_WORD = 16


class LookupTable:
    """A lookup table that is materialized and sized once, then reused across joins.

    A small table is broadcast, so the input is not shuffled. Otherwise both sides are shuffled
    once. Rows with a hot or null key are salted, and only the entries for hot keys are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self.table = materialize(table)
        size_bytes = _size_in_bytes(self.table)
        self.is_empty = size_bytes == 0
        self._is_small = size_bytes <= MAX_BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join with ``df`` on the left: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        keys = self._keys
        if self._is_small:
            return df.join(broadcast(self.table), keys, how)

        hot_keys = broadcast(_find_hot_keys(df, keys))
        num_salts = coalesce("_salts", lit(1))
        salt = spark_partition_id() % num_salts
        for key in keys:
            salt = when(col(key).isNull(), spark_partition_id()).otherwise(salt)
        salted = (
            df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        replicated = (
            self.table.join(hot_keys, keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match the table, for reuse across joins.

        For a large table, rows are prefiltered with a Bloom filter and checkpointed if the filter
        is selective enough.
        """
        if not self._needs_sieve(df):
            return df
        possible_matches, _ = self._sift(df)
        is_selective = self._entries <= MAX_KEYS_PER_WORD * MAX_SIEVE_WORDS
        return (
            checkpoint_bounded_partitions(possible_matches)
            if is_selective
            else possible_matches
        )

    def unmatched(
        self, df: DataFrame, candidates: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``left_anti`` join, optimized for stored input where most rows do not match.

        For a large table, only rows that pass a broadcast Bloom filter of its keys are shuffled.
        With precomputed ``candidates``, ``df`` is scanned once instead of three times.
        """
        if not self._needs_sieve(df):
            return self.join(df, "left_anti")
        possible_matches, non_matches = self._sift(df)
        if candidates is not None:
            possible_matches = candidates
        return self.join(possible_matches, "left_anti").unionByName(non_matches)

    def _needs_sieve(self, df: DataFrame) -> bool:
        keys = self._keys
        # Equal keys of different types have different hashes.
        return (
            not self._is_small
            and df.select(keys).dtypes == self.table.select(keys).dtypes
        )

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using the Bloom filter."""
        probed = self._with_marks(df).join(broadcast(self._sieve), "_word", "left")
        may_match = expr("(coalesce(_marked, 0L) & _bits) = _bits")
        possible_matches, non_matches = (
            probed.filter(c).select(df.columns) for c in (may_match, ~may_match)
        )
        return possible_matches, non_matches

    def _with_marks(self, df: DataFrame) -> DataFrame:
        num_words = min(self._entries // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
        bloom_columns = {
            "_word": pmod("_hash", lit(num_words)),
            "_bits": expr(
                " | ".join(f"(1L << int(_hash >> {n} & 63))" for n in (46, 52, 58))
            ),
        }
        return df.withColumn("_hash", xxhash64(*self._keys)).withColumns(bloom_columns)

    @cached_property
    def _entries(self) -> int:
        return self.table.count()

    @cached_property
    def _sieve(self) -> DataFrame:
        by_word = self._with_marks(self.table).groupBy("_word")
        return materialize(by_word.agg(bit_or("_bits").alias("_marked")))


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sample ``df`` to find keys that need more than one salt, with their count as ``_salts``.

    The result has fewer than ``SALTS_PER_PARTITION`` keys per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = pushdown_barrier(
        df.select(*keys).sample(SAMPLE_SHARE, seed=0).groupBy(*keys).count()
    )
    key_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = ceil(key_fraction * num_partitions * SALTS_PER_PARTITION).cast("int")
    return materialize(
        counts.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")
    )


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate a table's size in Spark's row format: 8 bytes a value, plus variable-length data."""
    return table.agg(F.sum(_value_bytes(struct("*"), table.schema))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, lit(8))
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        sizes = transform(value, lambda item: _value_bytes(item, data_type.elementType))
        return 16 + coalesce(aggregate(sizes, lit(0), lambda acc, x: acc + x), lit(0))
    return lit(8)
