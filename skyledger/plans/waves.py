"""Split a DataFrame into hash-partitioned batches (waves) for sequential processing."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skyledger.plans.reuse import create_scratch_dir

# A row may hold a whole source file, so each wave is split into files for parallel reads.
ROWS_PER_PIECE = 2_000


def split_into_waves(df: DataFrame, key: str, num_waves: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per wave. Rows are staged once, and each wave reads only its partition.

    The wave depends only on ``key``, so tables split the same way can be joined wave by wave.
    """
    if num_waves <= 1:
        yield df
        return
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "waves")
    with_wave = df.withColumn("wave", pmod(xxhash64(key), lit(num_waves)))
    # Sort explicitly: Spark's implicit sort depends on a setting a concurrent write may change.
    clustered = with_wave.hint("rebalance", "wave").sortWithinPartitions("wave")
    writer = clustered.write.option("maxRecordsPerFile", ROWS_PER_PIECE)
    writer.parquet(scratch_dir, "append", partitionBy="wave")
    stored = spark.read.schema(with_wave.schema).parquet(scratch_dir)
    for wave in range(num_waves):
        yield stored.filter(col("wave") == wave).drop("wave")
