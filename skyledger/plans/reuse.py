"""Checkpointing, caching and plan reuse helpers, all of which tolerate executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from skyledger.session import with_defaults
from skyledger.sources.storage import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, shared by all executors and deleted on exit.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode, where all tasks share the
    same disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        shared_dir = Folder(spark, configured_dir)
        if not (
            current_dir and current_dir.startswith(f"{shared_dir.path}/skyledger-")
        ):
            sc.setCheckpointDir(shared_dir.temporary_child("skyledger"))
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri())
        sc.setCheckpointDir(temp_dir.temporary_child("skyledger"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory that lasts until the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child(label)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_bounded_partitions(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` as Parquet, with at most ``ROWS_PER_TASK`` rows per partition.

    Spark sizes partitions by compressed bytes, and readings are twenty times larger once
    decompressed. Splitting them into Parquet files by row count requires no shuffle.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, create_scratch_dir(spark, "rows"))
    rows.write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(
        scratch_dir.path, "append"
    )
    # Set the file open cost to the maximum partition size so that no two files share a partition.
    read_session = with_defaults(spark, {})
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    stored = read_session.read.schema(rows.schema).parquet(scratch_dir.pattern)
    # A union inherits the session of its left side, which must be the caller's session.
    return spark.createDataFrame([], rows.schema).limit(0).union(stored)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, but block pushdown of later filters and projections.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which parses
    every string value several times. It cannot push one below a generator. Branches that read an
    aggregate through the barrier also keep identical subplans, so they reuse its scan and shuffle.
    """
    return rows.select(inline(array(struct("*"))))
