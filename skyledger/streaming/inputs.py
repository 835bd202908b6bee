"""Streaming sources: Parquet feeds with an explicit schema, and files arriving in an archive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyledger.plans.ordering import with_positions
from skyledger.plans.reuse import cached
from skyledger.session import with_defaults
from skyledger.sources.archive import LISTING_SCHEMA, list_files, read_listed_files
from skyledger.sources.download_log import LOG_SCHEMA, DownloadLog
from skyledger.sources.storage import Folder
from skyledger.sources.tables import Table

# Cap the batch size so that little work is lost if a job is interrupted during a backlog.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(64 * 2**30)}
DEFAULT_FILES_PER_BATCH = 100_000

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a single Parquet file, or from files as they arrive in a folder."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    source = Folder(spark, path)
    if source.is_file():
        # The file source only accepts a single file if its path is written as a glob pattern.
        parent, _, name = source.path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return (
        _create_file_stream_reader(spark).schema(schema).options(**limit).parquet(path)
    )


class ArchiveStream:
    """A source that assigns each new file in an archive's year folders to exactly one batch.

    Spark's file source collects every listing and tracks every file on the driver. This source
    lists folders on the executors and finds new files with an anti-join against the ``ledger``
    table. Each batch is committed to the ledger before it is read, so it contains the same files
    when replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ledger_path: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> None:
        if files_per_batch < 1:
            raise ValueError(f"a batch needs at least one file, not {files_per_batch}")
        self._spark = spark
        self._root = root
        self._files_per_batch = files_per_batch
        self.ledger = Table(spark, ledger_path)
        self.ledger.create_if_absent(
            StructType.fromDDL(f"{LISTING_SCHEMA}, batch bigint")
        )

    def triggers(self) -> DataFrame:
        """Return a stream that emits one row per trigger, used to poll for new batches."""
        return self._spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    def batches_after(self, last_batch_id: int) -> Iterator[tuple[DataFrame, int]]:
        """Discover new files, then yield ``(df, batch_id)`` for each batch after ``last_batch_id``.

        Each DataFrame holds the ``path`` and ``content`` of the batch's files.
        """
        self._record_arrivals()
        for batch_id in range(last_batch_id + 1, self.ledger.last_batch() + 1):
            listing = self.ledger.read().filter(col("batch") == batch_id)
            yield read_listed_files(listing, self._root, missing_ok=True), batch_id

    def _record_arrivals(self) -> None:
        ledger = self.ledger.pinned()
        listing = list_files(self._spark, self._root)
        seen_files = ledger.read().hint("merge")
        with cached(listing.join(seen_files, "path", "left_anti")) as new_files:
            if not (n_files := new_files.count()):
                return
            first_batch_id = ledger.last_batch() + 1
            n_extra_batches = (n_files - 1) // self._files_per_batch
            batch_id = lit(first_batch_id).cast("long")
            if n_extra_batches:
                new_files = with_positions(new_files, [], ["path"])
                batch_id += expr(f"position DIV {self._files_per_batch}")
            entries = new_files.select("path", "length", batch_id.alias("batch"))
            ledger.append(
                entries.hint("rebalance", "batch"), first_batch_id + n_extra_batches
            )


def read_download_log_stream(spark: SparkSession, archive_path: str) -> DataFrame:
    """Stream the download attempts for ``archive_path`` as they are logged."""
    return read_parquet_stream(spark, DownloadLog(spark, archive_path).path, LOG_SCHEMA)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``delivery_id``.

    Duplicates can arrive weeks late and late data must not be dropped, so there is no watermark and
    every ID stays in the state store. Spark's streaming deduplication has no map-side combine, so
    each task first deduplicates within its Arrow batches to reduce the shuffle.
    """
    locally_deduplicated = deliveries.mapInArrow(
        _deduplicate_within_batches, deliveries.schema
    )
    return locally_deduplicated.dropDuplicates(["delivery_id"])


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["delivery_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark silently skips files that are over a week older than the newest file.
    return _create_streaming_session(spark).readStream.option("maxFileAge", "36500d")


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone the session with defaults for large streams; the caller's settings take precedence."""
    defaults = {
        # State grows with the feed, so keep it on disk in RocksDB and checkpoint only the changes.
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Spark would otherwise launch one listing task per file in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }
    return with_defaults(spark, defaults)
