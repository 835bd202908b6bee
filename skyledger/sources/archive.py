"""Read and write the local archive of raw downloaded files, stored in one directory per year.

Files are listed and read on executors, one row per file. Spark's ``binaryFile`` source would
collect the full listing on the driver. It also skips empty files, which interrupted downloads
leave behind, and file names that start with a dot or an underscore.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, sha2

from skyledger.functions.csv_text import has_standard_header
from skyledger.plans.literals import create_literal_df
from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize
from skyledger.sources import archive_paths as paths
from skyledger.sources.storage import Folder, resolve_executor_filesystem

CONTENT_SCHEMA = "path string, content binary"
LISTING_SCHEMA = "path string, length bigint"

# Target size of a read task. Opening a file adds a fixed cost, expressed in bytes.
BYTES_PER_TASK = 128 * 2**20
FILE_OPEN_COST_BYTES = 16 * 2**10

BYTES_PER_BATCH = 8 * 2**20
PATHS_PER_BATCH = 10_000


def list_year_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the archive's year directories."""
    names = Folder(spark, root).matching("*")
    return [name for name in names if re.fullmatch(paths.YEAR_FOLDER_PATTERN, name)]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's relative ``path`` and ``length``; executors relist on every evaluation."""
    years_df = create_literal_df(
        spark, list(zip(list_year_folders(spark, root))), "year string"
    )
    return years_df.mapInArrow(
        partial(_list_year_files, uri=Folder(spark, root).uri), LISTING_SCHEMA
    )


def read_listed_files(
    listing_df: DataFrame, root: str, missing_ok: bool = False
) -> DataFrame:
    """Read the ``path`` and ``content`` of each file in a materialized subset of ``list_files``.

    A file deleted since it was listed raises an error, or is skipped if ``missing_ok`` is set.
    """
    spark = listing_df.sparkSession
    n_files, cost_bytes = listing_df.agg(
        count("*"), F.sum(col("length") + FILE_OPEN_COST_BYTES)
    ).first()
    min_partitions = min(n_files, spark.sparkContext.defaultParallelism)
    n_partitions = max(min_partitions, (cost_bytes or 0) // BYTES_PER_TASK + 1)
    read_partition = partial(
        _read_contents, uri=Folder(spark, root).uri, missing_ok=missing_ok
    )
    return (
        listing_df.select("path")
        .repartition(n_partitions, "path")
        .mapInArrow(read_partition, CONTENT_SCHEMA)
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file as a row of ``url``, ``file_year``, ``file_name`` and text ``body``."""
    # Fail on a mistyped path: treating it as an empty archive would truncate the target table.
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"no archive at {root}")
    return decode_files(_read_archive_contents(spark, root), root)


def inspect_files(spark: SparkSession, root: str) -> DataFrame:
    """Return each file's identifiers, ``path``, ``n_bytes``, ``sha256`` and ``complete`` flag.

    A file is complete if it has the standard header and a trailing newline.
    """
    text = col("content").cast("string")
    return _with_origin(_read_archive_contents(spark, root), root).select(
        "url",
        "file_year",
        "file_name",
        "path",
        length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
        (has_standard_header(text) & text.endswith("\n")).alias("complete"),
    )


def decode_files(contents_df: DataFrame, root: str) -> DataFrame:
    """Convert rows of relative ``path`` and binary ``content`` to the ``read_files`` schema."""
    body = col("content").cast("string").alias("body")
    return _with_origin(contents_df, root).select("url", "file_year", "file_name", body)


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Lazily write each non-null ``body`` to its ``place`` and return the remaining columns.

    Writes happen when the result is evaluated. Each file is written to a hidden temporary path
    and then renamed, so readers never see partial files, an existing copy survives a failed
    write, and task retries are idempotent.
    """
    write_partition = partial(
        _write_bodies, uri=Folder(files_df.sparkSession, root).uri
    )
    binary_df = files_df.withColumn("body", col("body").cast("binary"))
    return binary_df.mapInArrow(write_partition, files_df.drop("body", "place").schema)


def unpack_files(files_df: DataFrame, root: str, plain: bool = False) -> int:
    """Restore an archive from rows of ``url, file_year, file_name, body``; return its file count.

    The ``plain`` layout allows one file per year and name, so rows are deduplicated on that key,
    keeping the one with the smallest URL.
    """
    year = col("file_year")
    name = col("file_name")
    if plain:
        files_df = files_df.groupBy(year, name).agg(min_by("body", "url").alias("body"))
        location = paths.plain_location(year, name)
    else:
        location = paths.location_from_origin(col("url"), year, name)
    return write_files(files_df.select(location.alias("place"), "body"), root).count()


def _read_archive_contents(spark: SparkSession, root: str) -> DataFrame:
    if not list_year_folders(spark, root):
        return create_literal_df(spark, [], CONTENT_SCHEMA)
    return read_listed_files(materialize(list_files(spark, root)), root)


def _with_origin(files_df: DataFrame, root: str) -> DataFrame:
    long_names_dir = Folder(files_df.sparkSession, f"{root}/{paths.LONG_NAMES_DIR}")
    if not long_names_dir.exists():
        return paths.with_origin(files_df, None)
    raw_df = files_df.sparkSession.read.text(long_names_dir.pattern, wholetext=True)
    long_names_df = raw_df.selectExpr(
        "_metadata.file_name digest", "left(value, length(value) - 1) text"
    )
    return paths.with_origin(files_df, LookupTable(long_names_df, ["digest"]))


def _list_year_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_executor_filesystem(uri)
    for year in (year for batch in batches for year in batch["year"].to_pylist()):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{year}", recursive=True)
        )
        files = (
            (e.path.removeprefix(f"{root}/"), e.size) for e in entries if e.is_file
        )
        archive_files = (
            file
            for file in files
            if not re.search(paths.EXCLUDED_PATH_PATTERN, file[0])
        )
        for chunk in batched(archive_files, PATHS_PER_BATCH):
            yield pa.record_batch([*map(list, zip(*chunk))], names=["path", "length"])


def _read_contents(
    batches: Iterable[pa.RecordBatch], uri: str, missing_ok: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_executor_filesystem(uri)
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                buffer.append({"path": path, "content": file.read()})
        except FileNotFoundError:
            if missing_ok:
                continue
            raise
        buffered_bytes += len(buffer[-1]["content"])
        if buffered_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _write_bodies(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_executor_filesystem(uri)

    def write_atomically(path: str, content: bytes) -> None:
        parent_dir = posixpath.dirname(f"{root}/{path}")
        temp_path = f"{parent_dir}/{paths.TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{root}/{path}")

    for batch in batches:
        for location, body in zip(batch["place"].to_pylist(), batch["body"]):
            if body.is_valid:
                for name_bytes in map(str.encode, location["long_names"]):
                    write_atomically(
                        f"{paths.LONG_NAMES_DIR}/{hashlib.sha256(name_bytes).hexdigest()}",
                        name_bytes + b"\n",
                    )
                write_atomically(location["path"], body.as_py())
        yield batch.drop_columns(["body", "place"])
