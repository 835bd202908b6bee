"""Storage formats for observations: the typed, year-partitioned table and the CSV export."""

import logging
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year
from pyspark.sql.types import StructType

from skyledger.functions.parsing import parse_iso_date
from skyledger.schema import HEADER_NAMES, MEASURES, STANDARD_HEADER, TEXT_COLUMNS
from skyledger.sources.storage import Folder
from skyledger.sources.tables import Table, concurrent_year_writers

logger = logging.getLogger(__name__)

# Each stored row holds a reading and its provenance (source file or delivery).
STORED_SCHEMA = (
    "year int, station string, obs_date date, "
    + "".join(f"{name} double, " for name in MEASURES)
    + "url string, file_name string, received_at timestamp_ntz, delivery_id bigint"
)

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_CSV_FILE = 500_000

# This limit can be high because each open CSV writer needs only a small buffer.
MAX_OPEN_CSV_YEARS = 200

# These options round-trip any text, including surrounding whitespace and line breaks.
_LOSSLESS_CSV = {
    "header": "true",
    "enforceSchema": "false",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_storage_schema(readings: DataFrame) -> DataFrame:
    """Conform readings to the year table's schema, filling missing provenance columns with null."""
    schema = StructType.fromDDL(STORED_SCHEMA)
    missing_fields = [field for field in schema if field.name not in readings.columns]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return readings.withColumns(null_columns | {"year": year("obs_date")}).select(
        *schema.names
    )


def repartition_by_year(
    df: DataFrame, keys: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Repartition by year so that many small inputs are written as well-sized files.

    Small years share a partition and large years are split across several. With ``keys``, rows are
    range-partitioned (into ``tasks`` partitions, if given) and sorted by year and keys, so grouping
    by those columns needs no further shuffle.
    """
    if not keys:
        return df.hint("rebalance", "year")
    sort_keys = ["year", *keys]
    partitioned = (
        df.repartitionByRange(tasks, *sort_keys)
        if tasks
        else df.repartitionByRange(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def get_quarantine_table(spark: SparkSession, table: str, job: str) -> Table:
    """Return the quarantine table for a job (``load``, ``merge``, ``upsert`` or ``stream``)."""
    return Table(spark, f"{table}/_quarantine/{job}")


def write_rejects(rejects: DataFrame, table: Table) -> None:
    """Overwrite a report or quarantine table with ``rejects``, and warn if there are any."""
    metrics = Observation()
    table.replace(
        rejects.hint("rebalance").observe(metrics, F.count("*").alias("rows"))
    )
    if count := metrics.get["rows"]:
        logger.warning(
            "%d unusable files or rows are set aside in %s", count, table.path
        )


def export_by_year(observations: DataFrame, path: str) -> None:
    """Export text observations as CSV with the standard header, partitioned by year.

    Undated rows get their own partition. Years present in the input overwrite their previously
    exported partitions, so any CSV reader sees each row once. Other years are left unchanged.

    Spark's overwrite mode would delete the whole partition folder, including unrelated files.
    Instead, staged files replace only the export's own part files, and leftover part files are
    truncated to their header. Rerun the export if it is interrupted.

    Each task writes its input rows directly to the year partitions, without a shuffle or sort.
    """
    df = observations.select(
        year(parse_iso_date("obs_date")).alias("year"), *TEXT_COLUMNS
    )
    csv_df = df.toDF("year", *HEADER_NAMES.values())
    spark = observations.sparkSession
    export_dir = Folder(spark, path)
    rows_per_file = (
        int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) or ROWS_PER_CSV_FILE
    )
    with export_dir.staging() as staging_dir:
        with concurrent_year_writers(spark, MAX_OPEN_CSV_YEARS):
            writer = csv_df.write.options(
                maxRecordsPerFile=rows_per_file, **_LOSSLESS_CSV
            )
            writer.save(f"{export_dir.path}/{staging_dir}", "csv", partitionBy="year")
        for staged_partition in export_dir.matching(f"{staging_dir}/year=*"):
            partition = staged_partition.removeprefix(f"{staging_dir}/")
            new_files, old_files = (
                export_dir.matching(f"{folder}/part-*.csv")
                for folder in (staged_partition, partition)
            )
            for part_number, (source, _) in enumerate(
                zip_longest(new_files, old_files)
            ):
                if source is None:
                    export_dir.create_text(
                        source := f"{staged_partition}/header", f"{STANDARD_HEADER}\n"
                    )
                export_dir.move_over(source, f"{partition}/part-{part_number:05}.csv")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's ``year`` and text columns. Lossless, except empty strings become null."""
    schema = "".join(f"{name} string, " for name in HEADER_NAMES.values()) + "year int"
    df = spark.read.load(Folder(spark, path).pattern, "csv", schema, **_LOSSLESS_CSV)
    return df.toDF(*TEXT_COLUMNS, "year").select("year", *TEXT_COLUMNS)
