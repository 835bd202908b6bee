"""Read the archive's many small CSV files and load them into the typed year table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from skyledger.operators.selection import to_readings
from skyledger.operators.station_files import (
    accepted,
    split_into_lines,
    rejected,
    parse_lines,
)
from skyledger.plans.reuse import cached, create_scratch_dir
from skyledger.sources.archive import read_files, list_year_folders
from skyledger.sources.observations import (
    to_storage_schema,
    repartition_by_year,
    get_quarantine_table,
    write_rejects,
)
from skyledger.sources.storage import Folder
from skyledger.sources.tables import Table, YearTable

logger = logging.getLogger(__name__)


def scan_archive(
    spark: SparkSession,
    source: str,
    *,
    by_name: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Return the archive's well-formed lines as string-typed observations with their source file.

    Files must have the standard header, unless ``by_name`` is set to map columns by header name.
    Rejected files and malformed lines are written to the ``report`` table if given; otherwise a
    warning is logged. Files are read and split once, then staged in the shared scratch directory.
    """
    lines_df = split_into_lines(read_files(spark, source), by_name)
    lines_df = lines_df.withColumn(
        "line", when(col("problem").isNotNull(), col("line"))
    )
    scratch_dir = create_scratch_dir(spark, "lines")
    metrics = Observation()
    lines_df.observe(metrics, count("problem").alias("problems")).write.parquet(
        scratch_dir, "append"
    )
    lines_df = spark.read.schema(lines_df.schema).parquet(scratch_dir)
    if report is not None:
        write_rejects(rejected(lines_df), Table(spark, report))
    elif num_rejected := metrics.get["problems"]:
        logger.warning(
            "%d refused files or broken lines of %s are left out", num_rejected, source
        )
    return accepted(lines_df)


def load_archive(
    spark: SparkSession, source: str, table_path: str, by_name: bool = False
) -> DataFrame:
    """Overwrite the year table with the archive under ``source``; see ``load_files``."""
    return load_files(read_files(spark, source), table_path, by_name)


def load_files(
    files_df: DataFrame, table_path: str, by_name: bool = False
) -> DataFrame:
    """Overwrite the year table with the files' well-formed, dated lines and return its contents.

    Rejected files, malformed lines and undated lines go to the table's ``load`` quarantine.
    """
    spark = files_df.sparkSession
    year_table = YearTable(spark, table_path)
    with cached(parse_lines(split_into_lines(files_df, by_name))) as lines_df:
        write_rejects(
            rejected(lines_df), get_quarantine_table(spark, table_path, "load")
        )
        year_table.replace(repartition_by_year(to_storage_schema(accepted(lines_df))))
    return year_table.read()


def load_observations(observations: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the year table with all ``observations``, including undated rows, and return it."""
    year_table = YearTable(observations.sparkSession, table_path)
    year_table.replace(to_storage_schema(to_readings(observations)))
    return year_table.read()


def open_observations(
    spark: SparkSession, source: str, *, by_name: bool = True, report: str | None = None
) -> DataFrame:
    """Read ``source`` as a year table, plain Parquet or an archive (see ``scan_archive``)."""
    folder = Folder(spark, source)
    if not folder.exists():
        raise FileNotFoundError(f"no observations at {source}")
    year_table = YearTable(spark, source)
    if year_table.exists():
        return year_table.read()
    if list_year_folders(spark, source) or not (
        folder.is_file() or folder.matching("[^._]*")
    ):
        return scan_archive(spark, source, by_name=by_name, report=report)
    return spark.read.parquet(source)
