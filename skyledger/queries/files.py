"""Queries that read, validate, load, export and update stored observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.load import (
    load_archive,
    load_files,
    load_observations,
    scan_archive,
)
from skyledger.jobs.merge import merge_files, upsert_deliveries
from skyledger.operators.station_files import audit_files
from skyledger.plans.reuse import create_scratch_dir
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    create_local_archive,
    observations,
    recorded_file_fetcher,
)
from skyledger.schema import HEADER_NAMES, MEASURES, STANDARD_HEADER, TEXT_COLUMNS
from skyledger.sources.datasets import read_dataset
from skyledger.sources.observations import (
    export_by_year,
    get_quarantine_table,
    read_export,
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's CSV files as string columns, rejecting files with a non-standard header."""
    archive_dir = create_local_archive(spark, data_dir)
    report_dir = create_scratch_dir(spark, "report")
    return scan_archive(spark, archive_dir, report=report_dir).drop("url")


CSV_SCAN_SQL = f"""
    SELECT file_year, file_name, {", ".join(TEXT_COLUMNS)}
    FROM {sql.standard_header_lines("station_files")} WHERE whole"""


def csv_scan_mixed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's CSV files, matching columns by name to allow reordered or extra columns."""
    archive_dir = create_local_archive(spark, data_dir)
    report_dir = create_scratch_dir(spark, "report")
    return scan_archive(spark, archive_dir, by_name=True, report=report_dir).drop("url")


_COLUMNS_BY_NAME = ", ".join(
    f"nullif(fields[list_position(names, '{header_name}')], '') AS {name}"
    for name, header_name in HEADER_NAMES.items()
)
CSV_SCAN_MIXED_HEADERS_SQL = f"""
    SELECT file_year, file_name, {_COLUMNS_BY_NAME}
    FROM (SELECT *, {sql.csv_fields("header")} AS names, {sql.csv_fields("line")} AS fields
          FROM {sql.numbered_lines("station_files")} WHERE line_number > 1 AND line <> '')
    WHERE 'DATE' IN names AND list_unique(names) = len(names) AND len(fields) = len(names)"""


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored file for an invalid header, malformed lines and dates outside its year."""
    return audit_files(read_dataset(spark, data_dir, "station_files"))


FILE_AUDIT_SQL = rf"""
    SELECT url, verdict,
           if(verdict = 'sound', count(*) FILTER (whole), NULL) AS n_rows,
           if(verdict = 'sound', count(*) FILTER (NOT whole), NULL) AS n_broken,
           if(verdict = 'sound', count(*) FILTER (whole AND day IS NULL), NULL) AS n_undated,
           if(verdict = 'sound', count(*) FILTER (whole AND year(day) <> file_year), NULL)
               AS n_misfiled
    FROM (SELECT url, CASE WHEN regexp_matches(body, '^{STANDARD_HEADER}(\r?\n|$)') THEN 'sound'
                           WHEN body = '' THEN 'empty' ELSE 'bad_header' END AS verdict
          FROM station_files)
    LEFT JOIN (SELECT *, {sql.day("obs_date")} AS day FROM {sql.standard_header_lines("station_files")})
    USING (url) GROUP BY url, verdict"""


def csv_to_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the small CSV files into one typed table partitioned by year, then read it back."""
    readings = load_archive(
        spark, create_local_archive(spark, data_dir), create_scratch_dir(spark, "table")
    )
    return readings.select("year", "file_name", "station", "obs_date", *MEASURES)


CSV_TO_YEAR_TABLE_SQL = f"""
    SELECT year, file_name, station, obs_date, {sql.MEASURE_COLUMNS}
    FROM {sql.file_readings("station_files")} WHERE obs_date IS NOT NULL"""


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and return the quarantined files and lines with their rejection reasons."""
    table_dir = create_scratch_dir(spark, "table")
    load_archive(spark, create_local_archive(spark, data_dir), table_dir)
    return (
        get_quarantine_table(spark, table_dir, "load")
        .read()
        .select("url", "problem", "line")
    )


LOAD_QUARANTINE_SQL = f"""
    SELECT url, if(whole, 'undated_line', 'broken_line') AS problem, line
    FROM {sql.standard_header_lines("station_files")} WHERE NOT whole OR {sql.day("obs_date")} IS NULL
    UNION ALL SELECT url, if(is_empty, 'empty', 'bad_header'), line
    FROM {sql.numbered_lines("(SELECT *, body = '' AS is_empty FROM station_files)")}
    WHERE line_number = 1 AND header <> '{STANDARD_HEADER}'"""


def write_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations as CSV with headers, partitioned by year, then read them back."""
    export_dir = create_scratch_dir(spark, "export")
    export_by_year(observations(spark, data_dir), export_dir)
    return read_export(spark, export_dir)


WRITE_BY_YEAR_SQL = f"""
    SELECT year({sql.day("obs_date")})::INT AS year, nullif(COLUMNS(*), '') FROM observations"""


def year_table_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new download into the year-partitioned table, replacing rows by source file."""
    table_dir = create_scratch_dir(spark, "table")
    load_files(read_dataset(spark, data_dir, "station_files"), table_dir)
    requests = read_dataset(spark, data_dir, "file_responses").select("url").distinct()
    fetched = recorded_file_fetcher(spark, data_dir)(requests).filter("ok")
    files = fetched.selectExpr(
        "url", "substring_index(url, '/', -1) AS file_name", "string(body) AS body"
    )
    return merge_files(files, table_dir).select(
        "url", "year", "station", "obs_date", *MEASURES
    )


YEAR_TABLE_FILE_MERGE_SQL = rf"""
    WITH reissued AS (
        SELECT url, body FROM {sql.FETCHED}
        WHERE regexp_matches(body, '^{STANDARD_HEADER}(\r?\n|$)')),
    files AS (FROM reissued UNION ALL
              SELECT url, body FROM station_files ANTI JOIN reissued USING (url))
    SELECT url, year, station, obs_date, {sql.MEASURE_COLUMNS}
    FROM {sql.file_readings("files")} WHERE obs_date IS NOT NULL"""


def observations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected summaries into the observations by station and date."""
    table_dir = create_scratch_dir(spark, "table")
    load_observations(observations(spark, data_dir), table_dir)
    merged = upsert_deliveries(
        read_dataset(spark, data_dir, "observation_feed"), table_dir
    )
    return merged.select("station", "obs_date", *MEASURES, "delivery_id")


OBSERVATIONS_UPSERT_SQL = f"""
    WITH standing AS {sql.LATEST_DELIVERIES}
    SELECT station, obs_date, {sql.MEASURE_COLUMNS}, delivery_id FROM standing
    UNION ALL SELECT station, obs_date, {sql.MEASURE_COLUMNS}, NULL
    FROM {sql.READINGS} ANTI JOIN standing USING (station, obs_date)"""
