"""Queries that crawl and download the remote archives by replaying recorded HTTP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.jobs.archive_summary import summarise_archives
from skyledger.jobs.download import (
    DownloadManifest,
    download_archive,
    fetch_and_persist,
    extract_listed_files,
)
from skyledger.jobs.reconcile import reconcile_archive
from skyledger.operators import listings
from skyledger.plans.reuse import create_scratch_dir
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    create_local_archive,
    recorded_file_fetcher,
    recorded_listing_fetcher,
)
from skyledger.schema import STANDARD_HEADER
from skyledger.sources.archive import inspect_files
from skyledger.sources.datasets import read_dataset
from skyledger.sources.download_log import with_progress


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing URL for each archive and year, and check whether the listing exists."""
    urls = listings.build_listing_urls(read_dataset(spark, data_dir, "archive_roots"))
    responses = recorded_listing_fetcher(spark, data_dir)(urls)
    return responses.selectExpr("base_url", "year", "url", "ok AS found")


LISTING_URLS_SQL = """
    SELECT base_url, year, base_url || year || '/' AS url,
           base_url || year || '/' IN (SELECT url FROM listing_pages) AS found
    FROM (SELECT DISTINCT base_url, unnest(range(1929, 1938))::INT AS year FROM archive_roots)"""


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link text from each file row on the listing pages."""
    return listings.listing_links(
        read_dataset(spark, data_dir, "listing_pages").drop("list_year")
    )


# The SQL decodes only the most common HTML entities; the Spark implementation decodes all of them.
LISTING_LINKS_SQL = r"""
    WITH table_rows AS (
        SELECT url, unnest(found) AS cells, generate_subscripts(found, 1)::INT - 1 AS pos
        FROM (SELECT url, regexp_extract_all(html, '(?is)<tr\b.*?</tr>') AS found
              FROM listing_pages)),
    links AS (
        SELECT url, pos, regexp_extract(cells, '(?is)<a\b[^>]*>(.*?)</a>', 1) AS markup
        FROM table_rows WHERE pos >= 3 AND regexp_matches(cells, '(?i)<a\b'))
    SELECT url, pos, regexp_replace(markup, '<[^>]*>', '', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS link_text
    FROM links"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a download manifest with one row per listed file, excluding unsafe file names."""
    pages = read_dataset(spark, data_dir, "listing_pages")
    return listings.build_file_manifest(pages.withColumnRenamed("list_year", "year"))


FILE_MANIFEST_SQL = rf"""
    SELECT DISTINCT page.url AS listing_url, link_text AS file_name, list_year AS year,
           page.url || link_text AS url
    FROM ({LISTING_LINKS_SQL}) JOIN listing_pages AS page USING (url)
    WHERE link_text <> '' AND NOT contains(link_text, '/') AND NOT contains(link_text, '\')
      AND NOT contains(link_text, '..')"""

_FILES_TO_DOWNLOAD = f"""(
    SELECT url, year, file_name, body FROM ({FILE_MANIFEST_SQL}) LEFT JOIN {sql.FETCHED} USING (url)
    WHERE listing_url IN (SELECT url FROM ({LISTING_URLS_SQL})))"""


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each listed file as text with up to three attempts, keeping failures as rows."""
    requests = file_manifest(spark, data_dir).select("url").distinct()
    responses_dir = create_scratch_dir(spark, "answers")
    responses = fetch_and_persist(
        requests, recorded_file_fetcher(spark, data_dir), responses_dir
    )
    return responses.withColumn("body", col("body").cast("string"))


FETCH_FILES_SQL = f"""
    SELECT url, body IS NOT NULL AS ok, coalesce(attempt, 3) AS tries,
           if(ok, 200, last_status) AS status, body,
           if(ok, NULL, coalesce('HTTP status ' || status, 'no answer')) AS error
    FROM (SELECT DISTINCT url FROM ({FILE_MANIFEST_SQL})) LEFT JOIN {sql.FETCHED} USING (url)
    LEFT JOIN (SELECT url, arg_max(http_status, attempt) AS last_status FROM file_responses
               WHERE attempt BETWEEN 1 AND 3 AND http_status IS NOT NULL GROUP BY url)
    USING (url)"""


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and successfully fetched files, per year and in total."""
    urls = listings.build_listing_urls(read_dataset(spark, data_dir, "archive_roots"))
    files = extract_listed_files(recorded_listing_fetcher(spark, data_dir)(urls))
    return listings.summarise_ingest(recorded_file_fetcher(spark, data_dir)(files))


INGEST_SUMMARY_SQL = f"""
    SELECT year, count(url) AS listed, count(body) AS fetched
    FROM (SELECT unnest(range(1929, 1938))::INT AS year) LEFT JOIN {_FILES_TO_DOWNLOAD} USING (year)
    GROUP BY ROLLUP (year)"""


def archive_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download all listed files into an empty archive and return their sizes and checksums."""
    files = _download(spark, data_dir, create_scratch_dir(spark, "archive")).files
    return files.selectExpr(
        "url", "year", "file_name", "outcome != 'failed' AS ok", "n_bytes", "sha256"
    )


ARCHIVE_DOWNLOAD_SQL = f"""
    SELECT url, year, file_name, body IS NOT NULL AS ok, strlen(body) AS n_bytes,
           sha256(body) AS sha256
    FROM {_FILES_TO_DOWNLOAD}"""


def archive_download_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a download, marking listed files as skipped (already complete), fetched or failed."""
    files = _download(
        spark, data_dir, create_local_archive(spark, data_dir), resume=True
    ).files
    return files.filter("outcome != 'unlisted'").selectExpr(
        "url",
        "if(outcome IN ('skipped', 'failed'), outcome, 'fetched') AS outcome",
        "if(outcome = 'failed', NULL, sha256) AS sha256",
    )


ARCHIVE_DOWNLOAD_RESUME_SQL = rf"""
    SELECT url, CASE WHEN kept IS NOT NULL THEN 'skipped' WHEN body IS NOT NULL THEN 'fetched'
                     ELSE 'failed' END AS outcome, sha256(coalesce(kept, body)) AS sha256
    FROM {_FILES_TO_DOWNLOAD} LEFT JOIN (
        SELECT url, body AS kept FROM station_files
        WHERE regexp_matches(body, '^{STANDARD_HEADER}\r?\n') AND ends_with(body, e'\n')
    ) USING (url)"""


def archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an existing archive, marking stored files as added, replaced, unchanged or kept."""
    files = _download(spark, data_dir, create_local_archive(spark, data_dir)).files
    return files.filter("sha256 IS NOT NULL").selectExpr(
        "url",
        "if(outcome IN ('unlisted', 'failed'), 'kept', outcome) AS outcome",
        "sha256",
    )


ARCHIVE_REFRESH_SQL = f"""
    SELECT url, CASE WHEN fresh IS NULL THEN 'kept' WHEN body IS NULL THEN 'added'
                     WHEN fresh = body THEN 'unchanged' ELSE 'replaced' END AS outcome,
           sha256(coalesce(fresh, body)) AS sha256
    FROM station_files
    FULL JOIN (SELECT url, body AS fresh FROM {_FILES_TO_DOWNLOAD} WHERE body IS NOT NULL) USING (url)"""


def plain_folder_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a plain ``<year>/<name>`` archive and return each path's outcome and checksum."""
    archive_dir = create_local_archive(spark, data_dir, plain=True)
    files = _download(spark, data_dir, archive_dir, plain=True).files
    outcome_expr = (
        "if(outcome IN ('replaced', 'unchanged'), 'overwritten', outcome) AS outcome"
    )
    outcomes = files.selectExpr("year", "file_name", outcome_expr).distinct()
    checksums = inspect_files(spark, archive_dir).selectExpr(
        "file_year AS year", "file_name", "sha256"
    )
    return outcomes.join(checksums, ["year", "file_name"], "left")


PLAIN_FOLDER_DOWNLOAD_SQL = f"""
    SELECT year, file_name,
           CASE WHEN claims IS NULL THEN 'unlisted' WHEN claims > 1 THEN 'conflict'
                WHEN fresh IS NULL THEN 'failed' WHEN kept IS NULL THEN 'added'
                ELSE 'overwritten' END AS outcome,
           sha256(if(claims = 1, coalesce(fresh, kept), kept)) AS sha256
    FROM (SELECT file_year AS year, file_name, arg_min(body, url) AS kept
          FROM station_files GROUP BY ALL)
    FULL JOIN (SELECT year, file_name, count(*) AS claims, min(body) AS fresh
               FROM {_FILES_TO_DOWNLOAD} GROUP BY ALL) USING (year, file_name)"""


def logged_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download attempt with a running count of fetched files and the total listed."""
    manifest = _download(
        spark, data_dir, create_scratch_dir(spark, "archive"), reports=4
    )
    # Cast to string because date_format would apply the session time zone to this TIMESTAMP_NTZ.
    timestamp_expr = r"regexp_replace(string(answered_at), '(:..)$', '$1.')"
    return with_progress(manifest.tries).selectExpr(
        "url",
        "attempt",
        "http_status AS status",
        "n_bytes",
        f"rpad({timestamp_expr}, length('yyyy-MM-dd HH:mm:ss.SSSSSS'), '0') AS answered_at",
        "n_fetched",
        "n_listed",
    )


LOGGED_DOWNLOAD_SQL = f"""
    WITH wanted AS {_FILES_TO_DOWNLOAD}, tries AS (
        SELECT url, unnest(range(1, coalesce(attempt, 3) + 1))::INT AS attempt
        FROM wanted LEFT JOIN {sql.FETCHED} USING (url))
    SELECT url, attempt, http_status AS status, strlen(body) AS n_bytes,
           strftime(answers.answered_at, '%Y-%m-%d %H:%M:%S.%f') AS answered_at,
           CASE WHEN answers.answered_at IS NOT NULL THEN
               count(*) FILTER (http_status = 200) OVER (ORDER BY answers.answered_at)
           END AS n_fetched,
           (SELECT count(*) FROM wanted) AS n_listed
    FROM tries LEFT JOIN file_responses AS answers USING (url, attempt)"""


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archive year against its listing, counting intact, damaged and missing files."""
    roots = read_dataset(spark, data_dir, "archive_roots")
    archive_dir = create_local_archive(spark, data_dir)
    return reconcile_archive(
        roots, archive_dir, fetch=recorded_listing_fetcher(spark, data_dir)
    ).years


ARCHIVE_RECONCILIATION_SQL = rf"""
    WITH years AS (
        SELECT base_url, year, url AS listing_url,
               CASE WHEN html IS NULL THEN 'absent'
                    WHEN regexp_matches(html, '(?i)<tr\b') THEN 'read'
                    ELSE 'unusable' END AS listing
        FROM ({LISTING_URLS_SQL}) LEFT JOIN listing_pages USING (url)),
    files AS (
        SELECT listing_url, url IS NOT NULL AS listed, intact
        FROM ({FILE_MANIFEST_SQL}) FULL JOIN (
            SELECT listing_url, file_name, ends_with(body, e'\n')
                   AND regexp_matches(body, '^{STANDARD_HEADER}\r?\n') AS intact
            FROM years JOIN station_files ON url = listing_url || file_name
        ) USING (listing_url, file_name))
    SELECT base_url, year, listing, count(intact) AS n_stored,
           if(listing = 'read', count(*) FILTER (listed AND intact), NULL) AS n_intact,
           if(listing = 'read', count(*) FILTER (listed AND NOT intact), NULL) AS n_damaged,
           if(listing = 'read', count(*) FILTER (listed AND intact IS NULL), NULL) AS n_missing,
           if(listing = 'read', count(*) FILTER (NOT listed), NULL) AS n_unlisted,
           coalesce(n_damaged + n_missing = 0, false) AS complete
    FROM years LEFT JOIN files USING (listing_url) GROUP BY base_url, year, listing"""


def archive_to_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and download the archives, then compute monthly temperature statistics."""
    return summarise_archives(
        read_dataset(spark, data_dir, "archive_roots"),
        create_scratch_dir(spark, "archive"),
        "temp_mean",
        fetch=recorded_file_fetcher(spark, data_dir),
        fetch_listings=recorded_listing_fetcher(spark, data_dir),
    ).statistics


ARCHIVE_TO_MONTHLY_SUMMARY_SQL = sql.statistics(
    sql.file_readings(f"(SELECT url, body FROM {_FILES_TO_DOWNLOAD})"),
    "year, month",
    "temp_mean",
)


def _download(
    spark: SparkSession, data_dir: str, archive_dir: str, **options
) -> DownloadManifest:
    return download_archive(
        read_dataset(spark, data_dir, "archive_roots"),
        archive_dir,
        fetch=recorded_file_fetcher(spark, data_dir),
        fetch_listings=recorded_listing_fetcher(spark, data_dir),
        **options,
    )
