"""Download remote archives into year folders, with support for resuming and refreshing."""

import logging
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from skyledger.operators.listings import (
    FIRST_YEAR,
    LAST_YEAR,
    build_file_manifest,
    summarise_ingest,
    listing_state,
    build_listing_urls,
)
from skyledger.plans.reuse import materialize
from skyledger.plans.waves import split_into_waves
from skyledger.sources.archive import inspect_files, write_files, list_year_folders
from skyledger.sources.archive_paths import (
    is_plain_path,
    location_from_origin,
    plain_location,
)
from skyledger.sources.download_log import DownloadLog
from skyledger.sources.fetching import Fetcher, HttpFetcher, wave_fetchers
from skyledger.sources.tables import Table

logger = logging.getLogger(__name__)

# Approximate maximum number of files per wave (batch of requests). A failed task retries only its
# own partition of one wave. The download log and progress are updated after each wave.
FILES_PER_WAVE = 20_000

_FETCHED_CONDITION = "outcome IN ('added', 'replaced', 'unchanged')"
_FILE_KEY_COLUMNS = ["year", "file_name"]


@dataclass(frozen=True)
class DownloadManifest:
    """Metadata for a download run, persisted in the archive's ``_download`` folder.

    ``listings`` holds the response for each listing page, with its state in ``listing``. ``tries``
    holds this run's logged attempts. ``files`` has one row per listed or previously stored URL,
    with the request's ``tries``, ``status`` and ``error``, the ``n_bytes`` and ``sha256`` of the
    currently stored file, if any, and one of these outcomes:

    - ``added``, ``replaced``, ``unchanged``: fetched and stored;
    - ``failed``: the fetch failed; any existing copy is untouched;
    - ``skipped``: already complete, so not requested;
    - ``conflict``: not requested, because other URLs map to the same plain path;
    - ``unlisted``: previously stored but absent from this run's listings.
    """

    listings: DataFrame
    files: DataFrame
    tries: DataFrame
    first_year: int
    last_year: int

    def summary(self) -> DataFrame:
        """Count listed files, fetched files and unavailable listings, per year and in total.

        An ``absent`` listing does not exist. An ``unanswered`` or ``unusable`` listing may mean
        that a whole year of files is missing.
        """
        listed_df = self.files.filter("outcome != 'unlisted'").withColumn(
            "ok", expr(_FETCHED_CONDITION)
        )
        return summarise_ingest(
            listed_df, self.first_year, self.last_year, self.listings
        )


def fetch_and_persist(requests_df: DataFrame, fetch: Fetcher, path: str) -> DataFrame:
    """Eagerly fetch each ``url`` and write the responses to a table, so reuse does not refetch."""
    responses_table = Table(requests_df.sparkSession, path)
    responses_table.replace(fetch(requests_df).drop("log"))
    return responses_table.read()


def extract_listed_files(listings_df: DataFrame) -> DataFrame:
    """Extract each file's ``url``, ``year`` and ``file_name`` from the successful listings."""
    pages_df = listings_df.filter("ok").select(
        "url", "year", col("body").cast("string").alias("html")
    )
    return build_file_manifest(pages_df).select("url", "year", "file_name")


def download_archive(
    base_urls_df: DataFrame,
    target: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    *,
    resume: bool = False,
    plain: bool = False,
    reports: int = 1,
    fetch: Fetcher = HttpFetcher(),
    fetch_listings: Fetcher | None = None,
) -> DownloadManifest:
    """Download every file listed under each ``base_url`` for the year range to ``target``.

    Files are added or overwritten individually and never deleted. With ``resume``, files that are
    already complete (standard header and trailing newline) are skipped. Response bodies are written
    directly to their files; only sizes and checksums are recorded. Attempts are logged and progress
    is reported in at least ``reports`` steps, if that many files are pending.

    A plain ``<year>/<name>`` file is treated as the copy of the single URL with that year and name.
    With ``plain``, new files use that layout too, and paths shared by multiple URLs are reported
    and skipped. Without it, an existing plain file matching multiple URLs raises ``ValueError``.
    """
    spark = base_urls_df.sparkSession
    listing_urls_df = build_listing_urls(base_urls_df, first_year, last_year)
    responses_df = fetch_and_persist(
        listing_urls_df, fetch_listings or fetch, f"{target}/_download/listings"
    )
    listings_df = responses_df.withColumn("listing", listing_state()).drop("body")
    if num_failed_listings := listings_df.filter(
        "listing IN ('unanswered', 'unusable')"
    ).count():
        logger.warning(
            "%d listings could not be fetched or read, and so list no files",
            num_failed_listings,
        )

    plan_df = materialize(
        _plan_download(extract_listed_files(responses_df), target, resume, plain)
    )
    predicates = [
        "outcome IS DISTINCT FROM 'unlisted'",
        "outcome IS NULL",
        "outcome = 'conflict'",
    ]
    num_listed, num_pending, num_conflicts = plan_df.agg(
        *[count_if(expr(predicate)) for predicate in predicates]
    ).first()
    if num_conflicts:
        example_url = plan_df.filter("outcome = 'conflict'").first().url
        message = (
            f"{num_conflicts} URLs, such as {example_url}, claim the same plain files"
        )
        if not plain:
            raise ValueError(message)
        logger.warning(message)

    files_table = Table(spark, f"{target}/_download/files")
    download_log = DownloadLog(spark, target)
    run_id, num_fetched = uuid.uuid4().hex, 0
    num_waves = max(min(reports, num_pending), math.ceil(num_pending / FILES_PER_WAVE))
    pending_waves = split_into_waves(
        plan_df.filter("outcome IS NULL"), "url", num_waves
    )
    for wave_index, (requests_df, fetch_wave) in enumerate(
        zip(pending_waves, wave_fetchers(fetch, num_waves))
    ):
        results_df = materialize(
            _fetch_and_store(requests_df, fetch_wave, target, plain)
        )
        download_log.append(results_df, run_id, num_listed)
        metrics = Observation()
        outcomes_df = results_df.drop("log").observe(
            metrics, expr(f"count_if({_FETCHED_CONDITION}) AS fetched")
        )
        if wave_index == 0:
            files_table.replace(
                outcomes_df.unionByName(plan_df.dropna(subset="outcome"), True)
            )
        else:
            files_table.append(outcomes_df)
        num_fetched += metrics.get["fetched"]
        percent = 100 * num_fetched // num_listed if num_listed else 100
        logger.info("fetched %d of %d files (%d%%)", num_fetched, num_listed, percent)
    attempts_df = download_log.read().filter(col("run") == run_id).drop("run")
    return DownloadManifest(
        listings_df, files_table.read(), attempts_df, first_year, last_year
    )


def match_stored_files(listed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join each listed file to its stored ``copy`` and count the URLs sharing its year and name.

    ``stored_df`` comes from ``inspect_files``. URL-specific copies take precedence over plain ones.
    """
    file_metadata = struct("path", "n_bytes", "sha256", "complete")
    url_copies_df = stored_df.filter(~is_plain_path("path")).select(
        "url", file_metadata.alias("own")
    )
    plain_copies_df = stored_df.filter(is_plain_path("path")).select(
        col("file_year").alias("year"), "file_name", file_metadata.alias("shared")
    )
    url_counts_df = listed_df.groupBy(_FILE_KEY_COLUMNS).agg(count("*").alias("claims"))
    file_keys_df = url_counts_df.join(plain_copies_df, _FILE_KEY_COLUMNS, "left")
    matched_df = listed_df.join(materialize(file_keys_df), _FILE_KEY_COLUMNS).join(
        url_copies_df, "url", "left"
    )
    return matched_df.select(
        *listed_df.columns, "claims", coalesce("own", "shared").alias("copy")
    )


def _plan_download(
    listed_df: DataFrame, target: str, resume: bool, plain: bool
) -> DataFrame:
    """Return all listed or stored files, with a null ``outcome`` for those that need fetching."""
    spark = listed_df.sparkSession
    columns = [*listed_df.columns, "path", "n_bytes", "sha256", "outcome"]
    stored_df = inspect_files(spark, target).withColumn("year", col("file_year"))
    stored_df = stored_df.withColumn("outcome", lit("unlisted"))
    if not (plain or list_year_folders(spark, target)):
        return listed_df.unionByName(
            stored_df.select(columns), allowMissingColumns=True
        )

    stored_df = materialize(stored_df)
    matched_df = match_stored_files(materialize(listed_df), stored_df).select(
        "*", "copy.*"
    )
    has_conflict = (col("claims") > 1) & coalesce(is_plain_path("path"), lit(plain))
    outcome = when(has_conflict, "conflict").when(col("complete") & resume, "skipped")
    unlisted_df = stored_df.join(matched_df, "path", "left_anti")
    return (
        matched_df.withColumn("outcome", outcome)
        .select(columns)
        .union(unlisted_df.select(columns))
    )


def _fetch_and_store(
    requests_df: DataFrame, fetch: Fetcher, target: str, plain: bool
) -> DataFrame:
    year, file_name = map(col, _FILE_KEY_COLUMNS)
    location = (
        plain_location(year, file_name)
        if plain
        else location_from_origin(col("url"), year, file_name)
    )
    responses_df = fetch(requests_df).withColumns(
        {"place": location, "digest": sha2("body", 256)}
    )
    outcome = (
        when(col("digest").isNull(), "failed")
        .when(col("sha256").isNull(), "added")
        .when(col("sha256") == col("digest"), "unchanged")
        .otherwise("replaced")
    )
    path = coalesce("path", "place.path")
    classified_df = responses_df.withColumns(
        {
            "outcome": outcome,
            "path": path,
            "place": col("place").withField("path", path),
            "n_bytes": coalesce(octet_length("body"), "n_bytes"),
            "sha256": coalesce("digest", "sha256"),
        }
    )
    return write_files(classified_df.drop("ok", "digest"), target)
