"""Reconcile a local archive with the remote listings, without downloading or modifying its files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from skyledger.jobs.download import extract_listed_files, match_stored_files
from skyledger.operators.listings import (
    FIRST_YEAR,
    LAST_YEAR,
    listing_state,
    build_listing_urls,
)
from skyledger.plans.reuse import materialize
from skyledger.sources.archive import inspect_files
from skyledger.sources.fetching import Fetcher, HttpFetcher

_FILE_STATES = ("intact", "damaged", "missing", "unlisted")


class Reconciliation(NamedTuple):
    """``years`` has one row per archive and year; ``faults`` has one per file with a discrepancy."""

    years: DataFrame
    faults: DataFrame


def reconcile_archive(
    base_urls: DataFrame,
    archive_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    fetch: Fetcher = HttpFetcher(),
) -> Reconciliation:
    """Compare the listings of the remote archives (``base_url``) with the files in ``archive_dir``.

    A listed file is ``intact`` if stored with the standard header and a trailing newline,
    ``damaged`` if it fails either check, and ``missing`` if not stored. A stored file absent from
    its listing is ``unlisted``. If a listing could not be read, only ``n_stored`` is known and the
    year is not ``complete``.
    """
    responses = materialize(fetch(build_listing_urls(base_urls, first_year, last_year)))
    listings = responses.select(
        col("url").alias("address"),
        "base_url",
        "year",
        listing_state().alias("listing"),
    )
    stored_files = inspect_files(base_urls.sparkSession, archive_dir)
    stored_files = materialize(
        stored_files.filter(expr("endswith(url, file_name) OR url = path"))
    )
    matched = match_stored_files(extract_listed_files(responses), stored_files).select(
        "url", "file_name", "copy.*"
    )
    state = when(col("complete"), "intact").when(~col("complete"), "damaged")
    unlisted = stored_files.join(matched, "path", "left_anti").withColumn(
        "state", lit("unlisted")
    )
    files = matched.withColumn("state", state.otherwise("missing")).unionByName(
        unlisted, True
    )
    listing_url = expr("left(url, length(url) - length(file_name)) AS address")
    files = files.select(listing_url, "url", "state")

    conditions = {f"n_{name}": col("state") == name for name in _FILE_STATES}
    counts = files.groupBy("address").agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    is_read = col("listing") == "read"
    listing_counts = listings.join(counts, "address", "left").fillna(
        0, list(conditions)
    )
    years = listing_counts.select(
        "base_url",
        "year",
        "listing",
        expr("n_intact + n_damaged + n_unlisted AS n_stored"),
        *[when(is_read, col(name)).alias(name) for name in conditions],
        (is_read & expr("n_damaged + n_missing = 0")).alias("complete"),
    )
    faults = files.filter("state != 'intact'").join(
        listings.filter(is_read), "address", "left_semi"
    )
    return Reconciliation(years, faults.drop("address"))
