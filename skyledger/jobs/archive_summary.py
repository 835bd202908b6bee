"""The whole way from the addresses of remote archives to monthly statistics."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.jobs.download import download_archive
from skyledger.jobs.explore import describe_measure
from skyledger.jobs.load import scan_archive
from skyledger.operators.listings import FIRST_YEAR, LAST_YEAR
from skyledger.schema import require_measures
from skyledger.sources.fetching import Fetcher, HttpFetcher
from skyledger.sources.tables import Table


class ArchiveSummary(NamedTuple):
    """Statistics by year and month, plus the failed downloads and rejected records they exclude."""

    statistics: DataFrame
    failed_fetches: DataFrame
    rejected: DataFrame


def summarise_archives(
    base_urls_df: DataFrame,
    target: str,
    measure: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    *,
    fetch: Fetcher = HttpFetcher(),
    fetch_listings: Fetcher | None = None,
) -> ArchiveSummary:
    """Download the archives to ``target`` and summarise a measure over all files stored there."""
    require_measures(measure)
    spark = base_urls_df.sparkSession
    manifest = download_archive(
        base_urls_df,
        target,
        first_year,
        last_year,
        fetch=fetch,
        fetch_listings=fetch_listings,
    )
    rejects_path = f"{target}/_rejected"
    observations = scan_archive(spark, target, report=rejects_path)
    return ArchiveSummary(
        describe_measure(observations, measure, "year_month"),
        manifest.files.filter("outcome = 'failed'"),
        Table(spark, rejects_path).read(),
    )
