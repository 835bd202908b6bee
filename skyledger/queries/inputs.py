"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.selection import to_readings, with_dates
from skyledger.plans.reuse import create_scratch_dir
from skyledger.sources.archive import unpack_files
from skyledger.sources.datasets import read_dataset
from skyledger.sources.fetching import RecordedFetcher


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw observations with all columns as strings."""
    return read_dataset(spark, data_dir, "observations")


def load_dated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations with ``obs_date`` parsed as a date."""
    return with_dates(observations(spark, data_dir))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations with typed date and measure columns."""
    return to_readings(observations(spark, data_dir))


def create_local_archive(
    spark: SparkSession, data_dir: str, plain: bool = False
) -> str:
    """Unpack ``station_files`` by year into a new scratch directory and return its path."""
    archive_dir = create_scratch_dir(spark, "archive")
    unpack_files(read_dataset(spark, data_dir, "station_files"), archive_dir, plain)
    return archive_dir


def recorded_file_fetcher(spark: SparkSession, data_dir: str) -> RecordedFetcher:
    """Return a fetcher that replays the remote archives' recorded file responses."""
    return RecordedFetcher(read_dataset(spark, data_dir, "file_responses"))


def recorded_listing_fetcher(spark: SparkSession, data_dir: str) -> RecordedFetcher:
    """Return a fetcher that replays the remote archives' recorded listing pages."""
    return RecordedFetcher.of_pages(read_dataset(spark, data_dir, "listing_pages"))
