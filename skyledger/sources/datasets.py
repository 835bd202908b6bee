"""Parquet datasets in a data directory. Explicit schemas avoid inference from file footers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from skyledger.schema import MEASURES, TEXT_COLUMNS


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "observations": _string_columns_ddl(*TEXT_COLUMNS),
    "observation_feed": (
        f"delivery_id bigint, received_at timestamp_ntz, {_string_columns_ddl('station', 'obs_date', *MEASURES)}"
    ),
    "archive_roots": "root_id bigint, base_url string",
    "listing_pages": "url string, list_year int, html string",
    "file_responses": (
        "url string, attempt int, answered_at timestamp_ntz, http_status int, body string"
    ),
    "station_files": "url string, file_year int, file_name string, body string",
    "interval_requests": "interval_id bigint, interval_text string, measure_name string",
    "prediction_requests": (
        "request_id bigint, interval_id bigint, "
        + _string_columns_ddl("target_name", "predictor_name", "value_text")
    ),
    "session_steps": (
        "step_id bigint, session_id bigint, "
        + _string_columns_ddl("step_kind", "interval_text", "begin_text", "end_text")
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def file_position() -> Column:
    """Build a row identifier from Parquet file metadata, independent of input partitioning."""
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
