"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.coverage import summarise_year_table
from skyledger.plans.reuse import create_scratch_dir
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import create_local_archive, load_readings
from skyledger.sources.datasets import SCHEMAS, dataset_path
from skyledger.sources.tables import YearTable
from skyledger.streaming import downloads, feed
from skyledger.streaming.inputs import read_parquet_stream


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive's files into the typed table and summarise it by year."""
    table_path = create_scratch_dir(spark, "table")
    downloads.start_file_ingest(
        spark, create_local_archive(spark, data_dir), table_path
    ).awaitTermination()
    summary_df = summarise_year_table(YearTable(spark, table_path).read(), "temp_mean")
    return summary_df.withColumnsRenamed({"n": "n_temp", "mean": "mean_temp"})


STREAM_FILE_INGEST_SQL = f"""
    SELECT year, count(DISTINCT url) AS n_files, count(*) AS n_rows, count(temp_mean) AS n_temp,
           avg(temp_mean) AS mean_temp, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM {sql.file_readings("station_files")} WHERE obs_date IS NOT NULL GROUP BY year"""


def stream_download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate download successes, failures, timeouts and bytes per ten-minute window."""
    responses_df, output_dir = _stream_and_target(spark, data_dir, "file_responses")
    attempts_df = responses_df.selectExpr(
        "answered_at", "http_status", "octet_length(body) AS n_bytes"
    )
    downloads.start_download_metrics(attempts_df, output_dir).awaitTermination()
    return downloads.read_progress(spark, output_dir)


STREAM_DOWNLOAD_PROGRESS_SQL = """
    SELECT strftime(time_bucket(INTERVAL 10 MINUTES, answered_at), '%Y-%m-%d %H:%M')
               AS window_start,
           count(*) FILTER (http_status = 200) AS n_ok,
           count(*) FILTER (http_status <> 200) AS n_failed,
           count(*) FILTER (http_status IS NULL) AS n_timeout,
           sum(if(http_status = 200, strlen(body), 0))::BIGINT AS n_bytes
    FROM file_responses GROUP BY window_start"""


def stream_monthly_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the feed's temperatures by year and month."""
    deliveries_df, output_dir = _stream_and_target(spark, data_dir, "observation_feed")
    feed.start_monthly_statistics(
        deliveries_df, "temp_mean", output_dir
    ).awaitTermination()
    return feed.read_monthly_statistics(spark, output_dir)


STREAM_MONTHLY_DESCRIBE_SQL = sql.statistics(sql.DELIVERIES, "year, month", "temp_mean")


def stream_corrected_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean temperatures from the latest delivery for each station and date."""
    deliveries_df, output_dir = _stream_and_target(spark, data_dir, "observation_feed")
    feed.start_latest_deliveries(deliveries_df, output_dir).awaitTermination()
    return feed.read_corrected_means(spark, output_dir, "temp_mean")


STREAM_CORRECTED_MEANS_SQL = f"""
    SELECT year, count(*) AS n_station_days, count(temp_mean) AS n, avg(temp_mean) AS mean
    FROM {sql.LATEST_DELIVERIES} GROUP BY year"""


def stream_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed temperatures in the archive's 50 bins, plus underflow and overflow bins."""
    deliveries_df, output_dir = _stream_and_target(spark, data_dir, "observation_feed")
    archive_df = load_readings(spark, data_dir)
    feed.start_histogram(
        deliveries_df, archive_df, "temp_mean", output_dir
    ).awaitTermination()
    return feed.read_histogram(spark, output_dir)


STREAM_HISTOGRAM_SQL = f"""
    WITH bins AS {sql.bin_edges(sql.READINGS, "temp_mean")},
    delivered AS (SELECT temp_mean AS value FROM {sql.DELIVERIES})
    SELECT bin, count(value) AS n
    FROM bins LEFT JOIN delivered ON {sql.in_bin("value", "bins")} AND value <= bin_hi GROUP BY bin
    UNION ALL SELECT -1, count(value)
    FROM bins LEFT JOIN delivered ON value < bin_lo WHERE bin = 0 GROUP BY bin
    UNION ALL SELECT 50, count(value)
    FROM bins LEFT JOIN delivered ON value > bin_hi WHERE bin = 49 GROUP BY bin"""


def stream_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of dew point on temperature for each station in the feed."""
    deliveries_df, output_dir = _stream_and_target(spark, data_dir, "observation_feed")
    feed.start_station_regressions(
        deliveries_df, "temp_mean", "dewp", output_dir
    ).awaitTermination()
    return feed.read_station_lines(spark, output_dir)


STREAM_OLS_FIT_SQL = f"""
    SELECT station, {sql.line("temp_mean", "dewp")}
    FROM {sql.DELIVERIES} WHERE station IS NOT NULL GROUP BY station HAVING n > 0"""


def stream_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with a dew point regression fitted on the archive and return daily errors."""
    deliveries_df, output_dir = _stream_and_target(spark, data_dir, "observation_feed")
    archive_df = load_readings(spark, data_dir)
    feed.start_scoring(
        deliveries_df, archive_df, "temp_mean", "dewp", output_dir
    ).awaitTermination()
    return feed.read_daily_errors(spark, output_dir)


STREAM_PREDICTION_ERRORS_SQL = f"""
    WITH line AS (SELECT {sql.line("x", "y")} FROM {sql.PAIRS})
    SELECT received_at::DATE AS received_on, count(*) AS n_deliveries,
           count(temp_mean + dewp) AS n_scored, avg(error) AS bias, sqrt(avg(error ** 2)) AS rmse
    FROM (SELECT *, dewp - (SELECT intercept FROM line) - (SELECT slope FROM line) * temp_mean
                 AS error FROM {sql.DELIVERIES})
    GROUP BY received_on"""


def _stream_and_target(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, str]:
    stream_df = read_parquet_stream(spark, dataset_path(data_dir, name), SCHEMAS[name])
    return stream_df, create_scratch_dir(spark, "stream")
