"""Queries that process tables of user requests in batch."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import requests
from skyledger.operators.request_histograms import compute_request_histograms
from skyledger.operators.sessions import replay_sessions
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import (
    load_dated_observations,
    observations,
    load_readings,
)
from skyledger.queries.regression import OLS_ALL_PAIRS_SQL
from skyledger.sources.datasets import read_dataset

_INTERVALS = sql.with_bounds("interval_requests")
_INTERVAL_PREDICATE = "(form = 'all' OR obs_date BETWEEN begin_date AND end_date)"


def interval_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user-entered interval and parse it into date bounds."""
    return requests.validate_intervals(
        read_dataset(spark, data_dir, "interval_requests")
    )


INTERVAL_VALIDATION_SQL = f"""
    SELECT interval_id, form, begin_date, end_date,
           if(end_date < begin_date, 0, end_date - begin_date + 1)::INT AS n_days
    FROM {_INTERVALS}"""


def interval_batch_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven summary statistics for each request's interval and measure."""
    interval_requests = read_dataset(spark, data_dir, "interval_requests")
    return requests.describe_requests(interval_requests, load_readings(spark, data_dir))


INTERVAL_BATCH_DESCRIBE_SQL = f"""
    WITH asked AS (
        SELECT *, coalesce(form <> 'invalid' AND measure_name IN {sql.MEASURE_LIST}, false) AS valid
        FROM {_INTERVALS}),
    selected AS (FROM asked LEFT JOIN {sql.MEASURE_VALUES} ON measure = measure_name AND {_INTERVAL_PREDICATE})
    SELECT * REPLACE (if(valid, n, NULL) AS n)
    FROM ({sql.statistics("selected", "interval_id, valid")})"""


def interval_batch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means for each request's interval and measure."""
    interval_requests = read_dataset(spark, data_dir, "interval_requests")
    return requests.compute_request_yearly_means(
        interval_requests, load_readings(spark, data_dir)
    )


INTERVAL_BATCH_MEANS_SQL = f"""
    SELECT interval_id, year, count(*) AS n, avg(value) AS mean
    FROM {_INTERVALS} JOIN {sql.MEASURE_VALUES} ON measure = measure_name AND {_INTERVAL_PREDICATE}
    WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY interval_id, year"""


def interval_batch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each request's interval and measure."""
    interval_requests = read_dataset(spark, data_dir, "interval_requests")
    return compute_request_histograms(interval_requests, observations(spark, data_dir))


INTERVAL_BATCH_HISTOGRAM_SQL = f"""
    WITH asked AS (
        SELECT *, coalesce(form <> 'invalid' AND measure_name IN {sql.MEASURE_LIST}, false) AS valid
        FROM {_INTERVALS}),
    selected AS (
        SELECT interval_id, value
        FROM asked JOIN {sql.MEASURE_VALUES} ON measure = measure_name AND {_INTERVAL_PREDICATE}),
    counted AS (
        SELECT key AS interval_id, bin, bin_lo, bin_hi, count(value) AS n
        FROM {sql.bin_edges("selected", "value", "interval_id")} AS bins
        LEFT JOIN selected ON key = selected.interval_id AND {sql.in_bin("value", "bins")}
        GROUP BY key, bin, bin_lo, bin_hi)
    SELECT interval_id, valid, bin, bin_lo, bin_hi, if(valid, coalesce(n, 0), NULL) AS n
    FROM asked LEFT JOIN counted USING (interval_id)"""


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request using the OLS fit for its predictor and target."""
    prediction_requests = read_dataset(spark, data_dir, "prediction_requests")
    return requests.predict_requests(
        prediction_requests, load_readings(spark, data_dir)
    )


OLS_PREDICT_SQL = f"""
    SELECT request_id, n, {sql.number("value_text")} AS value,
           intercept + slope * value AS predicted
    FROM prediction_requests
    LEFT JOIN ({OLS_ALL_PAIRS_SQL}) ON predictor = predictor_name AND target = target_name"""


def interval_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request using the OLS fit for its interval, predictor and target."""
    return requests.predict_requests_in_intervals(
        read_dataset(spark, data_dir, "prediction_requests"),
        read_dataset(spark, data_dir, "interval_requests"),
        load_readings(spark, data_dir),
    )


INTERVAL_BATCH_PREDICT_SQL = f"""
    WITH asked AS (
        SELECT request_id, predictor_name AS predictor, target_name AS target, begin_date, end_date,
               if(interval_id IS NULL, 'all', form) AS form
        FROM prediction_requests LEFT JOIN {_INTERVALS} USING (interval_id)),
    fits AS (
        SELECT request_id, {sql.line("x", "y")}
        FROM asked LEFT JOIN {sql.MEASURE_PAIRS} AS pairs
          ON asked.predictor = pairs.predictor AND asked.target = pairs.target AND {_INTERVAL_PREDICATE}
        WHERE form <> 'invalid'
          AND asked.predictor IN {sql.MEASURE_LIST} AND asked.target IN {sql.MEASURE_LIST}
        GROUP BY request_id)
    SELECT request_id, n, intercept, slope,
           intercept + slope * {sql.number("value_text")} AS predicted
    FROM prediction_requests LEFT JOIN fits USING (request_id)"""


def session_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay user sessions and return the selection and its size after each step."""
    return replay_sessions(
        read_dataset(spark, data_dir, "session_steps"),
        load_dated_observations(spark, data_dir),
    )
