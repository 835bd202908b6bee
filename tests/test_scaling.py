"""Test that task size, shuffle volume and driver load stay bounded, using synthetic data."""

from collections import Counter
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id, struct

from skyledger.jobs import clean, download
from skyledger.jobs.archive_summary import summarise_archives
from skyledger.models import additive, weather
from skyledger.operators import request_histograms
from skyledger.operators.quality import station_day_duplicates
from skyledger.plans import lookup, reuse
from skyledger.schema import MEASURES
from skyledger.sources import observations
from skyledger.sources.archive import inspect_files
from skyledger.sources.fetching import RecordedFetcher
from skyledger.sources.tables import YearTable
from skyledger.streaming.downloads import start_file_ingest
from tests.builders import (
    make_dataframe,
    make_listing_page,
    make_observations,
    collect_sorted_tuples,
    make_station_file,
    collect_tuples,
    write_tree,
)

ROWS_PER_TASK = 50


def max_partition_row_count(df: DataFrame) -> int:
    return max(n for _, n in collect_tuples(df.groupBy(spark_partition_id()).count()))


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(reuse, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def one_split(spark) -> DataFrame:
    return spark.range(200, numPartitions=1).selectExpr("id", "double(id % 2) AS x")


def test_classifier_trains_on_bounded_partitions(one_split, small_tasks, monkeypatch):
    monkeypatch.setattr(additive, "cached", cache_spy := Mock(wraps=additive.cached))
    probability = additive.fit_classifier(
        one_split, "id % 8 IN (0, 1, 3, 5)", {"x": (0, 1)}
    )
    actual = dict(collect_tuples(one_split.select("x", probability)))
    assert actual == pytest.approx({0: 0.25, 1: 0.75}, abs=0.01)
    assert max_partition_row_count(*cache_spy.call_args.args) == ROWS_PER_TASK


def test_regressor_trains_on_all_rows_in_bounded_partitions(
    one_split, small_tasks, monkeypatch
):
    monkeypatch.setattr(additive, "cached", cache_spy := Mock(wraps=additive.cached))
    prediction = additive.fit_regressor(
        one_split, "3 + 2 * x", {"1 - x": (0, 1)}, gross_error=25
    )
    assert dict(collect_tuples(one_split.select("x", prediction))) == pytest.approx(
        {0: 3, 1: 5}, abs=0.01
    )
    (training_df,) = cache_spy.call_args.args
    assert (training_df.count(), max_partition_row_count(training_df)) == (
        200,
        ROWS_PER_TASK,
    )


def test_archive_is_listed_on_executors_and_read_in_few_partitions(spark, tmp_path):
    files = {f"1930/{number}.csv": "x" * number for number in range(400)} | {
        "1931/_b.csv": "b"
    }
    files_df = inspect_files(
        spark, write_tree(tmp_path, files | {"1930/.draft-1": "half"})
    )
    assert collect_sorted_tuples(files_df, "path", "n_bytes") == sorted(
        (p, len(files[p])) for p in files
    )
    assert files_df.inputFiles() == []
    assert files_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_file_stream_tracks_processed_files_outside_driver(spark, tmp_path):
    table = YearTable(spark, str(tmp_path / "table"))
    for stations in ("abc", "d"):
        files = {
            f"1930/{name}.csv": make_station_file(name, {"1930-01-01": 1})
            for name in stations
        }
        root = write_tree(tmp_path / "archive", files)
        start_file_ingest(spark, root, table.path, files_per_batch=2).awaitTermination()
    assert collect_sorted_tuples(table.read(), "station") == list(zip("abcd"))
    assert table.last_batch() == 2
    checkpoint_files = [
        path for path in (tmp_path / "table/_checkpoint").rglob("*") if path.is_file()
    ]
    assert checkpoint_files and not any(
        b".csv" in path.read_bytes() for path in checkpoint_files
    )


def test_forecast_history_uses_bounded_partitions(one_split, small_tasks):
    daily_df = one_split.selectExpr(
        "'a' AS station",
        "date'1937-01-01' + int(id) AS obs_date",
        "double(id) AS temp_mean",
    )
    forecasts_df = weather.forecast_next_day(daily_df, date(1937, 1, 1))
    assert collect_sorted_tuples(forecasts_df, "previous", "actual") == [
        (n, n + 1) for n in range(199)
    ]
    assert max_partition_row_count(forecasts_df) == ROWS_PER_TASK


@pytest.mark.parametrize(("words", "most_shuffled"), [(2**21, 300), (1, 2_000)])
def test_most_unmatched_rows_skip_shuffle(
    spark, as_if_large, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(lookup, "MAX_SIEVE_WORDS", words)
    df = spark.range(2_000).selectExpr("id", "nullif(string(id), '7') AS key")
    table = lookup.LookupTable(
        df.filter("id % 10 = 0 OR id = 7").select("key"), ["key"]
    )
    monkeypatch.setattr(table, "join", join_spy := Mock(wraps=table.join))
    assert collect_sorted_tuples(table.unmatched(df), "id") == [
        (n,) for n in range(2_000) if n % 10
    ]
    assert join_spy.call_args.args[0].count() <= most_shuffled


def test_duplicate_detection_scales_partitions_with_row_count(spark, small_tasks):
    df = spark.range(600, numPartitions=1).selectExpr(
        "string(id DIV 3) AS station",
        "date'1930-01-01' AS obs_date",
        "double(id % 2) AS dewp",
    )
    original_conf = spark.conf.getAll
    duplicates_df = station_day_duplicates(df, ["dewp"])
    assert collect_tuples(duplicates_df, "n_rows", "n_versions") == [(3, 2)] * 200
    assert duplicates_df.rdd.getNumPartitions() == 600 // ROWS_PER_TASK
    assert spark.conf.getAll == original_conf


def test_reports_are_merged_from_bounded_partitions(
    spark, small_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        clean, "merge_reports", merge_spy := Mock(wraps=clean.merge_reports)
    )
    df = make_observations(
        spark, station="a" * 120, obs_date=["1930-01-01"] * 120, dewp=range(120)
    )
    clean_df = clean.publish_clean_table(df.coalesce(1), str(tmp_path))
    assert collect_tuples(clean_df, "n_rows", "dewp") == [(120, 59.5)]
    assert max_partition_row_count(*merge_spy.call_args.args) == ROWS_PER_TASK


def test_clean_table_has_bounded_file_count_and_size(spark, small_tasks, tmp_path):
    df = make_observations(
        spark,
        station=["pooled" if n % 3 == 0 else n for n in range(300)],
        obs_date=[date(1930 + n % 5, 1 + n // 25, 1 + n % 25) for n in range(300)],
    )
    clean_df = clean.publish_clean_table(df.coalesce(1), str(tmp_path))
    rows_per_file = [
        n for _, n in collect_tuples(clean_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 300 and max(rows_per_file) <= ROWS_PER_TASK
    assert len(rows_per_file) < 2 * 300 // ROWS_PER_TASK + 5


class RecordedArchive:
    """Serve six recorded files in two batches and track the responses scanned per batch."""

    def __init__(self, spark, monkeypatch) -> None:
        base_url = "https://weather.example/daily/"
        self.bodies = {
            f"{n}.csv": make_station_file(str(n), {"1930-01-01": n}) for n in range(6)
        }
        responses = [
            {
                "url": f"{base_url}1930/{name}",
                "attempt": 1,
                "http_status": 200,
                "body": body,
            }
            for name, body in [
                ("", make_listing_page(*self.bodies)),
                *self.bodies.items(),
            ]
        ]
        self.roots = make_dataframe(spark, "archive_roots", [{"base_url": base_url}])
        self.answers_read = []
        recorded_fetcher = RecordedFetcher(
            make_dataframe(spark, "file_responses", responses)
        )
        original_call = RecordedFetcher.__call__

        def counting_fetch(fetcher: RecordedFetcher, requests: DataFrame) -> DataFrame:
            self.answers_read.append(
                fetcher.responses.filter("url LIKE '%.csv'").count()
            )
            return original_call(fetcher, requests)

        self.fetchers = {
            "fetch": recorded_fetcher,
            "fetch_listings": lambda df: original_call(recorded_fetcher, df),
        }
        monkeypatch.setattr(RecordedFetcher, "__call__", counting_fetch)
        monkeypatch.setattr(download, "FILES_PER_WAVE", 3)

    def was_read_once(self) -> bool:
        return len(self.answers_read) == 2 and sum(self.answers_read) == len(
            self.bodies
        )


@pytest.fixture
def remote(spark, monkeypatch) -> RecordedArchive:
    return RecordedArchive(spark, monkeypatch)


def test_download_scans_each_recorded_response_once(remote, tmp_path):
    files_df = download.download_archive(
        remote.roots, str(tmp_path), **remote.fetchers
    ).files
    assert collect_tuples(files_df, "outcome") == [("added",)] * 6
    assert remote.was_read_once()


def test_refresh_scans_each_recorded_response_once(remote, tmp_path):
    target = write_tree(
        tmp_path, {"1930/0.csv": remote.bodies["0.csv"], "1930/1.csv": "old"}
    )
    files_df = download.download_archive(remote.roots, target, **remote.fetchers).files
    assert collect_sorted_tuples(files_df, "outcome") == [("added",)] * 4 + [
        ("replaced",),
        ("unchanged",),
    ]
    assert remote.was_read_once()


def test_summary_scans_each_recorded_response_once(remote, tmp_path):
    summary = summarise_archives(
        remote.roots, str(tmp_path), "temp_mean", **remote.fetchers
    )
    assert collect_tuples(summary.statistics, "year", "month", "n", "mean") == [
        (1930, 1, 6, 2.5)
    ]
    assert remote.was_read_once()


def test_export_writes_bounded_files_in_single_stage(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(observations, "ROWS_PER_CSV_FILE", 10)
    df = make_observations(
        spark, station=range(60), obs_date=["1930-01-01", "1931-01-01"] * 30
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "export")
    try:
        observations.export_by_year(df.coalesce(1), str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert observations.read_export(spark, str(tmp_path)).distinct().count() == 60
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("export"))
    assert [len(job.stageIds) for job in jobs] == [1]
    assert len(list(tmp_path.glob("year=*/*.csv"))) == 6


def test_histograms_match_numpy_when_block_is_split(spark, monkeypatch):
    monkeypatch.setattr(request_histograms, "VALUES_PER_PART", 7)
    monkeypatch.setattr(request_histograms, "TILES_PER_PART", 1)
    values = [n * n % 41 for n in range(60)]
    df = make_observations(
        spark, obs_date=["1930-06-06"] * 50 + ["1931-06-06"] * 10, dewp=values
    )
    values_by_interval = {
        "1930-1930": values[:50],
        "1930-1931": values,
        "1931-1932": values[50:],
    }
    requests = [
        {"interval_id": interval_id, "interval_text": text, "measure_name": "dewp"}
        for interval_id, text in enumerate(values_by_interval)
    ]
    result_df = request_histograms.compute_request_histograms(
        make_dataframe(spark, "interval_requests", requests), df, 5
    )
    assert collect_sorted_tuples(result_df, "interval_id", "bin", "n") == [
        (interval_id, bin_index, n)
        for interval_id, interval_values in enumerate(values_by_interval.values())
        for bin_index, n in enumerate(np.histogram(interval_values, 5)[0])
    ]


def compute_reference_histograms(df: DataFrame, *measures: str | None) -> list[tuple]:
    requests = [
        {"interval_id": i, "measure_name": name} for i, name in enumerate(measures)
    ]
    requests_df = make_dataframe(df.sparkSession, "interval_requests", requests)
    result_df = request_histograms.compute_request_histograms(requests_df, df, 2)
    return collect_sorted_tuples(result_df, "interval_id", "bin", "n")


def make_rows_for_day(spark, day_offset_expr: str) -> DataFrame:
    measure_exprs = [f"string(id % 100) AS {name}" for name in MEASURES]
    date_expr = f"date'1930-01-01' + int({day_offset_expr}) AS obs_date"
    return spark.range(1_200, numPartitions=4).selectExpr(date_expr, *measure_exprs)


def test_histogram_inputs_are_partitioned_by_grouping_key(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys_by_step = {"tally": ["day"], "distinct_values": ["measure", "value"]}
    for step in keys_by_step:
        monkeypatch.setattr(
            request_histograms, step, Mock(wraps=getattr(request_histograms, step))
        )
    assert compute_reference_histograms(
        make_rows_for_day(spark, "id % 61"), "dewp"
    ) == [(0, 0, 600), (0, 1, 600)]
    for step, key_columns in keys_by_step.items():
        df = getattr(request_histograms, step).call_args.args[0]
        assignments = set(
            collect_tuples(df.select(spark_partition_id(), struct(key_columns)))
        )
        assert len(assignments) == len({key for _, key in assignments})
        assert (
            max(Counter(partition_id for partition_id, _ in assignments).values())
            < len(assignments) / 4
        )


def test_histograms_split_skewed_day_across_partitions(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    monkeypatch.setattr(
        request_histograms, "tally", tally_spy := Mock(wraps=request_histograms.tally)
    )
    assert compute_reference_histograms(make_rows_for_day(spark, "0"), "dewp") == [
        (0, 0, 600),
        (0, 1, 600),
    ]
    input_rows = (
        tally_spy.call_args.args[0].withColumn("task", spark_partition_id()).collect()
    )
    assert max(Counter(row.task for row in input_rows).values()) <= 600


def test_histograms_count_undated_rows_duplicates_and_mixed_number_formats(spark):
    # This synthetic data deliberately includes unparseable values.
    df = make_observations(
        spark,
        obs_date=["1930-01-01"] * 4 + [None, "soon"] * 2,
        dewp=["0", "0", "-0.0", "9999.9", " 4.0", "4e0", None, "NaN"],
    )
    actual = compute_reference_histograms(df, "dewp", "gust", None)
    assert actual == [(0, 0, 3), (0, 1, 2), (1, None, 0), (2, None, None)]
    assert compute_reference_histograms(df.limit(0), "dewp") == [(0, None, 0)]
