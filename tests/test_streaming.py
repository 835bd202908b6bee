"""Test that streaming results match batch results regardless of micro-batching and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.jobs.load import load_files
from skyledger.queries import streams
from skyledger.queries.inputs import load_readings
from skyledger.sources import tables
from skyledger.sources.archive import unpack_files
from skyledger.sources.datasets import SCHEMAS, dataset_path, read_dataset
from skyledger.sources.observations import get_quarantine_table
from skyledger.sources.tables import Table, YearTable
from skyledger.streaming import downloads, feed
from skyledger.streaming.inputs import read_parquet_stream
from skyledger.streaming.outputs import compact_changelog
from tests.builders import (
    make_arrow_table,
    make_delivery,
    make_readings,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql
from tests.stopping import stopped_at_commit

FEED_TABLE = "observation_feed"
REGRESSION_COLUMNS = ("temp_mean", "dewp")

# Job name -> (source table, start function, result reader, SQL for the expected final result).
JOBS = {
    "monthly statistics": (
        FEED_TABLE,
        lambda stream, archive, target: feed.start_monthly_statistics(
            stream, "temp_mean", target
        ),
        feed.read_monthly_statistics,
        streams.STREAM_MONTHLY_DESCRIBE_SQL,
    ),
    "station lines": (
        FEED_TABLE,
        lambda stream, archive, target: feed.start_station_regressions(
            stream, *REGRESSION_COLUMNS, target
        ),
        feed.read_station_lines,
        streams.STREAM_OLS_FIT_SQL,
    ),
    "corrected means": (
        FEED_TABLE,
        lambda stream, archive, target: feed.start_latest_deliveries(stream, target),
        lambda spark, target: feed.read_corrected_means(spark, target, "temp_mean"),
        streams.STREAM_CORRECTED_MEANS_SQL,
    ),
    "histogram": (
        FEED_TABLE,
        lambda stream, archive, target: feed.start_histogram(
            stream, archive, "temp_mean", target
        ),
        feed.read_histogram,
        streams.STREAM_HISTOGRAM_SQL,
    ),
    "scoring": (
        FEED_TABLE,
        lambda stream, archive, target: feed.start_scoring(
            stream, archive, *REGRESSION_COLUMNS, target
        ),
        feed.read_daily_errors,
        streams.STREAM_PREDICTION_ERRORS_SQL,
    ),
    "progress": (
        "file_responses",
        lambda stream, archive, target: downloads.start_download_metrics(
            stream.selectExpr("*", "octet_length(body) AS n_bytes"), target
        ),
        downloads.read_progress,
        streams.STREAM_DOWNLOAD_PROGRESS_SQL,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def uncommit_last_batch(target: str) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(target, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


def stage_feed_stream(spark, inbox: Path, *rows: dict):
    pq.write_table(
        make_arrow_table(FEED_TABLE, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    return read_parquet_stream(spark, str(inbox), SCHEMAS[FEED_TABLE])


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_input_with_replay_matches_batch_result(
    spark, odd_dir, inbox, target, job
):
    table_name, start_job, read_result, expected_sql = JOBS[job]
    source_table = pq.read_table(dataset_path(odd_dir, table_name))
    shuffled_indices = random.Random(1).sample(
        range(len(source_table)), len(source_table)
    )

    def process_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                source_table.take(shuffled_indices[batch_id::3]),
                inbox / f"{batch_id}.parquet",
            )
        stream = read_parquet_stream(
            spark, str(inbox), SCHEMAS[table_name], files_per_batch=1
        )
        start_job(stream, load_readings(spark, odd_dir), target).awaitTermination()

    process_batches(0, 1)
    uncommit_last_batch(target)
    process_batches(2)
    assert_same_rows(read_result(spark, target), run_sql(expected_sql, odd_dir))


def test_correction_fully_replaces_previous_record(spark, inbox, target):
    def ingest_and_read_means(row: dict) -> list[tuple]:
        feed.start_latest_deliveries(
            stage_feed_stream(spark, inbox, row), target
        ).awaitTermination()
        return collect_tuples(feed.read_corrected_means(spark, target, "temp_mean"))

    assert ingest_and_read_means(
        make_delivery(5, 10, "a", "1930-01-01", temp_mean=1e15)
    ) == [(1930, 1, 1, 1e15)]
    with stopped_at_commit(1):
        ingest_and_read_means(make_delivery(6, 10, "a", "1930-01-01", temp_mean=0.1))
    assert ingest_and_read_means(
        make_delivery(9, 2, "a", "1930-01-01", temp_mean=99)
    ) == [(1930, 1, 1, 0.1)]

    compact_changelog(spark, target, ["station", "obs_date"])
    assert collect_tuples(Table(spark, target).read(), "delivery_id") == [(6,)]
    assert ingest_and_read_means(make_delivery(1, 11, "a", "1930-01-01")) == [
        (1930, 1, 0, None)
    ]


def test_file_with_old_modification_time_is_processed(spark, inbox, target):
    for n in range(2):
        stream = stage_feed_stream(
            spark, inbox, make_delivery(n, 0, "a", "1930-01-01", dewp=n)
        )
        if n:
            os.utime(inbox / f"{n}.parquet", (0, 0))
        feed.start_monthly_statistics(stream, "dewp", target).awaitTermination()
    assert collect_tuples(feed.read_monthly_statistics(spark, target), "n") == [(2,)]


def test_histogram_keeps_original_bins_after_restart(spark, inbox, target):
    for i, archive_values in enumerate([[0, 10], [0, 1000]]):
        stream = stage_feed_stream(
            spark, inbox, make_delivery(i, 0, "a", None, dewp=10)
        )
        archive_df = make_readings(spark, dewp=archive_values)
        feed.start_histogram(
            stream, archive_df, "dewp", target, bins=2
        ).awaitTermination()
    assert collect_sorted_tuples(feed.read_histogram(spark, target)) == [
        (-1, 0),
        (0, 0),
        (1, 2),
        (2, 0),
    ]


def test_running_stream_updates_output_table(spark, inbox, target):
    query = feed.start_monthly_statistics(
        stage_feed_stream(spark, inbox), "dewp", target, "0.1 seconds"
    )
    try:
        for n in (1, 2):
            stage_feed_stream(
                spark, inbox, make_delivery(n, 0, "a", "1930-01-01", dewp=n)
            )
            query.processAllAvailable()
            assert collect_tuples(
                feed.read_monthly_statistics(spark, target), "n", "max"
            ) == [(n, n)]
    finally:
        query.stop()


def test_running_stream_compacts_changelog(spark, inbox, target, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_WRITES", 2)
    for n in range(4):
        stage_feed_stream(
            spark, inbox, make_delivery(n, n, "a", "1930-01-01", temp_mean=n)
        )
    stream = read_parquet_stream(
        spark, str(inbox), SCHEMAS[FEED_TABLE], files_per_batch=1
    )
    feed.start_latest_deliveries(stream, target).awaitTermination()
    table = Table(spark, target)
    assert len(table.folders()) == 1 and collect_tuples(table.read(), "temp_mean") == [
        (3,)
    ]


def test_streaming_skewness_is_accurate_for_tiny_values(spark, inbox, target):
    rows = [
        make_delivery(n, 0, "a", "1930-01-01", prcp=v)
        for n, v in enumerate([0, 1e-31, 1e-31])
    ]
    feed.start_monthly_statistics(
        stage_feed_stream(spark, inbox, *rows), "prcp", target
    ).awaitTermination()
    skewness = feed.read_monthly_statistics(spark, target).first().skewness
    assert skewness == pytest.approx(-(0.5**0.5))


def test_streams_do_not_modify_caller_session_config(spark, inbox):
    original_conf = spark.conf.getAll
    stream_conf = stage_feed_stream(spark, inbox).sparkSession.conf
    assert "RocksDB" in stream_conf.get("spark.sql.streaming.stateStore.providerClass")
    assert stream_conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.getAll == original_conf


def test_streaming_file_ingest_matches_batch_load(
    spark, odd_dir, inbox, tmp_path, target
):
    def ingest() -> None:
        downloads.start_file_ingest(
            spark, str(inbox), target, files_per_batch=5
        ).awaitTermination()

    files_df = read_dataset(spark, odd_dir, "station_files")
    unpack_files(files_df.filter("file_name < 'e'"), str(inbox))
    ingest()
    uncommit_last_batch(target)
    unpack_files(files_df.filter("file_name >= 'e'"), str(inbox))
    with stopped_at_commit(2):
        ingest()
    ingest()

    batch_target = str(tmp_path / "loaded")
    assert_same_rows(
        YearTable(spark, target).read(), load_files(files_df, batch_target)
    )
    quarantined_df = get_quarantine_table(spark, target, "stream").read()
    assert_same_rows(
        quarantined_df, get_quarantine_table(spark, batch_target, "load").read()
    )
