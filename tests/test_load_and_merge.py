"""Tests for scanning, loading and updating observations, including recovery from interrupted commits."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import Accumulator
from pyspark.sql import DataFrame

from skyledger.jobs.clean import publish_clean_table
from skyledger.jobs.load import (
    load_archive,
    load_files,
    load_observations,
    scan_archive,
)
from skyledger.jobs.merge import merge_files, upsert_deliveries
from skyledger.jobs.yearly_summary import YearlySummary
from skyledger.operators import cleaning
from skyledger.operators.station_files import accepted, split_into_lines
from skyledger.plans import lookup
from skyledger.schema import HEADER_NAMES, STANDARD_HEADER, TEXT_COLUMNS
from skyledger.sources.observations import get_quarantine_table
from skyledger.sources.tables import Table, YearTable
from tests.builders import (
    make_delivery,
    make_dataframe,
    make_observations,
    collect_sorted_tuples,
    make_station_file,
    collect_tuples,
    write_tree,
)
from tests.stopping import stopped_at_commit

# Synthetic data; the second file is intentionally truncated and the third has swapped columns.
ARCHIVE_FILES = {
    "1929/a.csv": make_station_file(
        "001", {"1929-01-01": 1, "1928-12-31": 2, "someday": 3}
    ),
    "1930/cut.csv": make_station_file("002", {"1930-01-01": 4, "1930-01-02": 5})[:-9],
    "1930/swapped.csv": '"DATE","STATION","TEMP"\n"1930-01-01","003","6"\n',
    "1930/empty.csv": "",
    "1930/.draft-1": make_station_file("004", {"1930-01-01": 7}),
    "notes/b.csv": make_station_file("005", {"1930-01-01": 8}),
}


@pytest.fixture
def archive(tmp_path) -> str:
    return write_tree(tmp_path / "archive", ARCHIVE_FILES)


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


def files(spark, **bodies_by_url):
    rows = [{"url": url, "body": body} for url, body in bodies_by_url.items()]
    return make_dataframe(spark, "station_files", rows)


def feed(spark, *rows):
    return make_dataframe(spark, "observation_feed", rows)


def test_positional_scan_rejects_nonstandard_header(spark, archive, table):
    df = scan_archive(spark, archive, report=table)
    actual = collect_sorted_tuples(df, "temp_mean", "station", "file_year")
    assert actual == [
        ("1", "001", 1929),
        ("2", "001", 1929),
        ("3", "001", 1929),
        ("4", "002", 1930),
    ]
    assert collect_sorted_tuples(
        Table(spark, table).read(), "file_name", "line_number", "problem"
    ) == [
        ("cut.csv", 3, "broken_line"),
        ("empty.csv", 1, "empty"),
        ("swapped.csv", 1, "bad_header"),
    ]


def test_large_file_errors_are_reported_once_with_correct_line_numbers(
    spark, tmp_path, table
):
    header, line = make_station_file("001", {"1930-01-01": 1}).splitlines(keepends=True)
    tree = {
        "1930/broken": header + line * 70_000 + "oops\n",
        "1930/refused": line * 140_000,
    }
    assert (
        scan_archive(spark, write_tree(tmp_path / "large", tree), report=table).count()
        == 70_000
    )
    report = collect_sorted_tuples(
        Table(spark, table).read(), "file_name", "line_number"
    )
    assert report == [("broken", 70_002), ("refused", 1)]


def test_scan_reads_special_file_names_once_and_logs_rejects(spark, tmp_path, caplog):
    file_names = [".a", "_b", "_c=d", "e:f", "g[h]*"]
    tree = {
        f"1930/{name}": ARCHIVE_FILES["notes/b.csv"]
        for name in [*file_names, ".backup/a"]
    }
    df = scan_archive(spark, write_tree(tmp_path / "[odd]", tree | {"1931/empty": ""}))
    assert collect_sorted_tuples(df, "file_name") == list(zip(file_names))
    assert "1 refused files or broken lines" in caplog.text


def test_scan_by_name_resolves_reordered_columns(spark, archive):
    df = scan_archive(spark, archive, by_name=True).filter("file_name = 'swapped.csv'")
    actual = collect_tuples(df, "station", "obs_date", "temp_mean", "dewp")
    assert actual == [("003", "1930-01-01", "6", None)]


@given(
    st.lists(
        st.tuples(*[st.text(' ",a\\é', max_size=4)] * len(TEXT_COLUMNS)), min_size=9
    ),
    st.permutations(list(HEADER_NAMES.values())),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_parser_round_trips_python_csv_output(spark, rows, column_order, quoting):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, column_order, quoting=quoting)
    writer.writeheader()
    writer.writerows(dict(zip(HEADER_NAMES.values(), row)) for row in rows)
    parsed_df = accepted(
        split_into_lines(files(spark, a=buffer.getvalue()), by_name=True)
    )
    assert collect_tuples(parsed_df, *TEXT_COLUMNS) == [
        tuple(field or None for field in row) for row in rows
    ]


def test_load_quarantines_invalid_lines_and_is_idempotent(spark, archive, table):
    for _ in range(2):
        loaded_df = load_archive(spark, archive, table)
        assert collect_sorted_tuples(loaded_df, "year", "temp_mean") == [
            (1928, 2),
            (1929, 1),
            (1930, 4),
        ]
        assert collect_sorted_tuples(
            get_quarantine_table(spark, table, "load").read(), "url", "problem"
        ) == [
            ("1929/a.csv", "undated_line"),
            ("1930/cut.csv", "broken_line"),
            ("1930/empty.csv", "empty"),
            ("1930/swapped.csv", "bad_header"),
        ]


def test_missing_source_path_raises_without_writing_table(spark, tmp_path, table):
    with pytest.raises(FileNotFoundError):
        load_archive(spark, str(tmp_path / "nowhere"), table)
    assert not YearTable(spark, table).exists()


def test_merge_files_is_atomic_and_idempotent(spark, table):
    old_files = {
        "revised": make_station_file("1", {"1930-01-01": 1, "1929-12-31": 2}),
        "spoiled": make_station_file("2", {"1930-01-01": 3}),
        "emptied": make_station_file("3", {"1931-01-01": 4}),
        "untouched": make_station_file("4", {"1935-01-01": 5}),
    }
    new_files = {
        "revised": make_station_file("1", {"1930-01-02": 6}),
        "spoiled": "<html>",
        "emptied": STANDARD_HEADER,
        "added": make_station_file("5", {"1932-01-01": 7}),
    }
    target_table = YearTable(spark, table)
    initial_rows = collect_sorted_tuples(load_files(files(spark, **old_files), table))
    unchanged_partition_dirs = [
        path for path in target_table.folders() if "year=1935" in path
    ]

    with stopped_at_commit(2):
        merge_files(files(spark, **new_files), table)
    assert collect_sorted_tuples(target_table.read()) == initial_rows

    for _ in range(2):
        merged_rows = collect_sorted_tuples(
            merge_files(files(spark, **new_files), table), "year", "temp_mean"
        )
        assert merged_rows == [(1930, 3), (1930, 6), (1932, 7), (1935, 5)]
    assert set(unchanged_partition_dirs) <= set(target_table.folders())
    quarantined_df = get_quarantine_table(spark, table, "merge").read()
    assert collect_tuples(quarantined_df, "url", "problem") == [
        ("spoiled", "bad_header")
    ]


def test_upsert_is_atomic_idempotent_and_ignores_stale_deliveries(spark, table):
    initial_df = make_observations(
        spark,
        station=["a", "a", "b", None],
        obs_date=["1930-01-01"] * 4,
        temp_mean=[1, 1, 2, 3],
    )
    newer_df = feed(
        spark,
        make_delivery(1, 9, "a", "1930-01-01", temp_mean=None),
        make_delivery(2, 9, "c", "1931-01-01", temp_mean=4),
        make_delivery(3, 9, None, "1930-01-01", temp_mean=5),
        make_delivery(4, 9, "a", "1930-02-30", temp_mean=6),
    )
    older_df = feed(spark, make_delivery(5, 8, "a", "1930-01-01", temp_mean=7))
    initial_rows = collect_sorted_tuples(load_observations(initial_df, table))

    with stopped_at_commit(2):
        upsert_deliveries(newer_df, table)
    assert collect_sorted_tuples(YearTable(spark, table).read()) == initial_rows

    for deliveries_df in (newer_df, older_df, newer_df):
        merged_df = upsert_deliveries(deliveries_df, table)
        actual = collect_sorted_tuples(merged_df, "station", "temp_mean", "delivery_id")
        assert actual == [(None, 3, None), ("a", None, 1), ("b", 2, None), ("c", 4, 2)]
    quarantined_df = get_quarantine_table(spark, table, "upsert").read()
    assert collect_sorted_tuples(quarantined_df, "delivery_id", "problem") == [
        (3, "no_station"),
        (4, "no_date"),
    ]


def with_read_counter(df: DataFrame, count: Accumulator) -> DataFrame:
    def count_rows(batches):
        for batch in batches:
            count.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_large_upsert_scans_feed_once_and_table_twice(spark, table, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    initial_df = make_observations(
        spark, station=range(100), obs_date=["1930-01-01"] * 100
    )
    load_observations(initial_df, table)
    deliveries_df = feed(
        spark, *(make_delivery(n, 1, str(n), "1930-01-01") for n in range(10))
    )
    feed_rows_read, table_rows_read = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_read = YearTable.read
    monkeypatch.setattr(
        YearTable,
        "read",
        lambda self: with_read_counter(original_read(self), table_rows_read),
    )
    merged_df = upsert_deliveries(
        with_read_counter(deliveries_df, feed_rows_read), table
    )
    assert (feed_rows_read.value, table_rows_read.value) == (10, 200)
    assert collect_tuples(merged_df.selectExpr("count(*)", "count(delivery_id)")) == [
        (100, 10)
    ]


@pytest.mark.parametrize("keys", ["broadcast", "sifted", "too many to sift"])
def test_upsert_preserves_unmatched_rows_and_quarantines_raw_deliveries(
    spark, table, monkeypatch, keys
):
    if keys != "broadcast":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    if keys == "too many to sift":
        monkeypatch.setattr(lookup, "MAX_KEYS_PER_WORD", 0)
    # Synthetic data with intentionally unparseable values.
    day = "1930-01-01"
    initial_df = make_observations(
        spark, station=[*"aabb", None, "a"], obs_date=[day] * 5 + ["soon"]
    )
    load_observations(initial_df, table)
    bad_date_row = make_delivery(4, 1, "a", "1930-02-30", dewp=" 45.0D")
    newer_batch = [make_delivery(1, 9, "a", day, dewp=1)] * 2
    older_batch = [
        make_delivery(2, 1, "a", day, dewp=2),
        make_delivery(3, 1, "", day),
        bad_date_row,
        bad_date_row,
    ]
    for deliveries in ([], newer_batch, older_batch):
        merged_df = upsert_deliveries(feed(spark, *deliveries), table)
    assert collect_sorted_tuples(
        merged_df, "station", "year", "dewp", "delivery_id"
    ) == [
        (None, 1930, None, None),
        ("", 1930, None, 3),
        ("a", None, None, None),
        ("a", 1930, 1, 1),
        *[("b", 1930, None, None)] * 2,
    ]
    expected_df = feed(spark, bad_date_row, bad_date_row).selectExpr(
        "*", "'no_date' AS problem"
    )
    quarantined_df = get_quarantine_table(spark, table, "upsert").read()
    assert (quarantined_df.dtypes, collect_tuples(quarantined_df)) == (
        expected_df.dtypes,
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_summary_counts_deliveries_exactly_once_after_interrupted_update(
    spark, table, commit
):
    def collect_dewp_stats():
        stats_df = summary.statistics().filter("measure = 'dewp'")
        return collect_tuples(stats_df, "year", "n", "mean", "stddev")

    summary = YearlySummary(spark, table)
    summary.create(make_observations(spark, obs_date=["1930-01-01"], dewp=[1]))
    first, second = (make_delivery(i, 0, "a", "1930-01-02", dewp=i) for i in (2, 3))
    with stopped_at_commit(commit):
        summary.update(feed(spark, first, first))
    assert collect_dewp_stats() == [(1930, 1, 1, None)]

    for _ in range(2):
        summary.update(feed(spark, first, second))
        assert collect_dewp_stats() == [(1930, 3, 2, 1)]
    with pytest.raises(FileExistsError):
        summary.create(make_observations(spark, dewp=[1]))


def test_cleaning_aggregates_by_station_day_and_records_reject_reasons(spark, table):
    df = make_observations(
        spark,
        station=["a"] * 5 + [None],
        obs_date=["1930-01-01"] * 4 + ["soon", "1930-01-01"],
        temp_min=[10, 10, 20, 99, 1, 1],
        temp_max=[30, 30, None, 40, 2, 2],
        dewp=[1, 1, 2, 9, 0, 0],
    )
    with stopped_at_commit(2):
        publish_clean_table(df, table)
    daily_df = publish_clean_table(df, table)
    assert collect_tuples(
        daily_df, "n_rows", "n_faulty", "temp_min", "temp_max", "dewp"
    ) == [(4, 1, 15, 30, 2)]
    assert collect_sorted_tuples(
        get_quarantine_table(spark, table, "clean").read(), "problem", "date_text"
    ) == [
        ("no_date", "soon"),
        ("no_station", "1930-01-01"),
        ("temperatures_out_of_order", "1930-01-01"),
    ]


@pytest.mark.parametrize("most_gathered", [2, 10])
def test_cleaning_keeps_blank_stations_and_all_null_days(
    spark, table, monkeypatch, most_gathered
):
    monkeypatch.setattr(cleaning, "MAX_GATHERED_ROWS", most_gathered)
    # Synthetic data with intentionally unparseable values.
    df = make_observations(
        spark,
        station=["a", "a", "a", "a ", "", "", None, "a"],
        obs_date=["1930-01-01", " 1930-01-01 "] * 2 + ["1931-12-31"] * 3 + [None],
        dewp=[1, "1.0", 4, "-0.0", None, "NaN", 7, 8],
    )
    actual = collect_sorted_tuples(
        publish_clean_table(df, table), "station", "year", "n_rows", "dewp"
    )
    assert actual == [("", 1931, 2, None), ("a", 1930, 3, 2.5), ("a ", 1930, 1, 0)]
    assert publish_clean_table(df.limit(0), table).isEmpty()
