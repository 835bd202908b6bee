"""Test transactional table writes and the CSV export."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.schema import STANDARD_HEADER
from skyledger.sources import tables
from skyledger.sources.observations import export_by_year, read_export
from skyledger.sources.storage import Folder
from skyledger.sources.tables import Table, YearTable, concurrent_year_writers
from tests.builders import make_observations, collect_sorted_tuples


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "year int, label string")


def test_replace_and_append(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(rows(spark, (1, "old")))
    snapshot_df = table.read()
    table.replace(rows(spark, (1, "new")))
    for batch_id in range(4):
        table.append(rows(spark, (2, f"batch {batch_id}")), batch_id)
        assert table.last_batch() == batch_id
    assert collect_sorted_tuples(table.read()) == [
        (1, "new"),
        *[(2, f"batch {n}") for n in range(4)],
    ]
    assert collect_sorted_tuples(snapshot_df) == [(1, "old")]
    assert (len(table.folders()), len(table.unused_folders())) == (5, 1)


def test_replace_years_preserves_other_partitions(spark, tmp_path):
    table = YearTable(spark, str(tmp_path))
    table.replace(rows(spark, (None, "a"), (193, "a"), (1930, "a"), (1931, "a")))
    table.replace_years(rows(spark, (193, "b"), (1932, "b")), years=[1931])
    assert collect_sorted_tuples(table.read()) == [
        (None, "a"),
        (193, "b"),
        (1930, "a"),
        (1932, "b"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = YearTable(spark, str(tmp_path))
    table.replace(rows(spark, (1930, "a")))
    failing_df = spark.range(9).selectExpr(
        "1930 AS year", "if(id = 8, raise_error('stop'), 'b') label"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace_years(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1930, "a")]


def test_stale_snapshot_write_fails_and_preserves_concurrent_commit(spark, tmp_path):
    table = YearTable(spark, str(tmp_path))
    table.replace(rows(spark, (1930, "a")))
    snapshot = table.pinned()
    table.append(rows(spark, (1930, "b")))
    with pytest.raises(FileExistsError):
        snapshot.replace_years(snapshot.read())
    assert collect_sorted_tuples(table.read()) == [(1930, "a"), (1930, "b")]


def test_writes_preserve_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        YearTable(spark, str(tmp_path)).replace(rows(spark, (1930, "a")))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "a")))
    with pytest.raises(ValueError, match="columns differ"):
        table.append(spark.range(1))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first é"


@given(st.lists(st.text(" \",\\\r\n\t#\0a'é\ufeff\U0001f327", max_size=8), min_size=50))
def test_export_round_trips_special_characters(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("export"))
    export_by_year(
        make_observations(spark, station=texts, station_name=texts, sndp=texts), path
    )
    actual = collect_sorted_tuples(
        read_export(spark, path), "station", "station_name", "sndp"
    )
    assert actual == [(text or None,) * 3 for text in sorted(texts)]


def test_reexport_overwrites_only_matching_year_partition(spark, tmp_path: Path):
    days = ["1929-05-05", "1930-05-05", "soon"]
    export_by_year(
        make_observations(spark, obs_date=days, station=["old"] * 3), str(tmp_path)
    )
    headers = [
        path.read_text().split("\n")[0] for path in tmp_path.glob("year=*/*.csv")
    ]
    assert headers == [STANDARD_HEADER] * 3

    export_by_year(
        make_observations(spark, obs_date=["1930-01-01"], station=["new"]),
        str(tmp_path),
    )
    actual = collect_sorted_tuples(read_export(spark, str(tmp_path)), "year", "station")
    assert actual == [(None, "old"), (1929, "old"), (1930, "new")]


def test_csv_reader_sees_no_stale_rows_after_partition_shrinks(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 2)
    for stations in ("abcde", "xy"):
        days = ["1930-01-01"] * len(stations)
        export_by_year(
            make_observations(spark, obs_date=days, station=stations), str(tmp_path)
        )
        (tmp_path / "year=1930" / f"_notes on {stations}").write_text("mine")
        actual = collect_sorted_tuples(
            spark.read.csv(str(tmp_path), header=True), "STATION"
        )
        assert actual == list(zip(stations))
    assert len(list(tmp_path.glob("*/_notes*"))) == 2 and not list(
        tmp_path.glob("_staging*")
    )


@pytest.mark.parametrize("kind", [Table, YearTable])
def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(tables, "MERGED_WRITES", 3)
    table = kind(spark, str(tmp_path))
    folder_counts = []
    for batch_id in range(10):
        table.append(spark.sql(f"SELECT 1930 AS year, {batch_id} AS label"), batch_id)
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_tuples(table.read()) == [
        (1930, batch_id) for batch_id in range(10)
    ]


@pytest.mark.parametrize(("own", "expected"), [(None, "7"), ("3", "3")])
def test_concurrent_writer_config_persists_until_last_write_ends(spark, own, expected):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        session.conf.set(conf_key, own)
    original_conf = session.conf.getAll
    first_context = concurrent_year_writers(session, 7)
    first_context.__enter__()
    with concurrent_year_writers(session, 7):
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_key) == expected
    assert session.conf.getAll == original_conf
