"""Tests for the exploration entry points, report output and CLI."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.jobs.explore import (
    chart_histogram,
    chart_means,
    chart_prediction,
    describe_measure,
)
from skyledger.jobs.report import read_report, write_report
from tests.builders import (
    make_arrow_table,
    make_delivery,
    make_observations,
    collect_sorted_tuples,
    make_station_file,
    collect_tuples,
    write_tree,
)
from tests.compare import assert_same_rows
from tests.stopping import stopped_at_commit


@pytest.fixture
def observations(spark):
    return make_observations(
        spark,
        obs_date=["1929-01-01", "1929-02-01", "1930-01-01", "1930-01-02", "1935-01-01"],
        visib=[1, 2, 3, 3, 4],
        temp_mean=[3, 5, 7, 7, -90],
    )


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table into rows of cells."""

    def run_command(*arguments) -> list[list[str]]:
        main([str(argument) for argument in arguments])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]]

    return run_command


def test_prediction_includes_scatter_points(observations):
    chart = chart_prediction(observations, "temp_mean", "visib", " 10 ", "1929-1930")
    assert collect_tuples(chart.line) == [pytest.approx((4, 1, 2, 1, 3, 3, 7, 21))]
    assert collect_sorted_tuples(chart.points) == [(1, 3, 1), (2, 5, 1), (3, 7, 2)]


def test_prediction_allows_same_target_and_predictor(observations):
    assert (
        chart_prediction(observations, "visib", "visib", 8).line.first().predicted == 8
    )


@pytest.mark.parametrize(
    ("action", "arguments"),
    [
        (describe_measure, ["TEMP_MEAN"]),
        (describe_measure, ["temp_mean", "week"]),
        (describe_measure, ["temp_mean", "year", "1930"]),
        (chart_means, ["latitude"]),
        (chart_histogram, ["temp_mean", 0]),
        (chart_prediction, ["temp_mean", "fog", 2]),
        (chart_prediction, ["temp_mean", "visib", "2,5"]),
        (chart_prediction, ["temp_mean", "visib", float("nan")]),
    ],
)
def test_rejects_invalid_arguments(observations, action, arguments):
    with pytest.raises(ValueError):
        action(observations, *arguments)


@pytest.mark.parametrize(
    "arguments",
    [
        ("1930", "dewp", "slp", 2),
        (None, "dew", "slp", 2),
        (None, "dewp", "", 2),
        (None, "dewp", "slp", ""),
    ],
)
def test_report_validates_arguments_before_writing(observations, tmp_path, arguments):
    with pytest.raises(ValueError):
        write_report(observations, *arguments, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_rerun_overwrites_interrupted_report(spark, observations, tmp_path):
    output_dir, interval = str(tmp_path), "1929-1930"
    with stopped_at_commit(4):
        write_report(observations, None, "visib", "visib", 0, output_dir)
    write_report(observations, interval, "temp_mean", "visib", 10, output_dir)

    chart = chart_prediction(observations, "temp_mean", "visib", 10, interval)
    describe = partial(describe_measure, observations, "temp_mean", interval=interval)
    compute_means = partial(chart_means, observations, "temp_mean", interval=interval)
    expected = {
        "describe_all": describe("all"),
        "describe_by_year": describe("year"),
        "describe_by_year_month": describe("year_month"),
        "mean_by_year": compute_means("year"),
        "mean_by_month_of_year": compute_means("month_of_year"),
        "histogram": chart_histogram(observations, "temp_mean", interval=interval),
        "prediction": chart.line,
        "points": chart.points,
    }
    for name, expected_df in expected.items():
        assert_same_rows(
            read_report(spark, output_dir, name).select(expected_df.columns),
            expected_df,
        )


def test_cli_end_to_end_from_archive_to_report(run, tmp_path):
    files = {
        "1929/1.csv": make_station_file("1", {"1929-01-01": 10, "1929-07-01": 70}),
        "1930/1.csv": make_station_file("1", {"1930-01-01": 20}),
    }
    archive = write_tree(tmp_path / "archive", files)
    table_path = tmp_path / "table"
    assert run("means", archive, "TEMP") == [["1929", "40.0"], ["1930", "20.0"]]
    load_summary = run("load", archive, table_path)
    assert [row[:3] for row in load_summary] == [["1929", "1", "2"], ["1930", "1", "1"]]

    updated_archive = write_tree(
        tmp_path / "newer", {"1930/1.csv": make_station_file("1", {"1930-01-01": 30})}
    )
    run("merge", updated_archive, table_path)
    corrections = make_arrow_table(
        "observation_feed", [make_delivery(1, 0, "1", "1929-07-01", temp_mean=50)]
    )
    pq.write_table(corrections, tmp_path / "feed.parquet")
    run("upsert", tmp_path / "feed.parquet", table_path)

    assert run("describe", table_path, "temp_mean")[0][:4] == [
        "3",
        "30.0",
        "10.0",
        "50.0",
    ]
    assert run(
        "histogram", table_path, "TEMP", "--bins", 1, "--interval", "1929-1929"
    ) == [["0", "10.0", "50.0", "2"]]
    assert (
        run("predict", table_path, "TEMP", "--from", "TEMP", "--at", -4)[0][-1]
        == "-4.0"
    )
    overview = run(
        "report", table_path, "TEMP", tmp_path / "report", "--from", "VISIB", "--at", 2
    )
    assert overview[0] == ["all", "0", "3", "30.0"]


def test_files_with_extra_columns_can_be_explored_loaded_and_merged(run, tmp_path):
    def write_archive(name: str, temperature: int) -> str:
        body = f'"DATE","TEMP","TEMP_FLAGS"\n"1930-01-01"," {temperature}","4"\n'
        return write_tree(tmp_path / name, {"1930/1.csv": body})

    table_path = tmp_path / "table"
    assert run("means", write_archive("old", 10), "TEMP") == [["1930", "10.0"]]
    assert run("load", tmp_path / "old", table_path) == []
    run("load", tmp_path / "old", table_path, "--by-name")
    run("merge", write_archive("new", 20), table_path, "--by-name")
    assert run("means", table_path, "TEMP") == [["1930", "20.0"]]


@pytest.mark.parametrize(
    ("source", "message"),
    [("archive", "invalid interval"), ("nowhere", "no observations at")],
)
def test_invalid_command_exits_with_error_message(
    run, tmp_path, capsys, source, message
):
    write_tree(tmp_path / "archive", {"1929/1.csv": ""})
    with pytest.raises(SystemExit):
        run("describe", tmp_path / source, "TEMP", "--interval", "1929")
    assert message in capsys.readouterr().err


def test_download_from_unreachable_url_reports_failure(run, tmp_path, caplog):
    unreachable_url = (tmp_path / "nowhere").as_uri()
    with pytest.raises(SystemExit, match="unanswered"):
        run("download", tmp_path / "archive", unreachable_url, "--last-year", 1929)
    assert "1 listings could not be fetched" in caplog.text


def test_predict_on_cleaned_table_writes_all_chart_layers(spark, run, tmp_path):
    body = "STATION,DATE,VISIB,TEMP\na,1930-01-01,1,10\na,1930-01-01,1,10\nb,1930-01-01,3,30\n"
    run(
        "clean",
        write_tree(tmp_path / "archive", {"1930/1.csv": body}),
        tmp_path / "table",
    )
    run(
        "predict",
        tmp_path / "table",
        "TEMP",
        "--from",
        "VISIB",
        "--at",
        2,
        "--output",
        tmp_path,
    )
    assert sorted(map(tuple, read_report(spark, str(tmp_path), "chart").collect())) == [
        ("line_end", 3, None, None, 30),
        ("line_start", 1, None, None, 10),
        ("point", 1, 10, 1, 10),
        ("point", 3, 30, 1, 30),
        ("prediction", 2, None, None, 20),
    ]
