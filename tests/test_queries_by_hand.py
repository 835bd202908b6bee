"""Test queries against hand-computed results on small synthetic datasets."""

from datetime import date
from math import sqrt

import numpy as np
import pytest
from pytest import approx

from tests.builders import (
    make_csv_line,
    collect_sorted_tuples,
    make_station_file,
    write_tables,
)
from tests.catalogue import QUERIES


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    """Return a factory that writes the input tables and returns a query runner for them."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path, **tables)

        def run_query(name: str, *columns: str, where: str = "true") -> list[tuple]:
            result = collect_sorted_tuples(
                QUERIES[name](spark, data_dir).filter(where), *columns
            )
            return [
                tuple(approx(v) if isinstance(v, float) else v for v in row)
                for row in result
            ]

        return run_query

    return make_query_runner


@pytest.fixture
def ask(run):
    """Return a query runner over six observations; valid pairs follow dewp = temp_mean / 2 + 1."""
    observations = rows(
        "station obs_date temp_mean dewp",
        ("a", "1929-01-01", 10, 6),
        ("a", "1930-01-01", 20, 11),
        ("a", "1930-12-31", 30, None),
        ("b", "1933-01-01", 40, 21),
        ("b", "1933-01-02", 9999.9, "x"),
        (None, None, 50, " "),
    )
    intervals = rows(
        "interval_id interval_text measure_name",
        (1, None, "temp_mean"),
        (2, "2/1/1930-1/1/1933", "temp_mean"),
        (3, "1929-1930", "dewp"),
        (4, "1933-1929", "dewp"),
        (5, "1929", "dewp"),
        (6, "1929-1929", "temp_mean"),
    )
    predictions = rows(
        "request_id interval_id predictor_name target_name value_text",
        (1, None, "temp_mean", "dewp", 100),
        (2, 3, "dewp", "temp_mean", " 51"),
        (3, 2, "temp_mean", "dewp", 0),
        (4, 5, "temp_mean", "dewp", "warm"),
        (5, None, "TEMP", "dewp", 0),
    )
    requests = {"interval_requests": intervals, "prediction_requests": predictions}
    return run(observations=observations, **requests)


def test_summary_statistics(ask):
    assert ask("row_count") == [(6,)]
    assert ask("value_range") == [(10, 50)]
    assert ask("column_mean") == [(38 / 3,)]
    assert ask("column_stddev") == [(sqrt(175 / 3),)]
    stages = [
        (1, 3, 20, 10, 10, 30),
        (2, 4, 30, 10, 20, 40),
        (3, 6, 30, sqrt(250), 10, 50),
    ]
    assert ask("working_set_summary") == stages


def test_swapping_predictor_and_target_inverts_exact_fit(ask):
    assert ask("ols_all_pairs", where="n > 0") == [
        ("dewp", "dewp", 3, 0, 1, 1),
        ("dewp", "temp_mean", 3, -2, 2, 1),
        ("temp_mean", "dewp", 3, 1, 0.5, 1),
        ("temp_mean", "temp_mean", 5, 0, 1, 1),
    ]
    columns = ("request_id", "n", "predicted")
    invalid_request_row = (5, None, None)
    expected_overall = [
        (1, 3, 51),
        (2, 3, 100),
        (3, 3, 1),
        (4, 3, None),
        invalid_request_row,
    ]
    assert ask("ols_predict", *columns) == expected_overall
    expected_by_interval = [
        (1, 3, 51),
        (2, 2, 100),
        (3, 1, None),
        (4, None, None),
        invalid_request_row,
    ]
    assert ask("interval_batch_predict", *columns) == expected_by_interval


def test_yearly_means_exclude_dates_outside_requested_interval(ask):
    assert ask("interval_batch_means") == [
        *[(1, 1929, 1, 10), (1, 1930, 2, 25), (1, 1933, 1, 40)],
        *[(2, 1930, 1, 30), (2, 1933, 1, 40)],
        *[(3, 1929, 1, 6), (3, 1930, 1, 11), (6, 1929, 1, 10)],
    ]


def test_interval_histograms_match_numpy(ask):
    expected = [(4, True, None, None, None, 0), (5, False, None, None, None, None)]
    for interval_id, values in {
        1: [10, 20, 30, 40, 50],
        2: [30, 40],
        3: [6, 11],
        6: [10],
    }.items():
        counts, edges = np.histogram(values, 50)
        expected += [
            (interval_id, True, i, edges[i], edges[i + 1], counts[i]) for i in range(50)
        ]
    assert ask("interval_batch_histogram") == sorted(expected)


def test_data_quality_and_sensor_coverage_counts(ask):
    assert ask("measure_quality_by_year", where="year = 1933 AND n_blank < 2") == [
        ("dewp", 1933, 0, 1, 0, 1),
        ("temp_mean", 1933, 0, 0, 1, 1),
    ]
    coverage = ask("station_sensor_coverage", where="measure IN ('dewp', 'gust')")
    assert coverage[:2] == [("a", "dewp", 3, 2), ("a", "gust", 3, 0)]
    assert coverage[2:] == [("b", "dewp", 2, 1), ("b", "gust", 2, 0)]


def test_distributions(ask):
    nonempty_bins = ask("histogram_by_year", "year", "bin", "n", where="n > 0")
    assert nonempty_bins == [(1929, 0, 1), (1930, 16, 1), (1930, 33, 1), (1933, 49, 1)]
    assert ask("scatter_density", "x_bin", "y_bin", "n") == [
        (0, 0, 1),
        (16, 16, 1),
        (49, 49, 1),
    ]
    assert ask("interval_comparison", where="measure IN ('gust', 'temp_mean')") == [
        ("gust", 0, 0, None, None, None),
        ("temp_mean", 3, 1, 20, 40, 1),
    ]


def test_frequent_values_include_sentinels_and_use_one_percent_threshold(run):
    gusts = ["999.9"] * 100 + ["999.90"] * 97 + [5, 5, 6, "x"]
    actual = run(observations=rows("gust", *zip(gusts)))("approx_frequent_values")
    assert actual == [("gust", 5, 200, 2), ("gust", 999.9, 200, 197)]


def test_missing_dates_do_not_extend_thirty_day_window(run):
    days = [
        ("1930-01-01", 0),
        ("1930-01-01", 20),
        ("1930-01-30", 30),
        ("1930-01-31", 50),
    ]
    days += [("1930-03-05", 7), ("someday", 0)]
    run_query = run(
        observations=rows("station obs_date temp_mean", *(("a", *day) for day in days))
    )
    means = run_query(
        "daily_moving_mean", "obs_date", "day_mean", "n_days", "moving_mean"
    )
    assert [row[1:] for row in means] == [
        (10, 1, 10),
        (30, 2, 20),
        (50, 2, 40),
        (7, 1, 7),
    ]
    assert run_query("station_coverage") == [
        ("a", 6, 4, date(1930, 1, 1), date(1930, 3, 5), 32)
    ]


def test_new_station_or_season_does_not_create_anomaly_or_trend(run):
    months = [("a", "1929-01-01", 10), ("a", "1931-01-01", 16), ("a", "1931-07-01", 80)]
    run_query = run(
        observations=rows(
            "station obs_date temp_mean", *months, ("b", "1931-01-01", 90)
        )
    )
    assert run_query("monthly_anomaly_series") == [
        (1929, 1, 1, -3),
        (1931, 1, 2, 1.5),
        (1931, 7, 1, 0),
    ]
    assert run_query("station_trends") == [
        ("a", 3, 1929, 1931, 3),
        ("b", 1, 1931, 1931, None),
    ]


def test_latitude_band_boundaries(run):
    readings = [
        (90, 1),
        (80, 3),
        (-90, 4),
        (-0.1, 5),
        ("-0.0", 6),
        (90.1, 7),
        (None, 9),
    ]
    observations = rows(
        "obs_date latitude temp_mean",
        *(("1930-02-01", *reading) for reading in readings)
    )
    actual = run(observations=observations)(
        "seasonal_profile_by_latitude", "band", "n", "mean"
    )
    assert actual == [(None, 2, 8), (-90, 1, 4), (-10, 1, 5), (0, 1, 6), (80, 2, 2)]


def test_detects_duplicates_stuck_sensors_and_outliers(run):
    days = [(day, 50) for day in [*range(1, 12), 1]] + [(2, "50.0"), (7, 64)]
    reports = (("a", date(1930, 1, day), value) for day, value in days)
    run_query = run(observations=rows("station obs_date temp_mean", *reports))
    assert [row[2:] for row in run_query("station_day_duplicates")] == [
        (2, 1),
        (2, 1),
        (2, 2),
    ]
    assert run_query("stuck_thermometers") == [
        ("a", date(1930, 1, 1), date(1930, 1, 6), 6, 50)
    ]
    assert run_query("outlier_days") == [("a", date(1930, 1, 7), 64, 13 / sqrt(14))]


def test_equal_values_are_not_flagged_as_contradictions(run):
    winds = (("1930-01-01", *pair) for pair in [(5, 5), (6, 5), (5, 999.9), (4, 5)])
    run_query = run(observations=rows("obs_date wdsp mxspd", *winds))
    assert run_query("contradictions_by_year", where="n_checked > 0") == [
        (1930, "wdsp", "mxspd", 3, 1)
    ]


def test_dry_spell_ends_at_date_gap_null_or_year_boundary(run):
    january_prcp = {1: 0, 2: 0, 4: 0, 5: None, 6: 0, 7: 0, 8: 0, 9: 0}
    days = [
        ("a", date(1930, 1, day), prcp, 30 + day) for day, prcp in january_prcp.items()
    ]
    days += [("a", "1930-01-09", 0.5, None)]
    days += [("a", "1929-12-31", 0, None), ("a", "1931-01-01", None, 0)]
    run_query = run(observations=rows("station obs_date prcp temp_min", *days))
    assert run_query("station_climate_indices") == [
        ("a", 1929, 0, 0, 1, 0, 0, 1),
        ("a", 1930, 8, 1, 7, 1, 0.5, 3),
        ("a", 1931, 1, 1, 0, 0, None, None),
    ]


def test_imputation_uses_station_fit_and_falls_back_to_overall_fit(run):
    complete_rows = [("a", 0, 0), ("a", 2, 2), ("b", 1, 4)]
    incomplete_rows = [("a", 5, None), ("b", 7, None), ("b", None, None)]
    run_query = run(
        observations=rows("station temp_mean dewp", *complete_rows, *incomplete_rows)
    )
    imputed = [
        row[-2:]
        for row in run_query(
            "fill_missing_by_station_fit", where="source != 'observed'"
        )
    ]
    assert imputed == [(5, "station"), (None, "none"), (8, "overall")]


def test_file_audit_counts_issues_per_file(run):
    days = dict.fromkeys(["1930-01-01", "1929-12-31", "someday"], 1)
    bodies = {
        "a": make_station_file("1", days) + make_csv_line()[:-4],
        "b": "",
        "c": "<html>",
    }
    files = rows("file_year url body", *((1930, *file) for file in bodies.items()))
    assert run(station_files=files)("file_audit") == [
        ("a", "sound", 3, 1, 1, 1),
        ("b", "empty", None, None, None, None),
        ("c", "bad_header", None, None, None, None),
    ]
