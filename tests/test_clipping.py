"""Tests comparing task-local and distributed sigma clipping with a pure Python reference."""

import statistics

import pytest

from skyledger.operators.climate import select_station_values
from skyledger.operators.clipping import sigma_clip
from skyledger.queries import sql_parts
from skyledger.queries.climate import sigma_clipped_summary
from skyledger.queries.inputs import load_readings
from tests.builders import collect_sorted_tuples
from tests.compare import run_sql


def clip(values: list[float]) -> tuple:
    remaining = values
    while len(remaining) > 1:
        mean, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), mean, stddev
        remaining = inliers
    return len(values), 1, remaining[0], None


def compute_expected_clipped_seasons(data_dir: str) -> list:
    groups = run_sql(
        f"SELECT station, month, list(value) FROM {sql_parts.STATION_TEMPERATURES} GROUP BY ALL",
        data_dir,
    )
    rows = sorted(zip(*groups.to_pydict().values()))
    return [
        pytest.approx((station, month, *clip(v)), abs=1e-9)
        for station, month, v in rows
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_summary_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_tuples(
        sigma_clipped_summary(spark, data_dir)
    ) == compute_expected_clipped_seasons(data_dir)


def test_handles_mix_of_large_and_small_groups(spark, odd_dir):
    values_df = select_station_values(load_readings(spark, odd_dir), "temp_mean")
    actual_df = sigma_clip(values_df, ["station", "month"], max_local_rows=15)
    assert collect_sorted_tuples(actual_df) == compute_expected_clipped_seasons(odd_dir)


@pytest.mark.parametrize("max_local_rows", [0, 1_000])
def test_removes_outliers_over_multiple_iterations(spark, max_local_rows):
    groups = {
        "layered": [0.0, 1.0] * 20 + [1e2, -1e4, 1e6],
        "lone": [7.0],
        "stuck": [0.1] * 30,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values_df = spark.createDataFrame(rows, "name string, value double")
    actual = collect_sorted_tuples(
        sigma_clip(values_df, ["name"], max_local_rows=max_local_rows)
    )
    assert actual == [
        pytest.approx((name, *clip(v)), abs=1e-9) for name, v in groups.items()
    ]
    assert actual[0][:4] == ("layered", 43, 40, 0.5)
