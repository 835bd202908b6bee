"""Test summary statistics and interval filters on datasets small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from skyledger.operators.moments import (
    merge_moments,
    moments_from_readings,
    statistics_from_moments,
)
from skyledger.operators.selection import WorkingSet, select_interval, to_readings
from skyledger.operators.summary import describe, describe_measures, compute_mean_series
from skyledger.schema import MEASURES
from tests.builders import make_observations, collect_tuples

DAYS = {
    "1929-01-01": " -12.0",
    "1929-01-15": "  -3.0",
    "1929-07-01": "  65.0",
    "1929-12-31": "   5.0",
    "1930-01-01": "  30.0",
    "1930-03-03": "  45.0",
    "1930-03-04": "",
    "1930-07-01": " 100.0",
    "1931-01-01": "  20.0",
}


@pytest.fixture
def observations(spark):
    measure_columns = {name: list(DAYS.values()) for name in MEASURES}
    return make_observations(spark, obs_date=list(DAYS), **measure_columns).repartition(
        3
    )


@pytest.fixture
def readings(observations):
    return to_readings(observations)


def test_summary_statistics_compare_values_numerically(readings, observations):
    expected = approx((8, 31.25, -12, 100, 0.645698, -0.637075, 37.636419), abs=1e-6)
    assert collect_tuples(describe(readings, "temp_mean")) == [expected]
    assert collect_tuples(describe_measures(observations).drop("measure")) == [
        expected
    ] * len(MEASURES)


def test_years_are_sorted_and_single_value_has_null_stddev(readings):
    assert collect_tuples(describe(readings, "temp_mean", "year")) == [
        approx((1929, 4, 13.75, -12, 65, 1.018686, -0.767297, 34.865217), abs=1e-6),
        approx((1930, 3, 58.333333, 30, 100, 0.577634, -1.5, 36.855574), abs=1e-6),
        (1931, 1, 20, 20, 20, None, None, None),
    ]


def test_results_are_sorted_by_measure_year_and_month(observations):
    keys = collect_tuples(
        describe_measures(observations, "year_month"), "measure", "year", "month"
    )
    assert keys == sorted(keys) and len(keys) == 7 * len(MEASURES)


def test_seasonal_profile_aggregates_across_years(observations):
    profile_df = compute_mean_series(observations, "month_of_year", ["dewp"])
    assert collect_tuples(profile_df, "month", "mean") == [
        (1, 8.75),
        (3, 45),
        (7, 82.5),
        (12, 5),
    ]


def test_unknown_grouping_is_rejected(readings):
    with pytest.raises(ValueError, match="unknown grouping"):
        describe(readings, "temp_mean", "week")


@pytest.mark.parametrize("value", [1.0, 0.1, 1013.7])
def test_constant_values_have_null_skewness_and_kurtosis_across_partitions(
    spark, value
):
    df = make_observations(spark, slp=[value] * 147).repartition(3)
    stat_columns = ("skewness", "kurtosis", "stddev")
    assert collect_tuples(describe(to_readings(df), "slp"), *stat_columns) == [
        (None, None, 0)
    ]
    assert collect_tuples(describe_measures(df, measures=["slp"]), *stat_columns) == [
        (None, None, 0)
    ]


def test_near_zero_variance_does_not_fail_job(spark):
    df = to_readings(make_observations(spark, prcp=["0", "1e-100", "1e-100"]))
    assert collect_tuples(describe(df, "prcp"), "n", "max", "kurtosis") == [
        (3, 1e-100, None)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [0, 1e-31, 1e-31],
        [5e-31, 9e-31, 2e-30, 3e-30],
        [1e-60, -4e-60, 9e-60],
        [1e-99, 1, 5],
    ],
)
def test_skewness_and_kurtosis_are_accurate_for_tiny_values(spark, values):
    z = (values - np.mean(values)) / np.std(values)
    df = make_observations(spark, prcp=values)
    moments_df = merge_moments(
        moments_from_readings(to_readings(df), [], ["prcp"]), ["measure"]
    )
    for stats_df in (
        describe(to_readings(df), "prcp"),
        describe_measures(df, measures=["prcp"]),
        statistics_from_moments(moments_df, []),
    ):
        actual = collect_tuples(stats_df, "skewness", "kurtosis")
        assert actual == [approx((np.mean(z**3), np.mean(z**4) - 3))]


@given(
    st.lists(st.integers(-50, 50), min_size=3, max_size=80).filter(
        lambda v: len(set(v)) > 1
    ),
    st.sampled_from([0, 1_000_000]),
    st.integers(1, 6),
)
def test_merged_moments_are_numerically_stable_with_large_offset(
    spark, tenths, offset, partitions
):
    values = np.array(tenths) / 10 + offset
    z = (values - values.mean()) / values.std()
    expected = (np.mean(z**3), np.mean(z**4) - 3, values.std(ddof=1))
    df = make_observations(spark, slp=values.tolist()).repartition(partitions)
    actual = collect_tuples(
        describe_measures(df, measures=["slp"]), "skewness", "kurtosis", "stddev"
    )
    assert actual == [approx(expected, abs=1e-6)]


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        (None, 9),
        ("0001-9999", 9),
        ("1929-1930", 8),
        ("01/01/1929-03/03/1930", 6),
        ("1/3/1930-4/3/1930", 2),
    ],
)
def test_interval_bounds_are_inclusive(readings, text, rows):
    assert select_interval(readings, text).count() == rows


@pytest.mark.parametrize("text", ["1930-1929", "4/3/1930-3/3/1930"])
def test_reversed_interval_selects_nothing(readings, text):
    assert select_interval(readings, text).isEmpty()


def test_string_and_typed_dates_select_same_rows(spark):
    in_range = [" 1930-01-02", "1930-01-02 ", "  1930-03-03", "1930-03-03  "]
    out_of_range = [
        " 1930-01-01",
        "1930-01-01 ",
        " 1930-03-04",
        "1930-02-30",
        "1930-03-03 x",
        None,
    ]
    raw_df = make_observations(
        spark, obs_date=in_range + out_of_range, station=in_range + out_of_range
    )
    for df in (raw_df, to_readings(raw_df)):
        assert collect_tuples(
            select_interval(df, "2/1/1930-3/3/1930"), "station"
        ) == list(zip(in_range))


def test_set_replaces_interval_and_narrow_intersects_it(readings):
    initial = WorkingSet(readings).set("1929-1929")
    date_range = (date(1929, 7, 1), date(1931, 6, 30))
    stages = [
        initial,
        initial.set("1931-1931"),
        initial.narrow(*date_range),
        initial.reset(),
    ]
    assert [stage.rows.count() for stage in stages] == [4, 1, 2, 9]
    assert initial.reset().narrow(*date_range).rows.count() == 7
