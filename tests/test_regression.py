"""Test single and batch least-squares regression."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from skyledger.operators import pair_moments
from skyledger.operators.regression import (
    fit_line,
    fit_line_with_endpoints,
    prediction,
    cross_validate_by_year,
)
from skyledger.operators.requests import describe_requests
from skyledger.plans import chunks
from skyledger.queries.requests import (
    INTERVAL_BATCH_PREDICT_SQL,
    interval_batch_predict,
)
from tests.builders import (
    make_dataframe,
    make_readings,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("partitions", [1, 3])
@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 3), (2, 5), (3, 7), (4, 9), (50, None), (None, 7)], (4, 1, 2)),
        ([(1, 9), (2, 7), (3, 5)], (3, 11, -2)),
        ([(1, 2), (3, 2)], (2, 2, 0)),
        ([(1, 2), (1, 3), (2, None)], (2, None, None)),
        ([(1, y) for y in range(147)], (147, None, None)),
        ([(None, None)], (0, None, None)),
    ],
)
def test_fit_is_independent_of_partitioning(spark, pairs, expected, partitions):
    x, y = zip(*pairs)
    df = make_readings(spark, temp_mean=x, dewp=y).repartition(partitions)
    assert collect_tuples(fit_line(df, "temp_mean", "dewp")) == [approx(expected)]


def test_line_endpoints_include_rows_with_null_target(spark):
    df = make_readings(spark, temp_mean=[1, 2, 50], dewp=[3, 5, None])
    fit = fit_line_with_endpoints(df, "temp_mean", "dewp")
    assert collect_tuples(fit, "x_min", "y0", "x_max", "y1") == [
        approx((1, 3, 50, 101))
    ]


def test_fit_can_score_another_dataframe(spark):
    fit = fit_line(
        make_readings(spark, temp_mean=[1, 2], dewp=[3, 5]), "temp_mean", "dewp"
    )
    scored_df = make_readings(spark, visib=[10, None]).select(prediction(fit, "visib"))
    assert collect_tuples(scored_df) == [(21,), (None,)]


def test_held_out_outlier_year_does_not_reduce_fit_precision(spark):
    df = make_readings(
        spark,
        obs_date=["1929-01-01", "1930-01-01", "1931-01-01", "1932-01-01"],
        temp_mean=[1.1, 1.2, 1.3, 1e12],
        dewp=[3.2, 3.4, 3.6, -1e12],
    )
    last_fold = cross_validate_by_year(df, "temp_mean", "dewp").collect()[-1]
    assert (last_fold.n_train, last_fold.intercept, last_fold.slope) == approx(
        (3, 1, 2)
    )


def test_single_year_cross_validation_has_no_training_data(spark):
    df = make_readings(
        spark, obs_date=["1930-01-01"] * 2, temp_mean=[1, 2], dewp=[3, 5]
    )
    assert collect_tuples(cross_validate_by_year(df, "temp_mean", "dewp")) == [
        (1930, 2, 0, *[None] * 4)
    ]


@pytest.mark.parametrize("held", [100, 10**9])
def test_chunked_aggregation_and_flushing_preserve_results(
    spark, odd_dir, configure, monkeypatch, held
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 70)
    monkeypatch.setattr(pair_moments, "MAX_HELD_SUMMARIES", held)
    expected = run_sql(INTERVAL_BATCH_PREDICT_SQL, odd_dir)
    assert_same_rows(interval_batch_predict(spark, odd_dir), expected)


_DAYS = st.one_of(st.dates(date(1929, 1, 1), date(1931, 12, 31)), st.dates())


@given(st.lists(st.tuples(_DAYS, _DAYS), min_size=60, max_size=120))
def test_date_blocks_cover_each_day_of_a_range_exactly_once(spark, ranges):
    days = [date(1929, 1, 1) + timedelta(n) for n in range(1095)] + [
        d for r in ranges for d in r
    ]
    df = make_readings(spark, obs_date=days, dewp=[1] * len(days))
    interval_texts = [
        "-".join(f"{d.day}/{d.month}/{d.year:04}" for d in bounds) for bounds in ranges
    ]
    requests = [
        {"interval_id": i, "interval_text": text, "measure_name": "dewp"}
        for i, text in enumerate(interval_texts)
    ]
    result_df = describe_requests(
        make_dataframe(spark, "interval_requests", requests), df
    )
    expected = [sum(begin <= day <= end for day in days) for begin, end in ranges]
    assert collect_sorted_tuples(result_df, "interval_id", "n") == list(
        enumerate(expected)
    )
