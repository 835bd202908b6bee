"""Tests for histograms, rankings, sketches and samples against NumPy and documented error bounds."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import ranking
from skyledger.operators.coverage import estimate_station_counts
from skyledger.operators.distribution import histogram, compute_quantiles
from skyledger.operators.scatter import rank_pairs, sample_pairs, scatter_points
from skyledger.operators.tally import tally
from skyledger.queries import distributions, quality, sql_parts
from tests.builders import (
    make_observations,
    make_readings,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql


def max_cdf_distance(sample: np.ndarray, population: np.ndarray) -> float:
    sample, population = np.sort(sample), np.sort(population)
    cdfs = [
        np.searchsorted(v, population, "right") / len(v) for v in (sample, population)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


@given(
    st.lists(st.integers(-300, 300), min_size=1, max_size=200),
    st.sampled_from([1, 4, 50]),
)
@example(list(range(11)), 50)
@example(list(range(-250, 251)), 50)
@example([700, 700, 700], 4)
def test_histogram_matches_numpy(spark, hundredths, bins):
    values = np.array(hundredths) / 100
    counts, edges = np.histogram(values, bins)
    df = make_observations(spark, prcp=[*values.tolist(), None])
    actual_df = histogram(tally(df, ["prcp"]), bins=bins)
    assert collect_tuples(actual_df, "bin_lo", "bin_hi", "n") == list(
        zip(edges, edges[1:], counts)
    )


def test_histogram_requires_at_least_one_bin(spark):
    with pytest.raises(ValueError, match="at least one bin"):
        histogram(tally(make_observations(spark, prcp=[1])), bins=0)


def test_quantiles_span_minimum_to_maximum(spark):
    counts_df = tally(
        make_observations(spark, dewp=[4, "1", " 1.0", 3, None]), ["dewp"]
    )
    actual = collect_sorted_tuples(
        compute_quantiles(counts_df, [0, 50, 51, 100]), "percent", "n", "value"
    )
    assert actual == [(0, 4, 1), (50, 4, 1), (51, 4, 3), (100, 4, 4)]


def test_scatter_preserves_pairs_and_rank_pairs_sorts_axes_independently(spark):
    df = make_readings(spark, temp_mean=[1, 2, 3, 4], dewp=[9, 7, 5, None])
    points_df = scatter_points(df, "temp_mean", "dewp")
    assert collect_sorted_tuples(points_df) == [(1, 9, 1), (2, 7, 1), (3, 5, 1)]
    assert collect_tuples(rank_pairs(df, "temp_mean", "dewp")) == [
        (1, 1, 5),
        (2, 2, 7),
        (3, 3, 9),
    ]


def test_sort_splits_skewed_value_evenly_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_SLICE_ROWS", 10)
    values = [None] * 3 + list(range(-20, 0)) + [0] * 150 + list(range(1, 28))
    df = make_readings(spark, dewp=values[::-1])
    sorted_df = ranking.sort_columns(df, ["dewp"]).withColumn(
        "task", spark_partition_id()
    )
    actual = collect_tuples(sorted_df)
    assert [row[:2] for row in actual] == list(enumerate(values, start=1))
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 10


def test_finds_multiple_extremes_on_same_date(spark):
    days = [date(1930, 1, 1) + timedelta(n) for n in range(5)]
    df = make_readings(
        spark,
        station=["b", "a", "a", "c"] + ["z"] * 5,
        obs_date=[days[4]] * 4 + days,
        gust=[90, 90, 90, 80, 5, 5, 5, 5, 5],
    )
    actual_df = ranking.find_extreme_days(df, count=3, measures=["gust"])
    assert collect_sorted_tuples(actual_df, "side", "rank", "station", "obs_date") == [
        *[
            ("high", rank, station, days[4])
            for rank, station in enumerate("abc", start=1)
        ],
        *[("low", rank, "z", day) for rank, day in enumerate(days[:3], start=1)],
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_percentile_pairs_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = run_sql(f"SELECT x, y FROM {sql_parts.PAIRS}", data_dir)
    actual = distributions.approx_rank_pairs(spark, data_dir).toArrow()
    n = len(pairs)
    probabilities = np.arange(101) / 100
    assert actual["percent"].to_pylist() == list(range(101))
    assert set(actual["n"].to_pylist()) == {n}
    for axis in "xy":
        values = np.sort(pairs[axis])
        quantiles = actual[axis].to_numpy()
        assert np.isin(quantiles, values).all() and (np.diff(quantiles) >= 0).all()
        assert (quantiles[0], quantiles[-1]) == (values[0], values[-1])
        assert (
            np.searchsorted(values, quantiles, "left")
            <= (probabilities + 0.001) * n + 1
        ).all()
        assert (
            np.searchsorted(values, quantiles, "right")
            >= (probabilities - 0.001) * n - 1
        ).all()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_station_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        f"""SELECT year, month, count(*), count(DISTINCT station),
                   count(DISTINCT (station, obs_date))
            FROM {sql_parts.READINGS} WHERE station IS NOT NULL AND obs_date IS NOT NULL
            GROUP BY ROLLUP (year, month) ORDER BY year NULLS FIRST, month NULLS FIRST""",
        data_dir,
    )
    actual = collect_sorted_tuples(quality.approx_station_counts(spark, data_dir))
    for row, expected in zip(
        actual, (tuple(r.values()) for r in exact_counts.to_pylist()), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_station_estimates_ignore_duplicates_and_partitioning(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id) AS station", "DATE'1930-01-01' AS obs_date"
    )
    baseline = collect_sorted_tuples(estimate_station_counts(df).drop("n_rows"))
    with_duplicates = collect_sorted_tuples(
        estimate_station_counts(df.union(df).repartition(5)).drop("n_rows")
    )
    assert baseline == with_duplicates
    assert baseline[0][2:] == pytest.approx((60_000, 60_000), rel=0.03)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_sample_is_deterministic_and_representative(spark, request, configure, folder):
    data_dir = request.getfixturevalue(folder)
    population = run_sql(
        f"SELECT station, obs_date, x, y FROM {sql_parts.PAIRS}", data_dir
    )
    sample = distributions.scatter_sample(spark, data_dir).toArrow()
    sample_counts, population_counts = (
        Counter(zip(*t.to_pydict().values())) for t in (sample, population)
    )
    assert (
        len(sample) == min(10_000, len(population))
        and sample_counts <= population_counts
    )
    assert all(max_cdf_distance(sample[axis], population[axis]) < 0.03 for axis in "xy")

    configure("spark.sql.files.maxPartitionBytes", "64k")
    assert_same_rows(distributions.scatter_sample(spark, data_dir), sample)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr(
        "id", "double(if(id % 3 = 0, 0, id)) AS a", "1D AS b"
    )
    sample_df = sample_pairs(df, "a", "b", "id", size=3_000)
    assert sample_df.filter("x = 0").count() == pytest.approx(1_000, abs=100)


def test_sample_reaches_requested_size_when_most_pairs_have_nulls(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 200 = 0, 1D, NULL) AS a", "1D AS b"
    )
    assert sample_pairs(df, "a", "b", "id", size=100).count() == 100


@pytest.mark.parametrize(
    "query",
    [
        distributions.approx_rank_pairs,
        distributions.scatter_sample,
        quality.approx_station_counts,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
