"""Tests that validate the models against brute-force solutions and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from pytest import approx

from skyledger.models import additive, weather
from skyledger.models.clusters import cluster_stations
from skyledger.models.linear import fit_linear_model
from skyledger.models.robust_line import fit_robust_line
from skyledger.models.year_effects import fit_year_effects
from skyledger.queries import models, sql_parts
from skyledger.queries.inputs import load_readings
from skyledger.queries.models import FIRST_TEST_DAY
from tests.builders import make_readings, collect_sorted_tuples, collect_tuples
from tests.compare import assert_same_rows, run_sql

PREDICTORS = ["dewp", "slp", "visib", "wdsp"]
TEST_ROWS_SQL = f"{sql_parts.READINGS} WHERE year >= 1937"
TRAINING_ROWS_SQL = f"{sql_parts.READINGS} WHERE year < 1937"


def least_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error of a linear fit, using ternary search on the slope.

    For each slope, the optimal intercept is the median residual.
    """

    def compute_mae(slope: float) -> float:
        return np.abs(y - slope * x - np.median(y - slope * x)).mean()

    low, high = -1e4, 1e4
    for _ in range(120):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right) if compute_mae(left) < compute_mae(right) else (left, high)
        )
    return compute_mae(low)


def assert_optimal_fit(fit, x: np.ndarray, y: np.ndarray) -> None:
    assert fit.n == len(x)
    assert fit.mean_abs_error == approx(
        np.abs(y - fit.intercept - fit.slope * x).mean()
    )
    assert fit.mean_abs_error <= least_absolute_error(x, y) * 1.0001 + 1e-9


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_robust_line_minimizes_mean_absolute_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = run_sql(f"SELECT x, y FROM {sql_parts.PAIRS}", data_dir)
    assert_optimal_fit(
        models.robust_line_fit(spark, data_dir).first(), *map(np.array, pairs.columns)
    )


@given(st.lists(st.tuples(st.integers(2, 40), st.integers(-500, 500)), max_size=20))
@example([(x, 2 * x + 1) for x in range(2, 9)])
@example([(x, 2 * x + 1) for x in range(2, 9)] + [(5, 10**9)])
def test_robust_line_is_optimal_on_small_samples(spark, pairs):
    x, y = np.array([(0, 1), (1, 3), *pairs], float).T
    df = make_readings(spark, slp=(x + 1000).tolist(), dewp=y.tolist())
    assert_optimal_fit(fit_robust_line(df, "slp", "dewp").first(), x + 1000, y)


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 3], [4, 4, 4], (3, 4, 0, 0)),
        ([1, 1, 2], [4, 5, None], (2, None, None, None)),
        ([None], [1], (0, None, None, None)),
    ],
)
def test_robust_line_handles_constant_or_insufficient_data(spark, x, y, expected):
    assert collect_tuples(
        fit_robust_line(make_readings(spark, slp=x, dewp=y), "slp", "dewp")
    ) == [expected]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linear_model_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = run_sql(f"FROM {sql_parts.READINGS}", data_dir).select(
        [*PREDICTORS, "temp_mean"]
    )
    complete_cases = readings.drop_null().to_pandas()
    design_matrix = np.column_stack(
        [np.ones(len(complete_cases)), complete_cases[PREDICTORS]]
    )
    coefficients = np.linalg.lstsq(design_matrix, complete_cases.temp_mean)[0]
    expected = zip(["intercept", *PREDICTORS], coefficients, [len(complete_cases)] * 5)
    assert collect_tuples(models.multi_measure_fit(spark, data_dir)) == [
        approx(row) for row in expected
    ]


@pytest.mark.parametrize(
    "slp", [[1000.2, 1000.4, 1000.6, 1001.4], [7.7] * 4, [1, 2, None, None]]
)
def test_rank_deficient_linear_model_has_null_coefficients(spark, slp):
    df = make_readings(
        spark, temp_mean=[1, 5, 2, 8], dewp=[0.1, 0.2, 0.3, 0.7], slp=slp
    )
    fit_df = fit_linear_model(df, "temp_mean", ["dewp", "slp"])
    assert collect_tuples(fit_df, "coefficient") == [(None,)] * 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_year_effects_match_full_least_squares_fit(spark, request, as_if_large, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = run_sql(f"FROM {sql_parts.STATION_TEMPERATURES}", data_dir).to_pandas()
    encoded_pdf = pd.get_dummies(pdf.year, dtype=float).assign(value=pdf.value)
    demeaned_pdf = encoded_pdf - encoded_pdf.groupby(
        [pdf.station, pdf.month]
    ).transform("mean")
    effects = np.linalg.lstsq(
        demeaned_pdf.drop(columns="value"), demeaned_pdf.value, rcond=1e-9
    )[0]
    counts = pdf.year.value_counts().sort_index()
    expected = [approx(row, abs=1e-8) for row in zip(counts.index, counts, effects)]
    assert (
        collect_tuples(models.station_adjusted_year_effects(spark, data_dir))
        == expected
    )


def test_year_effects_sum_to_zero_per_connected_component(spark):
    df = make_readings(
        spark,
        station=["a", "a", "b", "b", "c", "c", "d"],
        obs_date=[
            f"{year}-01-01" for year in (1929, 1930, 1930, 1931, 1933, 1934, 1937)
        ],
        temp_mean=[10, 13, 90, 93, 50, 48, 70],
    )
    effects = [
        effect
        for (effect,) in collect_tuples(fit_year_effects(df, "temp_mean"), "effect")
    ]
    assert effects == approx([-3, 0, 3, 1, -1, 0])


def test_clustering_converges_to_nearest_centroid_assignments(spark, medium_dir):
    pdf = run_sql(f"FROM {sql_parts.STATION_TEMPERATURES}", medium_dir).to_pandas()
    profiles = pdf.pivot_table("value", "station", "month").dropna()
    assignments = (
        models.station_climate_clusters(spark, medium_dir)
        .toPandas()
        .set_index("station")
    )
    assert sorted(assignments.index) == sorted(profiles.index)
    assignments = assignments.loc[profiles.index]

    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == list(range(5))
        and centroids.mean(axis=1).is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == assignments.cluster).all()
    assert assignments.distance.to_numpy() == approx(distances.min(axis=1))
    assert assignments.annual_mean.to_numpy() == approx(
        profiles.mean(axis=1).to_numpy()
    )
    assert (assignments.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 3


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([5, 5], [0, 0]),
        ([9, 1, 9, 4], [2, 0, 2, 1]),
        ([0, 0.01, 1, 100, 9000, 0], [0, 1, 2, 3, 4, 0]),
    ],
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels, clusters):
    monthly_rows = [
        (i, f"1930-{m:02}-01", t) for i, t in enumerate(levels) for m in range(1, 13)
    ]
    stations, dates, temperatures = zip(*monthly_rows, ("incomplete", "1930-01-01", 3))
    df = make_readings(spark, station=stations, obs_date=dates, temp_mean=temperatures)
    actual = collect_sorted_tuples(
        cluster_stations(df, "temp_mean"), "station", "cluster", "distance"
    )
    assert actual == [(str(i), cluster, 0) for i, cluster in enumerate(clusters)]


def test_dew_point_model_outperforms_linear_baseline(spark, medium_dir):
    baseline_fit = run_sql(
        f"SELECT {sql_parts.line('temp_mean', 'dewp')} FROM {TRAINING_ROWS_SQL}",
        medium_dir,
    )
    scored_pdf = models.dew_point_model(spark, medium_dir).toPandas()
    baseline_pred = (
        baseline_fit["intercept"][0].as_py()
        + baseline_fit["slope"][0].as_py() * scored_pdf.temp_mean
    )
    errors = [
        (scored_pdf.dewp - pred).abs().mean()
        for pred in (scored_pdf.predicted, baseline_pred)
    ]
    assert errors[0] < 0.75 * errors[1]


def test_wet_day_model_outperforms_base_rate(spark, medium_dir):
    base_rate = run_sql(
        f"SELECT avg((prcp > 0)::INT) FROM {TRAINING_ROWS_SQL}", medium_dir
    )[0][0].as_py()
    scored_pdf = (
        models.wet_day_probability(spark, medium_dir).dropna(subset="wet").toPandas()
    )
    labels = scored_pdf.wet.astype(float)
    assert scored_pdf.probability.between(0, 1).all()
    assert ((labels - scored_pdf.probability) ** 2).mean() < 0.7 * (
        (labels - base_rate) ** 2
    ).mean()


def test_forecast_outperforms_persistence_baseline(spark, medium_dir):
    scored_pdf = models.next_day_temperature(spark, medium_dir).toPandas()
    errors = [
        np.linalg.norm(scored_pdf.actual - pred)
        for pred in (scored_pdf.predicted, scored_pdf.previous)
    ]
    assert errors[0] < 0.95 * errors[1]


SCORED_ROWS_SQL = {
    models.dew_point_model: f"""
        SELECT station, obs_date, temp_mean, dewp FROM {TEST_ROWS_SQL} AND temp_mean IS NOT NULL""",
    models.wet_day_probability: f"SELECT station, obs_date, prcp > 0 AS wet FROM {TEST_ROWS_SQL}",
    models.next_day_temperature: f"""
        WITH days AS (SELECT station, obs_date, avg(value) AS mean
                      FROM {sql_parts.STATION_TEMPERATURES} GROUP BY ALL)
        SELECT now.station, now.obs_date, now.mean AS actual, past.mean AS previous
        FROM days AS now JOIN days AS past
          ON now.station = past.station AND now.obs_date = past.obs_date + 1
        WHERE year(now.obs_date) >= 1937""",
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SCORED_ROWS_SQL)
def test_every_holdout_row_has_finite_score(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    scored = query(spark, data_dir).toArrow()
    assert_same_rows(
        scored.select(scored.column_names[:-1]),
        run_sql(SCORED_ROWS_SQL[query], data_dir),
    )
    assert np.isfinite(scored.columns[-1].to_numpy()).all()


@pytest.mark.parametrize(
    ("predict", "target", "changed_from"),
    [
        (weather.predict_dew_points, "dewp", FIRST_TEST_DAY),
        (weather.predict_wet_days, "prcp", FIRST_TEST_DAY),
        (weather.forecast_next_day, "temp_mean", date(1937, 12, 1)),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, small_dir, predict, target, changed_from
):
    df = load_readings(spark, small_dir).where("obs_date <= '1937-12-01'")
    perturbed_target = when(col("obs_date") >= changed_from, col(target) + 7).otherwise(
        col(target)
    )
    baseline_df, perturbed_df = (
        predict(r, FIRST_TEST_DAY)
        for r in (df, df.withColumn(target, perturbed_target))
    )
    score_columns = ["station", "obs_date", baseline_df.columns[-1]]
    assert_same_rows(
        baseline_df.select(score_columns), perturbed_df.select(score_columns)
    )


def test_outlier_label_has_bounded_influence(spark):
    df = spark.range(200).selectExpr(
        "if(id = 0, 1e12D, 150 + id % 2) AS label", "id % 2 AS x"
    )
    robust_pred, least_squares_pred = (
        additive.fit_regressor(df, "label", {"x": (0, 1)}, e) for e in (25, np.inf)
    )
    actual = df.where("x = 0").select(robust_pred, least_squares_pred).first()
    assert tuple(actual) == (approx(150 + 25 / 99, abs=0.01), approx(1e10, rel=0.01))


def test_logistic_fit_converges_or_logs_warning(spark, monkeypatch, caplog):
    df = spark.range(2000).selectExpr(
        "id % 2 AS x", "if(id % 2 = 0, id < 20, id > 20) AS label"
    )
    probability = additive.fit_classifier(df, "label", {"x": (0, 1)})
    assert df.where("x = 0").select(probability).first()[0] == approx(0.01, abs=1e-4)
    assert "not converged" not in caplog.text
    monkeypatch.setattr(additive, "MAX_PASSES", 2)
    additive.fit_classifier(df, "label", {"x": (0, 1)})
    assert "not converged" in caplog.text


def test_models_handle_empty_training_set(spark):
    dates = ["1937-01-01", "1937-01-02"]
    df = make_readings(
        spark, station=["a", "a"], obs_date=dates, temp_mean=[30, 35], dewp=[1, 2]
    )
    assert (
        collect_tuples(weather.predict_dew_points(df, FIRST_TEST_DAY), "predicted")
        == [(None,)] * 2
    )
    assert (
        collect_tuples(weather.predict_wet_days(df, FIRST_TEST_DAY), "probability")
        == [(None,)] * 2
    )
    assert collect_tuples(
        weather.forecast_next_day(df, FIRST_TEST_DAY), "predicted"
    ) == [(30,)]


def test_models_train_on_single_dry_day(spark):
    dates = ["1936-12-31", "1937-01-01"]
    df = make_readings(
        spark, obs_date=dates, temp_mean=[30, 35], dewp=[20, None], prcp=[0, None]
    )
    assert weather.predict_dew_points(df, FIRST_TEST_DAY).first().predicted == approx(
        25
    )
    assert 0 <= weather.predict_wet_days(df, FIRST_TEST_DAY).first().probability < 0.1


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.robust_line_fit, 1),
        (models.multi_measure_fit, 5),
        (models.station_adjusted_year_effects, 0),
        (models.station_climate_clusters, 0),
    ],
)
def test_model_fits_handle_empty_input(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
