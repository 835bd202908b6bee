"""Tests for the Voronoi nearest-neighbour join against a brute-force reference."""

import numpy as np
import pytest

from skyledger.llm import neighbours
from skyledger.llm.neighbours import top_k_by_inner_product
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def search(spark, vectors: np.ndarray, k: int) -> list[tuple]:
    schema = SCHEMA if vectors.dtype == float else SCHEMA.replace("double", "bigint")
    vectors_df = table(spark, schema, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    return collect_sorted_tuples(
        top_k_by_inner_product(queries_df, vectors_df, k, exclude_own_id=True)
    )


def clusters(chance: np.random.Generator) -> np.ndarray:
    return 500 * np.eye(12)[chance.integers(12, size=900)] + chance.integers(
        -4, 5, (900, 12)
    )


VECTOR_GENERATORS = {
    "even": lambda chance: chance.integers(-30, 30, (300, 16)) / 8,
    "beyond doubles": lambda chance: 2**30 * np.array([1, -1])
    + chance.integers(9, size=(200, 1)),
    "clusters": clusters,
    "ties, copies and zeros": lambda chance: chance.integers(-1, 2, (600, 2)),
    "uneven norms": lambda chance: clusters(chance)
    * chance.choice([0, 1, 1, 1, 2, 50], (900, 1)),
}


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_BYTES", 3_000)


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_search_matches_brute_force(spark, small_tiles, shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(1))
    assert search(spark, vectors, 7) == brute_force_neighbours(
        vectors, range(0, len(vectors), 5), 7
    )


def test_limits_duplicate_vectors_before_search(spark, small_tiles, monkeypatch):
    row_counts, original_reach = [], neighbours._reach

    def spy_reach(data_df, *summaries):
        row_counts.append(data_df.count())
        return original_reach(data_df, *summaries)

    monkeypatch.setattr(neighbours, "_reach", spy_reach)
    vectors = clusters(np.random.default_rng(1))
    vectors[::3] = 2 * vectors[0]
    assert search(spark, vectors, 7) == brute_force_neighbours(
        vectors, range(0, 900, 5), 7
    )
    assert row_counts == [600 + 8]


def test_limits_duplicate_vectors_before_shuffle(spark):
    duplicates_df = spark.range(100).selectExpr("id", "array(id % 2) AS vector")
    plan = (
        neighbours._limit_duplicate_vectors(duplicates_df, 8)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_routes_clustered_data_only_to_nearby_groups(spark, small_tiles, monkeypatch):
    plans = []
    original_plan_groups = neighbours._plan_groups

    def spy_plan_groups(*summaries):
        plans.append(original_plan_groups(*summaries))
        return plans[-1]

    monkeypatch.setattr(neighbours, "_plan_groups", spy_plan_groups)
    search(spark, clusters(np.random.default_rng(1)), 7)
    ((members, routes),) = plans
    max_routes = len({member[1] for member in members}) * len(
        {route[0] for route in routes}
    )
    assert len(routes) < max_routes / 2


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [np.nan]),
        (4, [-np.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (5, [2.0]),
        (6, [1.0, 3.0]),
        (6, [1.0, 3.0]),
        (6, [8.0, 8.0]),
        (7, []),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, invalid_rows + valid_rows)
    )
    assert collect_sorted_tuples(
        top_k_by_inner_product(vectors_df.filter("vec_id < 7"), vectors_df, 20)
    ) == [
        *[(5, 1, 5, 4), (5, 2, 6, 2), (5, 3, 7, 0)],
        *[(6, 1, 6, 10), (6, 2, 5, 2), (6, 3, 7, 0)],
    ]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = table(spark, SCHEMA, [(0, [1.0])])
    empty_df = table(spark, SCHEMA, [])
    for queries_df, data_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert (
            collect_sorted_tuples(
                top_k_by_inner_product(queries_df, data_df, 3, exclude_own_id=True)
            )
            == []
        )
