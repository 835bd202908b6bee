"""Test that block-wise session replay matches a sequential reference implementation."""

from datetime import date

import pytest

from skyledger.operators.sessions import compute_step_bounds
from skyledger.queries import sql_parts
from skyledger.queries.requests import session_replay
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.compare import run_sql


def replay_sessions(data_dir: str) -> list[tuple]:
    obs_dates = run_sql(
        f"SELECT obs_date FROM {sql_parts.DATED_OBSERVATIONS}", data_dir
    )["obs_date"].to_pylist()
    steps = run_sql(
        f"""SELECT step_id, session_id, step_kind, begin_date, end_date,
                   {sql_parts.day("begin_text")} AS low, {sql_parts.day("end_text")} AS high
            FROM {sql_parts.with_bounds("session_steps")} ORDER BY step_id""",
        data_dir,
    )
    bounds_by_session, results = {}, []
    for step_id, session_id, kind, set_begin, set_end, low, high in zip(
        *steps.to_pydict().values()
    ):
        begin, end = bounds_by_session.get(session_id, (None, None))
        accepted = True
        if kind == "reset":
            begin, end = None, None
        elif kind == "set" and set_begin:
            begin, end = set_begin, set_end
        elif kind == "narrow" and low and high:
            begin, end = max(begin or low, low), min(end or high, high)
        else:
            accepted = False
        bounds_by_session[session_id] = begin, end
        row_count = sum(
            begin is None or (day is not None and begin <= day <= end)
            for day in obs_dates
        )
        results.append((step_id, session_id, accepted, begin, end, row_count))
    return results


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_replay_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_tuples(session_replay(spark, data_dir)) == replay_sessions(
        data_dir
    )


def test_sessions_can_span_multiple_blocks(spark, odd_dir, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 90)
    assert collect_sorted_tuples(session_replay(spark, odd_dir)) == replay_sessions(
        odd_dir
    )


def test_bounds_propagate_across_blocks_of_invalid_steps(spark, as_if_large):
    first_step = {
        "step_id": 0,
        "session_id": 1,
        "step_kind": "set",
        "interval_text": "1930-1931",
    }
    invalid_steps = [
        {"step_id": i, "session_id": 1 if i < 70 else 2} for i in range(1, 80)
    ]
    bounds_df = compute_step_bounds(
        make_dataframe(spark, "session_steps", [*invalid_steps, first_step])
    )
    assert collect_sorted_tuples(bounds_df.drop("step_id", "accepted").distinct()) == [
        (1, date(1930, 1, 1), date(1931, 12, 31)),
        (2, None, None),
    ]
