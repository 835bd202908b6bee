"""Tests that Spark and Python parse numbers, dates and intervals with the same strict rules."""

import math
import re
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.functions.intervals import Interval, with_interval_bounds
from skyledger.functions.parsing import parse_number
from skyledger.operators.selection import select_measures, to_readings, with_dates
from tests.builders import make_observations, make_readings, collect_tuples
from tests.odd_tables import INTERVALS, INVALID_DATES, INVALID_NUMBERS

NUMBERS = {
    "  45.0": 45.0,
    "+1.5": 1.5,
    ".5": 0.5,
    "5.": 5.0,
    "1.2e+01": 12.0,
    "-3E-1 ": -0.3,
}


def parse_or_none(parse, text):
    try:
        return parse(text)
    except ValueError:
        return None


def test_number_parsing_accepts_only_decimal_literals(spark):
    df = make_readings(spark, temp_mean=[*NUMBERS, *INVALID_NUMBERS])
    expected = [*NUMBERS.values()] + [None] * len(INVALID_NUMBERS)
    assert [value for (value,) in collect_tuples(df, "temp_mean")] == expected
    assert [
        parse_or_none(parse_number, text) for text in [*NUMBERS, *INVALID_NUMBERS]
    ] == expected


def test_number_parsing_matches_grammar_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" 1.e+-", repeat=length)
    ]
    number_pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *")
    expected = [
        float(text) if number_pattern.fullmatch(text) else None for text in texts
    ]
    assert [
        value for (value,) in collect_tuples(make_readings(spark, dewp=texts), "dewp")
    ] == expected
    assert [parse_or_none(parse_number, text) for text in texts] == expected


def test_negative_zero_becomes_zero(spark):
    assert math.copysign(1, make_readings(spark, prcp=["-0.00"]).first().prcp) == 1


def test_missing_value_sentinels_are_per_measure(spark):
    df = make_readings(spark, stp=["999.9", "9999.90"], visib=["9.999e2", "9999.9"])
    assert collect_tuples(df, "stp", "visib") == [(999.9, None), (None, 9999.9)]


def test_select_measures_applies_only_specified_sentinels(spark):
    df = make_observations(spark, station=["01", "02"], temp_mean=["9999.9", "100"])
    assert collect_tuples(select_measures(df, ["temp_mean"])) == [(9999.9,), (100.0,)]
    selected_df = select_measures(
        df, ["temp_mean"], ["station"], missing={"temp_mean": 100}
    )
    assert collect_tuples(selected_df) == [("01", 9999.9), ("02", None)]
    with pytest.raises(ValueError, match="no column"):
        select_measures(df, ["humidity"])


def test_to_readings_is_idempotent(spark):
    readings_df = make_readings(spark, obs_date=["1930-01-02"], temp_mean=["1e-7"])
    assert to_readings(readings_df).collect() == readings_df.collect()


def test_non_finite_values_in_numeric_columns_become_null(spark):
    df = spark.createDataFrame([(math.nan,), (-math.inf,), (2.0,)], "dewp double")
    assert collect_tuples(select_measures(df, ["dewp"])) == [(None,), (None,), (2.0,)]


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    df = with_dates(make_observations(spark, obs_date=[" 1932-02-29 ", *INVALID_DATES]))
    assert collect_tuples(df, "obs_date") == [(date(1932, 2, 29),)] + [(None,)] * len(
        INVALID_DATES
    )


def test_timestamps_are_truncated_to_dates(spark):
    df = spark.createDataFrame(
        [(datetime(1930, 3, 3, 23, 59),)], "obs_date timestamp_ntz"
    )
    assert collect_tuples(with_dates(df)) == [(date(1930, 3, 3),)]


@pytest.mark.parametrize(
    ("text", "begin", "end"),
    [
        ("1929-1930", date(1929, 1, 1), date(1930, 12, 31)),
        ("01/02/1929-03/04/1930", date(1929, 2, 1), date(1930, 4, 3)),
        (" 1/2/1929-3/4/1930 ", date(1929, 2, 1), date(1930, 4, 3)),
        ("1930-1929", date(1930, 1, 1), date(1929, 12, 31)),
    ],
)
def test_parses_supported_interval_formats(text, begin, end):
    assert Interval.parse(text) == (begin, end)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "1929",
        "1929-03/03/1930",
        "31/02/1930-01/03/1930",
        "0000-1931",
        "１９３０-1931",
    ],
)
def test_rejects_invalid_intervals(text):
    with pytest.raises(ValueError, match="invalid interval"):
        Interval.parse(text)


_INTERVAL_BOUND_PATTERN = r"([0-3]?[0-9]/[01]?[0-9]/)?(19[0-9]{2}|0000|2000|193)"


@given(
    st.lists(
        st.from_regex(
            f" ?{_INTERVAL_BOUND_PATTERN}-{_INTERVAL_BOUND_PATTERN} ?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_spark_interval_parsing_matches_python(spark, texts):
    texts = texts + [text for text in INTERVALS if text is not None]
    parsed_df = with_interval_bounds(make_observations(spark, station=texts), "station")
    expected = [parse_or_none(Interval.parse, text) or (None, None) for text in texts]
    assert collect_tuples(parsed_df, "begin_date", "end_date") == expected
