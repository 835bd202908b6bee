"""Date intervals as users type them: ``1929-1930`` or, day first, ``1/1/1929-3/3/1930``."""

import re
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from skyledger.functions.parsing import YEAR, anchor_pattern

_DAY_FIRST_DATE = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({YEAR})"
_YEAR_RANGE_PATTERN = rf" *({YEAR})-({YEAR}) *"
_DATE_RANGE_PATTERN = rf" *{_DAY_FIRST_DATE}-{_DAY_FIRST_DATE} *"


class Interval(NamedTuple):
    """An inclusive date range, empty if ``end`` is before ``begin``."""

    begin: date
    end: date

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse an interval string, raising ``ValueError`` for an invalid format or date."""
        if year_match := re.fullmatch(_YEAR_RANGE_PATTERN, text):
            return cls(date(int(year_match[1]), 1, 1), date(int(year_match[2]), 12, 31))
        if date_match := re.fullmatch(_DATE_RANGE_PATTERN, text):
            day, month, year, end_day, end_month, end_year = map(
                int, date_match.groups()
            )
            try:
                return cls(date(year, month, day), date(end_year, end_month, end_day))
            except ValueError as error:
                raise ValueError(f"invalid interval {text!r}: {error}") from None
        raise ValueError(
            f"invalid interval {text!r}: write YYYY-YYYY or D/M/YYYY-D/M/YYYY"
        )

    def overlap(self, other: Self) -> Self:
        """Return the intersection of the two intervals."""
        return type(self)(max(self.begin, other.begin), min(self.end, other.end))


def with_interval_bounds(df: DataFrame, column: str = "interval_text") -> DataFrame:
    """Parse a column of interval strings into ``form``, ``begin_date`` and ``end_date``.

    ``form`` is ``years``, ``dates``, ``all`` (null input) or ``invalid``. The bounds are null for
    ``all`` and ``invalid``.
    """
    text = col(column)
    years_pattern = anchor_pattern(_YEAR_RANGE_PATTERN)
    dates_pattern = anchor_pattern(_DATE_RANGE_PATTERN)

    def parse_bound(years_replacement: str, dates_replacement: str):
        return (
            when(
                text.rlike(years_pattern),
                regexp_replace(text, years_pattern, years_replacement),
            )
            .when(
                text.rlike(dates_pattern),
                regexp_replace(text, dates_pattern, dates_replacement),
            )
            .try_cast("date")
        )

    parsed_df = df.withColumns(
        {
            "begin_date": parse_bound("$1-01-01", "$3-$2-$1"),
            "end_date": parse_bound("$2-12-31", "$6-$5-$4"),
        }
    )
    has_valid_bounds = col("begin_date").isNotNull() & col("end_date").isNotNull()
    form = (
        when(text.isNull(), "all")
        .when(~has_valid_bounds, "invalid")
        .when(text.contains("/"), "dates")
        .otherwise("years")
    )
    return parsed_df.withColumns(
        {
            "form": form,
            "begin_date": when(has_valid_bounds, col("begin_date")),
            "end_date": when(has_valid_bounds, col("end_date")),
        }
    )
