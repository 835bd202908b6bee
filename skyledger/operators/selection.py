"""Column and row selection: typed readings, date range filters and the working set.

*Observations* are raw scanned rows in which every column is a string. *Readings* are the same rows
with ``obs_date`` as a date and the measures as doubles. Most operators take readings. Parsing is
lazy, so a query parses only the measures it uses.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, trim, year

from skyledger.functions.intervals import Interval
from skyledger.functions.parsing import parse_iso_date, parse_numeric_columns
from skyledger.plans.reuse import pushdown_barrier
from skyledger.schema import MEASURES, MISSING_CODES

# Supported summary groupings and their calendar key columns.
PERIOD_KEYS = {
    "all": (),
    "year": ("year",),
    "year_month": ("year", "month"),
    "month_of_year": ("month",),
}


def with_dates(observations: DataFrame) -> DataFrame:
    """Convert ``obs_date`` to a date, parsing strings strictly and truncating timestamps."""
    if _has_text_dates(observations):
        return observations.withColumn("obs_date", parse_iso_date("obs_date"))
    return observations.withColumn("obs_date", col("obs_date").cast("date"))


def to_readings(
    observations: DataFrame, missing: Mapping[str, float] = MISSING_CODES
) -> DataFrame:
    """Parse the date and any measure columns present. Readings pass through unchanged."""
    codes = {
        name: missing.get(name) for name in MEASURES if name in observations.columns
    }
    return parse_numeric_columns(with_dates(observations), codes)


def select_measures(
    df: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str] = (),
    missing: Mapping[str, float] | None = None,
) -> DataFrame:
    """Select ``keep`` unchanged, then ``measures`` as numbers.

    Only the codes declared in ``missing`` are treated as missing-value codes.
    """
    codes = {name: (missing or {}).get(name) for name in measures}
    return parse_numeric_columns(df, codes).select(*keep, *measures)


def select_complete_rows(
    df: DataFrame, *required: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``required``, dropping rows with a null in any required column."""
    columns = dict.fromkeys([*keep, *required])
    return pushdown_barrier(df.select(*columns)).dropna(subset=list(required))


def select_complete_pairs(
    df: DataFrame, x: str, y: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select two measures as ``x`` and ``y``, dropping rows where either is null."""
    pairs = df.select(*keep, col(x).alias("x"), col(y).alias("y"))
    return select_complete_rows(pairs, "x", "y", keep=keep)


def period_keys(by: str) -> tuple[str, ...]:
    """Return a grouping's ``with_periods`` columns, or raise ``ValueError`` if it is unknown."""
    if by not in PERIOD_KEYS:
        raise ValueError(
            f"unknown grouping {by!r}; choose from {', '.join(PERIOD_KEYS)}"
        )
    return PERIOD_KEYS[by]


def with_periods(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of ``obs_date``; both are null if the date is null."""
    return df.withColumns({"year": year("obs_date"), "month": month("obs_date")})


def is_in_interval(interval: Interval | None) -> Column:
    """Return a predicate for ``obs_date`` being in the interval. ``None`` matches every row."""
    if interval is None:
        return lit(True)
    # Pass the bounds as strings, because PySpark cannot send dates before year 1000 to the JVM.
    begin, end = (lit(bound.isoformat()).cast("date") for bound in interval)
    return col("obs_date").between(begin, end)


def filter_date_range(observations: DataFrame, begin: date, end: date) -> DataFrame:
    """Return rows dated from ``begin`` to ``end`` inclusive, with ``obs_date`` as a date.

    The filter is pushed down to the scan for both string and typed dates, so apply it before
    parsing. A ``year`` column is assumed to be the year of ``obs_date`` and is also filtered, to
    enable partition pruning on tables partitioned by year.
    """
    df, obs_date = observations, col("obs_date")
    if "year" in df.columns:
        df = df.filter(col("year").between(begin.year, end.year))
    if not _has_text_dates(df):
        return with_dates(df).filter(is_in_interval(Interval(begin, end)))
    # Valid ISO dates sort lexicographically. A filter on trim() cannot be pushed down to Parquet,
    # so add a looser predicate that can.
    begin_iso = begin.isoformat()
    end_iso = end.isoformat()
    padded_upper_bound = f"{end_iso}!"
    may_match = ((obs_date >= begin_iso) | obs_date.startswith(" ")) & (
        obs_date < padded_upper_bound
    )
    in_range = df.filter(may_match & trim(obs_date).between(begin_iso, end_iso))
    return with_dates(in_range).filter(obs_date.isNotNull())


def select_interval(observations: DataFrame, text: str | None) -> DataFrame:
    """Filter by an interval string; ``None`` keeps all rows. Invalid text raises ``ValueError``."""
    working_set = WorkingSet(observations)
    return (working_set if text is None else working_set.set(text)).rows


@dataclass(frozen=True)
class WorkingSet:
    """A user's current selection: ``base``, optionally filtered to the dates in ``interval``."""

    base: DataFrame
    interval: Interval | None = None

    @property
    def rows(self) -> DataFrame:
        if self.interval is None:
            return with_dates(self.base)
        return filter_date_range(self.base, *self.interval)

    def set(self, text: str) -> Self:
        """Replace the current interval with one parsed from ``text``."""
        return replace(self, interval=Interval.parse(text))

    def narrow(self, begin: date, end: date) -> Self:
        """Intersect the current selection with a date range."""
        bounds = Interval(begin, end)
        return replace(self, interval=bounds.overlap(self.interval or bounds))

    def reset(self) -> Self:
        """Clear the interval to select all rows, including those with null dates."""
        return replace(self, interval=None)


def _has_text_dates(df: DataFrame) -> bool:
    return dict(df.dtypes)["obs_date"] == "string"
