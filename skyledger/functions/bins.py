"""Equal-width bins with the same edges as a NumPy or Matplotlib histogram."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, rint, struct, try_divide, when

DEFAULT_BINS = 50


def bin_range(column: str) -> Column:
    """Aggregate to the bins' ``(lo, hi)`` range, padded by 0.5 each side for a constant column."""
    lo, hi = F.min(column), F.max(column)
    margin = when(lo == hi, 0.5).otherwise(0.0)
    return struct((lo - margin).alias("lo"), (hi + margin).alias("hi"))


@dataclass(frozen=True)
class Bins:
    """``count`` left-closed bins from ``lo`` to ``hi``. The last bin also includes ``hi``."""

    lo: Column
    hi: Column
    count: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"a histogram needs at least one bin, not {self.count}")

    @property
    def width(self) -> Column:
        return (self.hi - self.lo) / self.count

    def lower_edge(self, index: Column) -> Column:
        return self.lo + index * self.width

    def upper_edge(self, index: Column) -> Column:
        return when(index == self.count - 1, self.hi).otherwise(
            self.lower_edge(index + 1)
        )

    def index_of(self, value: Column) -> Column:
        """Return the bin index of a non-null value between ``lo`` and ``hi``.

        Readings often fall exactly on an edge, where floating-point division can round either way.
        Division therefore only finds the nearest edge; comparing against that edge picks the bin.
        """
        nearest_edge = rint(try_divide(value - self.lo, self.width))
        index = nearest_edge - (value < self.lower_edge(nearest_edge)).cast("int")
        return least(index, lit(self.count - 1)).cast("int")
