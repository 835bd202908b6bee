"""Frequency tables used to compute statistics for all twelve measures at once.

Instruments report in tenths or hundredths, so a measure has a few thousand distinct raw values
regardless of row count. Counting raw values and parsing only the distinct ones is lossless and
several times cheaper than parsing every cell. High-cardinality data produces a large frequency
table, which is still evenly partitioned across the cluster and handled correctly downstream.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from skyledger.functions.parsing import parse_numeric_columns
from skyledger.plans.reuse import pushdown_barrier
from skyledger.schema import MEASURES, MISSING_CODES


def count_cell_values(
    rows: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = (),
    missing: Mapping[str, float] = MISSING_CODES,
) -> DataFrame:
    """Count occurrences (``n``) of each raw ``cell`` value per ``keys`` and ``measure``.

    The measures may be all strings or all numeric. ``number`` is the parsed value, or null, and
    ``is_code`` flags whether it is the measure's missing-value code.
    """
    cells = rows.select(*keys, posexplode(array(*measures)).alias("place", "cell"))
    counts = cells.groupBy(*keys, "place", "cell").agg(count("*").alias("n"))
    parsed = parse_numeric_columns(
        counts.withColumn("number", col("cell")), {"number": None}
    )
    codes = lit([missing.get(name) for name in measures]).cast("array<double>")
    return pushdown_barrier(
        parsed.select(
            lit(list(measures))[col("place")].alias("measure"),
            *keys,
            "cell",
            "number",
            (col("number") == codes[col("place")]).eqNullSafe(True).alias("is_code"),
            "n",
        )
    )


def tally(
    rows: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = (),
    missing: Mapping[str, float] = MISSING_CODES,
) -> DataFrame:
    """Build a frequency table of ``measure``, ``keys``, ``value`` and its count ``n``.

    Missing or unparseable cells are counted under null. A value has one row for each distinct raw
    representation.
    """
    value = when(~col("is_code"), col("number")).alias("value")
    return count_cell_values(rows, measures, keys, missing).select(
        "measure", *keys, value, "n"
    )


def distinct_values(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate a frequency table to one row per measure, ``keys`` and non-null value."""
    values = counts.filter(col("value").isNotNull())
    return values.groupBy("measure", *keys, "value").agg(F.sum("n").alias("n"))
