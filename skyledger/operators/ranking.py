"""Ranking operators: independent column sorting and yearly top-k extremes."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    last,
    lead,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from skyledger.plans.chunks import iter_chunks
from skyledger.plans.ordering import with_running_totals
from skyledger.plans.reuse import materialize
from skyledger.schema import MEASURES, STATION_DAY_KEYS

MAX_SLICE_ROWS = 4_000_000

_CANDIDATES_SCHEMA = (
    "measure string, year int, side string, station string, obs_date date, value double"
)


def sort_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort each column independently, nulls first, and align them by 1-based position ``pos``.

    The input rows are never sorted or shuffled. Instead, values are run-length encoded and each
    run is assigned an offset. Each task then expands one equal-sized slice of positions, even if
    a single value spans many slices. The result is in ascending ``pos`` order.
    """
    unpivoted = df.select(posexplode(array(*columns)).alias("place", "value"))
    value_counts = materialize(
        unpivoted.groupBy("place", "value").agg(F.count("*").alias("n"))
    )
    runs = with_running_totals(value_counts, ["place"], "value", ["n"])

    num_rows = value_counts.filter("place = 0").agg(F.sum("n")).first()[0] or 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    slice_size = min(MAX_SLICE_ROWS, (num_rows - 1) // parallelism + 1)
    sliced_runs = (
        runs.withColumn(
            "slice",
            expr(
                f"explode(sequence((running_n - n) DIV {slice_size}, (running_n - 1) DIV {slice_size}))"
            ),
        )
        .selectExpr(
            "int(slice) AS slice",
            f"greatest(running_n - n, slice * {slice_size}) AS start",
            f"least(total_n, (slice + 1) * {slice_size}) AS slice_stop",
            "place",
            "value",
        )
        .repartitionById((num_rows - 1) // slice_size + 1, "slice")
    )

    # Between consecutive start offsets, forward-fill each column from its most recent run.
    slice_window = Window.partitionBy("slice").orderBy("start", "place")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_runs = [
        last(
            when(col("place") == column_index, struct("value")), ignorenulls=True
        ).over(running_window)
        for column_index in range(len(columns))
    ]
    segments = sliced_runs.select(
        "start",
        coalesce(lead("start").over(slice_window), "slice_stop").alias("stop"),
        *[run["value"].alias(name) for run, name in zip(latest_runs, columns)],
    )
    positions = explode(sequence(col("start") + 1, "stop")).alias("pos")
    return segments.filter("start < stop").select(positions, *columns)


def find_extreme_days(
    readings: DataFrame, count: int = 10, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the ``count`` lowest and highest station-days per measure and year.

    Duplicate rows count once. Ties are broken by date, then by station, both ascending.

    Each task first selects its local top-k candidates, so only those are shuffled and ranked.
    """
    projected = readings.select("station", "obs_date", *measures)
    candidates = projected.mapInArrow(
        partial(_partition_top_k, count=count), _CANDIDATES_SCHEMA
    ).distinct()
    rank_window = Window.partitionBy("measure", "year", "side").orderBy(
        expr("if(side = 'low', value, -value)"), "obs_date", "station"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= count).select(
        "measure", "year", "side", "rank", "station", "obs_date", "value"
    )


def _partition_top_k(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    has_station_and_date = (
        pc.field("station").is_valid() & pc.field("obs_date").is_valid()
    )
    for chunk in iter_chunks(batches):
        sorted_rows = chunk.filter(has_station_and_date).sort_by(
            [("obs_date", "ascending"), ("station", "ascending")]
        )
        years = pc.year(sorted_rows["obs_date"]).to_numpy()
        for year, start, size in zip(
            *np.unique(years, return_index=True, return_counts=True)
        ):
            yield from _year_top_k(
                sorted_rows.slice(start, size), year, count
            ).to_batches()


def _year_top_k(sorted_rows: pa.Table, year: int, count: int) -> pa.Table:
    """Select one year's lowest and highest candidates. Rows must be sorted in tie-breaking order."""
    station_rank, day_rank = (
        pc.rank(sorted_rows[key], tiebreaker="dense").to_numpy()
        for key in STATION_DAY_KEYS
    )
    station_day_ids = day_rank * len(sorted_rows) + station_rank
    candidates = []
    for measure in sorted_rows.drop_columns(STATION_DAY_KEYS).column_names:
        values = sorted_rows[measure].to_numpy()
        for side, signed_values in (("low", values), ("high", -values)):
            scores = np.where(np.isnan(values), np.inf, signed_values)
            for _ in range(count):
                best_index = scores.argmin()
                if scores[best_index] == np.inf:
                    break
                candidates.append((measure, side, best_index, values[best_index]))
                scores[
                    (station_day_ids == station_day_ids[best_index])
                    & (values == values[best_index])
                ] = np.inf
    measure, side, row_indices, value = zip(*candidates) if candidates else [()] * 4
    candidate_rows = sorted_rows.take(pa.array(row_indices, pa.int64()))
    return pa.table(
        {
            "measure": measure,
            "year": np.full(len(row_indices), year, np.int32),
            "side": side,
            "station": candidate_rows["station"],
            "obs_date": candidate_rows["obs_date"],
            "value": value,
        }
    )
