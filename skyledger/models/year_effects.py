"""Year fixed effects that are not biased by stations joining, leaving or missing seasons.

Each value is modelled as a fixed effect for its station and calendar month plus one for its year.
There are too many station-month effects to solve for directly, but each is just a group mean once
the year effects are known. They are eliminated within tasks, leaving one equation per year.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from skyledger.operators.climate import compute_monthly_means
from skyledger.plans.literals import create_literal_df

_TERMS_SCHEMA = "year int, other_year int, link double, n bigint, anomaly double"


def fit_year_effects(readings: DataFrame, measure: str) -> DataFrame:
    """Return the value count ``n`` and least-squares ``effect`` for each ``year``.

    Two years are connected if a station reports the same month in both. Effects are comparable
    only within a connected component, and each component's effects sum to zero.
    """
    terms = (
        compute_monthly_means(readings, measure)
        .groupBy("station", "month")
        .agg(collect_list(struct("year", "n", "mean")).alias("years"))
        .select("years")
        .mapInArrow(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy("year", "other_year")
        .agg(*[F.sum(name).alias(name) for name in ("link", "n", "anomaly")])
        .toArrow()
    )
    year, other_year, edge_weight, n, anomaly = (
        column.to_numpy() for column in terms.columns
    )
    years, year_idx = np.unique(year, return_inverse=True)
    adjacency = np.zeros((len(years), len(years)))
    adjacency[year_idx, np.searchsorted(years, other_year)] = edge_weight

    # Adding ones within each component makes the system non-singular and its effects sum to zero.
    system_matrix = (
        np.diag(adjacency.sum(axis=1)) - adjacency + _transitive_closure(adjacency)
    )
    effects = np.linalg.solve(system_matrix, np.bincount(year_idx, anomaly))
    rows = list(zip(years, np.bincount(year_idx, n).astype(np.int64), effects))
    return create_literal_df(
        readings.sparkSession, rows, "year int, n bigint, effect double"
    )


def _compute_equation_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's contribution to the normal equations.

    ``link`` is the edge weight between two years; ``n`` and ``anomaly`` are stored on the diagonal.
    """
    for batch in batches:
        year, n, mean = (
            field.to_numpy() for field in batch["years"].flatten().flatten()
        )
        group_idx = np.arange(len(batch)).repeat(batch["years"].value_lengths())
        years, year_idx = np.unique(year, return_inverse=True)
        counts = np.zeros((len(batch), len(years)))
        counts[group_idx, year_idx] = n
        group_sizes = counts.sum(axis=1)
        adjacency = counts.T @ (counts / group_sizes[:, None])
        group_means = np.bincount(group_idx, n / group_sizes[group_idx] * mean)
        anomalies = np.bincount(year_idx, n * (mean - group_means[group_idx]))

        row_idx, col_idx = np.nonzero(adjacency)
        yield pa.record_batch(
            {
                "year": years[row_idx],
                "other_year": years[col_idx],
                "link": np.where(row_idx == col_idx, 0, adjacency[row_idx, col_idx]),
                "n": np.where(
                    row_idx == col_idx, counts.sum(axis=0)[row_idx], 0
                ).astype(np.int64),
                "anomaly": np.where(row_idx == col_idx, anomalies[row_idx], 0),
            }
        )


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Return the reachability matrix: 1 where a path connects two years, otherwise 0."""
    reachable = np.sign(adjacency + np.eye(len(adjacency)))
    while not np.array_equal(expanded := np.sign(reachable @ reachable), reachable):
        reachable = expanded
    return reachable
