"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Inner product is not a distance metric, so bounds are computed on a unit sphere with one extra
dimension. Data vectors are scaled by the maximum norm and lifted onto the sphere; queries are
normalised and have zero in the extra dimension. A smaller distance then means a higher score.

1. Assign each query and data row to the cell of its nearest pivot.
2. Compute cell statistics: row count, radius and the data rows nearest to the pivot.
3. Use the statistics to bound each query cell's search radius and prune data rows.
4. Group neighbouring query cells, and replicate each data row only to the groups that need it.
5. Split groups into tiles of bounded size, compute each tile's exact top k, and merge the results.

The savings from step 4 depend on the data: large for clustered vectors, none for uniformly
distributed high-dimensional ones. In that case every data row is replicated to every query block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from skyledger.plans.literals import create_literal_df
from skyledger.plans.reuse import materialize

# Limits collected and broadcast data to MAX_PIVOTS cells and MAX_PIVOTS**2 routes.
MAX_PIVOTS = 1024

# Larger tiles reduce row replication. Each side of a tile grows to this many bytes of vectors
# once there is enough work to give every shuffle partition a tile.
TILE_BYTES = 32 * 2**20
MIN_TILE_ROWS = 512

# Distances on the sphere are accurate to about 1e-8, so this leaves a wide safety margin.
_BOUND_TOLERANCE = 1e-5

_SCORES_PER_BATCH = 2**22


class CellStats(NamedTuple):
    """Row counts and radii of the query or data cells, indexed by pivot."""

    counts: np.ndarray
    radii: np.ndarray


def top_k_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``neighbour_id``, ``score``.

    Ranks start at 1 and ties go to the smaller id. Ids must be integers. If both inputs have
    integer vectors, scores are exact longs, clamped on overflow; otherwise they are doubles.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. A query with
    fewer than ``k`` candidates returns all of them, or no rows if it has none. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, data)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    result_schema = f"query_id bigint, neighbour_id bigint, score {numeric_type}"
    typed_columns = col(id_column).cast("long"), col(vector_column).cast(
        f"array<{numeric_type}>"
    )
    effective_k = k + exclude_own_id
    queries = materialize(_clean_vectors(queries.select(*typed_columns)))
    data = materialize(
        _limit_duplicate_vectors(
            _clean_vectors(data.select(*typed_columns)), effective_k
        )
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    data_count, width, max_squared_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if data_count == 0 or queries.isEmpty():
        return _rank_top_k(create_literal_df(spark, [], result_schema), k)

    max_norm = math.sqrt(max_squared_norm) or 1.0
    pivots_df = data.orderBy(xxhash64("id")).limit(
        min(math.isqrt(data_count), MAX_PIVOTS)
    )
    pivots = _project_to_sphere(
        _to_matrix(pivots_df.toArrow()["vector"].combine_chunks(), width), max_norm
    )
    queries = materialize(_assign_cells(queries, pivots, None))
    data = materialize(_assign_cells(data, pivots, max_norm))

    query_cells = _compute_cell_stats(queries, len(pivots))
    data_cells = _compute_cell_stats(data, len(pivots))
    pivot_distances = _compute_pivot_distances(pivots, pivots)
    search_radii = _reach(data, pivot_distances, query_cells, effective_k)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    balanced_tile_rows = math.isqrt(
        int(query_cells.counts.sum()) * data_count // num_partitions
    )
    tile_rows = max(
        1, min(TILE_BYTES // (8 * width + 8), max(balanced_tile_rows, MIN_TILE_ROWS))
    )
    cell_groups, routes = _plan_groups(
        pivot_distances, search_radii, query_cells, data_cells, tile_rows
    )
    tiling_schema = "cell int, group int, query_parts int, data_parts int"
    cell_groups = broadcast(create_literal_df(spark, cell_groups, tiling_schema))
    routes = broadcast(
        create_literal_df(spark, routes, f"{tiling_schema}, least_distance double")
    )
    candidates = data.join(routes, "cell").filter("distance >= least_distance")

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _top_k_in_tile(query_table, data_table, width, k, exclude_own_id)
        )

    query_tiles = _partition_into_tiles(
        queries.join(cell_groups, "cell"), own="query", other="data"
    )
    data_tiles = _partition_into_tiles(candidates, own="data", other="query")
    return _rank_top_k(
        query_tiles.cogroup(data_tiles).applyInArrow(search_tile, result_schema), k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = df.toDF("id", "vector").filter(col("id").isNotNull() & is_finite)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(data: DataFrame, wanted: int) -> DataFrame:
    """Keep the ``wanted`` smallest ids per vector, since further duplicates lose every tie.

    Distance bounds cannot prune duplicates, so they would all be compared with each other. Spark
    also applies the limit before the shuffle, so no task receives an entire duplicate group.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        data.withColumn("place", row_number)
        .filter(col("place") <= wanted)
        .drop("place")
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _project_to_sphere(matrix: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Lift data vectors onto the unit sphere, or normalise queries if ``max_norm`` is ``None``."""
    if max_norm is None:
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.pad(matrix / np.where(norms > 0, norms, 1), ((0, 0), (0, 1)))
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (points**2).sum(axis=1)[:, None] + 1 - 2 * points @ pivots.T
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, max_norm: float | None
) -> DataFrame:
    @arrow_udf("struct<cell: int, distance: double>")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _compute_pivot_distances(
            _project_to_sphere(_to_matrix(vectors, pivots.shape[1] - 1), max_norm),
            pivots,
        )
        columns = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])

    return df.withColumn("nearest", find_nearest_pivot("vector")).select(
        "id", "vector", "nearest.*"
    )


def _compute_cell_stats(df: DataFrame, size: int) -> CellStats:
    stats = CellStats(np.zeros(size, np.int64), np.zeros(size))
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.counts[cell], stats.radii[cell] = count, radius
    return stats


def _reach(
    data: DataFrame, apart: np.ndarray, query_cells: CellStats, wanted: int
) -> np.ndarray:
    """Return a search radius around each pivot that covers the top matches of its cell's queries.

    At least ``wanted`` data rows lie within a known distance d of the pivot. A query is at most the
    cell radius r away, so its matches are within d + r of the query and d + 2r of the pivot.
    """
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_rows = data.select("cell", "distance", row_number.alias("place"))
    nearest_rows = nearest_rows.filter(col("place") <= wanted).toArrow()
    if len(nearest_rows) < wanted:
        return np.full(len(apart), np.inf)
    cells = nearest_rows["cell"].to_numpy()
    distances = nearest_rows["distance"].to_numpy()
    kth_distance_bounds = [
        np.partition(row[cells] + distances, wanted - 1)[wanted - 1] for row in apart
    ]
    return np.array(kth_distance_bounds) + 2 * query_cells.radii + _BOUND_TOLERANCE


def _plan_groups(
    apart: np.ndarray,
    reach: np.ndarray,
    query_cells: CellStats,
    data_cells: CellStats,
    tile_rows: int,
) -> tuple[list[tuple], list[tuple]]:
    """Assign query cells to groups and route each data cell to the groups that need it.

    ``apart`` holds the pairwise pivot distances and ``reach`` the search radii. A data row at
    distance d from its pivot is at least ``apart - d`` from another pivot, so a route includes
    only rows where d is at least ``apart - reach`` for some cell in the group.
    """
    cell_groups, routes = [], []
    for group, cells in enumerate(
        _group_neighbouring_cells(apart, query_cells.counts, tile_rows)
    ):
        min_distances = (apart[cells] - reach[cells, None]).min(axis=0)
        source_cells = np.flatnonzero(
            (data_cells.counts > 0) & (min_distances <= data_cells.radii)
        )
        query_parts = math.ceil(query_cells.counts[cells].sum() / tile_rows)
        data_parts = math.ceil(data_cells.counts[source_cells].sum() / tile_rows)
        cell_groups += [
            (cell, group, query_parts, data_parts) for cell in cells.tolist()
        ]
        routes += [
            (cell, group, query_parts, data_parts, min_distances[cell])
            for cell in source_cells.tolist()
        ]
    return cell_groups, routes


def _group_neighbouring_cells(
    apart: np.ndarray, counts: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Greedily group non-empty cells with as many nearest neighbours as fit in one query tile."""
    remaining = np.flatnonzero(counts)
    while len(remaining):
        remaining = remaining[np.argsort(apart[remaining[0], remaining], kind="stable")]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[remaining]), max_rows, "right")
        )
        yield remaining[:group_size]
        remaining = remaining[group_size:]


def _partition_into_tiles(df: DataFrame, own: str, other: str) -> GroupedData:
    """Hash-partition the ``own`` side and replicate its rows to each partition of ``other``."""
    own_part = pmod(xxhash64("id", "group"), col(f"{own}_parts")).cast("int")
    other_parts = explode(sequence(lit(0), col(f"{other}_parts") - 1))
    tiled_df = df.withColumns({f"{own}_part": own_part, f"{other}_part": other_parts})
    tile_keys = ["group", "query_part", "data_part"]
    return tiled_df.select(*tile_keys, "id", "vector").groupBy(*tile_keys)


def _top_k_in_tile(
    query_table: pa.Table,
    data_table: pa.Table,
    width: int,
    k: int,
    exclude_own_id: bool,
) -> Iterator[pa.Table]:
    data_table = data_table.sort_by("id")
    query_ids = query_table["id"].to_numpy()
    data_ids = data_table["id"].to_numpy()
    column_names = ["query_id", "neighbour_id", "score"]
    queries = _to_matrix(query_table["vector"].combine_chunks(), width)
    data = _to_matrix(data_table["vector"].combine_chunks(), width)
    yield pa.table([query_ids[:0], data_ids[:0], np.empty(0, data.dtype)], column_names)
    if not len(data):
        return
    k = min(k, len(data))
    batch_size = max(1, _SCORES_PER_BATCH // len(data))
    for start in range(0, len(queries), batch_size):
        ids = query_ids[start : start + batch_size]
        scores = _compute_inner_products(queries[start : start + batch_size], data)
        is_eligible = (ids[:, None] != data_ids) | (not exclude_own_id)
        scores[~is_eligible] = scores.min()
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = (scores == kth_score) & is_eligible
        remaining_slots = k - is_higher.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_higher | is_tied & (np.cumsum(is_tied, axis=1) <= remaining_slots)
        )
        yield pa.table(
            [ids[rows], data_ids[columns], scores[rows, columns]], column_names
        )


def _compute_inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, clamping integer results to the int64 range.

    Doubles multiply much faster than integers and are exact while sums stay below 2**53.
    """
    float_scores = queries.astype(float) @ data.astype(float, copy=False).T
    if data.dtype == float:
        return float_scores
    max_norms = [
        np.sqrt(np.einsum("ij,ij->i", m, m, dtype=float).max()) for m in (queries, data)
    ]
    if math.prod(max_norms) < 2**52:
        return float_scores.astype(np.int64)
    clamped_scores = np.where(
        float_scores > 0, np.iinfo(np.int64).max, np.iinfo(np.int64).min
    )
    return np.where(np.abs(float_scores) < 2.0**63, queries @ data.T, clamped_scores)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "neighbour_id", "score").filter(
        col("rank") <= k
    )
