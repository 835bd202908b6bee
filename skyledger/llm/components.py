"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from skyledger.plans.lookup import LookupTable
from skyledger.plans.reuse import materialize


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each ``node`` in the edges (``one``, ``other``) to a representative node, ``component``.

    Each iteration assigns every node to the node with the smallest hash among itself and its
    neighbours, then contracts those groups. A clique or star collapses immediately and a chain
    halves, so the iteration count is logarithmic in component size. Each iteration reseeds the hash.
    """
    mappings = []
    while not (mappings and edges.isEmpty()):
        symmetric_edges = array(
            struct(col("one").alias("node"), col("other").alias("neighbour")),
            struct(col("other").alias("node"), col("one").alias("neighbour")),
        )
        node_hash, neighbour_hash = (
            xxhash64(lit(len(mappings)), column) for column in ("node", "neighbour")
        )
        min_hash_node = when(node_hash < neighbour_hash, col("node")).otherwise(
            col("neighbour")
        )
        representative = min_by(min_hash_node, least(node_hash, neighbour_hash)).alias(
            "component"
        )
        mapping = LookupTable(
            edges.select(inline(symmetric_edges)).groupBy("node").agg(representative),
            ["node"],
        )
        mappings.append(mapping)
        contracted_edges = map_to_components(
            map_to_components(edges, "one", mapping), "other", mapping
        ).filter("one <> other")
        sorted_endpoints = [
            least("one", "other").alias("one"),
            greatest("one", "other").alias("other"),
        ]
        edges = materialize(contracted_edges.select(sorted_endpoints).distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = LookupTable(
            map_to_components(mapping.table, "component", components), ["node"]
        )
    return components


def map_to_components(df: DataFrame, column: str, components: LookupTable) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmapped nodes unchanged."""
    joined = components.join(
        df.select(col(column).alias("node"), struct("*").alias("row"))
    )
    updated_row = col("row").withField(column, coalesce("component", "node"))
    return joined.select(updated_row.alias("row")).select("row.*")
