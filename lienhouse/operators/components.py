"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in a chain's length, the edge count never grows, and a node's
neighbours are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lienhouse.operators.joins import lookup_join, measure_bytes
from lienhouse.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's smallest node.

    `links` is a two-column edge list. Direction, self-loops and duplicate edges are ignored.
    """
    endpoints = ", ".join(links.columns)
    edges = links.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS other"
    )
    edges = checkpoint(edges.filter("node <> other").distinct())
    # Each lookup table below has at most one row per node, and each edge has two nodes.
    max_bytes = 2 * measure_bytes(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star(checkpoint(_large_star(edges, max_bytes)), max_bytes)
        )
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "smallest")
    return lookup_join(
        edges, min_neighbours, ["other"], salt_by=["node"], table_bytes=max_bytes
    ).selectExpr("node", "coalesce(smallest, other) AS other")


def _small_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        lookup_join(
            edges, min_neighbours, ["node"], salt_by=["other"], table_bytes=max_bytes
        )
        .selectExpr("IF(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (name, points)")
    degrees = endpoints.groupBy("name").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").isEmpty()
