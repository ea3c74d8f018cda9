"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from touchline.operators.joins import lookup_join
from touchline.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`node`, `other`) to `root`, the smallest node in its component.

    Root nodes are omitted from the output. Uses the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
    logarithmic in the length of the longest chain, the edge count never increases, and a node's
    neighbours are only aggregated, never collected.
    """
    edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "other"), ["other"]
    )
    return joined.selectExpr("node", "coalesce(least, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
