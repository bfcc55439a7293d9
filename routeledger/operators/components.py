"""Connected components of a graph stored as a DataFrame of edges.

Implements the large-star, small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in few iterations, even on long chains, and never builds
adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.operators.joins import join_lookup
from routeledger.session import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return join_lookup(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, is_node)")
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_node").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `pairs` is a two-column edge list of any orderable type. Root nodes have no row of their own.
    """
    endpoint_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = materialize(edges.filter("node != root").distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    return edges
