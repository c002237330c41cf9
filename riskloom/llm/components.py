"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps reconnect a node's neighbours to the smallest node in its neighbourhood. They preserve the components, never
increase the edge count, and in a logarithmic number of iterations reduce each component to a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.grouping import materialize_and_count, with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest id it is connected to.

    The smallest node of each component is omitted. Duplicate edges count once, self-loops and edges with a null
    endpoint are ignored, and empty input returns no rows.
    """
    src, dst = F.col("one"), F.col("other")
    valid_edges = input_edges.toDF("one", "other").filter(src != dst)
    edges = valid_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    while True:
        edges, _ = materialize_and_count(edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("neighbour", "component")
        edges = _small_star(_large_star(edges))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "neighbour", {"smallest": F.min("neighbour")}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_min_neighbour(edges.union(edges.select("neighbour", "node")))
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("node", "smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_src = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _with_min_neighbour(edges).select(
        new_src.alias("node"), F.col("smallest").alias("neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("is_smaller_end", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - F.col("is_smaller_end")) + F.max("is_smaller_end")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()
