"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step shortens
all paths at once, so even very long chains converge in few iterations, and the edge count never
grows. Adjacency lists are never collected, since only each node's minimum neighbour is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.operators.combine import salted_join
from clicktally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the component's smallest node id.

    ``edges`` must have two non-null id columns. Edge direction, duplicate edges and self-loops are
    ignored, so a node with no edge to another node is omitted.
    """
    src, dst = map(F.col, edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    roots = current_edges.select(F.col("to").alias("node"), "to").distinct()
    return current_edges.union(roots).withColumnRenamed("to", "component")


def _make_edge(src_column: str, dst_column: str) -> Column:
    return F.struct(F.col(src_column).alias("node"), F.col(dst_column).alias("to"))


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``smallest``: the minimum of each edge's ``node`` and its smaller ``neighbours``."""
    min_neighbours = neighbours.groupBy("node").agg(F.min("to").alias("smallest"))
    joined_df = salted_join(edges, min_neighbours, "node", "left")
    return joined_df.withColumn("smallest", F.coalesce("smallest", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(F.col("to").alias("node"), F.col("node").alias("to"))
    return _with_min_neighbour(reversed_edges, edges).select(
        F.col("to").alias("node"), F.col("smallest").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = F.array(_make_edge("node", "smallest"), _make_edge("to", "smallest"))
    return (
        _with_min_neighbour(edges, edges)
        .select(F.inline(new_edges))
        .filter(F.col("node") != F.col("to"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "to")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
