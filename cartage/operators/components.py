"""Find connected components in a number of iterations logarithmic in the component size.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected components in
MapReduce and beyond", 2014). Label propagation would need one iteration per edge of the longest chain,
and highway congestion produces very long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have columns ``a`` and ``b`` of the same orderable type.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from its larger node ``a`` to its smaller node ``b``."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's minimum neighbour. Unlike a window, aggregation reduces high-degree nodes before the shuffle."""
    return edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("b") == F.col("hub"), "left")
    return joined.select("a", F.coalesce("lowest", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("a") == F.col("hub"))
    source_node = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(
        F.col("b")
    )
    return joined.select(source_node.alias("a"), F.col("lowest").alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a root (no smaller neighbour) or a leaf (one smaller neighbour and no larger one)."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("lower"), F.count("*").alias("all")
    )
    return degrees.where((F.col("lower") > 0) & (F.col("all") > 1)).isEmpty()
