"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.skew import with_group_aggregates
from creditgrove.llm.storage import materialize
from creditgrove.sources.scratch import RotatingScratchSpace


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Iterates until every component is a star; the number of steps grows with the
    logarithm of the longest path. No step increases the edge count, and each step's output replaces the previous one
    in the shared scratch directory.
    """
    scratch = RotatingScratchSpace()
    edges = _materialize_edges(edges, scratch)
    while not _has_converged(edges):
        edges = _materialize_edges(_large_star(edges), scratch)
        if _has_converged(edges):
            break
        edges = _materialize_edges(_small_star(edges), scratch)
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), "node", smallest=F.min("other")
    )
    larger_neighbours_df = neighbours_df.where(F.col("other") > F.col("node"))
    return larger_neighbours_df.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(edges, "node", smallest=F.min("other"))
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbours_df.select(
        source_node.alias("node"), F.col("smallest").alias("other")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return not node_stats_df.where(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).count()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _materialize_edges(edges: DataFrame, scratch: RotatingScratchSpace) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and duplicates, and materialize the result."""
    oriented_df = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return materialize(
        oriented_df.where(F.col("node") != F.col("other")).distinct(), "links", scratch
    )
