"""Connected components over shared identifiers.

Implements the alternating large-star and small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of
the longest path, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footlights.operators.joins import lookup
from footlights.session import checkpoint_frame


def connected_components(
    memberships: DataFrame, node_col: str, identifier_col: str
) -> DataFrame:
    """Map each node to the minimum node reachable through shared identifiers.

    Returns `node_col` and root for every node that is not itself the root of its component.
    """
    members = memberships.select(
        F.col(identifier_col).alias("centre"), F.col(node_col).alias("member")
    )
    # Connect each identifier's nodes to their minimum, which takes n - 1 edges instead of all pairs.
    edges = checkpoint_frame(_link_to_min(_with_min_member(members)).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias(node_col), F.col("low").alias("root"))


def _with_min_member(neighbours: DataFrame) -> DataFrame:
    # Aggregate and join back, because a window would send all rows of a hot key to one task.
    min_members = neighbours.groupBy("centre").agg(F.min("member").alias("least"))
    return lookup(neighbours, min_members, "centre")


def _link_to_min(neighbours: DataFrame) -> DataFrame:
    return neighbours.filter("member <> least").selectExpr(
        "member AS high", "least AS low"
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("centre", "member")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_members = (
        _symmetrise_edges(edges).groupBy("centre").agg(F.min("member").alias("least"))
    )
    larger_neighbours = lookup(
        edges.withColumnRenamed("low", "centre"), min_members, "centre"
    )
    return larger_neighbours.select("high", F.least("centre", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_member(edges.selectExpr("high AS centre", "low AS member"))
    member = F.when(F.col("member") == F.col("least"), F.col("centre")).otherwise(
        F.col("member")
    )
    return _link_to_min(neighbours.withColumn("member", member)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    by_node = _symmetrise_edges(edges).groupBy("centre")
    degrees = by_node.agg(F.min("member").alias("least"), F.count("*").alias("degree"))
    return degrees.filter("least < centre AND degree > 1").isEmpty()
