"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of length n converges in about log(n) iterations. Neighbourhoods are never
collected into arrays: minima are aggregated and joined back, so there is no limit on node degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import materialize, release_materialized


def link_nodes_by_value(node_values: DataFrame) -> DataFrame:
    """Connect nodes that share a ``value``, using one edge per ``node`` rather than one per pair."""
    shared_values = (
        node_values.groupBy("value")
        .agg(F.min("node").alias("parent"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return skew_aware_join(node_values, shared_values, "value").select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``."""
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = materialize(oriented.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges, previous = materialize(_small_star(_large_star(edges))), edges
        release_materialized(previous)
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_aware_join(edges, min_parents, "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    is_min_parent = F.col("parent") == F.col("lowest")
    child = F.when(is_min_parent, F.col("node")).otherwise(F.col("parent"))
    joined = skew_aware_join(edges, _min_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (node, has_parent)")
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.bool_or("has_parent").alias("has_parent"))
        .filter("has_parent AND degree > 1")
        .isEmpty()
    )
