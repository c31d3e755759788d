"""Weighted PageRank on the item co-occurrence graph, with shared basket counts as edge weights.

Ordinary baskets are aggregated into weighted edges once, so iteration cost scales with the number
of edges, not orders. A large basket is never expanded into pairs. It becomes a hub node that sums
its members' contributions and sends the total back to each, giving the same flow in linear space.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderlake.operators.baskets import Baskets, pair_counts
from larderlake.operators.joins import skew_aware_join, union_all
from larderlake.runtime import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

_STEPS_PER_CHECK = 4


@dataclass(frozen=True)
class _Graph:
    """Item IDs are >= 0 and hub IDs are negative. A link carries ``share`` of its source's score."""

    nodes: DataFrame
    node_count: int
    total_strength: int
    links: DataFrame
    hub_members: DataFrame | None

    @cached_property
    def receivers(self) -> DataFrame:
        """Map each ``node`` to the receivers of its inflow: the item itself, or a hub's members."""
        items = self.nodes.selectExpr("node", "node AS receiver")
        return items.union(self.hub_members.select("hub", "node"))


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute ``neighbours``, ``strength`` and ``score`` for each ``item`` that shares a basket.

    Iteration stops when the relative change in every score since the previous convergence check is
    within ``tolerance``.
    """
    graph = _build_graph(baskets)
    teleport = (1 - damping) / max(graph.node_count, 1)
    # Without teleportation, the scores would be exactly proportional to strength.
    initial_score = teleport + damping * F.col("strength") / graph.total_strength
    scores = graph.nodes.select("node", initial_score.alias("score"))
    materialized = scores
    max_change = float("inf") if graph.node_count else 0.0
    while max_change > tolerance:
        stale = materialized
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_STEPS_PER_CHECK):
            inflow = _propagate_scores(graph, scores)
            scores = inflow.select(
                "node", (teleport + damping * F.col("inflow")).alias("score")
            )
        materialized, metrics = materialize_with_metrics(
            scores.join(previous_scores, "node"),
            change=F.max(F.abs(F.col("score") / F.col("before") - 1)),
        )
        scores = materialized.drop("before")
        max_change = metrics["change"]
        release_materialized(stale)
    ranked = graph.nodes.join(_count_neighbours(graph), "node").join(scores, "node")
    return ranked.select("item", "neighbours", "strength", "score")


def _build_graph(baskets: Baskets) -> _Graph:
    in_hub = F.col("size") > baskets.width
    nodes, metrics = materialize_with_metrics(
        baskets.members.filter("size > 1")
        .groupBy("item")
        .agg(
            F.sum(F.col("size") - 1).alias("strength"), F.count_if(in_hub).alias("hubs")
        )
        .withColumn("node", F.monotonically_increasing_id()),
        nodes=F.count("*"),
        strength=F.sum("strength"),
    )
    bidirectional_exprs = ["stack(2, a, b, b, a) AS (item, other)", "count AS weight"]
    pairs = materialize(
        pair_counts(baskets.ordinary(), 1).selectExpr(*bidirectional_exprs)
    )
    edges = skew_aware_join(
        pairs, nodes.selectExpr("item AS other", "node AS target"), "other"
    )
    weighted_edges = [edges.select("item", "target", "weight")]
    hub_members = None
    if baskets.has_bulk:
        hubs = baskets.bulk().strips.filter("strip = 1").select("basket")
        hubs = materialize(hubs.withColumn("hub", -1 - F.monotonically_increasing_id()))
        hub_members = skew_aware_join(
            skew_aware_join(baskets.bulk().members, hubs, "basket"), nodes, "item"
        )
        hub_members = materialize(hub_members.select("hub", "item", "node"))
        weighted_edges.append(
            hub_members.selectExpr("item", "hub AS target", "1 AS weight")
        )
        # A hub also returns each member's own contribution; a negative self-loop cancels it out.
        self_loops = nodes.filter("hubs > 0").selectExpr(
            "item", "node AS target", "-hubs AS weight"
        )
        weighted_edges.append(self_loops)
    links = skew_aware_join(union_all(weighted_edges), nodes, "item", hot_in=pairs)
    links = materialize(
        links.selectExpr("node", "target", "weight / strength AS share")
    )
    release_materialized(pairs)
    return _Graph(nodes, metrics["nodes"], metrics["strength"] or 1, links, hub_members)


def _propagate_scores(graph: _Graph, scores: DataFrame) -> DataFrame:
    """Distribute each item's score over its links and return the total inflow per item."""
    inflow = (
        skew_aware_join(graph.links, scores, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
    )
    if graph.hub_members is None:
        return inflow
    return (
        skew_aware_join(graph.receivers, inflow, "node")
        .groupBy(F.col("receiver").alias("node"))
        .agg(F.sum("inflow").alias("inflow"))
    )


def _count_neighbours(graph: _Graph) -> DataFrame:
    """Count distinct neighbours per node. Item sets are unioned as bitmasks, 64 items per row."""
    if graph.hub_members is None:
        return graph.links.groupBy("node").agg(F.count("*").alias("neighbours"))
    members = graph.hub_members.select("hub", "node")
    hub_masks = (
        members.select("hub", *_bitmask_columns("node"))
        .groupBy("hub", "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    adjacency = union_all(
        [
            graph.links.filter("target >= 0").select(
                "node", *_bitmask_columns("target")
            ),
            graph.nodes.select("node", *_bitmask_columns("node")),
            skew_aware_join(members, hub_masks, "hub").drop("hub"),
        ]
    )
    masks = adjacency.groupBy("node", "word").agg(F.bit_or("mask").alias("mask"))
    return masks.groupBy("node").agg(
        (F.sum(F.bit_count("mask")) - 1).alias("neighbours")
    )


def _bitmask_columns(node: str) -> list[Column]:
    return [
        F.expr(f"{node} div 64 AS word"),
        F.expr(f"shiftleft(1L, int({node} & 63)) AS mask"),
    ]
