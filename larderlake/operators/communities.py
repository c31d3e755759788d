"""Modularity-based community detection, based on the Louvain method of Blondel et al. (2008).

Each node moves to the neighbouring community with the largest modularity gain. On convergence,
each community is contracted into one node and the process repeats.

Nodes are updated synchronously, which needs two safeguards. To stop neighbours from oscillating,
only half of the nodes, selected by hash, may move to a smaller community in an iteration. Moves
that improve modularity individually can also reduce it in combination, so each level keeps the
best assignment it measured rather than the last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larderlake.operators.joins import skew_aware_join
from larderlake.runtime import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Smaller modularity gains are treated as floating-point error (modularity is at most 1).
_MIN_GAIN = 1e-9
# Only half of the nodes may move per iteration, so one without progress doesn't imply convergence.
_CONVERGENCE_PASSES = 3


def find_communities(edges: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Return the ``community`` of each ``node``, given undirected (source, target, weight) edges.

    Each community is identified by a node ID. A level ends when the total estimated modularity gain
    of all moves is below ``tolerance``, or the measured modularity stops improving by that much.
    """
    symmetric_exprs = ["stack(2, a, b, b, a) AS (node, other)", "weight"]
    adjacency, metrics = materialize_with_metrics(
        edges.toDF("a", "b", "weight").selectExpr(*symmetric_exprs),
        total=F.sum("weight"),
    )
    membership = materialize(
        adjacency.selectExpr("node", "node AS community").distinct()
    )
    while (
        metrics["total"]
        and (best := _move_nodes(adjacency, metrics["total"], tolerance)) is not None
    ):
        to_release = (membership, adjacency, best)
        labels = best.select("node", "community")
        merged = skew_aware_join(
            membership, labels.toDF("community", "merged"), "community"
        )
        membership = materialize(merged.selectExpr("node", "merged AS community"))
        adjacency = materialize(_contract_graph(adjacency, labels))
        release_materialized(*to_release)
    release_materialized(adjacency)
    return membership


def _move_nodes(
    adjacency: DataFrame, total_weight: float, tolerance: float
) -> DataFrame | None:
    """Return each ``node`` with its ``community``, or None if nothing improves on singletons."""
    labels = adjacency.groupBy("node").agg(F.sum("weight").alias("strength"))
    labels = labels.withColumn("community", F.col("node"))
    best, best_gain, last_improvement, materialized = None, 0.0, 0, []
    for iteration in count():
        scored, metrics = materialize_with_metrics(
            _score_candidate_communities(adjacency, labels, total_weight),
            gained=F.sum("own.fit") / total_weight,
            promised=2 * F.sum(F.col("best.fit") - F.col("own.fit")) / total_weight,
        )
        if metrics["gained"] > best_gain + tolerance:
            last_improvement = iteration
        if metrics["gained"] > best_gain + _MIN_GAIN:
            best, best_gain = scored, metrics["gained"]
        release_materialized(*(df for df in materialized if df is not best))
        materialized.append(scored)
        if (
            metrics["promised"] < tolerance
            or iteration - last_improvement >= _CONVERGENCE_PASSES
        ):
            break
        may_move = F.col("best.size") > F.col("own.size")
        if iteration:
            may_move |= F.hash("node", F.lit(iteration)) < 0
        next_community = F.when(may_move, F.col("best.option")).otherwise(
            F.col("community")
        )
        labels = scored.select("node", "strength", next_community.alias("community"))
    release_materialized(*(df for df in materialized if df is not best))
    return best


def _score_candidate_communities(
    adjacency: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node with its current community (``own``) and its ``best`` candidate.

    A candidate's ``fit`` is the node's edge weight to it minus the weight expected at random.
    """
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbours = skew_aware_join(labels, volumes, "community")
    neighbours = neighbours.selectExpr("node AS other", "community AS option", "volume")
    candidate_weights = (
        skew_aware_join(
            adjacency.filter("node != other"), neighbours, "other", hot_in=adjacency
        )
        .select("node", "option", "volume", "weight")
        .union(neighbours.selectExpr("*", "0"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("pull"), F.max("volume").alias("volume"))
    )
    strength = F.col("strength")
    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(is_current, strength).otherwise(0)
    candidate = F.struct(
        (F.col("pull") - strength * (volume_without_node / total_weight)).alias("fit"),
        is_current.alias("stays"),
        F.struct("volume", F.xxhash64("option").alias("tie_breaker")).alias("size"),
        "option",
    )
    return (
        skew_aware_join(candidate_weights, labels, "node", hot_in=adjacency)
        .groupBy("node", "strength", "community")
        .agg(
            F.max(F.when(is_current, candidate)).alias("own"),
            F.max(candidate).alias("best"),
        )
    )


def _contract_graph(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate edges by community. Edges within a community become a self-loop."""
    labelled = skew_aware_join(adjacency, labels, "node")
    labelled = skew_aware_join(
        labelled, labels.toDF("other", "across"), "other", hot_in=adjacency
    )
    merged = labelled.groupBy("community", "across").agg(F.sum("weight"))
    return merged.toDF("node", "other", "weight")
