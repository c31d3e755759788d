"""Plan block transfers between shards as a minimum-cost flow problem."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the bytes to move from each source shard to each target shard at minimum total cost.

    Uses successive shortest paths: flow is augmented along the cheapest path from a source with
    remaining supply to a target with free capacity. A path may cancel earlier flow, which is what
    makes the result optimal. ``costs`` are per byte and must be non-negative integers.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            "the new shards have less capacity than the old ones have bytes"
        )
    flow = np.zeros(costs.shape, np.int64)
    excess = supplies.copy()
    free_bytes = capacities.copy()
    while excess.any():
        sources, targets = _shortest_augmenting_path(flow, costs, excess, free_bytes)
        reverse_edges = sources[:-1], targets[1:]
        bottleneck = min(
            excess[sources[-1]], free_bytes[targets[0]], *flow[reverse_edges]
        )
        flow[sources, targets] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[sources[-1]] -= bottleneck
        free_bytes[targets[0]] -= bottleneck
    return flow


def _shortest_augmenting_path(
    flow: np.ndarray, costs: np.ndarray, excess: np.ndarray, free_bytes: np.ndarray
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford on the residual network; return the path's sources and targets, reversed."""
    source_dist = np.where(excess > 0, 0, np.inf)
    target_dist = np.full(len(free_bytes), np.inf)
    source_pred = np.full(len(excess), -1)
    target_pred = np.full(len(free_bytes), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T

    def relax(
        candidates: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
    ) -> bool:
        improved = candidates.min(axis=0) < distances
        distances[improved] = candidates.min(axis=0)[improved]
        predecessors[improved] = candidates.argmin(axis=0)[improved]
        return improved.any()

    while relax(source_dist[:, None] + costs, target_dist, target_pred):
        relax(target_dist[:, None] + reverse_costs, source_dist, source_pred)
    sources, targets = [], []
    target = np.where(free_bytes > 0, target_dist, np.inf).argmin()
    while target >= 0:
        targets.append(target)
        sources.append(target_pred[target])
        target = source_pred[sources[-1]]
    return sources, targets


def assign_blocks(
    sizes: np.ndarray,
    sources: np.ndarray,
    flow: np.ndarray,
    capacities: np.ndarray,
    bulky: float,
) -> np.ndarray:
    """Return each block's target shard, following ``flow`` as closely as whole blocks allow.

    Blocks over ``bulky`` bytes are assigned first, largest to smallest, while they still fit. The
    rest are assigned in input order and prefer their source shard, so that few files are split.
    Blocks that fit no flow quota go to the shard with the most free capacity.
    """
    quotas = flow.copy()
    free_bytes = capacities.copy()
    targets = np.zeros(len(sizes), np.int64)
    unassigned = []

    def assign(block: int, shard: int) -> None:
        targets[block] = shard
        free_bytes[shard] -= sizes[block]
        quotas[sources[block], shard] -= sizes[block]

    for block in np.argsort(np.where(sizes > bulky, -sizes, 0), kind="stable"):
        eligible = np.flatnonzero(
            np.minimum(quotas[sources[block]], free_bytes) >= sizes[block]
        )
        if len(eligible):
            assign(block, sources[block] if sources[block] in eligible else eligible[0])
        elif sizes[block] > bulky:
            assign(block, free_bytes.argmax())
        else:
            unassigned.append(block)
    for block in sorted(unassigned, key=lambda block: -sizes[block]):
        assign(block, free_bytes.argmax())
    return targets
