"""Minimum-cost flow solver for the transportation problem, using successive shortest paths."""

from __future__ import annotations

import numpy as np


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source to each sink, given integer unit costs.

    All of ``supply`` is allocated, and no sink exceeds its ``capacity``.
    """
    if supply.sum() > capacity.sum():
        raise ValueError(f"capacities of {capacity.sum()} cannot hold {supply.sum()}")
    remaining_supply = supply.astype(np.int64)
    remaining_capacity = capacity.astype(np.int64)
    flow = np.zeros(cost.shape, np.int64)

    def augment(path: list[tuple[int, int]]) -> None:
        """Saturate a path of (source, sink) edges, cancelling flow on the reverse edges between."""
        reverse_edges = [
            (source, sink) for (_, sink), (source, _) in zip(path, path[1:])
        ]
        bottleneck = min(
            remaining_supply[path[0][0]],
            remaining_capacity[path[-1][1]],
            *(flow[edge] for edge in reverse_edges),
        )
        remaining_supply[path[0][0]] -= bottleneck
        remaining_capacity[path[-1][1]] -= bottleneck
        for edge in path:
            flow[edge] += bottleneck
        for edge in reverse_edges:
            flow[edge] -= bottleneck

    while remaining_supply.any():
        path, path_cost = _shortest_path(
            remaining_supply > 0, remaining_capacity > 0, flow > 0, cost
        )
        augment(path)
        # Path costs never decrease, so every direct edge with this cost is also a shortest path.
        for source in np.flatnonzero(remaining_supply):
            for sink in np.flatnonzero(
                (cost[source] == path_cost) & (remaining_capacity > 0)
            ):
                augment([(source, sink)])
                if not remaining_supply[source]:
                    break
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    cost: np.ndarray,
) -> tuple[list[tuple[int, int]], float]:
    """Return the shortest augmenting path and its cost, using Bellman-Ford.

    The search runs on the residual graph, where reverse edges have negated costs.
    """
    source_dist = np.where(has_supply, 0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)

    def relax(
        dist: np.ndarray, predecessors: np.ndarray, candidate_dist: np.ndarray
    ) -> bool:
        min_dist = candidate_dist.min(axis=1)
        improved = min_dist < dist
        dist[improved], predecessors[improved] = min_dist[improved], candidate_dist[
            improved
        ].argmin(axis=1)
        return improved.any()

    while relax(sink_dist, prev_source, source_dist + cost.T):
        relax(source_dist, prev_sink, np.where(has_flow, sink_dist - cost, np.inf))

    path = []
    target_sink = sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        path.insert(0, (prev_source[sink], sink))
        sink = prev_sink[prev_source[sink]]
    return path, sink_dist[target_sink]
