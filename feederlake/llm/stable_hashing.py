"""Locality-sensitive hashing with Gaussian (2-stable) projections and multi-probe queries.

Based on Datar et al., 2004, and Lv et al., "Multi-probe LSH", 2007.
"""

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Candidate perturbation sets per probe, selected by expected cost and re-ranked for each query.
_SHORTLIST_FACTOR = 3


@dataclass(frozen=True)
class HashFamily:
    """LSH family of `tables` hash tables, each with `projections` projections quantized by `width`.

    A query checks `probes` buckets per table. With no projections, all points share one bucket.
    """

    dimensions: int
    tables: int = 1
    projections: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    def buckets(self, points: np.ndarray, table_index: int) -> np.ndarray:
        """Return each point's bucket key in the given hash table."""
        projected, strides = self._project(points, table_index)
        return np.floor(projected).astype(np.int64) @ strides

    def probe_sequence(self, points: np.ndarray, table_index: int) -> np.ndarray:
        """Return the keys of each point's own and nearby buckets, in probe order.

        The closer a point is to a slot boundary, the more likely a neighbour is in the adjacent
        slot. Buckets are therefore ranked by the sum of squared distances to the boundaries crossed.
        """
        projected, strides = self._project(points, table_index)
        slots = np.floor(projected)
        distances = np.hstack([projected - slots, 1 - (projected - slots)]) ** 2
        order = np.argsort(distances, axis=1)
        perturbations = _build_perturbation_sets(
            self.projections, self.probes * _SHORTLIST_FACTOR
        )
        costs = np.take_along_axis(distances, order, axis=1) @ perturbations
        key_deltas = np.concatenate([-strides, strides])[order] @ perturbations
        top_probes = np.argsort(costs, axis=1)[:, : self.probes]
        return (slots.astype(np.int64) @ strides)[:, None] + np.take_along_axis(
            key_deltas, top_probes, axis=1
        )

    def _project(
        self, points: np.ndarray, table_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected coordinates in slot units and each projection's bucket key stride."""
        rng = np.random.RandomState([self.seed, table_index])
        directions = rng.standard_normal((self.dimensions, self.projections))
        offsets = rng.random(self.projections)
        strides = rng.randint(1 << 62, size=self.projections, dtype=np.int64)
        return points @ directions / self.width + offsets, strides


@lru_cache(maxsize=8)
def _build_perturbation_sets(num_projections: int, max_sets: int) -> np.ndarray:
    """Return perturbation sets as 0/1 columns ordered by expected cost, the empty set first.

    Boundaries are indexed nearest first, so the j-th and j-th last belong to the same projection.
    """
    num_boundaries = 2 * num_projections
    expected_costs = [
        ((j + 1) / (num_boundaries + 1)) ** 2 for j in range(num_boundaries)
    ]
    selected_sets, heap = [], [(0.0, ())]
    while heap and len(selected_sets) < max_sets:
        cost, candidate = heapq.heappop(heap)
        last = candidate[-1] if candidate else -1
        is_valid = num_boundaries - 1 - last not in candidate
        if is_valid:
            selected_sets.append(candidate)
        if last + 1 < num_boundaries:
            expanded_cost = cost + expected_costs[last + 1]
            if is_valid:
                heapq.heappush(heap, (expanded_cost, (*candidate, last + 1)))
            if candidate:
                heapq.heappush(
                    heap,
                    (expanded_cost - expected_costs[last], (*candidate[:-1], last + 1)),
                )
    perturbations = np.zeros((num_boundaries, len(selected_sets)), np.int64)
    for column, candidate in enumerate(selected_sets):
        perturbations[list(candidate), column] = 1
    return perturbations
