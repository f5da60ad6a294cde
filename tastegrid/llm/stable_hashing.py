"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Each hash is ``floor((a . x + b) / width)`` with a Gaussian projection a (Datar et al., 2004), and a
table's bucket key combines several hashes. A query also probes buckets that differ from its own by
one in some hashes, nearest boundaries first (Lv et al., 2007). The hashes are distance-based, so
indexed vectors get an extra component that maps them onto the unit sphere, where a smaller distance
means a larger inner product.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

from tastegrid.llm.batches import mix64

MAX_HASHES = 32
# Bucket width as a multiple of the 90th percentile distance from a query to its neighbours.
WIDTH_PER_DISTANCE = 2.5


@dataclass(frozen=True)
class HashFamily:
    """LSH family for vectors with norm at most ``radius``. With no hashes, all share one bucket."""

    dimension: int
    radius: float
    n_tables: int = 1
    n_probes: int = 1
    n_hashes: int = 0
    width: float = 1.0
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        return mix64(self._slots(self._on_sphere(vectors))[0]).view(np.int64)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, most promising first."""
        base_keys, fractions, strides = self._slots(self._on_equator(queries))
        distances = np.concatenate((fractions, 1 - fractions), axis=2)
        order = np.argsort(distances, axis=2)
        deltas = np.take_along_axis(
            np.concatenate((-strides, strides), axis=1)[None], order, axis=2
        )
        perturbations = perturbation_sets(self.n_hashes, 2 * self.n_probes)
        scores = np.take_along_axis(distances, order, axis=2) ** 2 @ perturbations
        best = np.argsort(scores, axis=2, kind="stable")[:, :, : self.n_probes]
        offsets = np.take_along_axis(
            deltas @ perturbations.astype(np.uint64), best, axis=2
        )
        return mix64(base_keys[:, :, None] + offsets).view(np.int64)

    def tuned(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> "HashFamily":
        """Return the most selective family that meets ``recall`` on a sample of true neighbours.

        ``query_indices`` maps each neighbour to its query.
        """
        differences = self._on_equator(queries)[query_indices] - self._on_sphere(
            neighbours
        )
        p90_distance = max(np.quantile(np.linalg.norm(differences, axis=1), 0.9), 1e-6)
        best = replace(self, n_tables=1, n_hashes=0)
        for n_hashes in range(1, MAX_HASHES + 1):
            family = replace(
                self, n_hashes=n_hashes, width=WIDTH_PER_DISTANCE * p90_distance
            )
            hits = (
                family.probes(queries)[query_indices]
                == family.buckets(neighbours)[:, :, None]
            )
            if hits.any(axis=(1, 2)).mean() < recall:
                break
            best = family
        return best

    def _slots(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket keys, fractional positions within each slot, and each hash's key stride."""
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_hashes)
        directions = rng.standard_normal(
            (self.dimension + 1, self.n_tables * self.n_hashes)
        )
        positions = (points @ directions).reshape(len(points), *shape) / self.width
        positions += rng.random(shape)
        strides = rng.integers(2**64, size=shape, dtype=np.uint64)
        table_offsets = rng.integers(2**64, size=self.n_tables, dtype=np.uint64)
        slots = np.floor(positions)
        keys = table_offsets + (slots.astype(np.int64).view(np.uint64) * strides).sum(
            axis=2
        )
        return keys, positions - slots, strides

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - np.sum(scaled**2, axis=1), 0)))
        )

    def _on_equator(self, queries: np.ndarray) -> np.ndarray:
        return np.pad(normalize_vectors(queries), ((0, 0), (0, 1)))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding intermediate overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def perturbation_sets(n_hashes: int, count: int) -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 columns, starting with the empty set.

    Row j represents a query's j-th nearest boundary, whose expected squared distance is known. Sets
    are popped from a min-heap keyed on the sum of those values. Sets that cross both boundaries of
    the same hash are skipped.
    """
    ranks = np.arange(1, n_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    costs = np.concatenate(
        (near_costs, (1 - ranks / (n_hashes + 1) + near_costs)[::-1])
    ).tolist()
    selected = [()]
    heap = [(cost, (0,)) for cost in costs[:1]]
    while heap and len(selected) < count:
        cost, members = heapq.heappop(heap)
        if not any(2 * n_hashes - 1 - member in members for member in members):
            selected.append(members)
        if (next_index := members[-1] + 1) < 2 * n_hashes:
            cost += costs[next_index]
            heapq.heappush(heap, (cost, (*members, next_index)))
            heapq.heappush(
                heap, (cost - costs[next_index - 1], (*members[:-1], next_index))
            )
    sets = np.zeros((2 * n_hashes, len(selected)))
    for column, members in enumerate(selected):
        sets[list(members), column] = 1
    return sets
