"""Vectorized nearest-centroid search using the threshold algorithm (Fagin et al., 2003).

The centroids are sorted along each dimension. For each point, the search scans these lists
round-robin, outward from the point's coordinate, and computes the exact distance to each centroid
the first time it is seen. An unseen centroid lies at or beyond the frontier of every list, so the
sum of squared distances to the frontiers is a lower bound on its distance. The search stops once
that bound strictly exceeds the best distance: on equality, a lower-index centroid could still tie.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

# Pads both ends of each sorted list, further away than any real value.
DISTANCE_SENTINEL = 2**62
# Limits the number of point-centroid pairs in one search batch.
PAIRS_PER_BATCH = 2**24


class NearestCentroids(NamedTuple):
    """Each point's nearest centroid, squared distance to it and number of distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray


class SortedCentroids:
    """A matrix of integer centroids, one per row, with a sorted index for each dimension."""

    def __init__(self, centroids: np.ndarray):
        order = np.argsort(centroids.T, axis=1, kind="stable")
        pad_width = ((0, 0), (1, 1))
        values = np.take_along_axis(centroids.T, order, axis=1)
        self.centroids = centroids
        self.numbers = np.pad(order, pad_width)
        self.values = np.pad(
            values, pad_width, constant_values=(-DISTANCE_SENTINEL, DISTANCE_SENTINEL)
        )

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each row of ``points``, breaking ties by lowest index."""
        n_batches = len(points) * len(self.centroids) // PAIRS_PER_BATCH + 1
        batch_results = map(self._walk, np.array_split(points, n_batches))
        return NearestCentroids(*map(np.concatenate, zip(*batch_results)))

    def _walk(self, points: np.ndarray) -> NearestCentroids:
        n_centroids, dimension = self.centroids.shape
        cluster, n_measured = np.zeros((2, len(points)), np.int32)
        best_distance = np.full(len(points), DISTANCE_SENTINEL)
        is_seen = np.zeros((len(points), n_centroids), bool)
        coordinates = np.ascontiguousarray(points.T)
        # After n steps in a list, a point has visited the n entries just before its upper cursor.
        upper_cursors = np.array(list(map(np.searchsorted, self.values, coordinates)))

        def peek_frontier(
            axis: int, rows: np.ndarray, n_steps: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the squared gap to the nearest unvisited entry and whether it is the upper one."""
            point_values = coordinates[axis].take(rows)
            cursors = upper_cursors[axis].take(rows)
            upper_gap = self.values[axis].take(cursors) - point_values
            lower_gap = point_values - self.values[axis].take(cursors - n_steps - 1)
            return np.minimum(upper_gap, lower_gap) ** 2, upper_gap <= lower_gap

        active_rows = np.arange(len(points))
        lower_bound = sum(
            peek_frontier(axis, active_rows, 0)[0] for axis in range(dimension)
        )
        for n_steps, axis in product(range(n_centroids), range(dimension)):
            squared_gap, is_upper = peek_frontier(axis, active_rows, n_steps)
            candidates = self.numbers[axis].take(
                upper_cursors[axis].take(active_rows) - ~is_upper * (n_steps + 1)
            )
            upper_cursors[axis, active_rows] += is_upper

            is_new = ~is_seen[active_rows, candidates]
            new_rows = active_rows[is_new]
            candidates = candidates[is_new]
            deltas = points.take(new_rows, axis=0) - self.centroids.take(
                candidates, axis=0
            )
            distance = np.einsum("ij,ij->i", deltas, deltas)
            is_better = (distance < best_distance[new_rows]) | (
                (distance == best_distance[new_rows]) & (candidates < cluster[new_rows])
            )
            best_distance[new_rows[is_better]], cluster[new_rows[is_better]] = (
                distance[is_better],
                candidates[is_better],
            )
            is_seen[new_rows, candidates] = True
            n_measured[new_rows] += 1

            has_unseen = n_measured[active_rows] < n_centroids
            active_rows = active_rows[has_unseen]
            lower_bound[active_rows] += (
                peek_frontier(axis, active_rows, n_steps + 1)[0]
                - squared_gap[has_unseen]
            )
            active_rows = active_rows[
                lower_bound[active_rows] <= best_distance[active_rows]
            ]
            if not len(active_rows):
                break
        return NearestCentroids(cluster, best_distance, n_measured)
