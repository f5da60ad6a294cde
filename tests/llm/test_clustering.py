"""Test the threshold algorithm and clustering against brute-force distance computation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastegrid.llm.clustering import CentroidClustering
from tastegrid.llm.threshold_search import SortedCentroids
from tests.llm.support import vectors, with_conflicting_columns
from tests.support import row_multiset


def reference_clustering(rows, n_clusters=8, n_rounds=10):
    """Compute the expected member and centroid rows with k-means over Python integers."""
    ids = [vec_id for vec_id, _ in rows]
    points = [
        [math.floor(1024 * float(np.float32(x))) for x in vector] for _, vector in rows
    ]
    seed_keys = [
        "z" if i is None else hashlib.sha256(b"3:%d" % i).hexdigest() for i in ids
    ]
    centroids = [point for _, point in sorted(zip(seed_keys, points))[:n_clusters]]

    def find_nearest(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )

    for _ in range(n_rounds):
        labels = [find_nearest(point)[1] for point in points]
        for cluster in set(labels):
            assigned = [
                point for point, label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(assigned) for values in zip(*assigned)
            ]
    members = [
        (vec_id, *find_nearest(point)[::-1]) for vec_id, point in zip(ids, points)
    ]
    distances = [
        [dist for _, label, dist in members if label == i]
        for i in range(len(centroids))
    ]
    return members, [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    ]


def small_integers(dimension):
    shapes = st.tuples(st.integers(1, 12), st.just(dimension))
    matrices = arrays(np.int64, shapes, elements=st.integers(-3, 3))
    return st.tuples(matrices, matrices)


@given(st.integers(1, 4).flatmap(small_integers))
def test_threshold_search_finds_nearest_centroid_and_breaks_ties_by_index(case):
    points, centroids = case
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = SortedCentroids(centroids).nearest(points)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


def test_threshold_search_stops_early_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-9_999, 9_999, (500, 4))
    labels = rng.integers(500, size=40_000)
    result = SortedCentroids(centroids).nearest(
        centroids[labels] + rng.integers(-9, 9, (40_000, 4))
    )
    assert np.array_equal(result.cluster, labels) and result.n_measured.mean() < 5


@pytest.mark.parametrize("shape", ["diffuse", "one crowd"])
def test_clustering_matches_reference(spark, shape):
    matrix = np.random.default_rng(1).normal(-0.3, 1, (600, 5))
    if shape == "one crowd":
        matrix[::2] = matrix[0]
    rows = list(enumerate(matrix.tolist(), start=-7))
    members, centroids = CentroidClustering(dimension=5, n_rounds=4).fit(
        vectors(spark, rows)
    )
    actual = sorted(members.collect()), sorted(centroids.collect())
    assert actual == reference_clustering(rows, n_rounds=4)


def test_handles_edge_case_rows_and_fewer_vectors_than_clusters(spark):
    valid_rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (1, [-1, 0]),
        (None, [0, 0]),
        (2**40, [-1e-9, 0.5]),
    ]
    invalid = [
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    df = with_conflicting_columns(
        vectors(spark, [*valid_rows, *enumerate(invalid, start=10)])
    )
    members, centroids = CentroidClustering(dimension=2).fit(df)
    expected_members, expected_centroids = reference_clustering(valid_rows)
    assert row_multiset(members) == Counter(expected_members)
    assert sorted(centroids.collect()) == expected_centroids
    assert sorted(row.n_members for row in centroids.collect()) == [0, 1, 1, 1, 2]


def test_empty_input_returns_no_clusters(spark):
    assert [df.count() for df in CentroidClustering().fit(vectors(spark, []))] == [0, 0]


def test_rejects_overflowing_values_and_too_many_clusters(spark):
    with pytest.raises(ValueError, match="64 bits"):
        CentroidClustering(dimension=1).fit(vectors(spark, [(0, [1e30])]))
    with pytest.raises(ValueError, match="Centroids must hold"):
        CentroidClustering(n_clusters=10**6)
