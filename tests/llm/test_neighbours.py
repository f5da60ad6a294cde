"""Test multi-probe LSH search against brute force."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm.neighbours import NeighbourSearch, _VectorIndex
from tastegrid.llm.reranking import CellIndex, Postings, find_top_k_matches
from tastegrid.llm.stable_hashing import HashFamily, perturbation_sets
from tests.llm.support import vectors, with_conflicting_columns


def test_perturbation_sets_are_valid_and_ordered_nearest_first():
    sets = [tuple(np.flatnonzero(column)) for column in perturbation_sets(3, 100).T]
    assert sets[:5] == [(), (0,), (1,), (0, 1), (2,)]
    assert len(sets) == len(set(sets)) == 3**3


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(3_000, 16))
    neighbours = queries + 0.3 * rng.normal(size=queries.shape)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    family = HashFamily(16, 1.0, n_tables=2, n_probes=24, n_hashes=8, width=1.0)
    hits = (family.probes(queries) == family.buckets(neighbours)[:, :, None]).mean(
        axis=(0, 1)
    )
    assert (
        np.diff(hits.reshape(-1, 4).sum(axis=1)) < 0
    ).all() and hits.sum() > 4 * hits[0]
    assert (
        np.unique(replace(family, n_tables=1, n_hashes=0).buckets(neighbours)).size == 1
    )


@pytest.mark.parametrize(
    "shape", ["diffuse", "clustered", "uneven lengths", "one crowd"]
)
def test_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 24))
    if shape == "clustered":
        matrix += 5 * rng.normal(size=(30, 24))[rng.integers(30, size=3_000)]
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(3_000, 1))
    if shape == "one crowd":
        matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    df = vectors(spark, enumerate(matrix.tolist()))
    search = NeighbourSearch(sample_queries=40, cell_bytes=1 << 19)
    result = search.search(df, df.where("vec_id % 20 = 0")).toPandas()

    recalls = []
    for query, top_k in result.sort_values("rank").groupby("query_id"):
        scores = (matrix * matrix[query]).sum(axis=1)
        np.testing.assert_allclose(top_k.score, scores[top_k.vec_id], rtol=1e-12)
        assert (
            top_k["rank"].tolist() == list(range(1, 21))
            and query not in top_k.vec_id.tolist()
        )
        assert top_k.vec_id.tolist() == sorted(
            top_k.vec_id, key=lambda i: (-scores[i], i)
        )
        scores[query] = -np.inf
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:20], top_k.vec_id).mean()
        )
    assert len(recalls) == 150 and np.mean(recalls) >= 0.9


def test_tiles_stay_bounded_and_score_each_colliding_pair_once(spark, monkeypatch):
    matrix = (
        np.random.default_rng(2)
        .normal(size=(1_000, 8))
        .astype(np.float32)
        .astype(float)
    )
    settings = NeighbourSearch(cell_bytes=1 << 18, tile_queries=100)
    index = _VectorIndex(vectors(spark, enumerate(matrix.tolist())), settings)
    family = replace(index.exhaustive, n_tables=6, n_probes=4, n_hashes=4)
    small, large = (
        [
            side.toArrow()
            for side in index.tiles(index.vectors.where(f"vec_id < {n}"), family)
        ]
        for n in (100, 500)
    )
    for small_side, large_side in zip(small, large):
        assert (
            np.bincount(large_side["tile"]).max()
            <= 1.25 * np.bincount(small_side["tile"]).max()
        )

    pair_counts, score_fn = [], CellIndex._scores
    monkeypatch.setattr(
        CellIndex,
        "_scores",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    for tile in np.unique(large[1]["tile"]):
        find_top_k_matches(
            *(side.filter(np.equal(side["tile"], tile)) for side in large), 20, family
        )
    buckets = family.buckets(matrix)
    collides = np.array(
        [np.isin(buckets, keys).any(axis=1) for keys in family.probes(matrix[:500])]
    )
    assert sum(pair_counts) == collides.sum() - collides.trace() < 500 * 999


def test_union_of_bitmaps_and_posting_lists_matches_probed_bucket_rows():
    rng = np.random.default_rng(3)
    buckets = rng.zipf(1.3, (5_000, 4)) % 10_000 * 4 + np.arange(4)
    postings = Postings(buckets)
    assert 0 < len(postings.bitmaps) < len(postings.keys)
    probes = np.vstack((rng.integers(600, size=(50, 9)), np.full(9, -1)))
    for keys, candidate_mask in zip(probes, postings.unions(probes), strict=True):
        np.testing.assert_array_equal(
            candidate_mask, np.isin(buckets, keys).any(axis=1)
        )


@pytest.mark.parametrize("magnitude", [1e-100, 1.0, 1e100])
@pytest.mark.parametrize("spread", [0.0, 1e-9, 1e-6, 1.0])
def test_float32_pruning_keeps_all_true_neighbours(magnitude, spread):
    rng = np.random.default_rng(4)
    matrix = magnitude * (rng.normal(size=48) + spread * rng.normal(size=(1_500, 48)))
    table = pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)})
    family = HashFamily(48, np.linalg.norm(matrix, axis=1).max())
    actual = (
        find_top_k_matches(table, table[:10], 20, family)["vec_id"]
        .to_numpy()
        .reshape(10, 20)
    )
    for query, neighbours in enumerate(actual):
        scores = np.einsum("ij,j->i", matrix, matrix[query])
        scores[query] = -np.inf
        np.testing.assert_array_equal(
            neighbours, np.argsort(-scores, kind="stable")[:20]
        )


def test_handles_edge_case_vectors_ties_and_too_few_candidates(spark):
    invalid = [None, [], [0, -0.0], [1, None], [1, float("nan")], [float("-inf"), 1]]
    rows = [
        (0, [1, 1]),
        (4, [2, 0]),
        (3, [0, 2]),
        (3, [0, 2]),
        (2, [-1]),
        (1, [1, 0, 5]),
        (1, [9, 9]),
    ]
    rows += [(None, [7, 7]), *enumerate(invalid, start=10)]
    df = with_conflicting_columns(vectors(spark, rows))
    result = NeighbourSearch().search(df, df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(result.collect()) == [
        (0, 1, 3, 2),
        (0, 2, 4, 2),
        (0, 3, 1, 1),
        (0, 4, 2, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        NeighbourSearch().search(vectors(spark, rows), vectors(spark, rows)).count()
        == 0
    )
