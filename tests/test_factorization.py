"""Tests for the distributed factorization solver and its update steps."""

from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tastegrid.models.factorization import (
    FactorSettings,
    Trial,
    sharing,
    solver,
    tasks,
    updates,
)
from tastegrid.models.factorization.blocks import Layout
from tastegrid.models.factorization.settings import TrialIteration
from tastegrid.models.factorization.updates import solve_user_vectors, init_item_vectors
from tests.support import row_multiset, physical_plan, root_mean_square

SEED = 11


def collect_vectors(df):
    return {(row.side, row.key_id): np.array(row.factors) for row in df.collect()}


def collect_triples(ratings):
    return (
        ratings.dropna(subset="rating").select("user_id", "item_id", "rating").collect()
    )


def prediction_errors(vectors, triples):
    return [
        rating - vectors["user", user] @ vectors["item", item]
        for user, item, rating in triples
        if ("user", user) in vectors and ("item", item) in vectors
    ]


def approx_rmse(errors):
    """Return the RMSE with a tolerance for the solver's single-precision arithmetic."""
    return pytest.approx(root_mean_square(errors), 1e-5)


def reference_fit(triples, settings, n_iterations):
    """Run the solver's descent key by key in Python, without blocks or a user L1 penalty."""
    mean = np.mean([rating for _, _, rating in triples])
    rank = settings.rank
    neighbors = {}
    for user, item, rating in triples:
        neighbors.setdefault(("user", user), []).append((("item", item), rating))
        neighbors.setdefault(("item", item), []).append((("user", user), rating))
    vectors = {
        key: init_item_vectors(np.array(key[1:]), rank, mean, SEED)[0]
        for key in neighbors
    }

    def iter_observations(side):
        for key in [key for key in vectors if key[0] == side]:
            others, ratings = zip(*neighbors[key])
            yield key, np.array([vectors[other] for other in others]), np.array(ratings)

    for iteration in range(n_iterations + 1):
        prior_weight = 1 / (settings.learning_rate * (iteration + 1))
        for key, q, ratings in iter_observations("user"):
            lhs = q.T @ q + (settings.user_l2 * len(q) + prior_weight) * np.eye(rank)
            vectors[key] = np.linalg.solve(
                lhs, q.T @ ratings + prior_weight * mean**0.5 * np.eye(rank)[0]
            )
        if iteration == n_iterations:
            return vectors
        l1 = settings.item_l1 * min(iteration / (n_iterations // 2), 1)
        for key, p, ratings in iter_observations("item"):
            curvatures = [np.sum(p[:, 0] ** 2), *[np.sum(p[:, 1:] ** 2)] * (rank - 1)]
            inverse_step = np.array(curvatures) + 1 / settings.learning_rate
            rhs = inverse_step * vectors[key] + p.T @ (ratings - p @ vectors[key])
            thresholded = np.sign(rhs) * np.maximum(abs(rhs) - l1 * len(p), 0)
            vectors[key] = thresholded / (inverse_step + settings.item_l2 * len(p))


def use_layout(monkeypatch, n_blocks, is_joined=False):
    """Fix the block count, split users with over 100 rows, and use a small aggregation fan-in."""
    monkeypatch.setattr(
        Layout, "choose", lambda *_: Layout(n_blocks, min(n_blocks, 4), 100)
    )
    monkeypatch.setattr(sharing, "FAN_IN", 2 if n_blocks == 16 else 4)
    if is_joined:
        monkeypatch.setattr(sharing, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("n_rows", [2, 40])
def test_sparse_user_vector_matches_coordinate_descent(n_rows):
    rng = np.random.default_rng(SEED)
    settings = FactorSettings(6, 0.05, learning_rate=np.inf)
    q = rng.normal(0, 0.4, (n_rows, 6))
    ratings = rng.normal(size=n_rows)
    lhs = q.T @ q + 0.1 * n_rows * np.eye(6)
    rhs = q.T @ ratings
    expected = np.zeros(6)
    for i in list(range(6)) * 200:
        residual = rhs[i] - lhs[i] @ expected + lhs[i, i] * expected[i]
        expected[i] = (
            np.sign(residual) * max(abs(residual) - 0.05 * n_rows, 0) / lhs[i, i]
        )
    (actual,) = solve_user_vectors(
        (q.T @ q)[None],
        rhs[None],
        np.array([n_rows]),
        TrialIteration(settings, -1, 0, 1),
    )
    np.testing.assert_allclose(actual, expected, atol=0.02)
    assert (actual == 0).any()


def brute_force_lasso(lhs, rhs, penalty):
    """Return the L1-penalized minimizer by solving for every sign pattern."""
    candidates = []
    for signs in map(np.array, product((-1, 0, 1), repeat=len(rhs))):
        vector, active = np.zeros(len(rhs)), signs != 0
        vector[active] = np.linalg.solve(
            lhs[active][:, active], (rhs - penalty * signs)[active]
        )
        candidates.append(vector)
    return min(
        candidates, key=lambda p: p @ lhs @ p / 2 - rhs @ p + penalty * abs(p).sum()
    )


@pytest.mark.parametrize("n_rows", [1, 3, 40, 5_000])
def test_sparse_user_vectors_match_brute_force_lasso_for_low_ratings(n_rows):
    rng = np.random.default_rng(SEED)
    iteration = TrialIteration(FactorSettings(5, 0.1, 0.01), -1, 3.5, 20)
    initial = updates.init_user_vector(5, 3.5)
    prior_weight = 1 / (0.1 * 20)
    q = initial + rng.normal(0, 0.7, (12, n_rows, 5))
    ratings = np.clip(1.5 + (q - initial) @ rng.normal(0, 0.5, (12, 5, 1)), 0.5, 3)
    grams = updates.gram_matrix(q)
    moments = (q * ratings).sum(axis=1)
    actual = solve_user_vectors(
        q if n_rows < 5 else grams, moments, np.full(12, n_rows), iteration
    )
    lhs = grams + (0.01 * n_rows + prior_weight) * np.eye(5)
    rhs = moments + prior_weight * initial
    expected = np.array(
        [brute_force_lasso(*system, 0.1 * n_rows) for system in zip(lhs, rhs)]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert np.array_equal(actual == 0, expected == 0) and actual[:, 0].all()


def test_sparse_fit_converges_without_l2_penalty():
    rng = np.random.default_rng(SEED)
    settings = FactorSettings(30, 1e-4, 0, learning_rate=np.inf)
    q = rng.normal(0, 0.3, (40, 12, 30))
    ratings = rng.uniform(0.5, 5, (40, 12, 1))
    q[..., 0] = q[..., -1] = q[..., 0] + 1.8
    actual = solve_user_vectors(
        q,
        (q * ratings).sum(axis=1),
        np.full(40, 12),
        TrialIteration(settings, -1, 3.5, 1),
    )
    neg_gradients = (q * (ratings - q @ actual[..., None])).mean(axis=1)
    np.testing.assert_allclose(
        neg_gradients[actual != 0], 1e-4 * np.sign(actual[actual != 0]), atol=1e-7
    )
    assert abs(neg_gradients).max() < 1e-4 + 1e-7


def test_sparse_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(updates, "MAX_STEPS_PER_COORDINATE", 0)
    iteration = TrialIteration(FactorSettings(2, user_l1=0.1), -1, 3.5, 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        solve_user_vectors(np.eye(2)[None], np.ones((1, 2)), np.array([2]), iteration)


def test_ratings_are_not_shuffled_when_item_vectors_are_broadcast(messy):
    ratings = messy.ratings.selectExpr("*", "rating AS value", "0 AS fold")
    with solver.descent(ratings, [Trial(FactorSettings())]) as fit:
        fit.run([2])
        plan_above_cache, _, _ = physical_plan(fit.vectors("user")).partition(
            "InMemoryRelation"
        )
    assert "InMemoryTableScan" in plan_above_cache
    assert "Exchange" not in plan_above_cache


def test_only_updated_vectors_and_errors_are_collected(messy, monkeypatch):
    use_layout(monkeypatch, 4)
    ratings = messy.ratings.selectExpr("*", "rating AS value", "0 AS fold")
    collected, to_arrow = [], type(ratings).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    with solver.descent(ratings, [Trial(FactorSettings(3))]) as fit:
        monkeypatch.setattr(type(ratings), "toArrow", spy_to_arrow)
        fit.run([1])
    updated = [
        row
        for table in collected
        for row in table.to_pylist()
        if row["side"] != "errors"
    ]
    assert {row["side"] for row in updated} == {"user", "item"}
    assert not any(row.get("gradient") or row.get("totals") for row in updated)
    assert {len(row["factors"]) for row in updated} == {3}


@pytest.mark.parametrize("vectors", [sharing.BroadcastVectors, sharing.JoinedVectors])
def test_partial_sums_are_emitted_per_task_not_per_block(messy, monkeypatch, vectors):
    use_layout(monkeypatch, 32, is_joined=vectors is sharing.JoinedVectors)
    key_counts, absorb = [], vectors.absorb

    def spy_absorb(self, sums, update_fn):
        key_counts.append(row_multiset(sums.select("side", "key_id")))
        return absorb(self, sums, update_fn)

    monkeypatch.setattr(vectors, "absorb", spy_absorb)
    ratings = messy.ratings.selectExpr("*", "rating AS value", "0 AS fold")
    solver.trial_errors(ratings, [Trial(FactorSettings(2))], [1])
    assert (
        max(n for counts in key_counts for n in counts.values())
        == 4
        == key_counts[1]["item", 1]
    )


def test_tree_aggregate_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(sharing, "FAN_IN", 2)
    sums = spark.range(0, 70, numPartitions=7).selectExpr(
        "'item' side",
        "id % 10 key_id",
        "array(1F) gradient",
        "CAST(NULL AS ARRAY<DOUBLE>) totals",
    )
    totals = sharing._tree_aggregate(sums, Layout(7, 7, 100), n_left=1)
    assert sorted(totals.select("key_id", "gradient").collect()) == [
        (i, [7]) for i in range(10)
    ]


@pytest.mark.parametrize("limit, n_sent", [(10**6, 60), (2_000, 60), (100, 1_000)])
def test_map_side_combine_uses_bounded_memory(monkeypatch, limit, n_sent):
    monkeypatch.setattr(tasks, "MAX_HELD_BYTES", limit)
    rows = [
        {"side": "item", "key_id": i % 60, "gradient": [1, i]} for i in range(1_000)
    ]
    block_sums = pa.Table.from_pylist(rows, tasks.SUMS)
    emitted = pa.Table.from_batches(tasks.combined(block_sums.to_batches(50)))
    assert len(emitted) == n_sent and tasks.sum_by_key(emitted) == tasks.sum_by_key(
        block_sums
    )
    assert tasks.aggregate_side_sums(emitted, "item")[1].sum(axis=0).tolist() == [
        1_000,
        sum(range(1_000)),
    ]


@pytest.mark.parametrize(
    "n_cores, n_rows, n_trials, n_tasks, n_lanes",
    [
        (8, 10**6, 1, 8, 1),
        (8, 10**6, 20, 2, 4),
        (8, 10**8, 20, 8, 1),
        (800, 10**11, 20, 1_600, 1),
    ],
)
def test_trials_run_in_parallel_with_few_ratings_per_item(
    n_cores, n_rows, n_trials, n_tasks, n_lanes
):
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(defaultParallelism=n_cores)
    )
    layout = Layout.choose(mock_spark, n_rows, 12_000, [15] * n_trials, 512)
    assert (layout.n_partitions, layout.n_lanes) == (n_tasks, n_lanes)
    assert layout.n_blocks % n_tasks == 0 and n_rows / layout.n_blocks <= 2**19


def skewed_ratings(spark):
    """Return ratings where one user, one item and one repeated pair each have 25% of the rows."""
    return spark.range(24_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id % 1499 END AS user_id",
        "CASE id % 4 WHEN 1 THEN 5 WHEN 2 THEN 0 ELSE id % 997 END AS item_id",
        "2.5D + if(pmod(user_id, 2) = item_id % 2, 1, -1) + id % 3 / 2 AS rating",
    )


def test_blocks_stay_balanced_with_skewed_keys(spark):
    ratings = skewed_ratings(spark).selectExpr("*", "rating AS value", "0 AS fold")
    layout = Layout(n_blocks=16, n_partitions=4, piece_rows=24_000 / 16 / 4)
    split_users = (
        ratings.groupBy("user_id")
        .agg(layout.n_pieces().alias("n_pieces"))
        .where("n_pieces > 1")
    )
    assignments = layout.deal(ratings, split_users).select("block", "n").toPandas()
    assert assignments.n.sum() == 24_000
    assert assignments.block.value_counts().max() < 1.5 * 24_000 / 16


@pytest.mark.parametrize("offsets", [False, True])
@pytest.mark.parametrize("mean", [-3.5, -0.2, 0, 3.5])
def test_initial_vectors_approximately_predict_global_mean(mean, offsets):
    mean_item_vector = init_item_vectors(
        np.arange(9_999), 25, mean, SEED, offsets
    ).mean(axis=0)
    assert mean_item_vector @ updates.init_user_vector(
        25, mean, offsets
    ) == pytest.approx(mean, abs=0.02)
    assert (abs(mean_item_vector[1:]).max() > 0.5) == (offsets and abs(mean) < 1)


@pytest.mark.parametrize("change", [{"rank": 0}, {"learning_rate": 0}, {"item_l1": -1}])
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        FactorSettings(**change)
