"""Tests that batched L1 user fits are optimal and rarely need the slower fallback solver."""

import numpy as np
import pytest

from tastegrid.models.factorization import FactorSettings, in_step, updates
from tastegrid.models.factorization.settings import TrialIteration

N_USERS, HELD_OUT = 1_800, 2


def block(rank, max_repeats):
    """Return batches of light and heavy users, item design rows, and per-user normal equations."""
    rng = np.random.default_rng(5)
    user_ids = np.repeat(
        np.arange(N_USERS), np.repeat([1, 2, 3, 7, 20, 40], N_USERS // 6)
    )
    item_factors = rng.normal(0, 0.5, (50, rank)) + 1.8 * np.eye(1, rank)
    fields = [
        rng.integers(1, upper + 1, len(user_ids)) for upper in (50, 5, max_repeats, 5)
    ]
    item_index, fold, n, mean = fields
    weights = n * (fold != HELD_OUT)
    q = item_factors[item_index - 1]
    grams = np.zeros((N_USERS, rank, rank))
    moments = np.zeros((N_USERS, rank))
    np.add.at(grams, user_ids, np.einsum("c,ci,cj->cij", weights, q, q))
    np.add.at(moments, user_ids, (weights * mean)[:, None] * q)
    batches = list(updates.build_padded_batches(user_ids, *fields, 0 * mean))
    return (
        batches,
        updates.build_design_rows(item_factors),
        (grams, moments, np.bincount(user_ids, weights)),
    )


@pytest.mark.parametrize("most_repeats", [1, 3])
@pytest.mark.parametrize("rank", [1, 5, 20])
def test_few_users_need_fallback_solver(monkeypatch, rank, most_repeats):
    batches, design_rows, equations = block(rank, most_repeats)
    iteration = TrialIteration(
        FactorSettings(rank, user_l1=0.1, user_l2=0.01), HELD_OUT, 3.5, 12
    )
    expected = updates.solve_user_vectors(*equations, iteration)
    fallback_counts = []
    solve_sparse = updates._solve_sparse
    monkeypatch.setattr(
        updates,
        "_solve_sparse",
        lambda *args: fallback_counts.append(len(args[0])) or solve_sparse(*args),
    )
    actual = np.full((N_USERS, rank), np.nan)
    updates.fit_users(batches, design_rows, iteration, actual)
    np.testing.assert_allclose(actual, expected, atol=1e-10)
    assert (
        np.array_equal(actual == 0, expected == 0)
        and sum(fallback_counts) < N_USERS / 10
    )


@pytest.mark.parametrize(
    "n_jumps, user_l2, rate", [(0, 0.01, 0.1), (1, 0.01, 0.1), (12, 0, 1e4)]
)
def test_unconverged_users_use_fallback_solver(monkeypatch, n_jumps, user_l2, rate):
    monkeypatch.setattr(in_step, "MAX_JUMPS", n_jumps)
    batches, design_rows, equations = block(5, 2)
    iteration = TrialIteration(
        FactorSettings(5, 0.05, user_l2, learning_rate=rate), HELD_OUT, 3.5, 12
    )
    actual = np.full((N_USERS, 5), np.nan)
    updates.fit_users(batches, design_rows, iteration, actual)
    np.testing.assert_allclose(
        actual, updates.solve_user_vectors(*equations, iteration), atol=1e-8
    )


def test_user_fit_excludes_held_out_ratings():
    batches, _, (_, _, n_rows) = block(3, 1)
    train_batches = updates.raters(batches, HELD_OUT)
    assert sorted(np.concatenate([batch.keys for batch in train_batches])) == list(
        range(N_USERS)
    )
    for batch in train_batches:
        assert np.array_equal(
            np.count_nonzero(batch.partner, axis=1), n_rows[batch.keys]
        )
        assert np.array_equal(batch.n_rows, n_rows[batch.keys])
