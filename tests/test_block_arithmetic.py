"""Test batched factor updates within a rating block against a per-user linear solve."""

import numpy as np
import pytest

from tastegrid.models.factorization import FactorSettings, updates
from tastegrid.models.factorization.settings import TrialIteration


@pytest.mark.parametrize("rank", [1, 5, 25])
def test_fit_users_matches_reference_without_per_user_solve(monkeypatch, rank):
    rng = np.random.default_rng(3)
    iteration = TrialIteration(FactorSettings(rank), 2, 3.5, 4)
    users = np.repeat(np.arange(900), np.repeat([1, 2, 3, 7, 20, 40], 150))
    item_factors = rng.normal(0, 0.5, (50, rank))
    item_idx, fold, n, mean = (
        rng.integers(1, high + 1, len(users)) for high in (50, 3, 2, 5)
    )
    prior_weight, expected = 1 / (0.1 * 4), []
    for user in range(900):
        mask = (users == user) & (fold != 2)
        q = item_factors[item_idx[mask].repeat(n[mask]) - 1]
        values = mean[mask].repeat(n[mask])
        normal_matrix = q.T @ q + (0.1 * len(q) + prior_weight) * np.eye(rank)
        expected.append(
            np.linalg.solve(
                normal_matrix, q.T @ values + prior_weight * 3.5**0.5 * np.eye(rank)[0]
            )
        )

    monkeypatch.delattr(np.linalg, "solve")
    batches = list(
        updates.build_padded_batches(users, item_idx, fold, n, mean, 0 * mean)
    )
    actual = np.empty((900, rank))
    updates.fit_users(
        batches, updates.build_design_rows(item_factors), iteration, actual
    )
    np.testing.assert_allclose(actual, expected, atol=1e-10)
