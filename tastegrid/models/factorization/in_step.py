"""Batched solvers for small per-user linear systems. The last axis of every array indexes users.

Most users have so few ratings that the overhead of a per-user BLAS call far exceeds its arithmetic.
This layout vectorizes each step across thousands of users instead.
"""

from typing import NamedTuple

import numpy as np

# The active-set search stops after MAX_JUMPS iterations, or once at most FEW_USERS remain
# unconverged and another iteration is not worth the call overhead.
MAX_JUMPS, FEW_USERS = 12, 8
# While at least this fraction is unconverged, re-solving the rest is cheaper than filtering it out.
KEEP_ALL_FROM = 0.75
# Minimum cells per user at which the Gram matrix of full movie vectors is worth a BLAS call.
MANY_CELLS = 8


class DesignMatrices(NamedTuple):
    """Design matrices and target values for users with fewer cells than latent factors.

    ``movies`` has shape (rank, cells, users). The systems are solved in dual form, with one unknown
    per cell. ``anchor`` is the term that regularizing towards the initial vector adds to the first
    entry of the right-hand side.
    """

    movies: np.ndarray
    values: np.ndarray
    ridge: np.ndarray
    anchor: np.ndarray

    def best(self) -> np.ndarray:
        """Return the ridge solutions: the shrunk prior plus a weighted sum of movie vectors."""
        prior = self.anchor / self.ridge
        vectors = self._mixed(self.movies, self.values - prior * self.movies[0])
        vectors[0] += prior
        return vectors

    def outline(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first column and the right-hand side of the normal equations."""
        rhs = np.einsum("rcu,cu->ru", self.movies, self.values)
        rhs[0] += self.anchor
        return np.einsum("rcu,cu->ru", self.movies, self.movies[0]), rhs

    def with_signs(
        self, signs: np.ndarray, penalty: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the solutions for a fixed sign pattern and their residual correlations."""
        vectors = signs.astype(float)
        is_active = np.abs(vectors)
        vectors *= -penalty / self.ridge
        vectors[0] += is_active[0] * self.anchor / self.ridge
        residuals = self.values - np.einsum("rcu,ru->cu", self.movies, vectors)
        correlations = self._mixed(self.movies * is_active[:, None], residuals)
        vectors += np.multiply(is_active, correlations, out=is_active)
        correlations *= self.ridge
        correlations[0] += self.anchor
        return vectors, correlations

    def _mixed(self, active: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        systems = np.empty((len(residuals) + 1, *residuals.shape))
        systems[-1] = residuals
        row_indices = range(len(residuals))
        if len(residuals) >= MANY_CELLS and active.strides[0] == active.itemsize:
            # Omit the first row so NumPy avoids its slower routine for symmetric products.
            systems[1:-1] = (active[:, 1:].T @ active.transpose(2, 0, 1)).transpose(
                1, 2, 0
            )
            row_indices = row_indices[:1]
        for i in row_indices:
            np.einsum(
                "rcu,ru->cu", active[:, : i + 1], active[:, i], out=systems[i, : i + 1]
            )
        return np.einsum(
            "rcu,cu->ru", self.movies, solve_ridge_ldl(systems, self.ridge)
        )


class NormalEquations(NamedTuple):
    """Per-user normal equations: the Gram matrix with the right-hand side as an extra last row."""

    systems: np.ndarray
    ridge: np.ndarray

    def best(self) -> np.ndarray:
        """Return the ridge solutions, overwriting ``systems`` in place."""
        return solve_ridge_ldl(self.systems, self.ridge)

    def outline(self) -> tuple[np.ndarray, np.ndarray]:
        """See ``DesignMatrices.outline``."""
        return self.systems[0], self.systems[-1]

    def with_signs(
        self, signs: np.ndarray, penalty: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """See ``DesignMatrices.with_signs``."""
        (rank, n_users), rhs = signs.shape, self.systems[-1]
        # Sort each user's active coordinates first, so only the leading submatrix is needed.
        order = np.argsort(signs == 0, axis=0, kind="stable")[
            : (signs != 0).sum(axis=0).max()
        ]
        flat_idx = order * n_users + np.arange(n_users)
        is_active = (signs.take(flat_idx) != 0).astype(float)
        subsystems = np.empty((len(order) + 1, *order.shape))
        self.systems.take(
            order[:, None] * (rank * n_users) + flat_idx,
            out=subsystems[:-1],
            mode="clip",
        )
        subsystems[:-1] *= is_active[:, None]
        subsystems[-1] = (rhs - penalty * signs).take(flat_idx)
        subsystems *= is_active
        vectors = np.zeros_like(rhs)
        vectors.put(flat_idx, solve_ridge_ldl(subsystems, self.ridge))
        return vectors, rhs - np.einsum("rcu,cu->ru", self.systems[:-1], vectors)


def solve_lasso(
    users: DesignMatrices | NormalEquations, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A row per user with the best vector under an L1 penalty, and the rows that did not settle.

    Each vector jumps to the solution for the signs that its slopes call for (Hintermueller, Ito and
    Kunisch, 2002). Signs that call for themselves are the conditions of the minimum. A few jumps
    get nearly all users there, but they can go in circles, so the rest need a slower, sure search.
    """
    # The first coordinate captures the mean rating, so initialize by fitting it alone.
    first_column, rhs = users.outline()
    solution = rhs - np.clip(rhs, -penalty, penalty)
    solution[0] /= first_column[0] + users.ridge
    solution[1:] *= 0
    correlations, signs = rhs - solution[0] * first_column, np.zeros(
        solution.shape, np.int8
    )
    signs[0], pending = np.sign(solution[0]), np.arange(len(penalty))
    for iteration in range(MAX_JUMPS + 1):
        new_signs = (correlations > penalty).view(np.int8) - (
            correlations < -penalty
        ).view(np.int8)
        unconverged = np.flatnonzero((new_signs != signs).any(axis=0))
        if len(unconverged) <= FEW_USERS or iteration == MAX_JUMPS:
            break
        # Zero a coordinate before letting it change sign, which prevents most cycling.
        signs = new_signs * (new_signs != -signs)
        if not iteration or len(unconverged) < KEEP_ALL_FROM * len(pending):
            pending, penalty, signs, *fields = (
                array.take(unconverged, axis=-1, mode="clip")
                for array in (pending, penalty, signs, *users)
            )
            users = users._make(fields)
        vectors, correlations = users.with_signs(signs, penalty)
        # Adding 0 normalizes the -0.0 left by masking a negative correlation.
        solution[:, pending] = np.add(vectors, 0, out=vectors)
    return solution.T, pending[unconverged]


def solve_ridge_ldl(systems: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve ridge systems in place using LDL (square-root-free Cholesky) decomposition.

    Each system is stored as a lower triangle with its right-hand side as the last row.
    """
    inv_pivots = np.empty(systems.shape[1:])
    for i in range(len(inv_pivots)):
        column = systems[i:, i]
        if i:
            factored = systems[i:, :i]
            column -= np.einsum("iku,ku->iu", factored, factored[0] * inv_pivots[:i])
        np.reciprocal(column[0] + ridge, out=inv_pivots[i])
    solution = systems[-1]
    for i in reversed(range(len(inv_pivots))):
        row, preceding_rows = solution[i], solution[:i]
        row *= inv_pivots[i]
        if i:
            preceding_rows -= systems[i, :i] * row
    return solution
