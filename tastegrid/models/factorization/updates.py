"""Numerical routines for one training pass, on matrices with one row per user or movie."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from tastegrid.models.factorization import in_step
from tastegrid.models.factorization.settings import TrialIteration

CELLS_AT_ONCE = 8_192
# This many design matrix entries stay in the CPU cache until they are multiplied.
ENTRIES_AT_ONCE = 2**15
# Users' equations are buffered until they hold this many coefficients, then solved as one batch.
COEFFICIENTS_AT_ONCE = 2**17
# With at least this many systems, vectorized elimination beats one LAPACK call per system.
MIN_SYSTEMS_IN_STEP = 96
# With at most this many cells, the overhead of a BLAS call per key exceeds its arithmetic.
FEW_CELLS = 2
# At this rank and above, gathering whole vectors beats gathering them coordinate by coordinate.
MIN_RANK_GATHERED_WHOLE = 10
# A coordinate may stay at 0 if its gradient exceeds the L1 penalty by no more than this fraction of
# the user's largest moment. A fit that does not converge within the step limit raises an error.
L1_TOLERANCE = 1e-9
MAX_STEPS_PER_COORDINATE = 100
# The dual form divides by the ridge term. Below this value, it is too imprecise for L1_TOLERANCE.
MIN_DUAL_RIDGE = 1e-3

# The expected norm of the random component of a movie's initial vector.
START_LENGTH = 0.3
# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class PaddedBatch(NamedTuple):
    """A contiguous range of users or movies, each with a row of cells padded to the same length.

    Partner indices start at 1. Padding cells have partner 0, whose vector is all zeros.
    """

    keys: slice
    partner: np.ndarray
    fold: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    def weights(self, held_out_fold: int) -> np.ndarray:
        """Return the training row count of each cell."""
        return (self.n * (self.fold != held_out_fold)).astype(np.float32)


class UserBatch(NamedTuple):
    """A batch of users, each with a padded row of training cells and a training row count.

    ``roots`` holds the square root of each cell's row count, or ``None`` if no count exceeds 1.
    """

    keys: np.ndarray
    partner: np.ndarray
    mean: np.ndarray
    roots: np.ndarray | None
    n_rows: np.ndarray


def build_padded_batches(
    key_indices: np.ndarray, *fields: np.ndarray, n_keys: int = 0
) -> Iterator[PaddedBatch]:
    """Group cells by key into padded batches, so keys of similar size share one matrix product.

    Keys must be indexed from 0 in ascending order of size. Some of the ``n_keys`` may have no cells.
    """
    order = np.argsort(key_indices, kind="stable")
    sizes = np.bincount(key_indices, minlength=n_keys)
    buckets = list(_bucket_by_size(sizes))
    starts = np.cumsum(sizes) - sizes
    windows = [
        _sliding_windows(field, order, longest=buckets[-1][1]) for field in fields
    ]
    for keys, length in buckets:
        yield PaddedBatch(keys, *_pad_rows(windows, starts[keys], sizes[keys], length))


def raters(users: Sequence[PaddedBatch], held_out_fold: int) -> list[UserBatch]:
    """Rebatch users by training cell count, so that fits do not process held-out cells."""
    is_train = _concat_field(users, "fold") != held_out_fold
    if is_train.all():
        return [
            _build_user_batch(np.r_[batch.keys], batch.partner, batch.mean, batch.n)
            for batch in users
        ]
    partner, mean, n = (_concat_field(users, name) for name in ("partner", "mean", "n"))
    is_train &= partner != 0
    n_keys, lengths = zip(*(batch.partner.shape for batch in users))
    lengths = np.repeat(lengths, n_keys)
    size_dtype = np.min_scalar_type(lengths[-1])
    sizes = np.add.reduceat(is_train, np.cumsum(lengths) - lengths, dtype=size_dtype)
    order, sizes = np.argsort(sizes, kind="stable"), sizes.astype(int)
    train_indices = np.flatnonzero(is_train)
    starts = np.cumsum(sizes) - sizes
    fields = (partner, mean, n) if n.max() > 1 else (partner, mean)
    windows = [
        _sliding_windows(field, train_indices, longest=lengths[-1]) for field in fields
    ]
    batches = []
    for keys in (order[bucket] for bucket, _ in _bucket_by_size(sizes[order])):
        cells = _pad_rows(windows, starts[keys], sizes[keys], max(sizes[keys[-1]], 1))
        batches.append(_build_user_batch(keys, *cells))
    return batches


def _build_user_batch(
    keys: np.ndarray, partner: np.ndarray, mean: np.ndarray, n: np.ndarray | None = None
) -> UserBatch:
    """Build a batch trimmed to its last, longest row. ``n`` defaults to one row per cell."""
    length = max(np.count_nonzero(partner[-1]), 1)
    n = (partner != 0 if n is None else n)[:, :length]
    sqrt_weights = np.sqrt(n, dtype=float) if n.max() > 1 else None
    return UserBatch(
        keys, partner[:, :length], mean[:, :length], sqrt_weights, n @ np.ones(length)
    )


def _bucket_by_size(sizes: np.ndarray) -> Iterator[tuple[slice, int]]:
    """Bucket keys of ascending size by padded length: 1, 2, 3, 4, 6, 8, 12 and so on."""
    start = 0
    while start < len(sizes):
        size = max(int(sizes[start]), 1)
        alignment = 2 ** max(size.bit_length() - 2, 0)
        length = (size + alignment - 1) // alignment * alignment
        end = int(sizes.searchsorted(length, "right"))
        keys = slice(start, min(end, start + max(CELLS_AT_ONCE // length, 1)))
        yield keys, length
        start = keys.stop


def _sliding_windows(field: np.ndarray, cells: np.ndarray, longest: int) -> np.ndarray:
    """Return a zero-padded sliding window view over the selected cells' values of a field."""
    padded = np.zeros(len(cells) + longest, field.dtype)
    field.take(cells, out=padded[: len(cells)], mode="clip")
    return np.lib.stride_tricks.sliding_window_view(padded, longest)


def _pad_rows(
    windows: Sequence[np.ndarray], starts: np.ndarray, sizes: np.ndarray, length: int
) -> list[np.ndarray]:
    """Extract one zero-padded row per key from each field's ``_sliding_windows``."""
    fields = [view[starts, :length] for view in windows]
    if sizes[0] == length:
        return fields
    is_filled = np.arange(length) < sizes[:, None]
    return [field * is_filled for field in fields]


def _concat_field(batches: Sequence[PaddedBatch], field: str) -> np.ndarray:
    return np.concatenate([getattr(batch, field).reshape(-1) for batch in batches])


def init_item_vectors(
    ids: np.ndarray, rank: int, mean: float, seed: int, learn_offsets: bool = False
) -> np.ndarray:
    """Return random movie vectors that predict roughly the mean with ``init_user_vector``.

    The vectors are deterministic given id and seed. For ratings, the first coordinate is roughly
    constant on both sides, and so learns the user and movie offsets. Residuals have no mean to put
    there, so ``learn_offsets`` starts the users' first coordinate and the movies' second at 1.
    """
    increment, *multipliers = map(np.uint64, SPLITMIX)
    streams = np.random.SeedSequence(abs(seed)).generate_state(rank, np.uint64)
    bits = ids.astype(np.uint64)[:, None] * increment + streams
    for shift, multiplier in zip((30, 27), multipliers):
        bits = (bits ^ (bits >> np.uint64(shift))) * multiplier
    vectors = (bits / 2.0**63 - 1) * START_LENGTH * np.sqrt(3 / rank)
    if user_scale := init_user_vector(rank, mean, learn_offsets)[0]:
        vectors[:, 0] += mean / user_scale
    if learn_offsets:
        vectors[:, 1] += np.sqrt(max(1 - abs(mean), 0))
    return vectors


def init_user_vector(rank: int, mean: float, learn_offsets: bool = False) -> np.ndarray:
    """Return the initial vector used for every user."""
    return np.sqrt(max(abs(mean), float(learn_offsets))) * np.eye(1, rank)[0]


def build_design_rows(items: np.ndarray) -> np.ndarray:
    """Return float64 movie vectors by partner index, with a spare column for the target value."""
    rows = np.zeros(np.add(items.shape, 1))
    rows[1:, :-1] = items
    return rows


def build_normal_equations(users: UserBatch, items: np.ndarray) -> np.ndarray:
    """Stack each user's Gram matrix on top of ``X.T @ y``, given ``build_design_rows`` output."""
    (n_users, length), width = users.partner.shape, items.shape[1]
    equations = np.empty((n_users, width, width - 1))
    chunk_size = max(ENTRIES_AT_ONCE // (length * width), 1)
    for start in range(0, n_users, chunk_size):
        chunk = slice(start, start + chunk_size)
        augmented = items.take(users.partner[chunk], axis=0, mode="clip")
        augmented[..., -1] = users.mean[chunk]
        if users.roots is not None:
            augmented *= users.roots[chunk, :, None]
        np.matmul(augmented.swapaxes(1, 2), augmented[..., :-1], out=equations[chunk])
    return equations


def gram_matrix(design: np.ndarray) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` of each design matrix."""
    return design.swapaxes(1, 2) @ design


def fit_users(
    users: Sequence[PaddedBatch] | Sequence[UserBatch],
    items: np.ndarray,
    iteration: TrialIteration,
    out: np.ndarray,
) -> None:
    """Fill ``out`` with the ``solve_user_vectors`` solution for a block of unsplit users.

    Trials that hold out the same fold can call ``raters`` once and pass the result as ``users``.
    """
    if isinstance(users[0], PaddedBatch):
        users = raters(users, iteration.held_out_fold)
    settings = iteration.settings
    needs_fallback = np.zeros(len(out), bool)
    for keys, n_rows, problem in _iter_user_systems(users, items, iteration):
        if not settings.user_l1:
            out[_as_slice_if_contiguous(keys)] = problem.best().T
        elif problem.ridge.min() < MIN_DUAL_RIDGE:
            needs_fallback[keys] = True
        else:
            vectors, unconverged = in_step.solve_lasso(
                problem, settings.user_l1 * n_rows
            )
            out[_as_slice_if_contiguous(keys)], needs_fallback[keys[unconverged]] = (
                vectors,
                True,
            )
    if needs_fallback.any():
        remaining = (
            _filter_users(batch, mask)
            for batch in users
            if (mask := needs_fallback[batch.keys]).any()
        )
        for keys, n_rows, equations in _batch_normal_equations(remaining, items):
            out[keys] = solve_user_vectors(
                equations[:, :-1], equations[:, -1], n_rows, iteration
            )


def _iter_user_systems(
    users: Sequence[UserBatch], items: np.ndarray, iteration: TrialIteration
) -> Iterator[
    tuple[np.ndarray, np.ndarray, in_step.DesignMatrices | in_step.NormalEquations]
]:
    """Yield keys, row counts and linear systems, in primal or dual form, whichever is smaller."""
    rank = iteration.settings.rank
    gather = _make_gather_fn(items[:, :-1], iteration)
    for keys, partner, mean, sqrt_weights, n_rows in users:
        if partner.shape[1] < rank:
            design = gather(partner.T)
            values = mean.T.astype(float, "C")
            if sqrt_weights is not None:
                design = design * sqrt_weights.T
                values = values * sqrt_weights.T
            ridge, prior_term = _regularization_terms(n_rows, iteration)
            yield keys, n_rows, in_step.DesignMatrices(
                design, values, ridge, prior_term[:1].repeat(len(keys))
            )
    primal_batches = (batch for batch in users if batch.partner.shape[1] >= rank)
    for keys, n_rows, equations in _batch_normal_equations(primal_batches, items):
        systems, (ridge, prior_term) = equations.transpose(
            1, 2, 0
        ).copy(), _regularization_terms(n_rows, iteration)
        systems[-1, 0] += prior_term[0]
        yield keys, n_rows, in_step.NormalEquations(systems, ridge)


def _make_gather_fn(
    vectors: np.ndarray, iteration: TrialIteration
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping (cell, user) partner indices to (coordinate, cell, user) vectors.

    High-rank vectors stay contiguous in memory, unless the L1 sign search will mask them by
    coordinate.
    """
    if iteration.settings.user_l1 or iteration.settings.rank < MIN_RANK_GATHERED_WHOLE:
        return partial(vectors.T.copy().take, axis=1, mode="clip")
    rows = vectors.copy()
    return lambda partner: rows.take(partner, axis=0, mode="clip").transpose(2, 0, 1)


def _batch_normal_equations(
    users: Iterable[UserBatch], items: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield keys, row counts and normal equations in batches large enough to solve together."""
    buffered = []
    for batch in users:
        buffered.append(
            (batch.keys, batch.n_rows, build_normal_equations(batch, items))
        )
        if sum(equations.size for _, _, equations in buffered) >= COEFFICIENTS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffered)))
            buffered = []
    if buffered:
        yield tuple(map(np.concatenate, zip(*buffered)))


def _filter_users(users: UserBatch, mask: np.ndarray) -> UserBatch:
    return UserBatch(*(None if field is None else field[mask] for field in users))


def _as_slice_if_contiguous(keys: np.ndarray) -> slice | np.ndarray:
    """Convert consecutive keys to a slice, which is much faster to assign to."""
    is_contiguous = keys[-1] - keys[0] == len(keys) - 1 and (np.diff(keys) == 1).all()
    return slice(keys[0], keys[-1] + 1) if is_contiguous else keys


def solve_user_vectors(
    curvature: np.ndarray,
    moments: np.ndarray,
    n_rows: np.ndarray,
    iteration: TrialIteration,
) -> np.ndarray:
    """Solve for the user vectors with the movie vectors held fixed.

    ``curvature`` holds each user's Gram matrix, or a design matrix with fewer rows than columns.
    Besides the penalties, a proximal term keeps each user as close to the initial vector as
    gradient descent would have by this pass.
    """
    settings = iteration.settings
    n_rows = n_rows[:, None, None]
    ridge, prior_term = _regularization_terms(n_rows, iteration)
    target = (moments + prior_term)[..., None]
    if not settings.user_l1:
        return _solve_ridge(curvature, ridge, target)[..., 0]
    return _solve_sparse(curvature, ridge, target, settings.user_l1 * n_rows)[..., 0]


def _regularization_terms(
    n_rows: np.ndarray, iteration: TrialIteration
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 and proximal contributions to each user's diagonal and to the moments."""
    settings = iteration.settings
    proximal_weight = 1 / (settings.learning_rate * iteration.pass_no)
    initial_vector = init_user_vector(
        settings.rank, iteration.mean, iteration.learns_offsets
    )
    return (
        np.maximum(settings.user_l2 * n_rows + proximal_weight, 1e-9),
        proximal_weight * initial_vector,
    )


def _solve_sparse(
    curvature: np.ndarray, ridge: np.ndarray, target: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve the L1-penalized problem by active-set feature-sign search (Lee et al., 2007).

    With the signs fixed, the problem reduces to ridge equations. Each vector moves towards their
    solution until a coordinate reaches 0 and leaves the active set. After a full step, coordinates
    whose gradient exceeds the penalty enter the set. If there are none, the vector is optimal.
    """
    if _is_dual(curvature) and ridge.min() < MIN_DUAL_RIDGE:
        curvature = gram_matrix(curvature)
    solution = np.empty_like(target)
    pending = np.arange(len(target))
    # The first coordinate carries the mean rating, so the search starts by fitting it alone.
    first_basis = np.eye(target.shape[1], 1)
    first_diagonal = _gram_matvec(curvature, first_basis)[:, :1] + ridge
    vectors = (
        first_basis * (target - np.clip(target, -penalty, penalty)) / first_diagonal
    )
    signs = np.sign(vectors)
    took_full_step = np.ones(ridge.shape, bool)
    threshold = penalty + L1_TOLERANCE * np.abs(target).max(axis=1, keepdims=True)
    for _ in range(MAX_STEPS_PER_COORDINATE * len(first_basis)):
        neg_gradients = target - _gram_matvec(curvature, vectors)
        is_entering = (
            took_full_step & (signs == 0) & (np.abs(neg_gradients) > threshold)
        )
        signs = np.where(is_entering, np.sign(neg_gradients), signs)
        is_unconverged = (is_entering | ~took_full_step).any(axis=(1, 2))
        solution[pending] = vectors
        if not is_unconverged.any():
            return solution
        if not is_unconverged.all():
            state = (
                pending,
                curvature,
                ridge,
                target,
                penalty,
                threshold,
                vectors,
                signs,
            )
            pending, curvature, ridge, target, penalty, threshold, vectors, signs = (
                values[is_unconverged] for values in state
            )

        candidate = _solve_active(
            curvature, ridge, target - penalty * signs, signs != 0
        )
        crosses_zero = signs * candidate < 0
        step_limits = np.divide(
            vectors,
            vectors - candidate,
            out=np.ones_like(candidate),
            where=crosses_zero,
        )
        step = step_limits.min(axis=1, keepdims=True)
        signs[crosses_zero & (step_limits == step)] = 0
        vectors = signs * np.maximum(
            signs * ((1 - step) * vectors + step * candidate), 0
        )
        took_full_step = ~crosses_zero.any(axis=1, keepdims=True)
    raise RuntimeError(f"The L1 fit of {len(pending)} users did not settle.")


def _solve_active(
    curvature: np.ndarray, ridge: np.ndarray, target: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Solve the ridge equations on the active set, with inactive coordinates fixed at 0."""
    if _is_dual(curvature):
        return _solve_ridge(
            curvature * is_active.swapaxes(1, 2), ridge, is_active * target
        )
    # With each user's active coordinates sorted first, only the leading submatrix is needed.
    users = np.arange(len(target))[:, None]
    solution = np.zeros_like(target)
    coords = np.argsort(~is_active[..., 0], axis=1, kind="stable")[
        :, : is_active.sum(axis=1).max()
    ]
    submatrix = curvature[users[..., None], coords[..., None], coords[:, None]]
    indices = (users, coords)
    submatrix *= is_active[indices] & is_active[indices].swapaxes(1, 2)
    solution[indices] = _solve_ridge(
        submatrix, ridge, is_active[indices] * target[indices]
    )
    return solution


def _solve_ridge(
    curvature: np.ndarray, ridge: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve the ridge equations, using the smaller dual form for users with few cells."""
    if _is_dual(curvature):
        dual = _solve_ridge(
            curvature @ curvature.swapaxes(1, 2).copy(), ridge, curvature @ target
        )
        return (target - _linear_combination(curvature, dual)) / ridge
    if curvature.shape[1] == 1:
        return target / (curvature + ridge)
    if len(curvature) >= MIN_SYSTEMS_IN_STEP:
        size = curvature.shape[1]
        systems = np.empty((size + 1, size, len(curvature)))
        systems[:-1], systems[-1] = curvature.transpose(1, 2, 0), target[..., 0].T
        return in_step.solve_ridge_ldl(systems, ridge[:, 0, 0]).T.copy()[..., None]
    system = curvature.copy()
    np.einsum("uii->ui", system)[:] += ridge[:, 0]
    return np.linalg.solve(system, target)


def _linear_combination(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if design.shape[1] > FEW_CELLS:
        return (weights.swapaxes(1, 2) @ design).swapaxes(1, 2)
    return np.einsum("uc,ucr->ur", weights[..., 0], design)[..., None]


def _gram_matvec(curvature: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    product = curvature @ vectors
    return _linear_combination(curvature, product) if _is_dual(curvature) else product


def _is_dual(curvature: np.ndarray) -> bool:
    return curvature.shape[1] < curvature.shape[2]


def add_curvatures(users: np.ndarray) -> None:
    """Fill the two columns after each user vector with a rating's contribution to movie curvatures.

    The first coordinate carries the mean rating and has much higher curvature than the others, so
    it gets its own column. The others share their summed curvature, which prevents overshooting
    when all are updated at once.
    """
    users[:, -2] = users[:, 0] ** 2
    users[:, -1] = np.einsum("ij,ij->i", users[:, 1:-2], users[:, 1:-2])


def compute_residuals(
    items: PaddedBatch, item_vectors: np.ndarray, user_vectors: np.ndarray
) -> np.ndarray:
    """Return each cell's value minus the prediction from its movie and user vectors."""
    return items.mean - (user_vectors[..., :-2] @ item_vectors[..., None])[..., 0]


def compute_gradient_sums(
    weights: np.ndarray,
    residuals: np.ndarray,
    user_vectors: np.ndarray,
    out: np.ndarray,
) -> None:
    """Write per-movie negative gradient and curvature sums to ``out``. Call ``add_curvatures`` first."""
    np.matmul(
        (weights * residuals)[:, None], user_vectors[..., :-2], out=out[:, None, :-2]
    )
    np.matmul(weights[:, None], user_vectors[..., -2:], out=out[:, None, -2:])


def update_item_vectors(
    vectors: np.ndarray, sums: np.ndarray, n_rows: np.ndarray, iteration: TrialIteration
) -> np.ndarray:
    """Take a proximal gradient step, given ``compute_gradient_sums`` aggregated over all blocks.

    The step minimizes a quadratic model of the error, plus the penalties, plus a proximal term
    around the current vector, weighted by the inverse of the learning rate.
    """
    settings = iteration.settings
    n_rows = n_rows[:, None]
    curvature = (sums[:, -2:] + 1 / settings.learning_rate).repeat(
        (1, settings.rank - 1), axis=1
    )
    target = curvature * vectors + sums[:, :-2]
    target -= np.clip(target, -settings.item_l1 * n_rows, settings.item_l1 * n_rows)
    return target / (curvature + settings.item_l2 * n_rows)


def sum_squared_errors(
    cells: PaddedBatch, residuals: np.ndarray, mask: np.ndarray
) -> tuple[int, float]:
    """Return the row count and sum of squared errors of the cells selected by ``mask``."""
    n_rows = cells.n * mask
    squared_errors = n_rows * residuals * residuals
    if n_rows.max() > 1:
        squared_errors += cells.scatter * mask
    return n_rows.sum(), squared_errors.sum(dtype=float)
