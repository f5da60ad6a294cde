"""Task functions that the solver runs on one block of ratings or on a subset of the shared vectors.

Vectors are shared if several blocks need them: those of all movies, and of the few users split
across blocks. A ``SHARED`` row holds a key's training row counts ``n`` and its vectors,
concatenated across trials. Blocks return ``SUMS`` rows: a movie's ``gradient``, or the ``totals``
of a split user or of the errors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.models.factorization import updates
from tastegrid.models.factorization.packing import Cells, unpack
from tastegrid.models.factorization.settings import TrialIteration

KEY = {"side": pa.string(), "key_id": pa.int64()}
SHARED = pa.schema(KEY | {"n": pa.list_(pa.int64()), "factors": pa.list_(pa.float32())})
SUMS = pa.schema(
    KEY | {"gradient": pa.list_(pa.float32()), "totals": pa.list_(pa.float64())}
)
MOVED = SHARED.append(SUMS.field("totals"))
NEEDS = pa.schema({"block": pa.int32()} | KEY)
SUMMED = {"item": "gradient", "user": "totals", "errors": "totals"}
# A task aggregates its buffered sums when they reach twice this size, and flushes the result if it
# still exceeds this size. That only happens with more movies than fit in a broadcast.
MAX_HELD_BYTES = 3 * 2**24
# Smaller sums are aggregated after this many batches, so the buffer does not grow with each block.
MAX_HELD_BATCHES = 16
# NumPy gathers rows of 32 bytes almost twice as fast as slightly shorter ones.
MIN_USER_COLUMNS = 8


class FoldData:
    """Cached block data shared by all trials that hold out the same fold."""

    def __init__(self, cells: Cells, held_out_fold: int):
        self._cells, self.held_out = cells, held_out_fold

    @cached_property
    def raters(self) -> list[updates.UserBatch]:
        """Batches of users with their training cells."""
        return updates.raters(self._cells.by_user, self.held_out)

    @cached_property
    def n_rows(self) -> np.ndarray:
        """The training row count of each user."""
        n_rows = np.empty(len(self._cells.user_ids), np.int64)
        for batch in self.raters:
            n_rows[batch.keys] = batch.n_rows
        return n_rows

    @cached_property
    def weights(self) -> list[np.ndarray]:
        """The training row count of each cell, with one array per movie batch."""
        return [batch.weights(self.held_out) for batch in self._cells.by_item]


class Block:
    """A block's cells, with the shared vectors that they reference."""

    def __init__(self, cells: Cells, shared: pa.Table):
        self.cells = cells
        self.items = _lookup_shared_rows(shared, "item", cells.item_ids)
        self.split_users = (
            _lookup_shared_rows(shared, "user", cells.user_ids)
            if cells.is_split
            else None
        )

    def vectors(
        self, turns: Sequence[TrialIteration]
    ) -> Iterator[tuple[int, FoldData, np.ndarray, np.ndarray]]:
        """Yield each trial's index, fold data, user vectors and movie vectors, grouped by fold.

        User vectors are ordered by partner index and have at least two spare trailing columns.
        """
        split_user_vectors = (
            _split_vectors_by_trial(self.split_users, turns)
            if self.cells.is_split
            else None
        )
        item_vectors = _split_vectors_by_trial(self.items, turns)
        by_fold = sorted(
            (iteration.held_out_fold, trial) for trial, iteration in enumerate(turns)
        )
        for held_out_fold, trials in groupby(by_fold, itemgetter(0)):
            fold = FoldData(self.cells, held_out_fold)
            for _, trial in trials:
                rank = turns[trial].settings.rank
                items = np.ascontiguousarray(item_vectors[trial])
                shape = len(self.cells.user_ids) + 1, max(rank + 2, MIN_USER_COLUMNS)
                users = np.empty(shape, np.float32)
                users[0] = 0
                if self.cells.is_split:
                    users[1:, :rank] = split_user_vectors[trial]
                else:
                    design_rows = updates.build_design_rows(items)
                    updates.fit_users(
                        fold.raters, design_rows, turns[trial], out=users[1:, :rank]
                    )
                yield trial, fold, users, items

    def fitted(self, trial: int, fold: FoldData) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the users (by partner index) and movies with training rows in a trial."""
        n_rows = (
            _get_row_counts(self.split_users, trial)
            if self.cells.is_split
            else fold.n_rows
        )
        return np.append(False, n_rows > 0), _get_row_counts(self.items, trial) > 0


def estimate_sums_bytes(ranks: Sequence[int], n_items: int, n_split_users: int) -> int:
    """Estimate the total size of one ``SUMS`` row per shared key, which exceeds their vectors' size."""
    return sum(
        4 * n_items * (rank + 2) + 8 * n_split_users * (rank + 1) ** 2 for rank in ranks
    )


def start_shared(
    turns: Sequence[TrialIteration], seed: int, keys: pa.Table
) -> pa.Table:
    """Add initial vectors to ``side, key_id, n`` rows. Those of split users are never used."""
    ids = keys["key_id"].to_numpy()
    vectors = [
        updates.init_item_vectors(
            ids, iteration.settings.rank, iteration.mean, seed, iteration.learns_offsets
        )
        for iteration in turns
    ]
    return _with_vectors(keys, vectors)


def as_shared(rows: pa.Table) -> pa.Table:
    """Project and cast rows that already have vectors to the ``SHARED`` schema."""
    return rows.select(SHARED.names).cast(SHARED)


def needed_keys(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``NEEDS`` rows with the distinct shared keys that each packed block references."""
    rows = (row for batch in blocks for row in zip(batch["block"], batch["data"]))
    for block, parts in groupby(rows, itemgetter(0)):
        parts = [unpack(data) for _, data in parts]
        item_ids = np.unique(np.concatenate([cells.item_ids for cells in parts]))
        split_users = [("user", cells.user_ids) for cells in parts if cells.is_split]
        for side, ids in (("item", item_ids), *split_users):
            columns = [pa.repeat(block, len(ids)), pa.repeat(side, len(ids)), ids]
            yield pa.record_batch(columns, schema=NEEDS)


def sum_split_users(
    turns: Sequence[TrialIteration], cells: Cells, shared: pa.Table
) -> pa.Table:
    """Compute a block's partial sums of the normal equations of its split users."""
    n_users, totals = len(cells.user_ids), []
    folds = {
        iteration.held_out_fold: FoldData(cells, iteration.held_out_fold)
        for iteration in turns
    }
    for iteration, items in zip(
        turns, _split_vectors_by_trial(Block(cells, shared).items, turns)
    ):
        rank = iteration.settings.rank
        design_rows = updates.build_design_rows(items)
        equations = np.empty((n_users, rank + 1, rank))
        for batch in folds[iteration.held_out_fold].raters:
            equations[batch.keys] = updates.build_normal_equations(batch, design_rows)
        totals.append(equations.reshape(n_users, -1))
    return _build_sums_table("user", cells.user_ids, np.hstack(totals))


def visit_block(
    turns: Sequence[TrialIteration],
    measures: bool,
    moves: bool,
    cells: Cells,
    shared: pa.Table,
) -> pa.Table:
    """Fit a block's users, then sum its errors (if ``measures``) and gradients (if ``moves``).

    A trial's errors are the ``sum_squared_errors`` of its training rows and of its held-out rows,
    excluding cold-start users and movies.
    """
    block = Block(cells, shared)
    errors = np.zeros((len(turns), 4))
    gradients = [None] * len(turns)
    for trial, fold, users, items in block.vectors(turns):
        width = items.shape[1] + 2
        updates.add_curvatures(users[:, :width])
        is_user_fitted, is_item_fitted = (
            block.fitted(trial, fold) if measures else (None, None)
        )
        gradients[trial] = np.empty((len(items), width), np.float32)
        for batch, weights in zip(cells.by_item, fold.weights):
            user_vectors = users.take(batch.partner, axis=0, mode="clip")[..., :width]
            residuals = updates.compute_residuals(
                batch, items[batch.keys], user_vectors
            )
            if moves:
                updates.compute_gradient_sums(
                    weights, residuals, user_vectors, out=gradients[trial][batch.keys]
                )
            if measures:
                is_held_out = batch.fold == fold.held_out
                errors[trial, :2] += updates.sum_squared_errors(
                    batch, residuals, ~is_held_out
                )
                if is_held_out.any():
                    is_warm = (
                        is_user_fitted.take(batch.partner)
                        & is_item_fitted[batch.keys, None]
                    )
                    errors[trial, 2:] += updates.sum_squared_errors(
                        batch, residuals, is_held_out & is_warm
                    )
    item_sums = (
        [_build_sums_table("item", cells.item_ids, np.hstack(gradients))]
        if moves
        else []
    )
    return pa.concat_tables(
        [_build_sums_table("errors", [0], errors.reshape(1, -1)), *item_sums]
    )


def whole_users(
    turns: Sequence[TrialIteration], cells: Cells, shared: pa.Table
) -> pa.Table:
    """Fit a block of unsplit users and return their vectors in the ``SHARED`` schema."""
    ids = cells.user_ids
    n_rows = np.zeros((len(cells.user_ids), len(turns)), np.int64)
    vectors = [None] * len(turns)
    for trial, fold, users, items in Block(cells, shared).vectors(turns):
        n_rows[:, trial], vectors[trial] = fold.n_rows, users[1:, : items.shape[1]]
    keys = pa.table(
        {
            "side": pa.repeat("user", len(ids)),
            "key_id": ids,
            "n": _matrix_to_list_array(n_rows),
        }
    )
    return _with_vectors(keys, vectors)


def combined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's ``SUMS`` rows by key in bounded memory. Other rows pass through."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        if batch.schema.names != SUMS.names:
            yield batch
            continue
        buffered.append(batch.cast(SUMS))
        n_bytes += batch.nbytes
        if n_bytes > 2 * MAX_HELD_BYTES or len(buffered) >= MAX_HELD_BATCHES:
            totals = sum_by_key(pa.Table.from_batches(buffered))
            buffered = totals.to_batches()
            n_bytes = totals.nbytes
            if n_bytes > MAX_HELD_BYTES:
                yield from buffered
                buffered, n_bytes = [], 0
    if buffered:
        yield from sum_by_key(pa.Table.from_batches(buffered)).to_batches()


def sum_by_key(sums: pa.Table) -> pa.Table:
    """Aggregate partial sums into one row per key."""
    sides = sums["side"].unique().to_pylist()
    return pa.concat_tables(
        _build_sums_table(side, *aggregate_side_sums(sums, side)) for side in sides
    )


def aggregate_side_sums(sums: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return one side's distinct keys in ascending order, and their sums in double precision."""
    parts = [
        (rows["key_id"].to_numpy(), _list_array_to_matrix(rows[SUMMED[side]]))
        for batch in sums.to_batches()
        if len(rows := _filter_by_side(batch, side))
    ]
    if not parts:
        return np.empty(0, np.int64), np.empty((0, 0))
    keys = np.sort(pa.chunked_array([ids for ids, _ in parts]).unique())
    totals = np.zeros((len(keys), parts[0][1].shape[1]))
    chunk_size = max(updates.ENTRIES_AT_ONCE // totals.shape[1], 1)
    for ids, values in parts:
        indices = keys.searchsorted(ids)
        order = np.argsort(ids)
        # Fancy-indexed += applies a repeated index only once, so duplicates go in separate chunks.
        occurrence = np.arange(len(ids)) - ids[order].searchsorted(ids[order])
        by_occurrence = order[np.argsort(occurrence, kind="stable")]
        ends = np.cumsum(np.bincount(occurrence))
        for rows in np.split(
            by_occurrence, np.union1d(ends, np.arange(chunk_size, len(ids), chunk_size))
        ):
            totals[indices[rows]] += values[rows]
    return keys, totals


def move_side(
    side: str, turns: Sequence[TrialIteration], shared: pa.Table, sums: pa.Table
) -> pa.Table:
    """Update the shared vectors of one side, given all blocks' sums for their keys."""
    shared, (keys, totals) = as_shared(shared), aggregate_side_sums(sums, side)
    if not len(keys):
        return shared
    rows = _lookup_shared_rows(shared, side, keys)
    updated = []
    start = 0
    for trial, (iteration, vectors) in enumerate(
        zip(turns, _split_vectors_by_trial(rows, turns))
    ):
        rank = iteration.settings.rank
        n_rows = _get_row_counts(rows, trial)
        trial_totals = totals[
            :, start : start + (rank + 2 if side == "item" else (rank + 1) * rank)
        ]
        start += trial_totals.shape[1]
        if side == "item":
            updated.append(
                updates.update_item_vectors(vectors, trial_totals, n_rows, iteration)
            )
        else:
            equations = trial_totals.reshape(len(keys), rank + 1, rank)
            updated.append(
                updates.solve_user_vectors(
                    equations[:, :-1], equations[:, -1], n_rows, iteration
                )
            )
    other_side = shared.filter(pc.not_equal(shared["side"], side))
    return pa.concat_tables([other_side, _with_vectors(rows, updated)])


def update_shard(update_fn: Callable, shared: pa.Table, sums: pa.Table) -> pa.Table:
    """Return ``MOVED`` rows: the updated vectors of the keys in ``sums``, and the error totals."""
    is_error = pc.equal(sums["side"], "errors")
    to_update = shared.filter(pc.is_in(shared["side"], sums["side"].unique()))
    parts = [MOVED.empty_table(), update_fn(to_update, sums)]
    if pc.any(is_error).as_py():
        parts.append(sum_by_key(sums.filter(is_error)).drop_columns("gradient"))
    return pa.concat_tables(parts, promote_options="default").combine_chunks()


def apply_vector_updates(shared: pa.Table, updated: pa.Table) -> pa.Table:
    """Replace one side of the shared vectors with the ``MOVED`` rows from all shards."""
    updated = as_shared(updated.filter(pc.not_equal(updated["side"], "errors")))
    unchanged = shared.filter(
        pc.invert(pc.is_in(shared["side"], updated["side"].unique()))
    )
    return pa.concat_tables([unchanged, updated.sort_by("key_id")])


def _filter_by_side(rows: pa.RecordBatch, side: str) -> pa.RecordBatch:
    mask = pc.equal(rows["side"], side)
    return rows if mask.true_count == len(rows) else rows.filter(mask)


def _lookup_shared_rows(shared: pa.Table, side: str, ids: Sequence[int]) -> pa.Table:
    side_ids = pc.if_else(pc.equal(shared["side"], side), shared["key_id"], None)
    indices = pc.index_in(ids, side_ids).to_numpy()
    # Arrow would copy the lists element by element. They have equal lengths, so NumPy copies whole rows.
    lists = [
        _matrix_to_list_array(_list_array_to_matrix(shared[name]).take(indices, axis=0))
        for name in ("n", "factors")
    ]
    return pa.table(
        [*shared.select(list(KEY)).take(indices).columns, *lists], SHARED.names
    )


def _get_row_counts(shared: pa.Table, trial: int) -> np.ndarray:
    return pc.list_element(shared["n"], trial).to_numpy()


def _split_vectors_by_trial(
    shared: pa.Table, turns: Sequence[TrialIteration]
) -> list[np.ndarray]:
    ends = np.cumsum([iteration.settings.rank for iteration in turns])
    vectors = _list_array_to_matrix(shared["factors"]).reshape(len(shared), ends[-1])
    return np.hsplit(vectors, ends[:-1])


def _with_vectors(keys: pa.Table, vectors: list[np.ndarray]) -> pa.Table:
    factors = _matrix_to_list_array(
        np.hstack(vectors, dtype=np.float32, casting="same_kind")
    )
    return pa.table([*keys.select([*KEY, "n"]).columns, factors], SHARED.names).cast(
        SHARED
    )


def _build_sums_table(side: str, ids: Sequence[int], values: np.ndarray) -> pa.Table:
    # The unused column is empty rather than null: Spark takes quadratic time on runs of null lists.
    columns = dict.fromkeys(SUMS.names, _matrix_to_list_array(values[:, :0]))
    columns |= {
        "side": pa.repeat(side, len(ids)),
        "key_id": ids,
        SUMMED[side]: _matrix_to_list_array(values),
    }
    return pa.table(columns).cast(SUMS)


def _list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
