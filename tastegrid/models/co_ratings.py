"""Compute co-rating sums for each movie pair within one tile of the item-item matrix."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("item_id", "neighbour_id", "n_common"), pa.int64())
    | dict.fromkeys(("xy", "xx", "yy"), pa.float64())
)
# Residual vectors with a smaller sum of squares are treated as zero and have no cosine similarity.
MIN_SQUARES = 1e-12
# Similarities are rounded to this many decimal places for ranking.
DECIMALS = 9
PRODUCTS_PER_BATCH = 2**14

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Panel(NamedTuple):
    """A batch of residuals for the movies on one axis of a tile, stored contiguously by user."""

    item_ids: np.ndarray
    items: np.ndarray
    residuals: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, user_lists: pa.ListArray, known_ids: np.ndarray) -> "Panel":
        """Build from one ``item_id, residual`` list per user. ``known_ids`` keep their indices."""
        ids, residuals = pc.list_flatten(user_lists).flatten()
        encoded_ids = pa.array(np.concatenate([known_ids, ids])).dictionary_encode()
        item_indices = encoded_ids.indices.to_numpy()[len(known_ids) :].astype(np.intp)
        sizes = pc.list_value_length(user_lists).to_numpy().astype(np.int64)
        return cls(
            encoded_ids.dictionary.to_numpy(), item_indices, residuals.to_numpy(), sizes
        )


def tile_sums(
    batches: Iterable[pa.RecordBatch], n_places: int, shrinkage: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``SUMS_SCHEMA`` rows for the co-rated movie pairs in one tile.

    Users are streamed in batches, so only the sums stay in memory. An unsharded tile sees all its
    users, so it emits only the pairs that could rank in a movie's top ``n_places`` neighbours.
    """
    row_ids = column_ids = np.empty(0, np.int64)
    sums, batch = np.zeros((4, 0, 0)), None
    for batch in filter(len, batches):
        rows = Panel.of(batch["rows"], row_ids)
        columns = Panel.of(batch["columns"], column_ids)
        n_new = len(rows.item_ids) - len(row_ids), len(columns.item_ids) - len(
            column_ids
        )
        if any(n_new):
            sums = np.pad(sums, [(0, 0), *((0, n) for n in n_new)])
            row_ids = rows.item_ids
            column_ids = columns.item_ids
        _add_products(sums, rows, columns)
    if batch is None:
        return

    is_unsharded = batch["n_shards"][0].as_py() == 1
    is_diagonal = batch["row_panel"][0] == batch["column_panel"][0]
    if is_diagonal:
        np.fill_diagonal(sums[0], 0)
    output_mask = (
        _find_top_k_candidates(sums, n_places, shrinkage)
        if is_unsharded
        else sums[0] > 0
    )
    row, column = np.nonzero(
        output_mask & (row_ids[:, None] < column_ids) if is_diagonal else output_mask
    )
    n_common, *products = sums[:, row, column]
    ids = [row_ids[row], column_ids[column]]
    yield pa.record_batch(
        [*ids, n_common.astype(np.int64), *products], schema=SUMS_SCHEMA
    )


def _add_products(sums: np.ndarray, rows: Panel, columns: Panel) -> None:
    """Add four sparse matrix products to ``sums``, pairing each user's row and column residuals."""
    # Sort by movie for cache locality: each batch then updates only a few rows of the sums.
    order = np.argsort(rows.items)
    users = np.repeat(np.arange(len(rows.sizes)), rows.sizes)[order]
    row_offsets = rows.items[order] * sums.shape[2]
    residuals = rows.residuals[order]
    pair_counts = columns.sizes[users]
    stops = np.cumsum(columns.sizes)[users]
    cum_pair_counts = np.cumsum(pair_counts)
    batch_starts = np.searchsorted(
        cum_pair_counts, range(0, cum_pair_counts[-1], PRODUCTS_PER_BATCH)
    )
    for batch_slice in map(slice, batch_starts, [*batch_starts[1:], None]):
        n = pair_counts[batch_slice]
        column_positions = np.repeat(stops[batch_slice] - np.cumsum(n), n) + np.arange(
            n.sum()
        )
        flat_indices = np.repeat(row_offsets[batch_slice], n) + columns.items.take(
            column_positions
        )
        x = np.repeat(residuals[batch_slice], n)
        y = columns.residuals.take(column_positions)
        for total, terms in zip(sums.reshape(4, -1), (1.0, x * y, x * x, y * y)):
            np.add.at(total, flat_indices, terms)


def _find_top_k_candidates(
    sums: np.ndarray, n_places: int, shrinkage: float
) -> np.ndarray:
    """Return a mask of cells in their row's or column's top ``n_places``, allowing for rounding."""
    is_scored = (
        (sums[0] > 1) & (sums[1] > 0) & (np.minimum(sums[2], sums[3]) >= MIN_SQUARES)
    )
    n, xy, xx, yy = sums[:, is_scored]
    similarity = np.zeros(is_scored.shape)
    is_candidate = np.zeros_like(is_scored)
    similarity[is_scored] = xy / np.sqrt(xx * yy) * (n - 1) / (n - 1 + shrinkage)
    for axis, size in enumerate(similarity.shape):
        kth_largest = np.sort(similarity, axis).take([max(size - n_places, 0)], axis)
        is_candidate |= similarity >= kth_largest - 2 * 10.0**-DECIMALS
    return is_scored & is_candidate
