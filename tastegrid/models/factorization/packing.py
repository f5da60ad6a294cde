"""Serialize each block as one row, pre-grouped by user and by movie to avoid per-pass sorting."""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.models.factorization.settings import NO_FOLD
from tastegrid.models.factorization.updates import PaddedBatch, build_padded_batches

PARCELS = pa.schema({"block": pa.int32(), "cells": pa.binary()})
# Binary layout of a cell in a shuffle payload, and how many cells a task buffers before flushing.
RECORD = np.dtype(
    {
        "names": ["user_id", "item_id", "n", "fold", "mean", "scatter", "is_split"],
        "formats": ["<i8", "<i8", "<i8", "<i4", "<f4", "<f4", "?"],
    }
)
CELLS_PER_SENDING = 2**18
# Default values for the cells of unsplit users, each of which represents a single row.
PLAIN_CELL = {"n": 1, "scatter": 0.0, "is_split": False}
PACKED = pa.schema({"block": pa.int32(), "is_split": pa.bool_(), "data": pa.binary()})
# Integers are downcast to the first of these types that is lossless.
NARROW_TYPES = (np.uint8, np.uint16, np.int32)
# Values are stored in one byte each if all are multiples of this step, as half-star ratings are.
HALF = np.float32(0.5)


class Cells(NamedTuple):
    """A block's cells for either unsplit or split users. The batches index into the ID arrays."""

    is_split: bool
    user_ids: np.ndarray
    item_ids: np.ndarray
    by_user: list[PaddedBatch]
    by_item: list[PaddedBatch]


def parcels(cells: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer cells and yield ``PARCELS`` batches with one binary payload per ``block``."""
    block_ids, records, n_buffered = [], [], 0
    for batch in cells:
        block_ids.append(batch["block"].to_numpy().copy())
        records.append(np.empty(len(batch), RECORD))
        for name in RECORD.names:
            if name in batch.schema.names:
                records[-1][name] = batch[name].to_numpy(zero_copy_only=False)
            else:
                records[-1][name] = PLAIN_CELL[name]
        n_buffered += len(batch)
        if n_buffered >= CELLS_PER_SENDING:
            yield _build_shuffle_batch(block_ids, records)
            block_ids, records, n_buffered = [], [], 0
    if n_buffered:
        yield _build_shuffle_batch(block_ids, records)


def pack(payloads: pa.Table, unfitted_fold: int = NO_FOLD) -> pa.Table:
    """Convert a block's ``PARCELS`` to one ``PACKED`` row each for its unsplit and split users.

    A fold that every trial holds out is only used for evaluation, so ``by_user`` omits it.
    """
    cells = np.frombuffer(b"".join(payloads["cells"].to_pylist()), RECORD)
    rows = []
    for is_split in (False, True):
        if (mask := cells["is_split"] == is_split).any():
            data = _serialize_cells(
                cells if mask.all() else cells[mask], is_split, unfitted_fold
            )
            rows.append(
                {
                    "block": payloads["block"][0].as_py(),
                    "is_split": is_split,
                    "data": data,
                }
            )
    return pa.Table.from_pylist(rows, PACKED)


def unpack(data: pa.BinaryScalar) -> Cells:
    """Deserialize the ``data`` field of a packed row."""
    is_split, user_ids, item_ids, by_user, by_item = pickle.loads(data.as_buffer())
    return Cells(
        is_split,
        user_ids,
        item_ids,
        _restore_bundles(*by_user),
        _restore_bundles(*by_item),
    )


def _build_shuffle_batch(
    block_ids: list[np.ndarray], records: list[np.ndarray]
) -> pa.RecordBatch:
    block_ids = np.concatenate(block_ids)
    order = np.argsort(_downcast_lossless(block_ids), kind="stable")
    unique_block_ids, starts = np.unique(block_ids[order], return_index=True)
    cells = np.frombuffer(b"".join(records), RECORD).take(order)
    offsets = (np.append(starts, len(cells)) * RECORD.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cells.view(np.uint8))]
    payloads = pa.Array.from_buffers(pa.binary(), len(unique_block_ids), buffers)
    return pa.record_batch([unique_block_ids, payloads], schema=PARCELS)


def _serialize_cells(
    cells: np.ndarray, is_split: bool, unfitted_fold: int = NO_FOLD
) -> bytes:
    # This sort sets the summation order of each movie's cells, so it affects the fit's rounding.
    cells = cells.take(np.argsort(cells["item_id"].copy()))
    train_idx = np.flatnonzero(cells["fold"] != unfitted_fold)
    user_ids, user_codes = _index_ids_by_frequency(cells["user_id"], train_idx)
    item_ids, item_codes = _index_ids_by_frequency(cells["item_id"])
    fields = [_downcast_lossless(cells[name].copy()) for name in ("fold", "n")]
    fields += [cells[name].copy() for name in ("mean", "scatter")]
    train_fields = (field[train_idx] for field in (user_codes - 1, item_codes, *fields))
    sides = build_padded_batches(
        *train_fields, n_keys=len(user_ids)
    ), build_padded_batches(item_codes - 1, user_codes, *fields)
    return pickle.dumps(
        (is_split, user_ids, item_ids, *map(_stored, sides)), protocol=5
    )


def _index_ids_by_frequency(
    ids: np.ndarray, subset: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs by ascending frequency in ``subset``, and each cell's 1-based code.

    This order gives each batch a contiguous key range and keeps the most-read vectors adjacent.
    """
    encoded = pa.array(ids).dictionary_encode()
    unique_ids = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    order = np.lexsort(
        (unique_ids, np.bincount(codes[subset], minlength=len(unique_ids)))
    )
    return unique_ids[order], _downcast_lossless(np.argsort(order) + 1).take(codes)


def _stored(side: Iterable[PaddedBatch]) -> tuple:
    """Encode a side's batches as their shapes and one compact array per field, for fast loading."""
    _, *fields = zip(*side)
    partner, fold, n, mean, scatter = (
        np.concatenate(field, axis=None) for field in fields
    )
    with np.errstate(invalid="ignore", over="ignore"):
        half_stars = (2 * mean).astype(np.uint8)
    return (
        [array.shape for array in fields[0]],
        partner,
        _collapse_if_constant(fold),
        n if n.max() > 1 else None,
        half_stars if np.array_equal(half_stars * HALF, mean) else mean,
        _collapse_if_constant(scatter),
    )


def _collapse_if_constant(values: np.ndarray) -> np.ndarray:
    return values[:1] if values.min() == values.max() else values


def _restore_bundles(
    shapes: list[tuple], partner: np.ndarray, *fields: np.ndarray | None
) -> list[PaddedBatch]:
    fold, n, mean, scatter = fields
    n = (partner != 0).view(np.uint8) if n is None else n
    mean = np.multiply(mean, HALF, dtype=np.float32) if mean.dtype == np.uint8 else mean
    fields = [
        np.broadcast_to(field, partner.shape)
        for field in (partner, fold, n, mean, scatter)
    ]
    batches, key_slice, cell_slice = [], slice(0), slice(0)
    for n_keys, length in shapes:
        key_slice = slice(key_slice.stop, key_slice.stop + n_keys)
        cell_slice = slice(cell_slice.stop, cell_slice.stop + n_keys * length)
        batches.append(
            PaddedBatch(
                key_slice,
                *(field[cell_slice].reshape(n_keys, length) for field in fields),
            )
        )
    return batches


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = map(values.astype, NARROW_TYPES)
        return next(
            (downcast for downcast in candidates if np.array_equal(downcast, values)),
            values,
        )
