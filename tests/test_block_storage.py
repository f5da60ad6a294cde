"""Test that block serialization is lossless and compact, since every pass reads each block."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.models.factorization import packing


def make_cells(values, max_repeats=1):
    rng = np.random.default_rng(2)
    cells = np.zeros(20_000, packing.RECORD)
    cells["user_id"] = rng.geometric(0.002, len(cells)) * 5_000_000_000
    cells["item_id"] = rng.geometric(0.01, len(cells)) - 5
    cells["fold"], cells["mean"] = rng.integers(0, 2, len(cells)), rng.choice(
        values, len(cells)
    )
    cells["n"] = rng.integers(1, max_repeats + 1, len(cells))
    cells["scatter"] = (cells["n"] - 1) / 3
    return cells


def packed(cells, **options):
    return packing.pack(
        pa.table({"block": [0], "cells": [cells.tobytes()]}), **options
    )["data"][0]


def batch_cell_multiset(batches, row_ids, col_ids):
    return Counter(
        (
            row_ids[keys][row],
            col_ids[col_idx[row, pos] - 1],
            *(field[row, pos] for field in fields),
        )
        for keys, col_idx, *fields in batches
        for row, pos in np.argwhere(col_idx)
    )


def test_half_star_ratings_are_stored_compactly():
    cells = make_cells(np.arange(1, 11) / 2)
    assert packed(cells).as_buffer().size < 12 * len(cells)


@pytest.mark.parametrize(
    "values, most_repeats",
    [([0.5, 3, 5], 1), ([-0.5, 2], 1), ([0.1, 128, 3e38], 70_000)],
)
def test_holdout_fold_is_stored_by_item_only(values, most_repeats):
    cells = make_cells(values, most_repeats)
    fields = ["fold", "n", "mean", "scatter"]
    block = packing.unpack(packed(cells, unfitted_fold=1))
    train_cells = cells[cells["fold"] != 1]
    by_item = batch_cell_multiset(block.by_item, block.item_ids, block.user_ids)
    assert by_item == Counter(cells[["item_id", "user_id", *fields]].tolist())
    by_user = batch_cell_multiset(block.by_user, block.user_ids, block.item_ids)
    assert by_user == Counter(train_cells[["user_id", "item_id", *fields]].tolist())
    assert (
        block.by_user[-1].keys.stop
        == len(block.user_ids)
        > len(set(train_cells["user_id"]))
    )
