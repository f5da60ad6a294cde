"""Test that ratings are shuffled to their blocks in a few serialized batches without data loss."""

from collections import Counter

import numpy as np

from tastegrid.models.factorization import FactorSettings, Trial, packing, trial_errors
from tastegrid.models.factorization.blocks import Layout
from tests.support import row_multiset


def test_all_cells_are_routed_to_their_blocks_in_few_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "CELLS_PER_SENDING", 10_000)
    ratings = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id % 999 * 5000000000 user_id",
        "id % 77 - 5 item_id",
        "0 fold",
        "id % 9 / 2 value",
    )
    layout = Layout(n_blocks=6, n_partitions=3, piece_rows=10**6)
    cells = layout.deal(ratings, None)
    batches = layout.parcels(cells).collect()
    assert len(batches) <= 2 * 3 * layout.n_blocks
    decoded_cells = Counter(
        (block, *cell)
        for block, data in batches
        for cell in np.frombuffer(data, packing.RECORD).tolist()
    )
    assert decoded_cells == row_multiset(cells.select("block", *packing.RECORD.names))


def test_constant_columns_are_not_sent_to_python_workers(spark, monkeypatch):
    sent_columns = []
    original_parcels = Layout.parcels
    monkeypatch.setattr(
        Layout,
        "parcels",
        lambda self, cells: sent_columns.extend(cells.columns)
        or original_parcels(self, cells),
    )
    ratings = spark.range(40).selectExpr(
        "id % 9 user_id", "id % 2 item_id", "0 fold", "3D value"
    )
    (metrics,) = trial_errors(ratings, [Trial(FactorSettings(2))], [1])
    assert sent_columns == ["block", "user_id", "item_id", "fold", "mean"]
    assert metrics.n_train == 40 and metrics.train_rmse < 0.2
