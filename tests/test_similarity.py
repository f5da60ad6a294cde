"""Tests that item similarity matches hand-computed values and is independent of tiling."""

from pathlib import Path

import pyarrow as pa
import pytest

from tastegrid.models import co_ratings, similarity
from tastegrid.models.additive import AdditiveModel
from tastegrid.queries import effects
from tests.support import assert_matches_sql, make_ratings_df, sample_dir


@pytest.mark.parametrize(
    "panel_items, shard_ratings", [(20, 10**6), (20, 1_100), (99, 300)]
)
def test_result_is_independent_of_panel_and_shard_size(
    spark, messy_dir, monkeypatch, panel_items, shard_ratings
):
    monkeypatch.setattr(similarity, "PANEL_ITEMS", panel_items)
    monkeypatch.setattr(similarity, "SHARD_RATINGS", shard_ratings)
    neighbors = effects.similar_movies(spark, messy_dir)
    assert_matches_sql(neighbors, effects.SIMILAR_MOVIES_SQL, messy_dir)


def test_matches_sql_on_sample_dataset(spark):
    data_dir = sample_dir("sf0.001")
    neighbors = effects.similar_movies(spark, data_dir)
    assert_matches_sql(neighbors, effects.SIMILAR_MOVIES_SQL, data_dir)


def test_matches_hand_computed_similarities_for_opposite_ratings(spark):
    # Two users give opposite ratings, so all effects are 0 and every residual is 1 or -1.
    rows = [
        (user, item, 3.0 + (-1) ** (user + item), 0)
        for user in (1, 2)
        for item in range(8)
    ]
    ratings = make_ratings_df(
        spark, [*rows, (1, 8, 3.0, 0), (2, 8, 3.0, 0), (3, 9, 3.0, 0)]
    )
    neighbors = similarity.similar_items(
        ratings, AdditiveModel.fit(ratings), n_places=2, shrinkage=3
    )
    assert sorted(neighbors.collect()) == [
        (item, rank, neighbor, 2, 0.25)
        for item in range(8)
        for rank, neighbor in zip((1, 2), sorted(set(range(item % 2, 8, 2)) - {item}))
    ]


def test_tile_size_stays_bounded_with_skewed_item(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PANEL_ITEMS", 50)
    monkeypatch.setattr(similarity, "SHARD_RATINGS", 2_000)
    ratings = spark.range(30_000).selectExpr(
        "id DIV 3 AS user_id",
        "if(id % 3 = 0, 0, id % 199) AS item_id",
        "id % 5 + 1D AS rating",
    )
    tiles = similarity._build_tiles(ratings, AdditiveModel.fit(ratings))
    sizes = tiles.selectExpr(
        "row_panel", "column_panel", "shard", "size(rows) + size(columns) n"
    )
    assert sizes.toPandas().groupby(sizes.columns[:3]).n.sum().max() <= 2_000


def test_tile_sums_accumulate_across_batches():
    def make_user_batch(rows, columns):
        sides = {"rows": rows, "columns": columns}
        item_lists = {
            name: [{"item_id": item, "mean": mean} for item, mean in side.items()]
            for name, side in sides.items()
        }
        tile = {"row_panel": 0, "column_panel": 1, "n_shards": 2}
        return pa.RecordBatch.from_pylist([tile | item_lists])

    batches = [
        make_user_batch({1: 1.0}, {7: 2.0}),
        make_user_batch({2: 1.0, 1: 3.0}, {7: -1.0}),
    ]
    (sums,) = co_ratings.tile_sums(iter(batches), n_places=10, shrinkage=0)
    actual = sorted(tuple(row.values()) for row in sums.to_pylist())
    assert actual == [(1, 7, 2, -1, 10, 5), (2, 7, 1, -1, 1, 1)]


def test_shuffle_files_are_cleaned_up_after_each_tile_batch(spark, messy, monkeypatch):
    monkeypatch.setattr(similarity, "PANEL_ITEMS", 20)
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(str, disk_manager.localDirsString()))
    leaked_files = []
    materialize = similarity.materialize

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    def spy_materialize(df):
        files_before = list_shuffle_files()
        materialized = materialize(df)
        leaked_files.append(list_shuffle_files() - files_before)
        return materialized

    monkeypatch.setattr(similarity, "materialize", spy_materialize)
    assert similarity.similar_items(
        messy.ratings, AdditiveModel.fit(messy.ratings)
    ).count()
    assert len(leaked_files) > 2 and not any(leaked_files)
