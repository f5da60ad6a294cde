"""Tests for key sampling, which weights keys by row count and keeps all rows per sampled key."""

import math

import pytest
from tastegrid.operators.support import drop_missing_ratings
from tastegrid.queries import exploration
from tests.support import row_multiset


@pytest.mark.parametrize(
    "sampled, complete, most",
    [
        (exploration.sampled_item_boxes, exploration.box_by_popular_item, 30),
        (exploration.sampled_user_boxes, exploration.box_by_heavy_user, 30),
        (exploration.sampled_user_genre_boxes, exploration.box_by_user_genre, 4),
    ],
)
def test_sampled_box_plots_match_full_result_for_sampled_keys(
    spark, messy_dir, sampled, complete, most
):
    sampled_rows = set(row_multiset(sampled(spark, messy_dir)))
    keys = {row[0] for row in sampled_rows}
    assert 1 <= len(keys) <= most
    assert sampled_rows == {
        row for row in row_multiset(complete(spark, messy_dir)) if row[0] in keys
    }
