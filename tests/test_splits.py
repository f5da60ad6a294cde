"""Tests that dataset splits are exact, complete, unbiased and reproducible."""

import math

import numpy as np
import pytest
from tastegrid.operators.support import drop_missing_ratings
from tastegrid.queries import splitting
from tests.support import row_multiset


def test_tuning_split_preserves_all_ratings(spark, messy):
    split = splitting.tuning_split(spark, messy.path)
    assert row_multiset(split.drop("split_name")) == row_multiset(
        drop_missing_ratings(messy.ratings)
    )
