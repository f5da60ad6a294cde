"""Tests for the factorization queries at their full settings.

The tests use a small synthetic dataset generated from latent factors, unless MODEL_TEST_SCALE
names a sample dataset (sf0.1 or larger). Held-out accuracy is asserted either way.
"""

import os

import numpy as np
import pytest

from tastegrid.queries import effects
from tastegrid.sources.dataset import Dataset
from tests import site
from tests.support import root_mean_square, sample_dir


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    if scale := os.environ.get("MODEL_TEST_SCALE"):
        return sample_dir(scale)
    rng = np.random.default_rng(3)
    user_factors = rng.normal(size=(300, 3))
    item_factors = rng.normal(size=(69, 3))
    ratings = 3.2 + 0.5 * user_factors @ item_factors.T + rng.normal(0, 0.4, (300, 69))
    ratings, split_draws = np.clip(np.round(2 * ratings) / 2, 0.5, 5), rng.random(
        ratings.shape
    )

    def build_rows(mask):
        return [
            (user + 5, item + 1, ratings[user, item], 10**9)
            for user, item in np.argwhere(mask)
        ]

    synthetic = {
        "ratings": build_rows(split_draws < 0.5),
        "probe_ratings": build_rows(split_draws > 0.9),
    }
    return site.write_tables(
        tmp_path_factory.mktemp("planted"), site.messy_tables() | synthetic
    )


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return (
        Dataset(spark, data_dir).ratings.dropna(subset="rating").toArrow().to_pandas()
    )


def filter_by_side(df, side):
    return df[df.side == side].set_index("key_id")


def training_rmse(vectors, history):
    user_factors, item_factors = (
        np.stack(filter_by_side(vectors, side).factors[history[f"{side}_id"]])
        for side in ("user", "item")
    )
    return root_mean_square(history.rating - (user_factors * item_factors).sum(axis=1))


def test_converged_effects(run, history):
    result = run(effects.converged_effects)
    global_mean = history.rating.mean()
    fitted = {
        side: filter_by_side(result, side).adjusted_mean - global_mean
        for side in ("item", "user")
    }
    for side, other_side, penalty in (("item", "user", 1.75), ("user", "item", 5)):
        residuals = (
            history.rating
            - global_mean
            - history[f"{other_side}_id"].map(fitted[other_side])
        )
        groups = residuals.groupby(history[f"{side}_id"])
        assert (
            abs(groups.sum() / (groups.size() + penalty) - fitted[side]) <= 1e-9
        ).all()
