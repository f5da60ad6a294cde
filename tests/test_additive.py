"""Test baseline and additive models, mostly on eleven ratings that can be checked by hand."""

import math

import numpy as np
import pandas as pd
import pytest
from tastegrid.functions.dates import WEEK
from tastegrid.models.additive import AdditiveModel
from tastegrid.models.joint_effects import fit_joint_effects
from tastegrid.plans.training import guess_at_random
from tastegrid.session import create_local_dataframe
from tastegrid.sources.dataset import MOVIE_SCHEMA
from tastegrid.sources.folders import Folder
from tests.support import NO_BROADCAST, row_multiset, make_ratings_df, session_settings

MOVIES = [
    (1, "Alpha (1975)", "Drama|War"),
    (2, "Beta (1980)", "Comedy"),
    (3, "Gamma: Part 2 (1981)", "Comedy|Drama"),
    (4, "Delta (1999)", "Action|Comedy|Drama"),
]
TRAIN = [
    (1, 1, 5),
    (1, 2, 4),
    (1, 3, 3.5),
    (2, 1, 4),
    (2, 3, 2),
    (2, 4, 3),
    (3, 2, 4.5),
    (3, 4, 2),
]
TEST = [(1, 4, 3), (2, 2, 3.5), (3, 1, 4)]
SUNDAY_TS = 1_230_422_400


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(*row, SUNDAY_TS + WEEK * i) for i, row in enumerate(TRAIN + TEST)]
    train = make_ratings_df(spark, rows[: len(TRAIN)])
    test = make_ratings_df(spark, rows[len(TRAIN) :])
    return train, test, create_local_dataframe(spark, MOVIES, MOVIE_SCHEMA)


@pytest.fixture(scope="module")
def model(tables):
    train, _, movies = tables
    return AdditiveModel.fit(train, movies)


def test_fitted_effects(model):
    assert model.mu == 3.5
    assert collect_column(model.items, "b_item_plain", "item_id") == [
        1,
        0.75,
        -0.75,
        -1,
    ]
    assert collect_column(model.items, "b_item", "item_id") == close_to(
        [0.533333, 0.4, -0.4, -0.533333]
    )
    assert collect_column(model.users, "b_user_plain", "user_id") == close_to(
        [0.333333, -0.25, -0.125]
    )
    assert collect_column(model.users, "b_user", "user_id") == close_to(
        [0.183333, -0.1375, -0.052381]
    )
    assert collect_column(model.era_effects(), "b_era", "is_classic") == close_to(
        [-0.372321, 0.364137]
    )


def test_fit_uses_provided_global_mean(tables):
    model = AdditiveModel.fit(tables[0], mu=3)
    assert model.mu == 3
    assert collect_column(model.items, "b_item_plain", "item_id") == [
        1.5,
        1.25,
        -0.25,
        -0.5,
    ]


def test_save_and_load_preserves_predictions(spark, messy, tmp_path):
    fitted = AdditiveModel.fit(messy.ratings, messy.movies)
    fitted.save(Folder(spark, str(tmp_path)))
    loaded = AdditiveModel.load(Folder(spark, str(tmp_path)))
    assert row_multiset(loaded.predict(messy.score_requests)) == row_multiset(
        fitted.predict(messy.score_requests)
    )


def ridge_solution(ratings):
    ratings_pdf = ratings.dropna(subset="rating").toArrow().to_pandas()
    one_hot = {
        side: pd.get_dummies(ratings_pdf[f"{side}_id"], dtype=float)
        for side in ("item", "user")
    }
    design = pd.concat(one_hot, axis=1)
    penalties = np.diag([1.75 if side == "item" else 5 for side, _ in design.columns])
    centered_ratings = ratings_pdf.rating - ratings_pdf.rating.mean()
    effects = np.linalg.solve(
        design.T @ design + penalties, design.T @ centered_ratings
    )
    return dict(zip(design.columns, effects))


def collect_effects(fit):
    return {(row.side, row.key_id): row.effect for row in fit.effects.collect()}


def test_joint_effects_match_ridge_solution(messy):
    fit = fit_joint_effects(messy.ratings)
    assert collect_effects(fit) == pytest.approx(
        ridge_solution(messy.ratings), abs=1e-8
    )


def test_joint_effects_match_ridge_solution_without_broadcast(spark):
    ratings = make_ratings_df(
        spark, [(1, 1, 5.0, 0), (1, 1, 4.0, 0), (1, 2, 2.0, 0), (2, 2, 1.0, 0)]
    )
    with session_settings(spark, NO_BROADCAST):
        actual = collect_effects(fit_joint_effects(ratings))
    assert actual == pytest.approx(ridge_solution(ratings), abs=1e-8)


def test_joint_effects_raise_when_not_converged(spark, messy, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="not settled"):
        fit_joint_effects(messy.ratings, max_iterations=1, save_to=folder)
    assert folder.read_json("fit.json")["settled"] is False and not folder.has(
        "effects"
    )


def test_joint_effects_are_empty_for_all_null_ratings(spark):
    fit = fit_joint_effects(make_ratings_df(spark, [(1, 1, None, 0)]))
    assert (fit.mu, fit.effects.count()) == (None, 0)
