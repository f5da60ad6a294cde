"""Test histograms, quartiles, trend curves and sketches against worked examples and brute force."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.functions.dates import rating_week
from tastegrid.models.additive import AdditiveModel
from tastegrid.operators.features import with_release_year
from tastegrid.operators.sketches import sketch_profile
from tastegrid.operators.summaries import histogram, count_ratings
from tastegrid.queries import effects, exploration
from tastegrid.sources.dataset import Dataset
from tests.support import (
    row_multiset,
    make_ratings_df,
    root_mean_square,
    sample_dir,
)


def make_rating_counts(spark, ratings):
    return count_ratings(
        make_ratings_df(spark, [(1, 1, rating, 0) for rating in ratings]), "item_id"
    )


def test_rating_on_bin_edge_goes_to_lower_bin(spark):
    bins = histogram(make_rating_counts(spark, [1.0, 2.0, 5.0, 5.0]), n_bins=3)
    assert sorted(bins.collect()) == [(0, 1, 2, 3.25), (1, 3, 0, 3.25), (2, 5, 2, 3.25)]


def test_identical_ratings_produce_single_bin(spark):
    assert histogram(make_rating_counts(spark, [4.0, 4.0])).collect() == [(0, 4, 2, 4)]


def reference_loess(xs, ys, x0):
    distance = np.abs(xs - x0)
    bandwidth = np.sort(distance)[math.floor(0.75 * len(xs)) - 1]
    weights = np.where(distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3, 0)
    return np.polyfit((xs - x0) / bandwidth, ys, 2, w=np.sqrt(weights))[-1]


@pytest.mark.parametrize(
    "smooth, series",
    [
        (exploration.smooth_weekly_rating, exploration.rating_by_week),
        (exploration.smooth_rating_by_release_year, exploration.rating_by_release_year),
        (exploration.smooth_rating_by_lapse, exploration.rating_by_lapse),
        (effects.smooth_weekly_residual, effects.residual_by_week),
    ],
)
def test_trend_curves_match_reference_loess(spark, messy_dir, smooth, series):
    points = series(spark, messy_dir).dropna().toArrow()
    xs, ys = points[0].to_numpy(), points[2].to_numpy()
    xs = (xs.astype("datetime64[s]") if xs.dtype.kind == "M" else xs).astype(float)
    grid = np.linspace(xs.min(), xs.max(), 80)
    rmse = root_mean_square(ys - [reference_loess(xs, ys, x0) for x0 in xs])
    weight_norms = [
        np.linalg.norm(reference_loess(xs, np.eye(len(xs)), x0)) for x0 in grid
    ]

    curve = smooth(spark, messy_dir).toPandas().sort_values("grid_no")
    np.testing.assert_allclose(curve.x, grid)
    np.testing.assert_allclose(
        curve.fit, [reference_loess(xs, ys, x0) for x0 in grid], atol=1e-10
    )
    np.testing.assert_allclose(curve.half_band, 1.96 * rmse * np.array(weight_norms))


def assert_quartiles_within_tolerance(row, values):
    values, n = np.sort(values), len(values)
    for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        low = values[max(math.floor((quantile - 0.001) * n), 1) - 1]
        high = values[min(math.ceil((quantile + 0.001) * n) + 1, n) - 1]
        assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_rating_profile_is_within_tolerance(spark):
    data = Dataset(spark, sample_dir("sf0.01"))
    ratings = data.ratings.toArrow()
    for row in exploration.approx_rating_profile(spark, data.path).collect():
        values = ratings[row.column_name].drop_null().to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        assert_quartiles_within_tolerance(row, values)


def test_sketch_profile_handles_all_null_column(spark):
    profile = sketch_profile(make_ratings_df(spark, [(1, 1, None, None)]), ["rating"])
    assert row_multiset(profile) == {("rating", 0, None, None, 0, None, None, None): 1}


def test_approx_weekly_reach_is_within_tolerance(spark):
    data = Dataset(spark, sample_dir("sf0.01"))
    ratings = (
        data.ratings.dropna().withColumn("week", rating_week(F.col("ts"))).toPandas()
    )
    estimates = {
        row[0]: row
        for row in exploration.approx_weekly_reach(spark, data.path).collect()
    }
    assert set(estimates) == set(ratings.week)
    cumulative_users = set()
    for week, rows in ratings.groupby("week"):
        cumulative_users |= set(rows.user_id)
        exact = (rows.user_id.nunique(), rows.item_id.nunique(), len(cumulative_users))
        assert estimates[week].n == len(rows)
        assert estimates[week][2:] == pytest.approx(exact, rel=0.05, abs=3)


def test_approx_residual_quartiles_are_within_tolerance(spark):
    data = Dataset(spark, sample_dir("sf0.01"))
    residuals = AdditiveModel.fit(data.ratings).residuals(data.ratings)
    by_year = with_release_year(residuals, data.movies).groupBy("release_year")
    exact = dict(by_year.agg(F.collect_list("residual")).collect())
    estimates = effects.approx_residual_quartiles(spark, data.path).collect()
    assert {row[0]: row.n_rows for row in estimates} == {
        year: len(v) for year, v in exact.items()
    }
    for row in estimates:
        assert_quartiles_within_tolerance(row, exact[row.release_year])
