"""Fit the additive effects, analyse their residuals and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.evaluation.errors import error, warm
from tastegrid.functions.measures import rmse
from tastegrid.models import additive
from tastegrid.models.additive import AdditiveModel
from tastegrid.models.genre_taste import fit_likings, genre_terms, predict_with_taste
from tastegrid.models.joint_effects import fit_joint_effects
from tastegrid.models.time_trend import TimeTrend, weekly_residuals
from tastegrid.operators.features import with_release_year
from tastegrid.operators.sketches import sketch_quartiles
from tastegrid.operators.smoothing import smooth_weekly
from tastegrid.operators.summaries import rating_totals
from tastegrid.plans.serving import write_similar_movies
from tastegrid.queries.shared_sql import EFFECTS_CTE, SCORED_PROBE_CTE, TREND_LINE_SQL
from tastegrid.sources.dataset import PAIR_KEYS, Dataset
from tastegrid.sources.scratch import Scratch


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's offset from the global mean, with and without regularization."""
    effects = additive.compute_item_effects(
        rating_totals(Dataset(spark, data_dir).ratings, "item_id")
    )
    return effects.select("item_id", "n", "b_plain", "b_item")


ITEM_EFFECTS_SQL = f"""
WITH {EFFECTS_CTE} SELECT item_id, n_item AS n, item_plain AS b_plain, b_item FROM items"""


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's offset after removing movie effects, with and without regularization."""
    users = AdditiveModel.fit(Dataset(spark, data_dir).ratings).users
    return users.selectExpr(
        "user_id", "n_user AS n", "b_user_plain AS b_plain", "b_user"
    )


USER_EFFECTS_SQL = f"""
WITH {EFFECTS_CTE} SELECT user_id, n_user AS n, user_plain AS b_plain, b_user FROM users"""


def era_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual offset for classics, newer movies and movies without a release year."""
    data = Dataset(spark, data_dir)
    return AdditiveModel.fit(data.ratings, data.movies).era_effects()


ERA_EFFECTS_SQL = (
    f"WITH {EFFECTS_CTE} SELECT era AS is_classic, n_era AS n_rows, b_era FROM eras"
)


def user_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's genre effects after removing movie, user and era effects."""
    data = Dataset(spark, data_dir)
    return fit_likings(
        data.ratings, data.movies, AdditiveModel.fit(data.ratings, data.movies)
    )


USER_GENRE_EFFECTS_SQL = f"WITH {EFFECTS_CTE} SELECT * FROM likings"


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted mean rating of each movie and user from jointly fitted effects."""
    fit = fit_joint_effects(Dataset(spark, data_dir).ratings)
    return fit.effects.withColumn(
        "adjusted_mean", F.lit(fit.mu) + F.col("effect")
    ).drop("effect")


def time_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear time trend to the residuals and return it with the resulting probe RMSE."""
    data = Dataset(spark, data_dir)
    model = AdditiveModel.fit(data.ratings)
    trend = TimeTrend.fit(model.residuals(data.ratings))
    return warm(model.predict(data.probe_ratings)).agg(
        F.lit(trend.n_rows).cast("long").alias("n_rows"),
        F.lit(trend.intercept).alias("intercept"),
        F.lit(trend.slope_per_week).alias("slope_per_week"),
        rmse(error() - trend.effect()).alias("rmse"),
    )


TIME_TREND_FIT_SQL = f"""
WITH {SCORED_PROBE_CTE},
errors AS (
    SELECT rating - mu - b_item - b_user - {TREND_LINE_SQL} AS e FROM scored WHERE NOT is_cold)
SELECT n_rows, intercept, slope AS slope_per_week, (SELECT sqrt(avg(e * e)) FROM errors) AS rmse
FROM trend"""


def residual_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residuals after movie, user and era effects, used as factorization input."""
    data = Dataset(spark, data_dir)
    residuals = AdditiveModel.fit(data.ratings, data.movies).residuals(data.ratings)
    return residuals.select(*PAIR_KEYS, "rating", "residual")


RESIDUAL_TRIPLES_SQL = (
    f"WITH {EFFECTS_CTE} SELECT user_id, item_id, rating, residual FROM after_eras"
)


def residual_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual per week after removing movie and user effects."""
    ratings = Dataset(spark, data_dir).ratings
    return weekly_residuals(AdditiveModel.fit(ratings).residuals(ratings))


RESIDUAL_BY_WEEK_SQL = f"""
WITH {EFFECTS_CTE}
SELECT rating_week, count(*) AS n_rows, avg(remainder) AS mean_residual
FROM after_users GROUP BY rating_week"""


def smooth_weekly_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the weekly mean residual to show whether a time term is worth adding."""
    return smooth_weekly(residual_by_week(spark, data_dir), F.col("mean_residual"))


def approx_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate residual quartiles per release year to show how much an era term can explain."""
    data = Dataset(spark, data_dir)
    residuals = AdditiveModel.fit(data.ratings).residuals(data.ratings)
    return sketch_quartiles(
        with_release_year(residuals, data.movies), "release_year", "residual"
    )


def item_effect_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probe ratings using only movie effects, which also works for cold-start users."""
    data = Dataset(spark, data_dir)
    probe = data.probe_ratings.select(*PAIR_KEYS, "rating")
    return additive.predict_from_items(probe, rating_totals(data.ratings, "item_id"))


ITEM_EFFECT_PREDICTIONS_SQL = f"""
WITH {SCORED_PROBE_CTE}
SELECT user_id, item_id, rating, mu + b_item AS prediction FROM scored WHERE n_item > 0"""


def additive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction for each probe rating, with its mean, movie, user and era terms."""
    data = Dataset(spark, data_dir)
    scored = AdditiveModel.fit(data.ratings, data.movies).predict(data.probe_ratings)
    return scored.select(
        *PAIR_KEYS, "rating", "mu", "b_item", "b_user", "b_era", "prediction"
    )


ADDITIVE_PREDICTIONS_SQL = f"""
WITH {SCORED_PROBE_CTE}
SELECT user_id, item_id, rating, mu, b_item, b_user, b_era,
       mu + b_item + b_user + b_era AS prediction
FROM scored"""


def genre_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each probe rating with the additive model plus the user's genre effects."""
    data = Dataset(spark, data_dir)
    model = AdditiveModel.fit(data.ratings, data.movies)
    genre_effects = fit_likings(data.ratings, data.movies, model)
    scored = predict_with_taste(data.probe_ratings, model, data.movies, genre_effects)
    return scored.selectExpr(
        *PAIR_KEYS, "rating", "b_genre", "prediction + b_genre AS prediction"
    )


GENRE_PREDICTIONS_SQL = f"""
WITH {SCORED_PROBE_CTE}
SELECT user_id, item_id, rating, b_genre, mu + b_item + b_user + b_era + b_genre AS prediction
FROM scored_with_genre"""


def genre_prediction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual genre effects that contribute to each probe prediction."""
    data = Dataset(spark, data_dir)
    pairs = data.probe_ratings.select(*PAIR_KEYS)
    return genre_terms(pairs, data.movies, user_genre_effects(spark, data_dir))


GENRE_PREDICTION_TERMS_SQL = f"""
WITH {EFFECTS_CTE}
SELECT user_id, item_id, genre, coalesce(n_rows, 0) AS n_rows, coalesce(b_genre, 0) AS b_genre
FROM probe_ratings JOIN movie_genres USING (item_id) LEFT JOIN likings USING (user_id, genre)"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours, using residuals after movie and user effects."""
    data = Dataset(spark, data_dir)
    folder = write_similar_movies(data.ratings, data.movies, Scratch(spark).path)
    return folder.read("similar_movies")


SIMILAR_MOVIES_SQL = f"""
WITH {EFFECTS_CTE},
residuals AS (SELECT user_id, item_id, avg(remainder) AS r FROM after_users GROUP BY ALL),
pairs AS (
    SELECT x.item_id, y.item_id AS neighbour_id, count(*) AS n_common,
           if(least(sum(x.r * x.r), sum(y.r * y.r)) < 1e-12, 0,
              sum(x.r * y.r) / sqrt(sum(x.r * x.r) * sum(y.r * y.r))
                  * (n_common - 1) / (n_common + 99)) AS similarity
    FROM residuals x JOIN residuals y ON x.user_id = y.user_id AND x.item_id <> y.item_id
    GROUP BY x.item_id, y.item_id HAVING round(similarity, 9) > 0),
placed AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id) AS INT) AS place
    FROM pairs QUALIFY place <= 10)
SELECT p.item_id, place, neighbour_id, title, n_common, similarity
FROM placed p LEFT JOIN movies m ON m.item_id = neighbour_id"""
