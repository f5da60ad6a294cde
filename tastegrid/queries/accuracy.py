"""Evaluate and tune the baselines and the additive models on the probe set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.evaluation import errors
from tastegrid.evaluation.backtest import backtest_by_year
from tastegrid.evaluation.penalties import PenaltySearch
from tastegrid.models.additive import AdditiveModel
from tastegrid.models.baselines import score_training_mean
from tastegrid.plans import training
from tastegrid.queries.shared_sql import (
    EFFECTS_CTE,
    SCORED_PROBE_CTE,
    TREND_LINE_SQL,
    WARM_CTE,
    YEAR_SQL,
)
from tastegrid.sources.dataset import PAIR_KEYS, Dataset
from tastegrid.sources.scratch import Scratch

# Fit each penalty in the grid separately, matching the definition of the sweeps below.
PENALTY_FITS = f"""{EFFECTS_CTE}, {WARM_CTE},
item_fits AS (
    SELECT item_id, lambda_item, item_plain * n_item / (n_item + lambda_item) AS item_effect
    FROM (SELECT *, unnest(range(41)) / 4 AS lambda_item FROM items)),
item_curve AS (
    SELECT lambda_item, sqrt(avg((rating - (SELECT mu FROM overall) - item_effect) ** 2)) AS rmse
    FROM warm JOIN item_fits USING (item_id) GROUP BY lambda_item),
best_item AS (
    SELECT min(lambda_item) AS lambda_item FROM item_curve
    WHERE rmse <= (SELECT min(rmse) FROM item_curve) + 1e-12),
user_totals AS (
    SELECT user_id, lambda_item, count(*) AS n, sum(surplus - item_effect) AS total
    FROM centred JOIN item_fits USING (item_id) GROUP BY user_id, lambda_item),
joint_errors AS (
    SELECT lambda_item, unnest(range(41)) / 4 AS lambda_user, n, total,
           rating - (SELECT mu FROM overall) - item_effect AS miss
    FROM warm JOIN item_fits USING (item_id) JOIN user_totals USING (user_id, lambda_item)),
joint_curve AS (
    SELECT lambda_item, lambda_user, sqrt(avg((miss - total / (n + lambda_user)) ** 2)) AS rmse
    FROM joint_errors GROUP BY lambda_item, lambda_user),
user_curve AS (SELECT * FROM joint_curve JOIN best_item USING (lambda_item)),
best_user AS (
    SELECT lambda_item, min(lambda_user) AS lambda_user FROM user_curve
    WHERE rmse <= (SELECT min(rmse) FROM user_curve) + 1e-12 GROUP BY lambda_item)"""


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random prediction for each probe rating, as a baseline for other models to beat."""
    probe = Dataset(spark, data_dir).probe_ratings.select(*PAIR_KEYS, "rating")
    return training.guess_at_random(probe, Scratch(spark).path).read("predictions")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean training rating and its RMSE on the warm-start probe ratings."""
    data = Dataset(spark, data_dir)
    return score_training_mean(data.ratings, data.probe_ratings)


MEAN_BASELINE_SQL = f"""
WITH {EFFECTS_CTE}, {WARM_CTE}
SELECT (SELECT mu FROM overall) AS mu, (SELECT count(*) FROM rated) AS n_train, count(*) AS n_warm,
       sqrt(avg((rating - (SELECT mu FROM overall)) ** 2)) AS rmse
FROM warm"""


def item_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE for 41 values of ``lambda_item``, flagging the best."""
    data = Dataset(spark, data_dir)
    return PenaltySearch(data.ratings, data.probe_ratings).item_curve().table(spark)


ITEM_LAMBDA_SWEEP_SQL = f"""
WITH {PENALTY_FITS}
SELECT *, lambda_item = (SELECT lambda_item FROM best_item) AS is_best FROM item_curve"""


def user_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE for 41 values of ``lambda_user``, using the best ``lambda_item``."""
    data = Dataset(spark, data_dir)
    _, user_curve = PenaltySearch(data.ratings, data.probe_ratings).in_turn()
    return user_curve.table(spark).select(
        "lambda_user", "lambda_item", "rmse", "is_best"
    )


USER_LAMBDA_SWEEP_SQL = f"""
WITH {PENALTY_FITS}
SELECT lambda_user, lambda_item, rmse, lambda_user = (SELECT lambda_user FROM best_user) AS is_best
FROM user_curve"""


def joint_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE per penalty pair, to check if sequential tuning misses a better one."""
    data = Dataset(spark, data_dir)
    return PenaltySearch(data.ratings, data.probe_ratings).joint_curve().table(spark)


JOINT_LAMBDA_SWEEP_SQL = f"""
WITH {PENALTY_FITS},
compared AS (SELECT *, rmse > min(rmse) OVER () + 1e-12 AS is_worse FROM joint_curve)
SELECT lambda_item, lambda_user, rmse,
       row_number() OVER (ORDER BY is_worse, lambda_item, lambda_user) = 1 AS is_best
FROM compared"""


def tune_additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the additive model, returning one row with its penalties and probe RMSE."""
    data = Dataset(spark, data_dir)
    output = Scratch(spark).path
    folder = training.tune_additive(
        data.ratings, data.probe_ratings, data.movies, output
    )
    columns = ("mu", "lambda_item", "lambda_user", "n_rows AS n_warm", "rmse")
    return folder.read("score").filter(F.col("n_rows") > 0).selectExpr(*columns)


TUNE_ADDITIVE_MODEL_SQL = f"""
WITH {PENALTY_FITS},
tuned_items AS (SELECT item_id, item_effect FROM item_fits JOIN best_user USING (lambda_item)),
tuned_users AS (
    SELECT user_id, lambda_item, lambda_user, total / (n + lambda_user) AS user_effect
    FROM user_totals JOIN best_user USING (lambda_item)),
tuned_eras AS (
    SELECT is_classic AS era, avg(surplus - item_effect - user_effect) AS era_effect
    FROM centred JOIN tuned_items USING (item_id) JOIN tuned_users USING (user_id)
    GROUP BY is_classic),
terms AS (
    SELECT *, (SELECT mu FROM overall) AS mu
    FROM warm JOIN tuned_items USING (item_id) JOIN tuned_users USING (user_id)
    LEFT JOIN movie_years USING (item_id) JOIN tuned_eras ON is_classic IS NOT DISTINCT FROM era)
SELECT mu, lambda_item, lambda_user, count(*) AS n_warm,
       sqrt(avg((rating - mu - item_effect - user_effect - era_effect) ** 2)) AS rmse
FROM terms GROUP BY mu, lambda_item, lambda_user"""


def additive_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE of eight additive predictors, from the global mean to genre effects."""
    data = Dataset(spark, data_dir)
    output = Scratch(spark).path
    folder = training.compare_additive(
        data.ratings, data.probe_ratings, data.movies, output
    )
    return folder.read("results").select("model", "rmse")


ADDITIVE_MODEL_LEADERBOARD_SQL = f"""
WITH {SCORED_PROBE_CTE},
terms AS (
    SELECT *, rating - mu - b_item - b_user AS miss, {TREND_LINE_SQL} AS line
    FROM scored_with_genre WHERE NOT is_cold),
squares AS (
    SELECT avg((rating - mu) ** 2) AS mean, avg((rating - mu - item_plain) ** 2) AS item,
           avg((rating - mu - item_plain - user_plain) ** 2) AS item_user,
           avg((rating - mu - b_item) ** 2) AS reg_item, avg(miss ** 2) AS reg_item_user,
           avg((miss - line) ** 2) AS time, avg((miss - b_era) ** 2) AS era,
           avg((miss - b_era - b_genre) ** 2) AS genre
    FROM terms)
SELECT model, sqrt(square) AS rmse
FROM squares UNPIVOT INCLUDE NULLS (square FOR model IN (COLUMNS(*)))"""


def rmse_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE per user, or null for users with any cold-start rating."""
    data = Dataset(spark, data_dir)
    predictions = AdditiveModel.fit(data.ratings).predict(data.probe_ratings)
    warm_prediction = F.when(~F.col("is_cold"), F.col("prediction"))
    return errors.rmse_by(
        predictions.withColumn("prediction", warm_prediction), "user_id"
    )


RMSE_BY_USER_SQL = f"""
WITH {SCORED_PROBE_CTE}
SELECT user_id, count(*) AS n_rows, count(*) FILTER (is_cold) AS n_missing,
       if(n_missing = 0, sqrt(avg((rating - mu - b_item - b_user) ** 2)), NULL) AS rmse
FROM scored GROUP BY user_id"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unregularized and regularized RMSE, bucketed by user and movie rating counts."""
    data = Dataset(spark, data_dir)
    return errors.error_by_support(
        AdditiveModel.fit(data.ratings).predict(data.probe_ratings)
    )


ERROR_BY_SUPPORT_SQL = f"""
WITH {SCORED_PROBE_CTE}
SELECT CASE WHEN n_user = 0 THEN 'unseen' WHEN n_user < 150 THEN 'casual' ELSE 'active' END
           AS user_group,
       CASE WHEN n_item = 0 THEN 'unseen' WHEN n_item <= 150 THEN 'niche' ELSE 'popular' END
           AS item_group,
       count(*) AS n_rows, sqrt(avg((rating - mu - item_plain - user_plain) ** 2)) AS rmse_plain,
       sqrt(avg((rating - mu - b_item - b_user) ** 2)) AS rmse_regularized
FROM scored GROUP BY user_group, item_group"""


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive model's mean error and RMSE per genre on warm-start probe ratings."""
    data = Dataset(spark, data_dir)
    predictions = AdditiveModel.fit(data.ratings, data.movies).predict(
        data.probe_ratings
    )
    return errors.error_by_genre(errors.warm(predictions), data.movies)


ERROR_BY_GENRE_SQL = f"""
WITH {SCORED_PROBE_CTE},
errors AS (SELECT item_id, rating - mu - b_item - b_user - b_era AS e FROM scored WHERE NOT is_cold)
SELECT genre, count(*) AS n_rows, avg(e) AS mean_error, sqrt(avg(e * e)) AS rmse
FROM errors JOIN movie_genres USING (item_id) GROUP BY genre"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE per year, using a model fitted only on earlier years."""
    return backtest_by_year(Dataset(spark, data_dir).ratings)


YEARLY_BACKTEST_SQL = f"""
WITH known AS (
    SELECT user_id, item_id, rating, {YEAR_SQL} AS rating_year
    FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
past AS (
    SELECT tested.rating_year, user_id, item_id, rating
    FROM (SELECT DISTINCT rating_year FROM known) tested
    JOIN known ON known.rating_year < tested.rating_year),
means AS (
    SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY rating_year),
items AS (
    SELECT rating_year, item_id, sum(rating - mu) / (count(*) + 1.75) AS b_item
    FROM past JOIN means USING (rating_year) GROUP BY rating_year, item_id),
users AS (
    SELECT rating_year, user_id, sum(rating - mu - b_item) / (count(*) + 5) AS b_user
    FROM past JOIN means USING (rating_year) JOIN items USING (rating_year, item_id)
    GROUP BY rating_year, user_id)
SELECT rating_year, n_train, count(*) AS n_test,
       count(*) FILTER (b_item IS NULL OR b_user IS NULL) AS n_cold,
       sqrt(avg((rating - mu - coalesce(b_item, 0) - coalesce(b_user, 0)) ** 2)) AS rmse
FROM known JOIN means USING (rating_year) LEFT JOIN items USING (rating_year, item_id)
LEFT JOIN users USING (rating_year, user_id) GROUP BY rating_year, n_train"""
