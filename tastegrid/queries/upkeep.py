"""Incrementally update the stored ratings, catalogue and model effects."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models.additive import AdditiveModel
from tastegrid.plans.current_ratings import upsert_events
from tastegrid.plans.upkeep import merge_catalogue, refresh_effects
from tastegrid.queries.shared_sql import CATALOGUE_UPDATE_CTE, VALID_EVENTS_CTE
from tastegrid.sources.dataset import Dataset
from tastegrid.sources.scratch import Scratch


def upsert_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the events into the history and return the latest rating per user and movie."""
    dataset = Dataset(spark, data_dir)
    table = upsert_events(dataset.ratings, dataset.rating_events, Scratch(spark).path)
    return table.read().drop("n_events")


UPSERT_RATING_EVENTS_SQL = f"""
WITH {VALID_EVENTS_CTE},
candidates AS (
    SELECT user_id, item_id, rating, ts, event_id FROM valid_events
    UNION ALL SELECT user_id, item_id, rating, ts, NULL FROM ratings WHERE rating IS NOT NULL)
SELECT * FROM candidates QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1"""


def merge_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a raw update into the catalogue and return each movie with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    return merge_catalogue(
        dataset.movies, dataset.movie_lines, Scratch(spark).path
    ).read("catalogue")


MERGE_MOVIE_CATALOGUE_SQL = f"""
WITH {CATALOGUE_UPDATE_CTE}
SELECT e.*,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN m.title = e.title AND m.genres = e.genres THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM edition e LEFT JOIN movies m ON m.item_id = e.item_id
UNION ALL SELECT *, 'kept' FROM movies WHERE item_id NOT IN (SELECT item_id FROM edition)"""


def refresh_effects_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the events in monthly batches and return the updated movie and user effects."""
    dataset = Dataset(spark, data_dir)
    folder = refresh_effects(
        dataset.ratings, dataset.rating_events, Scratch(spark).path
    )
    model = AdditiveModel.load(folder / "model")
    item_effects = model.items.selectExpr("'item'", "item_id", "n_item", "b_item")
    user_effects = model.users.selectExpr("'user'", "user_id", "n_user", "b_user")
    return item_effects.union(user_effects).toDF("side", "key_id", "n", "effect")


REFRESH_EFFECTS_INCREMENTALLY_SQL = f"""
WITH {VALID_EVENTS_CTE},
centred AS (
    SELECT user_id, item_id, rating - avg(rating) OVER () AS surplus FROM (
        SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL
        UNION ALL SELECT user_id, item_id, rating FROM valid_events)),
items AS (
    SELECT item_id, count(*) AS n, sum(surplus) / (count(*) + 1.75) AS effect
    FROM centred GROUP BY item_id)
SELECT 'item' AS side, item_id AS key_id, n, effect FROM items
UNION ALL SELECT 'user', user_id, count(*), sum(surplus - effect) / (count(*) + 5)
          FROM centred JOIN items USING (item_id) GROUP BY user_id"""
