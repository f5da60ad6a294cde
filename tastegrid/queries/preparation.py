"""Enrich, reshape and filter the ratings and the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.defaults import MIN_ACTIVE_RATINGS, MIN_POPULAR_RATINGS
from tastegrid.operators import features, support
from tastegrid.operators.copies import count_copies
from tastegrid.queries.shared_sql import FEATURES_CTE, WEEK_SQL, YEAR_SQL
from tastegrid.sources.dataset import RATING_COLUMNS, Dataset


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to each rating. Both are null for unknown movies."""
    dataset = Dataset(spark, data_dir)
    return features.with_movie_details(dataset.ratings, dataset.movies)


ENRICH_RATINGS_SQL = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
)


def rating_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rating timestamp, week and year, the release year and the years since release."""
    dataset = Dataset(spark, data_dir)
    return features.with_time_features(dataset.ratings, dataset.movies)


RATING_TIME_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT ratings.*, make_timestamp(ts * 1000000) AS rated_at, {WEEK_SQL} AS rating_week,
       {YEAR_SQL} AS rating_year, release_year, {YEAR_SQL} - release_year AS lapse
FROM ratings LEFT JOIN movie_years USING (item_id)"""


def movie_release_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's release year from its title and flag the classics."""
    return features.release_eras(Dataset(spark, data_dir).movies)


MOVIE_RELEASE_ERAS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM movie_years"


def movie_genre_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie's genre list into eight columns."""
    return features.genre_slots(Dataset(spark, data_dir).movies)


MOVIE_GENRE_SLOTS_SQL = """
SELECT item_id, g[1] AS genre_1, g[2] AS genre_2, g[3] AS genre_3, g[4] AS genre_4,
       g[5] AS genre_5, g[6] AS genre_6, g[7] AS genre_7, g[8] AS genre_8
FROM (SELECT item_id, string_split(genres, '|') AS g FROM movies)"""


def active_user_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode active users' ratings into one row per rating and genre."""
    dataset = Dataset(spark, data_dir)
    active_df = support.filter_frequent(dataset.ratings, "user", MIN_ACTIVE_RATINGS)
    enriched_df = features.with_movie_details(active_df, dataset.movies).select(
        *RATING_COLUMNS, "title"
    )
    return features.explode_genres(enriched_df, dataset.movies)


ACTIVE_USER_GENRE_ROWS_SQL = f"""
WITH {FEATURES_CTE} SELECT user_id, item_id, rating, ts, title, genre FROM genre_rows"""


def popular_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of movies with more than 150 ratings."""
    return support.filter_frequent(
        Dataset(spark, data_dir).ratings, "item", MIN_POPULAR_RATINGS
    )


POPULAR_ITEM_RATINGS_SQL = """
SELECT *, count(*) OVER (PARTITION BY item_id) AS n_item
FROM ratings WHERE rating IS NOT NULL QUALIFY n_item > 150"""


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings from users with at least 150 ratings."""
    return support.filter_frequent(
        Dataset(spark, data_dir).ratings, "user", MIN_ACTIVE_RATINGS
    )


ACTIVE_USER_RATINGS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM active"


def ratings_with_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-movie and per-user rating count and mean to each rating."""
    return support.with_group_means(Dataset(spark, data_dir).ratings)


RATINGS_WITH_GROUP_MEANS_SQL = """
SELECT *, count(rating) OVER by_item AS n_item, avg(rating) OVER by_item AS item_mean,
       count(rating) OVER by_user AS n_user, avg(rating) OVER by_user AS user_mean
FROM ratings WINDOW by_item AS (PARTITION BY item_id), by_user AS (PARTITION BY user_id)"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the rating history and count each row's occurrences."""
    return count_copies(Dataset(spark, data_dir).ratings)


DISTINCT_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts, count(*) AS n_copies
FROM ratings GROUP BY user_id, item_id, rating, ts"""
