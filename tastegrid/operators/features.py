"""Catalogue and calendar features of movies and ratings.

Titles and genre lists are parsed once per movie, before they are joined to the ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.defaults import LAST_CLASSIC_YEAR, MAX_GENRES
from tastegrid.functions.catalogue import genre_list, is_classic, release_year
from tastegrid.functions.dates import rating_week, to_utc_timestamp, utc_year
from tastegrid.operators.lookup import lookup
from tastegrid.sources.dataset import MOVIE_COLUMNS


def with_movie_details(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``; both are null for movies missing from the catalogue."""
    return lookup(df, movies.select(*MOVIE_COLUMNS), "item_id")


def release_eras(
    movies: DataFrame, last_classic_year: int = LAST_CLASSIC_YEAR
) -> DataFrame:
    """Return each movie's ``release_year`` and ``is_classic`` flag."""
    years = movies.select("item_id", release_year(F.col("title")).alias("release_year"))
    return years.withColumn(
        "is_classic", is_classic(F.col("release_year"), last_classic_year)
    )


def with_release_year(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``release_year``; it is null for an unknown movie or a title without a year."""
    return lookup(df, release_eras(movies).select("item_id", "release_year"), "item_id")


def with_time_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``rated_at``, ``rating_week``, ``rating_year``, ``release_year`` and ``lapse``.

    ``lapse`` is the number of years from release to rating, and may be negative.
    """
    ts = F.col("ts")
    ratings_with_dates = ratings.withColumns(
        {
            "rated_at": to_utc_timestamp(ts),
            "rating_week": rating_week(ts),
            "rating_year": utc_year(ts),
        }
    )
    years_since_release = F.col("rating_year") - F.col("release_year")
    return with_release_year(ratings_with_dates, movies).withColumn(
        "lapse", years_since_release
    )


def genre_slots(movies: DataFrame, max_genres: int = MAX_GENRES) -> DataFrame:
    """Return each movie's first genres as ``genre_1``, ``genre_2`` and so on, padded with nulls."""
    genres = genre_list(F.col("genres"), max_genres)
    genre_columns = [
        F.get(genres, i).alias(f"genre_{i + 1}") for i in range(max_genres)
    ]
    return movies.select("item_id", *genre_columns)


def genre_lists(movies: DataFrame, max_genres: int = MAX_GENRES) -> DataFrame:
    """Return each movie's first ``max_genres`` genres as the array column ``genre_list``."""
    return movies.select(
        "item_id", genre_list(F.col("genres"), max_genres).alias("genre_list")
    )


def explode_genres(
    df: DataFrame, movies: DataFrame, max_genres: int = MAX_GENRES
) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie, dropping rows without genres."""
    joined = lookup(df, genre_lists(movies, max_genres), "item_id", "inner")
    return joined.select(*df.columns, F.explode("genre_list").alias("genre"))
