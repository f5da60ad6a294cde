"""Counts, means, histograms and rankings of ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.defaults import MIN_ACTIVE_RATINGS, MIN_POPULAR_RATINGS
from tastegrid.functions.dates import rating_week, utc_year
from tastegrid.operators.features import explode_genres, with_release_year
from tastegrid.operators.support import filter_frequent, drop_missing_ratings


def count_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return a frequency table with the count ``n`` per group and rating value.

    It has at most ten rows per group, but is sufficient to compute means, quartiles and
    histograms. Functions that take these counts also accept a finer grain than they group by.
    """
    return (
        drop_missing_ratings(ratings)
        .groupBy(*keys, "rating")
        .agg(F.count("*").alias("n"))
    )


def count_ratings_by_week(ratings: DataFrame) -> DataFrame:
    """Count ratings by ``rating_week``, adding the year of that Sunday as ``week_year``."""
    weekly_counts = count_ratings(
        ratings, rating_week(F.col("ts")).alias("rating_week")
    )
    return weekly_counts.withColumn("week_year", F.year("rating_week"))


def count_ratings_by_release(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings by ``release_year`` and ``lapse``, the years from release to rating."""
    years_since_release = utc_year(F.col("ts")) - F.col("release_year")
    return count_ratings(
        with_release_year(ratings, movies),
        "release_year",
        years_since_release.alias("lapse"),
    )


def count_ratings_by_genre(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Count active users' ratings by movie and ``genre``, aggregating before exploding genres."""
    return explode_genres(
        count_ratings(filter_frequent(ratings, "user", min_ratings), "item_id"), movies
    )


def count_ratings_by_user_genre(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Count ratings by active user and ``genre``."""
    return count_ratings(
        explode_genres(filter_frequent(ratings, "user", min_ratings), movies),
        "user_id",
        "genre",
    )


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the count ``n`` and ``rating_sum`` per group. Totals are additive across batches."""
    return (
        drop_missing_ratings(ratings)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.sum("rating").alias("rating_sum"))
    )


def overall_mean() -> Column:
    """Return an aggregate expression for the mean rating over a table of totals."""
    return F.try_divide(F.sum("rating_sum"), F.sum("n"))


def merge_totals(first: DataFrame, *others: DataFrame, key: str) -> DataFrame:
    """Union tables of totals and sum each column by ``key``."""
    combined = first
    for other in others:
        combined = combined.unionByName(other.select(*first.columns))
    return combined.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != key)
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``mean_rating``."""
    return totals.withColumn("mean_rating", F.col("rating_sum") / F.col("n")).drop(
        "rating_sum"
    )


def mean_ratings(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count ``n`` and ``mean_rating`` per group from rating counts."""
    rating_sum = F.sum(F.col("rating") * F.col("n")).alias("rating_sum")
    return totals_to_means(counts.groupBy(*keys).agg(F.sum("n").alias("n"), rating_sum))


def histogram(counts: DataFrame, n_bins: int = 10) -> DataFrame:
    """Build an equal-width histogram from rating counts.

    The first and last bins are centred on the minimum and maximum rating. Empty bins are included,
    a rating on a bin edge goes to the lower bin, and there is a single bin if all ratings are
    equal. Every row includes the ``overall_mean``.
    """
    if n_bins < 2:
        raise ValueError(f"A histogram needs at least two bins, not {n_bins}")
    level_counts = counts.groupBy("rating").agg(F.sum("n").alias("n"))
    stats = level_counts.agg(
        F.min("rating").alias("lowest"),
        ((F.max("rating") - F.min("rating")) / (n_bins - 1)).alias("width"),
        (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("overall_mean"),
        F.collect_list(F.struct("rating", "n")).alias("levels"),
    )
    min_rating = F.col("lowest")
    width = F.col("width")
    bin_no = F.col("bin_no")
    last_bin = F.when(width > 0, n_bins - 1).when(width == 0, 0)

    def add_if_in_bin(acc: Column, level: Column) -> Column:
        position = F.zeroifnull(F.try_divide(level["rating"] - min_rating, width))
        return acc + F.when(F.ceil(position - 0.5) == bin_no, level["n"]).otherwise(0)

    return stats.withColumn("bin_no", F.explode(F.sequence(F.lit(0), last_bin))).select(
        "bin_no",
        (min_rating + bin_no * width).alias("centre"),
        F.aggregate("levels", F.lit(0).cast("long"), add_if_in_bin).alias("n"),
        "overall_mean",
    )


def top_movies(
    item_means: DataFrame,
    movies: DataFrame,
    n_places: int = 10,
    min_ratings: int = MIN_POPULAR_RATINGS,
) -> DataFrame:
    """Return the top movies by mean rating among those with at least ``min_ratings`` ratings."""
    sort_order = [F.desc("mean_rating"), F.asc("item_id")]
    top_items = (
        item_means.filter(F.col("n") >= min_ratings)
        .orderBy(*sort_order)
        .limit(n_places)
    )
    return (
        top_items.withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
        .join(movies.select("item_id", "title"), "item_id", "left")
        .select("place", "item_id", "title", "n", "mean_rating")
    )


def rank_genres(counts: DataFrame) -> DataFrame:
    """Return each genre's rating count and its rank as ``place``, most rated first."""
    genre_counts = counts.groupBy("genre").agg(F.sum("n").alias("n"))
    # The unpartitioned window holds only one row per genre in the catalogue.
    return genre_counts.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("n"), "genre"))
    )
