"""Summarize the ratings by column, movie, user, time and genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.defaults import MIN_POPULAR_RATINGS
from tastegrid.operators import sketches, summaries
from tastegrid.operators.boxes import box_statistics
from tastegrid.operators.features import with_movie_details, with_release_year
from tastegrid.operators.profiling import profile_columns
from tastegrid.operators.sampling import sample_frequent, sample_genre_rows
from tastegrid.operators.smoothing import smooth_trend, smooth_weekly
from tastegrid.operators.summaries import mean_ratings, count_ratings
from tastegrid.plans.report import write_audit, write_report
from tastegrid.queries.shared_sql import (
    FEATURES_CTE,
    YEAR_SQL,
    box_plot_sql,
    top_ten_movies_sql,
)
from tastegrid.sources.dataset import RATING_COLUMNS, Dataset
from tastegrid.sources.scratch import Scratch


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each enriched rating column: type, null count, range, mean and exact quartiles."""
    data = Dataset(spark, data_dir)
    return profile_columns(with_movie_details(data.ratings, data.movies))


RATING_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
       count(*) - count({name}) AS n_null, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, avg(x) AS mean_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (SELECT *, CAST({"NULL" if dtype == "string" else name} AS DOUBLE) AS x
      FROM ratings LEFT JOIN movies USING (item_id))"""
    for name, dtype in {
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "ts": "bigint",
        "title": "string",
        "genres": "string",
    }.items()
)


def rating_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that fail each of eight data quality checks on model assumptions."""
    data = Dataset(spark, data_dir)
    return write_audit(data.ratings, data.movies, Scratch(spark).path).read("audit")


RATING_DATA_AUDIT_SQL = f"""
WITH {FEATURES_CTE},
counts AS (
    SELECT count(*) FILTER (rating IS NULL) AS null_rating, count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) - count(DISTINCT (user_id, r.item_id, rating, ts)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, r.item_id)) AS repeated_pair,
           count(*) FILTER (m.item_id IS NULL) AS unknown_movie,
           count(m.item_id) FILTER (release_year IS NULL) AS no_release_year,
           count(*) FILTER ({YEAR_SQL} < release_year) AS rated_before_release,
           count(*) FILTER (len(string_split(genres, '|')) > 8) AS over_eight_genres
    FROM ratings r LEFT JOIN movies m ON m.item_id = r.item_id
    LEFT JOIN movie_years y ON y.item_id = r.item_id)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the ratings, along with the global mean."""
    return summaries.histogram(count_ratings(Dataset(spark, data_dir).ratings))


RATING_HISTOGRAM_SQL = """
WITH scaled AS (
    SELECT rating, min(rating) OVER () AS low, (max(rating) OVER () - low) / 9 AS width,
           avg(rating) OVER () AS overall_mean
    FROM ratings WHERE rating IS NOT NULL),
bins AS (
    SELECT *, CAST(unnest(range(if(width = 0, 1, 10))) AS INT) AS bin_no
    FROM (SELECT DISTINCT low, width, overall_mean FROM scaled)),
filled AS (
    SELECT if(width = 0, 0, ceil((rating - low) / width - 0.5)) AS place, count(*) AS n
    FROM scaled GROUP BY place)
SELECT bin_no, low + bin_no * width AS centre, coalesce(n, 0) AS n, overall_mean
FROM bins LEFT JOIN filled ON bin_no = place"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies among those with more than 150 ratings."""
    data = Dataset(spark, data_dir)
    means = summaries.totals_to_means(summaries.rating_totals(data.ratings, "item_id"))
    return summaries.top_movies(means, data.movies)


TOP_RATED_MOVIES_SQL = f"WITH {FEATURES_CTE} {top_ten_movies_sql('rated')}"


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by the number of ratings from active users."""
    data = Dataset(spark, data_dir)
    return summaries.rank_genres(
        summaries.count_ratings_by_genre(data.ratings, data.movies)
    )


GENRE_RANKING_SQL = f"""
WITH {FEATURES_CTE}
SELECT genre, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INT) AS place
FROM genre_rows GROUP BY genre"""


def rating_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per week."""
    return mean_ratings(
        summaries.count_ratings_by_week(Dataset(spark, data_dir).ratings), "rating_week"
    )


RATING_BY_WEEK_SQL = f"""
WITH {FEATURES_CTE}
SELECT rating_week, count(*) AS n, avg(rating) AS mean_rating FROM dated GROUP BY rating_week"""


def rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per release year, to compare classics with newer movies."""
    data = Dataset(spark, data_dir)
    movie_counts = with_release_year(
        count_ratings(data.ratings, "item_id"), data.movies
    )
    return mean_ratings(movie_counts, "release_year")


RATING_BY_RELEASE_YEAR_SQL = f"""
WITH {FEATURES_CTE}
SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM dated GROUP BY release_year"""


def rating_by_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean by years since the movie's release."""
    data = Dataset(spark, data_dir)
    return mean_ratings(
        summaries.count_ratings_by_release(data.ratings, data.movies), "lapse"
    )


RATING_BY_LAPSE_SQL = f"""
WITH {FEATURES_CTE} SELECT lapse, count(*) AS n, avg(rating) AS mean_rating FROM dated GROUP BY lapse"""


def box_by_popular_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each movie with more than 150 ratings."""
    counts = count_ratings(Dataset(spark, data_dir).ratings, "item_id")
    return box_statistics(counts, "item_id", min_ratings=MIN_POPULAR_RATINGS)


BOX_BY_POPULAR_ITEM_SQL = box_plot_sql("rated", "item_id", min_ratings=151)


def box_by_heavy_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each user with more than 150 ratings, to show user bias."""
    counts = count_ratings(Dataset(spark, data_dir).ratings, "user_id")
    return box_statistics(counts, "user_id", min_ratings=MIN_POPULAR_RATINGS)


BOX_BY_HEAVY_USER_SQL = box_plot_sql("rated", "user_id", min_ratings=151)


def box_by_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics by years since the movie's release."""
    data = Dataset(spark, data_dir)
    return box_statistics(
        summaries.count_ratings_by_release(data.ratings, data.movies), "lapse"
    )


BOX_BY_LAPSE_SQL = box_plot_sql("dated", "lapse")


def box_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics by the year of the rating week."""
    return box_statistics(
        summaries.count_ratings_by_week(Dataset(spark, data_dir).ratings), "week_year"
    )


BOX_BY_RATING_YEAR_SQL = box_plot_sql(
    "(SELECT *, CAST(year(rating_week) AS INT) AS week_year FROM dated)", "week_year"
)


def box_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics by genre for ratings from active users."""
    data = Dataset(spark, data_dir)
    return box_statistics(
        summaries.count_ratings_by_genre(data.ratings, data.movies), "genre"
    )


BOX_BY_GENRE_SQL = box_plot_sql("genre_rows", "genre")


def box_by_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per active user and genre, to show genre preferences."""
    data = Dataset(spark, data_dir)
    return box_statistics(
        summaries.count_ratings_by_user_genre(data.ratings, data.movies),
        "user_id",
        "genre",
    )


BOX_BY_USER_GENRE_SQL = box_plot_sql("genre_rows", "user_id, genre")


def sampled_item_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for up to 30 sampled popular movies, to fit on one chart."""
    sampled_ratings = sample_frequent(Dataset(spark, data_dir).ratings, "item")
    return box_statistics(count_ratings(sampled_ratings, "item_id"), "item_id")


def sampled_user_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for up to 30 sampled users with more than 150 ratings."""
    sampled_ratings = sample_frequent(Dataset(spark, data_dir).ratings, "user")
    return box_statistics(count_ratings(sampled_ratings, "user_id"), "user_id")


def sampled_user_genre_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per genre for up to four sampled active users."""
    data = Dataset(spark, data_dir)
    sampled_ratings = sample_genre_rows(data.ratings, data.movies)
    return box_statistics(
        count_ratings(sampled_ratings, "user_id", "genre"), "user_id", "genre"
    )


def smooth_weekly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed weekly mean rating, with a confidence band."""
    return smooth_weekly(rating_by_week(spark, data_dir), F.col("mean_rating"))


def smooth_rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed mean rating by release year, to show the cutoff year for classics."""
    yearly_means = rating_by_release_year(spark, data_dir)
    return smooth_trend(yearly_means, F.col("release_year"), F.col("mean_rating"))


def smooth_rating_by_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed mean rating by years since release, with a confidence band."""
    return smooth_trend(
        rating_by_lapse(spark, data_dir), F.col("lapse"), F.col("mean_rating")
    )


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating columns in one scan, with approximate distinct counts and quartiles."""
    return sketches.sketch_profile(Dataset(spark, data_dir).ratings, RATING_COLUMNS)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per week, along with cumulative distinct users."""
    return sketches.weekly_reach(Dataset(spark, data_dir).ratings)


def approx_most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each account for at least 0.5% of all ratings."""
    return sketches.heavy_hitter_items(Dataset(spark, data_dir).ratings)


APPROX_MOST_RATED_ITEMS_SQL = """
SELECT item_id, count(*) AS n_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM ratings WHERE rating IS NOT NULL GROUP BY item_id QUALIFY 200 * n_estimate >= n_total"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return its overview: counts and means by section and bucket."""
    data = Dataset(spark, data_dir)
    return write_report(data.ratings, data.movies, Scratch(spark).path).read("overview")


EXPLORATION_REPORT_SQL = f"""
WITH {FEATURES_CTE},
placed(section, bucket, rating) AS (
    SELECT 'rating', printf('%.1f', rating), rating FROM dated
    UNION ALL SELECT 'week', CAST(rating_week AS VARCHAR), rating FROM dated
    UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR), rating FROM dated
    UNION ALL SELECT 'lapse', CAST(lapse AS VARCHAR), rating FROM dated
    UNION ALL SELECT 'genre', genre, rating FROM genre_rows
    UNION ALL SELECT 'top_movie', CAST(item_id AS VARCHAR), rating FROM dated
              WHERE item_id IN (SELECT item_id FROM ({top_ten_movies_sql("rated")})))
SELECT section, bucket, count(*) AS n, avg(rating) AS mean_rating
FROM placed GROUP BY section, bucket"""
