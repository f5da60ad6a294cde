"""Split and sample the ratings, and separate warm-start from cold-start test rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import splits, support
from tastegrid.operators.features import with_movie_details
from tastegrid.operators.sampling import sample_frequent
from tastegrid.plans import datasets
from tastegrid.queries.shared_sql import FEATURES_CTE, WARM_CTE
from tastegrid.sources.dataset import Dataset
from tastegrid.sources.scratch import Scratch


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a stratum and hold out exactly 10% of each stratum."""
    return splits.stratified_split(Dataset(spark, data_dir).ratings)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history 90/10, moving holdout rows with unseen users or movies back to training."""
    return splits.holdout_split(Dataset(spark, data_dir).ratings)


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 80/20 train/test split for tuning, excluding dropped test rows."""
    folder = datasets.prepare_tuning_sets(
        Dataset(spark, data_dir).ratings, Scratch(spark).path
    )
    split_dfs = [
        folder.read(name).withColumn("split_name", F.lit(name))
        for name in datasets.TUNING_PARTS
    ]
    return reduce(DataFrame.union, split_dfs)


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each non-null rating to one of five folds."""
    return splits.with_folds(
        support.drop_missing_ratings(Dataset(spark, data_dir).ratings)
    )


def warm_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and movie both appear in the history."""
    dataset = Dataset(spark, data_dir)
    return support.filter_warm_rows(dataset.probe_ratings, dataset.ratings)


WARM_PROBE_RATINGS_SQL = f"WITH {FEATURES_CTE}, {WARM_CTE} SELECT * FROM warm"


def cold_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start probe ratings with title, genres and flags for an unseen user or movie."""
    dataset = Dataset(spark, data_dir)
    cold_df = with_movie_details(
        support.filter_cold_rows(dataset.probe_ratings, dataset.ratings), dataset.movies
    )
    return cold_df.select(
        *dataset.probe_ratings.columns, "title", "genres", "new_user", "new_item"
    )


COLD_PROBE_RATINGS_SQL = f"""
WITH {FEATURES_CTE},
flagged AS (
    SELECT probe_ratings.*, title, genres, user_id NOT IN (SELECT user_id FROM rated) AS new_user,
           item_id NOT IN (SELECT item_id FROM rated) AS new_item
    FROM probe_ratings LEFT JOIN movies USING (item_id))
SELECT * FROM flagged WHERE new_user OR new_item"""


def return_cold_rows_to_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cold-start probe ratings to the history so that no rating goes unused."""
    dataset = Dataset(spark, data_dir)
    folder = datasets.return_cold_rows(
        dataset.ratings, dataset.probe_ratings, Scratch(spark).path
    )
    return folder.read("training")


RETURN_COLD_ROWS_TO_TRAINING_SQL = f"""
WITH {FEATURES_CTE}, {WARM_CTE}
SELECT *, false AS returned FROM rated
UNION ALL SELECT *, true FROM (SELECT * FROM probe_ratings EXCEPT ALL SELECT * FROM warm)"""


def sample_popular_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 30 popular movies, weighted by rating count, and return all their ratings."""
    return sample_frequent(Dataset(spark, data_dir).ratings, "item")
