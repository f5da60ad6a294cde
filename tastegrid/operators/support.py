"""Rating counts per user and movie, with minimum-support and cold-start filters.

Group statistics are aggregated first and then joined back. A window partitioned by the group would
put all ratings of the most rated movie into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.lookup import lookup, lookup_all, ensure_size_stats


def drop_missing_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null rating, which are excluded from counts, splits and training."""
    return ratings.filter(F.col("rating").isNotNull())


def frequent_keys(ratings: DataFrame, entity: str, min_ratings: int) -> DataFrame:
    """Return the users or items (``entity``) with at least ``min_ratings`` ratings.

    The rating count is in ``n_user`` or ``n_item``.
    """
    counts = (
        drop_missing_ratings(ratings)
        .groupBy(f"{entity}_id")
        .agg(F.count("*").alias(f"n_{entity}"))
    )
    return counts.filter(F.col(f"n_{entity}") >= min_ratings)


def filter_frequent(ratings: DataFrame, entity: str, min_ratings: int) -> DataFrame:
    """Keep ratings of users or items (``entity``) that meet ``min_ratings``, adding the count."""
    keys = ensure_size_stats(frequent_keys(ratings, entity, min_ratings))
    return lookup(drop_missing_ratings(ratings), keys, f"{entity}_id", "inner")


def with_group_means(ratings: DataFrame) -> DataFrame:
    """Add ``n_item``, ``item_mean``, ``n_user`` and ``user_mean`` to every row."""
    tables_by_key = {}
    for entity in ("item", "user"):
        stats = ratings.groupBy(f"{entity}_id").agg(
            F.count("rating").alias(f"n_{entity}"),
            F.avg("rating").alias(f"{entity}_mean"),
        )
        tables_by_key[f"{entity}_id"] = [ensure_size_stats(stats)]
    return lookup_all(ratings, tables_by_key)


def with_cold_start_flags(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``new_item`` and ``new_user`` for keys not in training, and ``is_cold`` for either."""
    flag_columns = {"item_id": "new_item", "user_id": "new_user"}
    training_keys = {
        key: [_distinct_keys(training, key).withColumn(flag_columns[key], F.lit(False))]
        for key in flag_columns
    }
    df = lookup_all(df, training_keys).fillna(True, list(flag_columns.values()))
    return df.withColumn("is_cold", F.col("new_item") | F.col("new_user"))


def filter_warm_rows(df: DataFrame, training: DataFrame) -> DataFrame:
    """Keep rows whose user and movie both appear in the training data."""
    training_keys = {
        key: [_distinct_keys(training, key)] for key in ("item_id", "user_id")
    }
    return lookup_all(df, training_keys, "inner")


def filter_cold_rows(df: DataFrame, training: DataFrame) -> DataFrame:
    """Keep rows whose user or movie is missing from the training data, with a flag for each."""
    return with_cold_start_flags(df, training).filter("is_cold").drop("is_cold")


def _distinct_keys(training: DataFrame, key: str) -> DataFrame:
    return ensure_size_stats(drop_missing_ratings(training).select(key).distinct())
