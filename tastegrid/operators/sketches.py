"""Single-pass approximate statistics for rating tables that are too large to profile exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.defaults import QUARTILES
from tastegrid.functions.dates import rating_week
from tastegrid.operators.support import drop_missing_ratings

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500


def sketch_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns, returning one row per column.

    The count and range are exact; the distinct count and quartiles are approximate.
    """

    def profile_column(name: str) -> Column:
        value = F.col(name).cast("double")
        value_hash = F.when(value.isNotNull(), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.hll_sketch_estimate(_distinct_sketch(value_hash)).alias("n_distinct"),
            *_quartiles(value),
        )

    profiles = F.array(*map(profile_column, columns))
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))


def sketch_quartiles(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the exact ``n_rows`` and the approximate quartiles of a column per group."""
    return df.groupBy(key).agg(
        F.count("*").alias("n_rows"), *_quartiles(F.col(value_column))
    )


def weekly_reach(ratings: DataFrame) -> DataFrame:
    """Return weekly rating counts with approximate distinct users, movies and cumulative users."""
    weekly_sketches = (
        drop_missing_ratings(ratings)
        .filter(F.col("ts").isNotNull())
        .groupBy(rating_week(F.col("ts")).alias("rating_week"))
        .agg(
            F.count("*").alias("n"),
            _distinct_sketch(F.col("user_id")).alias("users"),
            _distinct_sketch(F.col("item_id")).alias("items"),
        )
    )
    # The unpartitioned window holds only one fixed-size sketch per calendar week.
    cumulative_window = Window.orderBy("rating_week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly_sketches.select(
        "rating_week",
        "n",
        F.hll_sketch_estimate("users").alias("n_users"),
        F.hll_sketch_estimate("items").alias("n_items"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def heavy_hitter_items(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return movies with at least ``min_share`` of all ratings, with their counts and the total.

    Each task keeps one counter per distinct movie. At catalogue scale that is no more than a
    frequent-items sketch would need, so ``n_estimate`` is in fact exact.
    """
    counts = (
        drop_missing_ratings(ratings)
        .groupBy("item_id")
        .agg(F.count("*").alias("n_estimate"))
    )
    counts = counts.withColumn("n_total", counts.agg(F.sum("n_estimate")).scalar())
    return counts.filter(F.col("n_estimate") / F.col("n_total") >= min_share)


def _distinct_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, DISTINCT_PRECISION)


def _quartiles(value: Column) -> list[Column]:
    estimates = F.percentile_approx(value, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(QUARTILES)]
