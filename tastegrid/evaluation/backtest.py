"""Expanding-window backtest: score each year's ratings with a model trained on prior years.

All years share one query plan. Cumulative totals per movie and year give the effects for each
year's model, and a rating is replicated only for the later years in which its user is active.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.defaults import LAMBDA_ITEM, LAMBDA_USER
from tastegrid.functions.dates import utc_year
from tastegrid.functions.measures import (
    zero_if_null,
    rmse_from_totals,
    regularized_mean,
    adjusted_squared_error,
)
from tastegrid.operators.lookup import lookup, ensure_size_stats
from tastegrid.operators.summaries import merge_totals, rating_totals
from tastegrid.sources.dataset import PAIR_KEYS
from tastegrid.sources.scratch import materialize


def backtest_by_year(
    ratings: DataFrame,
    lambda_item: float = LAMBDA_ITEM,
    lambda_user: float = LAMBDA_USER,
) -> DataFrame:
    """Return ``rating_year, n_train, n_test, n_cold, rmse`` for every year except the first.

    The model is global mean plus movie effect plus user effect. A missing effect defaults to 0,
    and the row counts as a cold start.
    """
    dated_ratings = ratings.select(
        *PAIR_KEYS, "rating", utc_year(F.col("ts")).alias("year")
    ).dropna()
    item_models = materialize(_fit_yearly_item_models(dated_ratings, lambda_item))
    # The set holds calendar years, so it stays small for any user.
    user_years = dated_ratings.groupBy("user_id").agg(
        F.collect_set("year").alias("years")
    )
    exploded_ratings = (
        lookup(dated_ratings, ensure_size_stats(user_years), "user_id")
        .select(*dated_ratings.columns, F.explode("years").alias("rating_year"))
        .filter(F.col("year") <= F.col("rating_year"))
    )

    residual = F.col("rating") - F.col("item_prediction")
    is_test = F.expr("year = rating_year")
    user_stats = (
        lookup(exploded_ratings, item_models, ["item_id", "rating_year"], "inner")
        .groupBy("user_id", "rating_year", "n_train")
        .agg(
            F.count_if(~is_test).alias("n_earlier"),
            F.sum(F.when(~is_test, residual)).alias("earlier_total"),
            F.count_if(is_test).alias("n_test"),
            F.count_if(is_test & F.col("new_item")).alias("n_new_item"),
            F.sum(F.when(is_test, residual)).alias("total"),
            F.sum(F.when(is_test, residual * residual)).alias("squares"),
        )
    )
    n_earlier = F.col("n_earlier")
    n_test = F.col("n_test")
    b_user = zero_if_null(
        regularized_mean(F.col("earlier_total"), n_earlier, lambda_user)
    )
    squared_error = adjusted_squared_error(
        b_user, n_test, F.col("total"), F.col("squares")
    )
    return user_stats.groupBy("rating_year", "n_train").agg(
        F.sum(n_test).alias("n_test"),
        F.sum(F.when(n_earlier == 0, n_test).otherwise(F.col("n_new_item"))).alias(
            "n_cold"
        ),
        rmse_from_totals(squared_error, n_test).alias("rmse"),
    )


def _fit_yearly_item_models(ratings: DataFrame, lambda_item: float) -> DataFrame:
    """Fit global mean plus movie effect for each movie and test year, using prior years only.

    Each movie gets one row per test year, computed with a window over its prior yearly totals.
    """
    totals = materialize(rating_totals(ratings, "item_id", "year"))
    item_test_years = (
        totals.select("item_id")
        .distinct()
        .select("item_id", F.inline(_build_test_year_stats(totals)))
    )
    item_window = Window.partitionBy("item_id").orderBy("year")
    prior_years = item_window.rangeBetween(Window.unboundedPreceding, -1)
    n, mu = F.sum("n").over(prior_years), F.col("mu")
    b_item = regularized_mean(
        F.sum("rating_sum").over(prior_years) - n * mu, n, lambda_item
    )
    return (
        item_test_years.unionByName(totals, allowMissingColumns=True)
        .select(
            "item_id",
            F.col("year").alias("rating_year"),
            "n_train",
            n.isNull().alias("new_item"),
            (mu + zero_if_null(b_item)).alias("item_prediction"),
        )
        .filter(F.col("n_train").isNotNull())
    )


def _build_test_year_stats(totals: DataFrame) -> Column:
    """Build an array of every year except the first, with the count and mean of prior ratings."""
    yearly_totals = sorted(merge_totals(totals.drop("item_id"), key="year").collect())
    cumulative_counts = accumulate(row.n for row in yearly_totals)
    cumulative_sums = accumulate(row.rating_sum for row in yearly_totals)
    year_stats = [
        F.struct(
            F.lit(test_row.year),
            F.lit(n_train).cast("long"),
            F.lit(rating_sum / n_train),
        )
        for test_row, n_train, rating_sum in zip(
            yearly_totals[1:], cumulative_counts, cumulative_sums
        )
    ]
    return F.array(*year_stats).cast(
        "array<struct<year: int, n_train: bigint, mu: double>>"
    )
