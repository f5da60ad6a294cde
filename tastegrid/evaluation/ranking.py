"""Evaluate top-N recommendations against each user's relevant held-out movies."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.models.factorization import FactorModel
from tastegrid.models.recommendations import recommend
from tastegrid.operators.lookup import lookup, lookup_all
from tastegrid.operators.support import drop_missing_ratings
from tastegrid.sources.dataset import PAIR_KEYS
from tastegrid.sources.scratch import materialize

MIN_RELEVANT_RATING = 4.0


def evaluate_ranking(
    model: FactorModel,
    ratings: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    n_places: int = 10,
) -> DataFrame:
    """Compare each user's recommendations with a popularity baseline of the most rated movies.

    A movie is relevant if it is eligible for recommendation and has at least four stars in
    ``test``. Returns one row per user with relevant movies: their count ``n_liked``, the
    ``recommended`` ids, the model's ``n_hits`` and ``ndcg`` (normalized discounted cumulative
    gain), and the baseline's ``popular_hits`` and ``popular_ndcg``.
    """
    known_ids = {
        "user_id": [model.user_vectors.select("user_id")],
        "item_id": [model.item_vectors.select("item_id"), movies.select("item_id")],
    }
    relevant = test.filter(F.col("rating") >= MIN_RELEVANT_RATING).select(*PAIR_KEYS)
    eval_users = materialize(relevant.select("user_id").distinct())
    ratings = lookup(
        drop_missing_ratings(ratings).select(*PAIR_KEYS, "rating"),
        eval_users,
        "user_id",
        "inner",
    )
    ratings = materialize(
        ratings.groupBy(*PAIR_KEYS).agg(F.max("rating").alias("rating"))
    )
    relevant = (
        lookup_all(relevant, known_ids, "inner")
        .distinct()
        .join(ratings, list(PAIR_KEYS), "left_anti")
    )
    relevant = materialize(relevant.withColumn("is_hit", F.lit(True)))
    relevant_counts = relevant.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    user_vectors = materialize(model.user_vectors.join(relevant_counts, "user_id"))

    def evaluate_ranker(ranker: FactorModel, prefix: str) -> DataFrame:
        recommendations = recommend(ranker, ratings, movies, n_places).join(
            relevant, list(PAIR_KEYS), "left"
        )
        ranked_items = F.sort_array(F.collect_list(F.struct("place", "item_id")))
        gain = F.when(F.col("is_hit"), _dcg_discount(F.col("place"))).otherwise(0)
        return recommendations.groupBy("user_id").agg(
            ranked_items["item_id"].alias(f"{prefix}_list"),
            F.count("is_hit").cast("int").alias(f"{prefix}_hits"),
            F.sum(gain).alias(f"{prefix}_gain"),
        )

    # Express the popularity baseline as a rank-1 factorization with identical user vectors.
    popularity_model = replace(
        model,
        user_vectors=user_vectors.withColumn("factors", F.array(F.lit(1.0))),
        item_vectors=model.item_vectors.withColumn(
            "factors", F.array(F.col("n").cast("double"))
        ),
    )
    metrics = user_vectors.join(
        evaluate_ranker(replace(model, user_vectors=user_vectors), "own"), "user_id"
    )
    metrics = metrics.join(evaluate_ranker(popularity_model, "popular"), "user_id")
    ideal_ranks = F.sequence(F.lit(1), F.least("n_liked", F.lit(n_places)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + _dcg_discount(rank)
    )
    return metrics.select(
        "user_id",
        "n_liked",
        F.col("own_list").alias("recommended"),
        F.col("own_hits").alias("n_hits"),
        (F.col("own_gain") / ideal_dcg).alias("ndcg"),
        "popular_hits",
        (F.col("popular_gain") / ideal_dcg).alias("popular_ndcg"),
    )


def _dcg_discount(rank: Column) -> Column:
    return 1 / F.log2(rank + 1)
