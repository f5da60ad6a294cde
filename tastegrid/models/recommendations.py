"""Exact top-k search for each user's highest-scoring unrated movies under a factorization model.

Users and movies are partitioned into tiles of bounded size. A task searches one tile and emits only
each user's top k, so scores of all pairs are never stored, and most are never computed.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.models.factorization import FactorModel
from tastegrid.models.factorization.search import recommend_unseen
from tastegrid.operators.lookup import lookup
from tastegrid.operators.support import drop_missing_ratings
from tastegrid.session import shuffle_partitions, task_count

# The maximum users, ratings and movies per tile, and the minimum users that justify a task.
MAX_TILE_USERS = 200_000
MAX_TILE_RATINGS = 10_000_000
MAX_TILE_ITEMS = 100_000
MIN_TILE_USERS = 2_000


def recommend(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n_places: int = 10,
    max_tile_items: int = MAX_TILE_ITEMS,
) -> DataFrame:
    """Return ``user_id, place, item_id, title, score`` for every fitted user, ranked by score.

    Candidates are the fitted catalogue movies that the user has not rated. Ties go to the smaller
    ``item_id``.
    """
    candidates = model.item_vectors.join(movies, "item_id", "left_semi")
    n_item_buckets = max(math.ceil(model.item_vectors.count() / max_tile_items), 1)
    n_user_buckets = _count_user_buckets(model.user_vectors)

    # Collect each user's rated movies per item bucket to bound the size of each set.
    seen = (
        drop_missing_ratings(ratings)
        .groupBy("user_id", _hash_bucket("item_id", n_item_buckets).alias("item_slice"))
        .agg(F.collect_set("item_id").alias("seen"))
    )
    users = (
        model.user_vectors.withColumn("item_slice", _explode_buckets(n_item_buckets))
        .join(seen, ["user_id", "item_slice"], "left")
        .withColumn(
            "tile",
            _hash_bucket("user_id", n_user_buckets) * n_item_buckets
            + F.col("item_slice"),
        )
        .select("tile", "user_id", "factors", "seen")
    )
    # Replicate the movies to every user bucket. Few tasks read them, so repartition them first.
    items = (
        candidates.repartition(
            min(n_user_buckets, shuffle_partitions(ratings.sparkSession)), "item_id"
        )
        .withColumn("user_group", _explode_buckets(n_user_buckets))
        .withColumn(
            "tile",
            F.col("user_group") * n_item_buckets
            + _hash_bucket("item_id", n_item_buckets),
        )
        .select("tile", "item_id", "factors")
    )

    def search_tile(tile_users: pa.Table, tile_items: pa.Table) -> pa.Table:
        return recommend_unseen(tile_users, tile_items, n_places)

    users, items = (
        df.repartitionById(n_user_buckets * n_item_buckets, "tile").groupBy("tile")
        for df in (users, items)
    )
    top_k = users.cogroup(items).applyInArrow(
        search_tile, "user_id BIGINT, place INT, item_id BIGINT, score DOUBLE"
    )
    if n_item_buckets > 1:
        rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
        top_k = top_k.withColumn("place", F.row_number().over(rank_window))
        top_k = top_k.filter(F.col("place") <= n_places)
    with_titles = lookup(top_k, movies.select("item_id", "title"), "item_id")
    return with_titles.select("user_id", "place", "item_id", "title", "score")


def _count_user_buckets(users: DataFrame) -> int:
    n_users, n_ratings = users.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    n_buckets_by_users = task_count(
        users.sparkSession, n_users, MIN_TILE_USERS, MAX_TILE_USERS
    )
    return max(n_buckets_by_users, math.ceil(n_ratings / MAX_TILE_RATINGS))


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
