"""Item-item similarity of movies, computed after removing movie and user effects.

Similarity is the cosine of two movies' residuals over their common raters, shrunk towards 0 when
there are few (Koren, 2008). It is exact, and rating pairs are never materialized as rows. Movies
are hashed into buckets (the ``panel`` columns), and each pair of buckets forms a tile. A tile
receives each user's residuals for its movies and sums their products. Tiles with too many ratings,
such as those containing a very popular movie, are sharded by user.

Each rating is replicated to one tile per bucket that its user has rated in. To avoid having all
copies on disk at once, tiles are processed in waves, and each wave keeps only its top pairs.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.models.additive import AdditiveModel
from tastegrid.models.co_ratings import DECIMALS, MIN_SQUARES, SUMS_SCHEMA, tile_sums
from tastegrid.operators.lookup import lookup
from tastegrid.session import short_lived_shuffles
from tastegrid.sources.dataset import PAIR_KEYS
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

SHRINKAGE = 100.0
# Target number of movies per bucket, and approximate maximum number of ratings per tile shard.
# Each shard emits a row per movie pair, so it needs far more ratings than the tile has pairs.
PANEL_ITEMS, SHARD_RATINGS = 1024, 2**25
# Each wave scans the materialized residuals once.
MAX_WAVES = 16


def similar_items(
    ratings: DataFrame,
    effects: AdditiveModel,
    n_places: int = 10,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Return each movie's top neighbours as ``item_id, place, neighbour_id, n_common, similarity``.

    ``effects`` must be fitted on ``ratings``. A user's repeated ratings of a movie are averaged.
    With n common raters, the cosine is weighted by ``(n - 1) / (n - 1 + shrinkage)``. Neighbours
    must have a positive similarity when rounded to nine decimals, and are ranked by that value,
    then by id.
    """
    spark = ratings.sparkSession
    result_scratch = Scratch(ratings.sparkSession)
    compute_sums = partial(tile_sums, n_places=n_places, shrinkage=shrinkage)
    with scratch_scope(), short_lived_shuffles(spark):
        tiles = _build_tiles(ratings, effects)
        n_buckets = _count_item_buckets(effects)
        (max_shards,) = (
            _count_ratings_per_bucket(effects, n_buckets)
            .agg(_n_shards(2 * F.max("load")))
            .first()
        )
        n_tiles, max_shards = math.comb(n_buckets + 1, 2), max_shards or 1
        n_waves = min(
            math.ceil(n_tiles / spark.sparkContext.defaultParallelism), MAX_WAVES
        )
        tile_id = F.expr("column_panel * (column_panel + 1L) DIV 2 + row_panel")
        partition_id = (F.floor(tile_id / n_waves) * max_shards + F.col("shard")).cast(
            "int"
        )

        def compute_wave_neighbours(wave: int) -> DataFrame:
            wave_tiles = tiles.where(tile_id % n_waves == wave)
            shards = wave_tiles.repartitionById(
                math.ceil(n_tiles / n_waves) * max_shards, partition_id
            )
            sums = shards.mapInArrow(compute_sums, from_arrow_schema(SUMS_SCHEMA))
            return materialize(
                _top_neighbours(_compute_similarities(sums, shrinkage), n_places)
            )

        candidates = reduce(
            DataFrame.union, map(compute_wave_neighbours, range(n_waves))
        )
        return result_scratch.write("lists", _top_neighbours(candidates, n_places))


def _compute_similarities(sums: DataFrame, shrinkage: float) -> DataFrame:
    """Aggregate shard sums into ``item_id, neighbour_id, n_common, similarity``.

    ``sums`` holds the ``SUMS_SCHEMA`` rows of all shards. Each pair is emitted in both directions.
    """
    totals = sums.groupBy("item_id", "neighbour_id").agg(
        *(F.sum(name).alias(name) for name in ("n_common", "xy", "xx", "yy"))
    )
    n_common_minus_one = F.col("n_common") - 1
    cosine = F.when(F.least("xx", "yy") >= MIN_SQUARES, F.expr("xy / sqrt(xx * yy)"))
    symmetric_pairs = F.array(
        F.struct("item_id", "neighbour_id"),
        F.struct(
            F.col("neighbour_id").alias("item_id"),
            F.col("item_id").alias("neighbour_id"),
        ),
    )
    similarity = cosine * F.try_divide(
        n_common_minus_one, n_common_minus_one + shrinkage
    )
    return totals.select(
        F.inline(symmetric_pairs), "n_common", similarity.alias("similarity")
    )


def _top_neighbours(pairs: DataFrame, n_places: int) -> DataFrame:
    pairs = pairs.withColumn("rounded", F.round("similarity", DECIMALS)).where(
        F.col("rounded") > 0
    )
    window = Window.partitionBy("item_id").orderBy(F.desc("rounded"), "neighbour_id")
    ranked = pairs.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= n_places
    )
    return ranked.select("item_id", "place", "neighbour_id", "n_common", "similarity")


def _build_tiles(ratings: DataFrame, effects: AdditiveModel) -> DataFrame:
    """Return one row per user and tile, with the user's residuals in ``rows`` and ``columns``.

    Each residual is materialized once, in a per-user row whose size is bounded by the catalogue.
    """
    n_buckets = _count_item_buckets(effects)
    mean_residuals = (
        effects.residual_triples(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(F.avg("residual").alias("mean"))
    )
    user_buckets = mean_residuals.repartition("user_id").groupBy(
        "user_id", _item_bucket(n_buckets)
    )
    user_buckets = user_buckets.agg(
        F.collect_list(F.struct("item_id", "mean")).alias("residuals")
    )
    user_buckets = lookup(
        user_buckets,
        materialize(_count_ratings_per_bucket(effects, n_buckets)),
        "panel",
    )
    bucket_list = F.collect_list(F.struct("panel", "residuals", "load")).alias("panels")
    users = user_buckets.groupBy("user_id").agg(bucket_list)
    users = materialize(
        users.where("size(panels) > 1 OR size(panels[0].residuals) > 1")
    )

    n_shards = _n_shards(F.col("row_load") + F.col("column_load"))
    return (
        users.selectExpr("*", "inline(panels) AS (row_panel, rows, row_load)")
        .selectExpr("*", "inline(panels) AS (column_panel, columns, column_load)")
        .where(
            "row_panel < column_panel OR (row_panel = column_panel AND size(rows) > 1)"
        )
        .withColumns(
            {"n_shards": n_shards, "shard": F.pmod(F.xxhash64("user_id"), n_shards)}
        )
        .drop("user_id", "panels", "row_load", "column_load")
    )


def _count_item_buckets(effects: AdditiveModel) -> int:
    return max(math.ceil(effects.items.count() / PANEL_ITEMS), 1)


def _item_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("item_id"), F.lit(n_buckets)).alias("panel")


def _count_ratings_per_bucket(effects: AdditiveModel, n_buckets: int) -> DataFrame:
    return effects.items.groupBy(_item_bucket(n_buckets)).agg(
        F.sum("n_item").alias("load")
    )


def _n_shards(n_ratings: Column) -> Column:
    return F.ceil(n_ratings / SHARD_RATINGS)
