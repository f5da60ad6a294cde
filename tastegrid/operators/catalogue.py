"""Upsert updates into the movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_catalogue(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing catalogue by ``item_id``.

    ``outcome`` is inserted, updated, unchanged, or kept if the movie is missing from ``updates``.
    """

    def pack_attributes(movies: DataFrame, alias: str) -> DataFrame:
        return movies.select("item_id", F.struct("title", "genres").alias(alias))

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_attributes(existing, "old")
        .join(pack_attributes(updates, "new"), "item_id", "full")
        .withColumn("entry", F.coalesce(new, old))
        .select("item_id", "entry.*", outcome.alias("outcome"))
    )
