"""Find each query's nearest neighbours by inner product, using multiprobe p-stable LSH.

Vectors are partitioned into cells of bounded size by their bucket in the first hash table. Each
cell holds all hash tables for its own vectors, and a directory maps buckets to cells. A query is
routed only to cells that contain a bucket it probes. Within a cell, candidates from all tables are
deduplicated before exact scoring, so no pair is scored twice. A cell that receives many queries is
replicated across several tiles, and each tile emits at most the top k matches per query.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.llm.batches import sliced_udf
from tastegrid.llm.reranking import MATCH_SCHEMA, VECTORS_PER_BATCH, find_top_k_matches
from tastegrid.llm.stable_hashing import HashFamily
from tastegrid.llm.vectors import as_matrix, l2_norm, deduplicate_vectors
from tastegrid.operators.lookup import lookup
from tastegrid.session import task_count
from tastegrid.sources.scratch import (
    Scratch,
    materialize,
    materialize_with_count,
    scratch_scope,
)


@dataclass(frozen=True)
class NeighbourSearch:
    """Searches ``n_tables`` hash tables, probing ``n_probes`` buckets in each.

    Bucket width and hashes per table are tuned to reach ``target_recall`` on a sample of at most
    ``sample_queries`` queries. Every vector is indexed. A tile holds up to about ``cell_bytes`` of
    vectors and ``tile_queries`` queries; these limits do not affect the result.
    """

    k: int = 20
    n_tables: int = 12
    n_probes: int = 32
    target_recall: float = 0.96
    sample_queries: int = 200
    cell_bytes: int = 32 << 20
    tile_queries: int = 8_192
    seed: int = 0

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top k neighbours of each query as ``query_id, rank, vec_id, score``.

        Both inputs have ``vec_id`` and ``embedding`` columns. The score is the double-precision
        inner product, with ties broken by the smaller id. Self-matches are excluded. Queries with
        fewer than k candidates fall back to exhaustive search. Rows with a null id are ignored, as
        are vectors that are null, zero, or contain null or non-finite values. For duplicate ids,
        the smallest vector is used. Short vectors are zero-padded. Empty input returns no rows.
        """
        output_scratch = Scratch(vectors.sparkSession)
        with scratch_scope():
            index, queries = _VectorIndex(vectors, self), materialize(
                _filter_valid_vectors(queries)
            )
            matches = materialize(index.nearest(queries, index.tuned_for(queries)))

            complete_ids = matches.where(F.col("rank") == self.k).select("query_id")
            fallback_queries = queries.join(
                complete_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            fallback_queries, n_fallback = materialize_with_count(fallback_queries)
            if n_fallback:
                matches = matches.join(complete_ids, "query_id", "left_semi")
                matches = matches.union(
                    index.nearest(fallback_queries, index.exhaustive)
                )
            return output_scratch.write("neighbours", matches)


class _VectorIndex:
    """Materializes the valid vectors and searches them with a given hash family."""

    def __init__(self, vectors: DataFrame, settings: NeighbourSearch):
        aggregates = {
            "dimension": F.max(F.size("embedding")),
            "radius": F.max(l2_norm("embedding")),
        }
        self.vectors, totals = Scratch(vectors.sparkSession).write_with_totals(
            "vectors", _filter_valid_vectors(vectors), aggregates
        )
        self.n_vectors = totals["n_rows"]
        self.settings = settings
        self.exhaustive = HashFamily(totals["dimension"] or 1, totals["radius"] or 1.0)

    def tuned_for(self, queries: DataFrame) -> HashFamily:
        """Tune the hash family on the exact neighbours of a bounded sample of the queries."""
        settings = self.settings
        dimension = self.exhaustive.dimension
        sample = materialize(
            queries.orderBy(F.xxhash64("vec_id")).limit(settings.sample_queries)
        )
        ground_truth = F.broadcast(materialize(self.nearest(sample, self.exhaustive)))
        neighbours = self.vectors.join(ground_truth, "vec_id").toArrow()
        if not len(neighbours):
            return self.exhaustive
        sample = sample.toArrow().sort_by("vec_id")
        hash_params = {
            name: getattr(settings, name) for name in ("n_tables", "n_probes", "seed")
        }
        return replace(self.exhaustive, **hash_params).tuned(
            as_matrix(sample["embedding"].combine_chunks(), dimension),
            np.searchsorted(sample["vec_id"], neighbours["query_id"]),
            as_matrix(neighbours["embedding"].combine_chunks(), dimension),
            settings.target_recall,
        )

    def nearest(self, queries: DataFrame, family: HashFamily) -> DataFrame:
        """Return the top k matches for each query from the buckets it probes."""
        k = self.settings.k
        vector_groups, query_groups = (
            df.groupBy("tile") for df in self.tiles(queries, family)
        )
        matches = vector_groups.cogroup(query_groups).applyInArrow(
            lambda tile_vectors, tile_queries: find_top_k_matches(
                tile_vectors, tile_queries, k, family
            ),
            from_arrow_schema(MATCH_SCHEMA),
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def tiles(
        self, queries: DataFrame, family: HashFamily
    ) -> tuple[DataFrame, DataFrame]:
        """Partition the vectors and the queries by tile, both as ``tile, vec_id, embedding``."""
        spark = queries.sparkSession
        cell_capacity = self.settings.cell_bytes / (8 * family.dimension)
        n_cells = task_count(spark, self.n_vectors, cell_capacity / 16, cell_capacity)
        if family.n_hashes:
            vector_cells, query_cells = self._by_directory(queries, family, n_cells)
        else:
            vector_cells = self.vectors.withColumn(
                "cell", F.pmod(F.xxhash64("vec_id"), F.lit(n_cells))
            )
            all_cells = F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1)))
            query_cells = queries.select("vec_id", all_cells.alias("cell"))

        n_replicas = F.ceil(F.count("*") / self.settings.tile_queries).alias("n_copies")
        replica_counts, totals = Scratch(spark).write_with_totals(
            "copies",
            query_cells.groupBy("cell").agg(n_replicas),
            {"most": F.max("n_copies")},
        )

        def partition_by_tile(df: DataFrame, salt: Column) -> DataFrame:
            tile = (F.col("copy") * n_cells + F.col("cell")).cast("int").alias("tile")
            tiled = df.withColumn("copy", salt).select(tile, "vec_id", "embedding")
            return tiled.repartitionById(n_cells * (totals["most"] or 1), "tile")

        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
        query_salt = F.pmod(F.xxhash64("vec_id"), F.col("n_copies"))
        tiled_vectors = partition_by_tile(
            lookup(vector_cells, replica_counts, "cell", "inner"), all_salts
        )
        return tiled_vectors, partition_by_tile(
            lookup(query_cells, replica_counts, "cell").join(queries, "vec_id"),
            query_salt,
        )

    def _by_directory(
        self, queries: DataFrame, family: HashFamily, n_cells: int
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each vector a ``cell`` and map each query's ``vec_id`` to the cells to search.

        Cells are equal-sized range partitions of the first table, so a skewed bucket spans several.
        """
        hashed = self.vectors.withColumn(
            "buckets", _assign_buckets(family.buckets, family.dimension)
        )
        partitioned = hashed.repartitionByRange(
            n_cells, F.col("buckets")[0], F.xxhash64("vec_id")
        )
        vector_cells = materialize(
            partitioned.withColumn("cell", F.spark_partition_id() % n_cells)
        )
        entries = vector_cells.select(F.explode("buckets").alias("bucket"), "cell")
        directory = materialize(
            entries.groupBy("bucket").agg(F.collect_set("cell").alias("cells"))
        )

        probe_bucket = F.explode_outer(
            _assign_buckets(family.probes, family.dimension)
        ).alias("bucket")
        bucket_hits = lookup(
            queries.select("vec_id", probe_bucket), directory, "bucket", "inner"
        )
        query_cells = bucket_hits.select(
            "vec_id", F.explode("cells").alias("cell")
        ).distinct()
        return vector_cells, materialize(query_cells)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return deduplicate_vectors(df.where(F.exists("embedding", lambda x: x != 0)))


def _assign_buckets(hash_fn: Callable, dimension: int) -> Column:
    """Return the array of buckets that ``hash_fn`` assigns to each ``embedding``."""

    def hash_batch(vectors: pa.ListArray) -> pa.ListArray:
        buckets = hash_fn(as_matrix(vectors, dimension))
        return pa.array(list(buckets.reshape(len(vectors), -1)))

    return sliced_udf(
        hash_batch, "ARRAY<BIGINT>", limit=4 * dimension * VECTORS_PER_BATCH
    )("embedding")
