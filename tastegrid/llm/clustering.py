"""K-means clustering of embeddings in integer arithmetic, for bit-for-bit reproducible results.

The vectors are materialized once in fixed point and never shuffled. Each iteration broadcasts the
centroids, assigns vectors with ``threshold_search`` and computes per-cluster partial sums in each
task. Only those sums are shuffled, so skewed cluster sizes add no cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    sizes_to_offsets,
    broadcast_per_worker,
    sliced_udf,
    slice_by_bytes,
    build_struct_array,
)
from tastegrid.llm.threshold_search import DISTANCE_SENTINEL, SortedCentroids
from tastegrid.llm.vectors import as_matrix, to_fixed_point, is_finite
from tastegrid.session import create_local_dataframe
from tastegrid.sources.scratch import Scratch, scratch_scope

# Upper bound on n_clusters * dimension, which caps the centroid broadcast at 32 MB.
MAX_CENTROID_VALUES = 2**22
SLICE_BYTES = 2 << 20
CLUSTER_SUMS_SCHEMA = "cluster INT, n BIGINT, sums ARRAY<BIGINT>"


class ClusteringResult(NamedTuple):
    """Cluster assignments and centroids. Distances are squared; inertia is their sum per cluster.

    ``members`` has ``vec_id, cluster, distance``. ``centroids`` has ``cluster, centroid, n_members,
    inertia`` and includes empty clusters.
    """

    members: DataFrame
    centroids: DataFrame


@dataclass(frozen=True)
class CentroidClustering:
    """Lloyd's k-means on vectors quantized to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and
    updates the centroid of each non-empty cluster to the floor of its mean. A final assignment
    runs after the last iteration.
    """

    n_clusters: int = 8
    dimension: int = 64
    n_rounds: int = 10
    scale: int = 1024
    seed: int = 3

    def __post_init__(self) -> None:
        n_values = self.n_clusters * self.dimension
        if self.n_clusters < 1 or not 0 < n_values <= MAX_CENTROID_VALUES:
            raise ValueError(
                f"Centroids must hold 1 to {MAX_CENTROID_VALUES} numbers: {self}"
            )

    def fit(self, vectors: DataFrame) -> ClusteringResult:
        """Cluster a DataFrame of ``vec_id`` and ``embedding``.

        Vectors that are null, have the wrong dimension, or contain null or non-finite values are
        dropped. All other rows are clustered and returned, including duplicates; rows with a null
        id are picked last as initial centroids. With fewer vectors than ``n_clusters`` there is one
        cluster per vector, so empty input yields none. Raises ``ValueError`` if the value range is
        so wide that a distance could overflow 64 bits.
        """
        output = Scratch(vectors.sparkSession)
        with scratch_scope():
            points = self._stored(vectors)
            centroids = self._first_centroids(points)
            for _ in range(self.n_rounds):
                centroids, previous = _update_centroids(points, centroids), centroids
                if np.array_equal(centroids, previous):
                    break
            members = output.write("members", _assign_clusters(points, centroids))
        return ClusteringResult(
            members, output.write("centroids", _summarize_clusters(centroids, members))
        )

    def _stored(self, vectors: DataFrame) -> DataFrame:
        valid = vectors.filter(
            (F.size("embedding") == self.dimension) & is_finite("embedding")
        )
        points = valid.select(
            "vec_id", to_fixed_point("embedding", self.scale).alias("point")
        )
        bounds = {
            "low": F.min(F.array_min("point")),
            "high": F.max(F.array_max("point")),
        }
        points, bounds = Scratch(vectors.sparkSession).write_with_totals(
            "points", points, bounds
        )
        value_range = max(bounds["high"] or 0, 0) - min(bounds["low"] or 0, 0)
        if self.dimension * value_range**2 >= DISTANCE_SENTINEL:
            raise ValueError(f"Distances at scale {self.scale} might not fit 64 bits")
        return points

    def _first_centroids(self, points: DataFrame) -> np.ndarray:
        id_hash = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        ordered = points.withColumn("lot", id_hash).orderBy(
            F.asc_nulls_last("lot"), "point"
        )
        initial = ordered.limit(self.n_clusters).toArrow()["point"].combine_chunks()
        return as_matrix(initial, self.dimension, np.int64)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, collecting only the updated centroids to the driver."""
    get_index = broadcast_per_worker(points.sparkSession, SortedCentroids, centroids)
    sums = points.select("point").mapInArrow(
        partial(_sum_by_cluster, get_index), CLUSTER_SUMS_SCHEMA
    )
    sums = sums.select("cluster", "n", F.posexplode("sums").alias("axis", "total"))
    totals = sums.groupBy("cluster", "axis").agg(
        F.sum(F.col("total").cast("decimal(28, 0)")).alias("total"),
        F.sum("n").alias("n"),
    )
    means = totals.selectExpr(
        "cluster", "axis", "(total - pmod(total, n)) DIV n"
    ).toArrow()
    cluster, axis, mean = (column.to_numpy() for column in means.columns)
    updated = centroids.copy()
    updated[cluster, axis] = mean
    return updated


def _sum_by_cluster(
    lists: Callable[[], SortedCentroids], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(lists().centroids)
    counts = np.zeros(len(sums), np.int64)
    for batch in batches:
        for rows in slice_by_bytes(batch["point"], SLICE_BYTES):
            points = as_matrix(batch["point"][rows], sums.shape[1], np.int64)
            clusters = lists().nearest(points).cluster
            nonempty, sizes = np.unique(clusters, return_counts=True)
            sums[nonempty] += np.add.reduceat(
                points[np.argsort(clusters)], sizes_to_offsets(sizes)[:-1]
            )
            counts[nonempty] += sizes
    nonempty = np.flatnonzero(counts).astype(np.int32)
    if len(nonempty):
        yield pa.record_batch(
            {"cluster": nonempty, "n": counts[nonempty], "sums": list(sums[nonempty])}
        )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    get_index = broadcast_per_worker(points.sparkSession, SortedCentroids, centroids)
    dimension = centroids.shape[1]

    def assign_batch(batch: pa.ListArray) -> pa.StructArray:
        nearest = get_index().nearest(as_matrix(batch, dimension, np.int64))
        return build_struct_array(cluster=nearest.cluster, distance=nearest.distance)

    nearest = sliced_udf(assign_batch, "cluster INT, distance BIGINT", SLICE_BYTES)(
        "point"
    )
    return points.select("vec_id", nearest.alias("nearest")).select(
        "vec_id", "nearest.*"
    )


def _summarize_clusters(centroids: np.ndarray, members: DataFrame) -> DataFrame:
    rows = enumerate(centroids.tolist())
    centroids_df = create_local_dataframe(
        members.sparkSession, rows, "cluster INT, centroid ARRAY<BIGINT>"
    )
    totals = members.groupBy("cluster").agg(
        F.count("*").alias("n_members"), F.sum("distance").alias("inertia")
    )
    return centroids_df.join(totals, "cluster", "left").fillna(0)
