"""Distributed connected components for graphs of any size.

Each task first contracts its local edges into stars. While a component still spans several stars,
the large-star and small-star steps of Kiveris et al. (2014) merge them. Every iteration is
materialized to the shared scratch folder to truncate lineage and tolerate executor loss.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import materialize, materialize_with_count

EDGE_SCHEMA = "node BIGINT, root BIGINT"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have exactly two non-null columns: the endpoints of each edge, in either order.
    """
    return connected_components_from_materialized(
        *materialize_with_count(edges.toDF("node", "root")), edges_per_task
    )


def connected_components_from_materialized(
    edges: DataFrame, n_edges: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute ``connected_components`` of ``EDGE_SCHEMA`` rows already materialized and counted."""
    while n_edges:
        coalesced = edges.coalesce(n_edges // edges_per_task + 1)
        stars = materialize(
            coalesced.mapInArrow(partial(_contract_edges, edges_per_task), EDGE_SCHEMA)
        )
        if _are_stars_disjoint(stars):
            return stars
        edges, n_edges = materialize_with_count(
            _small_star(materialize(_large_star(stars)))
        )
    return edges


def get_component_members(components: DataFrame) -> DataFrame:
    """Return every ``node`` in the components, including roots, with its root as ``group``."""
    nodes = F.explode(F.array("node", "root")).alias("node")
    return components.select(F.col("root").alias("group"), nodes).distinct()


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch.slice(start, limit))
            n_buffered += len(buffer[-1])
            if n_buffered >= limit:
                yield _union_find(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _union_find(pa.concat_batches(buffer))


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorized union-find: attach each root to its smallest adjacent root, compress paths."""
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every leaf appears exactly once, never under a second root or as a root."""
    endpoints = stars.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    counts = endpoints.groupBy("end").agg(
        F.count("*").alias("n"), F.max("is_leaf").alias("is_leaf")
    )
    return counts.filter("is_leaf = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup(edges, materialize(min_neighbours), "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    new_edges = (
        lookup(edges, min_neighbours, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return new_edges.union(min_neighbours).toDF("node", "root").distinct()
