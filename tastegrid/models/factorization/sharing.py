"""Distribute shared vectors to the blocks and aggregate the blocks' partial sums.

Vectors within a size threshold are broadcast; above it, they stay in a table and are joined to the
blocks that need them. Both strategies run the same functions and produce the same results. Each
task combines the sums of its blocks before the shuffle. Tree aggregation then merges these sums,
so no task receives input from more than ``FAN_IN`` others. The tasks at the top of the tree update
the vectors, so the sums never leave the executors.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.models.factorization import tasks
from tastegrid.models.factorization.blocks import PartitionedRatings, Layout
from tastegrid.models.factorization.packing import Cells, unpack
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

MAX_BROADCAST_BYTES = 2**25
FAN_IN = 64
# Target bytes of partial sums per task when updating broadcast vectors.
SHARD_BYTES = 2**24
KEY = list(tasks.KEY)

BlockFunction = Callable[[Cells, pa.Table], pa.Table]
UpdateFunction = Callable[[pa.Table, pa.Table], pa.Table]
Batches = Iterator[pa.RecordBatch]


class BroadcastVectors:
    """Shared vectors, broadcast when their sums (``n_bytes``), and hence the vectors, are small."""

    def __init__(
        self,
        ratings: PartitionedRatings,
        keys_df: DataFrame,
        start: Callable,
        n_bytes: int,
    ):
        self._spark = keys_df.sparkSession
        self._layout = ratings.layout
        self._n_shards = max(
            n_bytes * min(ratings.layout.n_partitions, FAN_IN) // SHARD_BYTES, 2
        )
        self._vectors = start(keys_df.toArrow())
        self._sent = self._spark.sparkContext.broadcast(self._vectors)

    def table(self) -> DataFrame:
        """Return the current vectors as a DataFrame."""
        return self._spark.createDataFrame(self._vectors.combine_chunks())

    def visit(
        self, blocks: DataFrame, visit: BlockFunction, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``visit`` to every block, pre-aggregating ``tasks.SUMS`` rows within each task."""
        return blocks.mapInArrow(
            partial(_map_blocks, visit, self._sent), from_arrow_schema(schema)
        )

    def absorb(self, sums: DataFrame, move: UpdateFunction) -> np.ndarray:
        """Update the vectors from the partial sums and return the error totals."""
        shards_df = _tree_aggregate(sums, self._layout, FAN_IN).repartition(
            self._n_shards, "key_id"
        )
        update_fn = partial(_update_shard, move, self._sent)
        updates = shards_df.mapInArrow(
            update_fn, from_arrow_schema(tasks.MOVED)
        ).toArrow()
        self._vectors = tasks.apply_vector_updates(self._vectors, updates)
        self._sent.destroy()
        self._sent = self._spark.sparkContext.broadcast(self._vectors)
        return tasks.aggregate_side_sums(updates, "errors")[1]


class JoinedVectors:
    """Shared vectors of any size, rewritten to the scratch directory after each update."""

    def __init__(
        self, ratings: PartitionedRatings, keys_df: DataFrame, start: Callable
    ):
        required_keys_df = ratings.blocks.mapInArrow(
            tasks.needed_keys, from_arrow_schema(tasks.NEEDS)
        )
        self._needs = materialize(required_keys_df)
        self._layout = ratings.layout
        self._folder = Scratch(keys_df.sparkSession)
        initial_df = self._by_shard(keys_df).applyInArrow(
            lambda shard_keys: start(shard_keys), from_arrow_schema(tasks.SHARED)
        )
        self._vectors = self._folder.write("vectors", initial_df)

    def table(self) -> DataFrame:
        """Return the current vectors as a DataFrame."""
        return self._vectors

    def visit(
        self, blocks: DataFrame, visit: BlockFunction, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``visit`` to every block, pre-aggregating ``tasks.SUMS`` rows within each task."""

        def process_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
            results = (visit(unpack(data), vectors) for data in block["data"])
            return pa.concat_tables([schema.empty_table(), *results]).combine_chunks()

        vectors_by_block = self._layout.spread(
            lookup(self._needs, self._vectors, KEY)
        ).groupBy("block")
        cogrouped = blocks.groupBy("block").cogroup(vectors_by_block)
        results_df = cogrouped.applyInArrow(process_block, from_arrow_schema(schema))
        return results_df.mapInArrow(tasks.combined, results_df.schema)

    def absorb(self, sums: DataFrame, move: UpdateFunction) -> np.ndarray:
        """Update the vectors from the partial sums and return the error totals."""
        previous_scratch, self._folder = self._folder, Scratch(sums.sparkSession)
        with scratch_scope():
            sums = materialize(_tree_aggregate(sums, self._layout, 1))
            updated_df = (
                self._by_shard(self._vectors)
                .cogroup(self._by_shard(sums))
                .applyInArrow(
                    lambda vectors, shard_sums: move(vectors, shard_sums),
                    from_arrow_schema(tasks.SHARED),
                )
            )
            self._vectors = self._folder.write("vectors", updated_df)
            errors = sums.where("side = 'errors'").toArrow()
        previous_scratch.discard()
        return tasks.aggregate_side_sums(errors, "errors")[1]

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        return rows.withColumn(
            "shard", self._layout.slot(F.xxhash64("key_id"))
        ).groupBy("shard")


def _map_blocks(visit: BlockFunction, sent: Broadcast, blocks: Batches) -> Batches:
    results = (
        visit(unpack(data), sent.value) for batch in blocks for data in batch["data"]
    )
    return tasks.combined(batch for result in results for batch in result.to_batches())


def _update_shard(move: UpdateFunction, sent: Broadcast, sums: Batches) -> Batches:
    if sums := list(sums):
        yield from tasks.update_shard(
            move, sent.value, pa.Table.from_batches(sums)
        ).to_batches()


def _tree_aggregate(sums: DataFrame, layout: Layout, n_left: int) -> DataFrame:
    """Merge the sums of adjacent partitions level by level, down to at most ``n_left`` groups."""

    def sum_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        totals = tasks.sum_by_key(group)
        return totals.append_column("origin", pa.repeat(key[0], len(totals)))

    n_origins = layout.n_partitions
    origin = F.spark_partition_id()
    while n_origins > n_left:
        n_origins = math.ceil(n_origins / FAN_IN)
        group_cols = {
            "origin": (origin / FAN_IN).cast("int"),
            "shard": F.pmod(F.xxhash64("key_id"), F.lit(layout.n_blocks // n_origins)),
        }
        grouped = sums.withColumns(group_cols).groupBy(*group_cols)
        origin = F.col("origin")
        sums = grouped.applyInArrow(
            sum_group, from_arrow_schema(tasks.SUMS).add("origin", "integer")
        )
    return sums
