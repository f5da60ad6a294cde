"""Partition ratings into bounded-size blocks and assign the blocks to tasks.

Ratings are hash-partitioned by user. Users with too many ratings are salted across several blocks,
and popular movies are spread across all blocks, so no hot key can overload a task. Block size
bounds task memory. Task count determines shuffle volume, since each task emits one partial sum per
movie per pass, regardless of how many blocks it holds.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.models.factorization import packing
from tastegrid.models.factorization.settings import NO_FOLD, Trial
from tastegrid.operators.lookup import lookup
from tastegrid.sources.dataset import PAIR_KEYS
from tastegrid.sources.scratch import Scratch, materialize_with_count

# Limits on rows and work (rows times the total rank of the trials) per block and per task.
MAX_BLOCK_ROWS, MAX_BLOCK_WORK = 2**19, 2**27
MAX_TASK_ROWS, MIN_TASK_WORK = 2**26, 2**20
# Below MIN_ROWS_PER_SUM ratings per movie, a task's shuffle cost outweighs its compute. Those cores
# are better used for other trials, in up to MAX_LANES concurrent batches.
MIN_ROWS_PER_SUM, MAX_LANES = 32, 4
# Skewed users are split into chunks of 1 / PIECES_PER_BLOCK of a block, subject to a minimum size.
PIECES_PER_BLOCK = 4
MIN_PIECE_ROWS = 2**14
# Hash buckets per block for skew detection. A typical bucket is much smaller than a chunk.
BUCKETS_PER_BLOCK = 32

CELL_COLUMNS = ("item_id", "fold", "n", "mean", "scatter")


@dataclass(frozen=True)
class Layout:
    """Partitioning plan: block count, task count and the row threshold for splitting users.

    ``n_lanes`` batches of trials process the blocks concurrently. The layout does not affect
    results, apart from floating-point rounding.
    """

    n_blocks: int
    n_partitions: int
    piece_rows: float
    n_lanes: int = 1

    @classmethod
    def choose(
        cls,
        spark: SparkSession,
        n_rows: int,
        n_items: int,
        ranks: Sequence[int],
        max_total_rank: int,
    ) -> "Layout":
        """Choose a layout for the given trial ranks, with up to ``max_total_rank`` per batch."""
        n_cores = spark.sparkContext.defaultParallelism
        parallelism = min(n_cores, math.ceil(n_rows * sum(ranks) / MIN_TASK_WORK))
        max_efficient_tasks = max(n_rows // max(MIN_ROWS_PER_SUM * n_items, 1), 2)
        concurrency = max(
            min(parallelism // max_efficient_tasks, len(ranks), MAX_LANES), 1
        )
        n_tasks = max(math.ceil(parallelism / concurrency), 2)
        n_tasks *= n_rows // (n_tasks * MAX_TASK_ROWS) + 1
        rows_per_block = min(
            MAX_BLOCK_ROWS, MAX_BLOCK_WORK // min(sum(ranks), max_total_rank)
        )
        n_blocks = n_tasks * (n_rows // (n_tasks * rows_per_block) + 1)
        rows_per_chunk = max(n_rows / n_blocks / PIECES_PER_BLOCK, MIN_PIECE_ROWS)
        return cls(n_blocks, n_tasks, rows_per_chunk, concurrency)

    def n_pieces(self) -> Column:
        """Return an aggregate expression for the number of blocks to split a user across."""
        return F.ceil(F.count("*") / self.piece_rows)

    def crowded_rows(self, rows: DataFrame) -> DataFrame | None:
        """Return all rows of potentially skewed users, or None if there are none.

        Counting by hash bucket shuffles far fewer rows than counting by user. Only a bucket with
        more than ``piece_rows`` rows can contain a skewed user, and there are few per block.
        """
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.n_blocks * BUCKETS_PER_BLOCK))
        counts_df = rows.groupBy(bucket).count().where(F.col("count") > self.piece_rows)
        skewed_buckets = [bucket_id for bucket_id, _ in counts_df.collect()]
        return rows.where(bucket.isin(skewed_buckets)) if skewed_buckets else None

    def deal(self, rows: DataFrame, split_users_df: DataFrame | None) -> DataFrame:
        """Convert ``user_id, item_id, fold, value`` rows to cells and assign each a ``block``.

        A cell has ``user_id``, ``is_split`` and ``CELL_COLUMNS``. It summarizes ``n`` rows of one
        user, movie and fold by their ``mean`` and sum of squared deviations (``scatter``).
        ``split_users_df`` holds ``n_pieces`` for users with more than one chunk, if there are any.
        """
        base_block = self.slot(F.xxhash64("user_id"))
        cell_exprs = (
            base_block,
            *PAIR_KEYS,
            "fold",
            F.lit(1),
            "value",
            F.lit(0.0),
            F.lit(False),
        )
        if split_users_df is None:
            cells_df = rows.select(*cell_exprs)
        else:
            # Salting by movie cannot spread duplicate pairs, so aggregate them into one cell.
            rows = lookup(rows, split_users_df, "user_id")
            salted_block = self.slot(
                base_block + F.pmod(F.xxhash64(*PAIR_KEYS), F.col("n_pieces"))
            )
            salted = rows.where("n_pieces > 1").groupBy(
                salted_block.alias("block"), *PAIR_KEYS, "fold"
            )
            salted = salted.agg(
                F.count("*"),
                F.avg("value"),
                F.var_pop("value") * F.count("*"),
                F.lit(True),
            )
            cells_df = rows.where("n_pieces IS NULL").select(*cell_exprs).union(salted)
        cells_df = cells_df.toDF("block", "user_id", *CELL_COLUMNS, "is_split")
        return cells_df.withColumns(
            {name: F.col(name).cast("float") for name in ("mean", "scatter")}
        )

    def parcels(self, cells_df: DataFrame) -> DataFrame:
        """Repartition cells by block as binary payloads, so Spark shuffles and sorts few rows.

        The ``packing.PLAIN_CELL`` columns may be omitted if every cell has those default values.
        """
        return self.spread(
            cells_df.mapInArrow(packing.parcels, from_arrow_schema(packing.PARCELS))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition directly by block ID, since hashing so few values would cause skew."""
        return rows.repartitionById(self.n_partitions, "block")

    def slot(self, hash_value: Column) -> Column:
        """Map an integer hash to a block ID."""
        return F.pmod(hash_value, F.lit(self.n_blocks)).cast("int")


class PartitionedRatings:
    """Ratings (``user_id, item_id, fold, value``) partitioned once for reuse across trial batches.

    ``blocks`` has the ``packing.PACKED`` schema. The input is scanned three times, plus once more
    if any user may be too large for a block.
    """

    def __init__(self, rows: DataFrame, trials: Sequence[Trial], max_total_rank: int):
        spark = rows.sparkSession
        rows = rows.select(
            *(F.col(key).cast("long") for key in PAIR_KEYS), "fold", "value"
        ).dropna()
        self._folds = sorted({trial.held_out_fold for trial in trials})
        train_filters = [F.col("fold") != fold for fold in self._folds]

        def aggregate_by_key(
            rows: DataFrame, side: str, *extra_aggs: Column
        ) -> DataFrame:
            grouped = rows.groupBy(
                F.lit(side).alias("side"), F.col(f"{side}_id").alias("key_id")
            )
            return grouped.agg(
                F.array(*map(F.count_if, train_filters)).alias("n"), *extra_aggs
            )

        train_sums = F.array(
            *(F.sum(F.when(is_train, F.col("value"))) for is_train in train_filters)
        )
        mean_exprs = {
            f"mean_{i}": F.expr(f"try_divide(sum(sums[{i}]), sum(n[{i}]))")
            for i in range(len(self._folds))
        }
        self._keys, totals = Scratch(spark).write_with_totals(
            "items",
            aggregate_by_key(
                rows, "item", train_sums.alias("sums"), F.count("*").alias("n_all")
            ),
            {"n_all": F.zeroifnull(F.sum("n_all")), **mean_exprs},
            keep=("side", "key_id", "n"),
        )
        self.means = dict(zip(self._folds, map(totals.get, mean_exprs)))
        self.n_items = totals["n_rows"]
        ranks = [trial.settings.rank for trial in trials]
        self.layout = Layout.choose(
            spark, totals["n_all"], self.n_items, ranks, max_total_rank
        )

        self.n_split, chunk_counts_df = 0, None
        if (skew_candidates_df := self.layout.crowded_rows(rows)) is not None:
            users_df = aggregate_by_key(
                skew_candidates_df, "user", self.layout.n_pieces().alias("n_pieces")
            )
            split_users_df, self.n_split = materialize_with_count(
                users_df.where("n_pieces > 1")
            )
            chunk_counts_df = (
                split_users_df.selectExpr("key_id AS user_id", "n_pieces")
                if self.n_split
                else None
            )
            self._keys = self._keys.union(split_users_df.drop("n_pieces"))
        cells_df = self.layout.deal(rows, chunk_counts_df)
        if chunk_counts_df is None:
            # Transferring rows to Python is the bottleneck here, and its cost grows per column.
            cells_df = cells_df.drop(*packing.PLAIN_CELL)
        payloads_by_block = self.layout.parcels(cells_df).groupBy("block")
        eval_only_fold = self._folds[0] if len(self._folds) == 1 else NO_FOLD
        self.blocks = payloads_by_block.applyInArrow(
            lambda payloads: packing.pack(payloads, eval_only_fold),
            from_arrow_schema(packing.PACKED),
        )

    def shared_keys(self, trials: Sequence[Trial]) -> DataFrame:
        """Return ``side, key_id`` and per-trial training counts ``n`` for movies and split users."""
        count_exprs = (
            f"n[{self._folds.index(trial.held_out_fold)}]" for trial in trials
        )
        return self._keys.selectExpr(
            "side", "key_id", f"array({', '.join(count_exprs)}) AS n"
        )
