"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in size-limited blocks, so scoring does not shuffle the vectors. Each task
scores all of its vectors and builds a histogram. The merged histogram identifies the bin containing
a query's kth score, and that bin is subdivided until it holds few scores or a single value. A final
pass keeps only the scores in or above that bin. Scores are not persisted between passes, and each
task emits about k rows per query, regardless of how many vectors tie.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.score_histograms import (
    BIN_SCHEMA,
    SCORE_SCHEMA,
    QueryBlock,
    select_exact_dtype,
)
from tastegrid.llm.vectors import (
    as_matrix,
    to_fixed_point,
    l2_norm,
    deduplicate_vectors,
)
from tastegrid.sources.scratch import Scratch, scratch_scope

# Ensures that the width of the widest score range, [-bound, bound], fits in 64 bits.
MAX_SCORE_BOUND = 2**61
# Prevents rounding error in the two norms from leaving a score outside the initial range.
NORM_SAFETY_FACTOR = 1 + 1e-9

ScanFunction = Callable[
    [QueryBlock, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


@dataclass(frozen=True)
class ExactTopK:
    """Top-k search by exact inner product of the fixed-point vectors ``floor(scale * x)``.

    A score range is split into ``n_bins`` bins while it holds more than ``n_spare`` excess scores.
    These two settings and ``block_bytes``, the query block size, never affect the result.
    """

    k: int = 10
    scale: int = 1024
    n_bins: int = 256
    n_spare: int = 32
    block_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if self.k < 1 or self.n_bins < 2:
            raise ValueError(
                f"A search needs a k of 1 or more, and 2 or more bins: {self}"
            )

    def search(self, vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` given two tables of ``vec_id`` and ``embedding``.

        Each query gets its k highest scores, or all of them if there are fewer. Ties are broken by
        lowest id, and self-matches are excluded. Rows with a null id, a null vector, or null or
        non-finite elements are ignored. Rows are deduplicated by id, keeping the smallest vector.
        Short vectors are zero-padded, so an empty one scores 0. Empty input produces no rows.
        Raises ``ValueError`` if the norms are so large that a score could overflow 64 bits.
        """
        output_folder = Scratch(vectors_df.sparkSession)
        with scratch_scope():
            vectors_df, stats = self._stored(vectors_df)
            max_norm = (stats["radius"] or 0) * NORM_SAFETY_FACTOR
            dimension = stats["dimension"] or 1
            queries_per_block = max(
                self.block_bytes // (8 * (dimension + self.n_bins)), 1
            )
            n_blocks = queries_df.count() // queries_per_block + 1
            hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
            for block_id in range(n_blocks):
                block = self._widest_ranges(
                    queries_df.filter(hash_bucket == block_id), dimension, max_norm
                )
                active_rows = np.arange(len(block.ids))
                while len(active_rows):
                    active_rows = self._narrow(vectors_df, block, active_rows)
                output_folder.write(
                    f"block-{block_id}", self._ranked(vectors_df, block)
                )
        return output_folder.read("block-*")

    def _in_fixed_point(self, df: DataFrame) -> DataFrame:
        return deduplicate_vectors(df).withColumn(
            "embedding", to_fixed_point("embedding", self.scale)
        )

    def _stored(self, vectors_df: DataFrame) -> tuple[DataFrame, dict]:
        stats_exprs = {
            "dimension": F.max(F.size("embedding")),
            "radius": F.max(l2_norm("embedding")),
        }
        folder = Scratch(vectors_df.sparkSession)
        return folder.write_with_totals(
            "vectors", self._in_fixed_point(vectors_df), stats_exprs
        )

    def _widest_ranges(
        self, queries_df: DataFrame, dimension: int, max_norm: float
    ) -> QueryBlock:
        """Collect a query block, bounding its initial score ranges by the product of the norms."""
        truncated_df = self._in_fixed_point(queries_df).select(
            "vec_id", F.slice("embedding", 1, dimension)
        )
        ids, embeddings = (
            column.combine_chunks()
            for column in truncated_df.toArrow().sort_by("vec_id").columns
        )
        matrix = as_matrix(embeddings, dimension, np.int64)
        query_norms = np.linalg.norm(matrix, axis=1)
        max_abs_score = max(max_norm, 1) * query_norms.max(initial=1) + 1
        if max_abs_score >= MAX_SCORE_BOUND:
            raise ValueError(f"Scores at scale {self.scale} might not fit 64 bits")
        score_bounds = np.ceil(max_norm * query_norms).astype(np.int64)
        n_needed = np.full(len(ids), self.k)
        matrix = matrix.astype(select_exact_dtype(max_abs_score))
        return QueryBlock(ids.to_numpy(), matrix, -score_bounds, score_bounds, n_needed)

    def _narrow(
        self, vectors_df: DataFrame, block: QueryBlock, rows: np.ndarray
    ) -> np.ndarray:
        """Narrow each given row's range to the bin of its kth score; return rows to refine further.

        A query without such a bin has fewer than k candidates, so its range is left unchanged.
        """
        n_bins = self.n_bins
        active_block = QueryBlock(*(field[rows] for field in block))
        bins = _scan_vectors(
            vectors_df,
            active_block,
            lambda queries, batches: [queries.histograms(batches, n_bins)],
            BIN_SCHEMA,
        )
        bins = bins.repartition("query_id").groupBy("query_id", "wanted", "bin")
        bin_desc_window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        cutoff_bins_df = (
            bins.agg(F.sum("n").alias("n"))
            .withColumn(
                "left", F.col("wanted") + F.col("n") - F.sum("n").over(bin_desc_window)
            )
            .filter(F.col("left").between(1, F.col("n")))
            .select("query_id", "bin", "n", "left")
        )
        ids, bin_index, n_in_bin, n_needed = map(
            np.asarray, cutoff_bins_df.toArrow().columns
        )

        rows = np.searchsorted(block.ids, ids)
        widths = block.widths(n_bins)[rows]
        block.low[rows] += bin_index * widths
        block.high[rows] = np.minimum(block.high[rows], block.low[rows] + widths - 1)
        block.wanted[rows] = n_needed
        return np.sort(rows[(widths > 1) & (n_in_bin > n_needed + self.n_spare)])

    def _ranked(self, vectors_df: DataFrame, block: QueryBlock) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        candidates_df = _scan_vectors(
            vectors_df, block, QueryBlock.finalists, SCORE_SCHEMA
        )
        ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= self.k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _scan_vectors(
    vectors_df: DataFrame, block: QueryBlock, scan_fn: ScanFunction, schema: str
) -> DataFrame:
    """Broadcast a query block with its score ranges, and apply ``scan_fn`` to each vector partition."""
    broadcast_block = vectors_df.sparkSession.sparkContext.broadcast(tuple(block))
    return vectors_df.mapInArrow(
        lambda batches: scan_fn(QueryBlock(*broadcast_block.value), batches), schema
    )
