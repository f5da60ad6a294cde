"""Rerank query candidates by exact score within one cell of an LSH index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.llm.batches import ranges
from tastegrid.llm.stable_hashing import HashFamily, normalize_vectors
from tastegrid.llm.vectors import as_matrix

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Hashing uses several kilobytes per vector, so vectors are batched to bound memory.
VECTORS_PER_BATCH = 512
# Candidates are gathered in batches that fit in the CPU cache.
VALUES_PER_BATCH = 1 << 15
# A bucket holding at least 1 / BITMAP_DENSITY_DIVISOR of a cell's rows is stored as a bitmap. This
# limits each hash table's bitmaps to BITMAP_DENSITY_DIVISOR bits per row.
BITMAP_DENSITY_DIVISOR = 512


def find_top_k_matches(
    indexed: pa.Table, queries: pa.Table, k: int, family: HashFamily
) -> pa.Table:
    """Return each query's top k in a cell. Both tables need ``vec_id`` and ``embedding``."""
    if not len(indexed) or not len(queries):
        return MATCH_SCHEMA.empty_table()
    index = CellIndex(indexed, family)
    batches = queries.to_batches(VECTORS_PER_BATCH)
    return pa.Table.from_batches(
        (index.answer(batch, k) for batch in batches if len(batch)), MATCH_SCHEMA
    )


class Postings:
    """Inverted index from bucket to rows, built from each row's bucket in every hash table.

    Dense buckets are unioned as bitmaps, 64 rows at a time, and sparse ones as posting lists.
    """

    def __init__(self, buckets: np.ndarray):
        self.n_rows, n_tables = buckets.shape
        keys, self.sizes = np.unique(buckets, return_counts=True)
        self.keys, self.starts = pa.array(keys), np.cumsum(self.sizes) - self.sizes
        self.rows = np.argsort(buckets, axis=None, kind="stable") // n_tables

        is_dense = self.sizes * BITMAP_DENSITY_DIVISOR >= self.n_rows
        self.bitmap_of = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self.bitmaps = np.zeros((is_dense.sum(), self.n_rows // 64 + 1), "<u8")
        rows = self._listed(is_dense).astype(np.uint64)
        bitmap_ids = np.repeat(self.bitmap_of[is_dense], self.sizes[is_dense])
        np.bitwise_or.at(self.bitmaps, (bitmap_ids, rows // 64), 1 << rows % 64)

    def unions(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        """For each row of ``probes``, yield a mask of the indexed rows in any of its buckets."""
        bucket_indices = pc.index_in(probes.ravel(), self.keys).fill_null(-1).to_numpy()
        for indices in bucket_indices.reshape(probes.shape):
            indices = indices[indices >= 0]
            bitmap_ids = self.bitmap_of[indices]
            bits = np.bitwise_or.reduce(
                self.bitmaps.take(bitmap_ids[bitmap_ids >= 0], axis=0)
            )
            mask = np.unpackbits(
                bits.view(np.uint8), count=self.n_rows, bitorder="little"
            )
            mask[self._listed(indices[bitmap_ids < 0])] = 1
            yield mask.view(bool)

    def _listed(self, selection: np.ndarray) -> np.ndarray:
        return self.rows[ranges(self.starts[selection], self.sizes[selection])]


class CellIndex:
    """A cell's vectors sorted by id, with postings for the buckets of every hash table."""

    def __init__(self, indexed: pa.Table, family: HashFamily):
        (indexed,) = indexed.sort_by("vec_id").combine_chunks().to_batches()
        self.ids = indexed["vec_id"].to_numpy()
        self.family = family
        self.vectors = as_matrix(indexed["embedding"], family.dimension)
        self.rounded = (self.vectors / family.radius).astype(np.float32)
        batches = np.split(
            self.vectors, range(VECTORS_PER_BATCH, len(indexed), VECTORS_PER_BATCH)
        )
        self.postings = Postings(np.concatenate(list(map(family.buckets, batches))))

    def answer(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top k matches for each query as a ``MATCH_SCHEMA`` batch."""
        columns = zip(*self._matches(queries, k))
        return pa.record_batch(list(map(np.concatenate, columns)), MATCH_SCHEMA)

    def _matches(
        self, queries: pa.RecordBatch, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        ids = queries["vec_id"].to_numpy()
        vectors = as_matrix(queries["embedding"], self.family.dimension)
        unit_queries = normalize_vectors(vectors).astype(np.float32)
        masks = self.postings.unions(
            self.family.probes(vectors).reshape(len(vectors), -1)
        )
        for query_id, query, unit_query, is_candidate in zip(
            ids, vectors, unit_queries, masks
        ):
            candidates = np.flatnonzero(is_candidate & (self.ids != query_id))
            rows, scores = self._scores(candidates, query, unit_query, k)
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield np.full(len(top_k), query_id), self.ids[rows[top_k]], scores[top_k]

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, unit_query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that may be in the top k, with their float64 scores.

        A float32 pass prunes the rest. Its vectors have norm at most 1, so each dot product is off
        by less than ``error``, and rows over ``2 * error`` below the kth score are safe to drop.
        """
        if len(rows) > k:
            approx = np.concatenate(
                [batch @ unit_query for batch in _gather_rows(self.rounded, rows)]
            )
            error = (len(query) + 3) * np.finfo(np.float32).eps
            rows = rows[approx >= np.partition(approx, -k)[-k] - 2 * error]
        # Unlike matmul, einsum uses the same summation order for every pair, preserving ties.
        scores = [
            np.einsum("ij,j->i", batch, query)
            for batch in _gather_rows(self.vectors, rows)
        ]
        return rows, np.concatenate(scores)


def _gather_rows(matrix: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the selected matrix rows in batches. Always yields at least one batch."""
    batch_size = VALUES_PER_BATCH // matrix.shape[1] + 1
    for start in range(0, max(len(rows), 1), batch_size):
        yield matrix.take(rows[start : start + batch_size], axis=0)
