"""Score a block of queries against one task's vectors, then histogram or filter the scores."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.llm.vectors import as_matrix

BIN_SCHEMA = "query_id BIGINT, wanted BIGINT, bin BIGINT, n BIGINT"
SCORE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"

QUERIES_PER_BATCH = 128
# Start with small vector batches, since few scores can be pruned early on.
FIRST_VECTORS, MOST_VECTORS = 128, 8192


def select_exact_dtype(max_abs_sum: float) -> type:
    """Return the fastest dtype that sums integers exactly up to a magnitude of ``max_abs_sum``."""
    return (
        np.float32
        if max_abs_sum < 2**24
        else np.float64 if max_abs_sum < 2**53 else np.int64
    )


class QueryBlock(NamedTuple):
    """Queries sorted by id. Each still needs ``wanted`` results with scores in ``[low, high]``."""

    ids: np.ndarray
    matrix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray

    def widths(self, n_bins: int) -> np.ndarray:
        """Return the bin width for each query's score range."""
        return (self.high - self.low) // n_bins + 1

    def histograms(
        self, batches: Iterable[pa.RecordBatch], n_bins: int
    ) -> pa.RecordBatch:
        """Return ``BIN_SCHEMA`` counts for the top bins covering each query's ``wanted`` results.

        More vectors can only raise the cutoff score, so lower bins are safe to drop.
        """
        counts = np.zeros((len(self.ids), n_bins), np.int64)
        thresholds = self.low.copy()
        widths = self.widths(n_bins)
        for query_slice, rows, _, scores in self._scores_from(thresholds, batches):
            in_range = scores <= self.high[rows]
            rows = rows[in_range]
            slice_counts = counts[query_slice]
            bins = (scores[in_range] - self.low[rows]) // widths[rows]
            np.add.at(counts.ravel(), rows * n_bins + bins, 1)
            meets_target = (
                slice_counts[:, ::-1].cumsum(axis=1) >= self.wanted[query_slice, None]
            )
            cutoff_bins = np.maximum(meets_target.sum(axis=1) - 1, 0)
            slice_counts[np.arange(n_bins) < cutoff_bins[:, None]] = 0
            thresholds[query_slice] = (
                self.low[query_slice] + cutoff_bins * widths[query_slice]
            )
        rows, bins = np.nonzero(counts)
        query_columns = {"query_id": self.ids[rows], "wanted": self.wanted[rows]}
        return pa.record_batch(query_columns | {"bin": bins, "n": counts[rows, bins]})

    def finalists(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SCORE_SCHEMA`` batches of each query's top-k candidates.

        Keeps all scores above ``low``, plus the ``wanted`` smallest ids among ties at ``low``.
        """
        ties_by_slice = {}
        for query_slice, *matches in self._scores_from(self.low, batches):
            matches = np.array(matches)
            is_tied = matches[2] == self.low[matches[0]]
            if not is_tied.all():
                yield self._as_scores(*matches[:, ~is_tied])
            if is_tied.any():
                previous = ties_by_slice.get(query_slice.start, matches[:, :0])
                ties_by_slice[query_slice.start] = self._smallest_ids(
                    np.hstack((previous, matches[:, is_tied]))
                )
        for matches in ties_by_slice.values():
            yield self._as_scores(*matches)

    def _smallest_ids(self, matches: np.ndarray) -> np.ndarray:
        matches = matches[:, np.lexsort((matches[1], matches[0]))]
        ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
        return matches[:, ranks < self.wanted[matches[0]]]

    def _as_scores(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"query_id": self.ids[rows], "vec_id": ids, "score": scores}
        )

    def _scores_from(
        self, thresholds: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Score every pair and keep those at or above the query's threshold, except self-matches.

        Yields the query slice, query row indices, vector ids and scores.
        """
        for batch in _iter_growing_batches(batches):
            ids = batch["vec_id"].to_numpy()
            vectors = as_matrix(
                batch["embedding"], self.matrix.shape[1], self.matrix.dtype
            )
            for start in range(0, len(self.ids), QUERIES_PER_BATCH):
                query_slice = slice(start, start + QUERIES_PER_BATCH)
                scores = self.matrix[query_slice] @ vectors.T
                hits = np.flatnonzero(
                    scores >= thresholds[query_slice, None].astype(scores.dtype)
                )
                rows = start + hits // len(ids)
                hit_ids = ids[hits % len(ids)]
                not_self = hit_ids != self.ids[rows]
                yield query_slice, rows[not_self], hit_ids[not_self], scores.take(
                    hits[not_self]
                ).astype(np.int64)


def _iter_growing_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    size = FIRST_VECTORS
    for batch in batches:
        while len(batch):
            yield batch[:size]
            batch = batch[size:]
            size = min(4 * size, MOST_VECTORS)
