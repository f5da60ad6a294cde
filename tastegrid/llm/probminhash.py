"""Weighted word shingles, their probability Jaccard similarity, and sketches that estimate it.

The probability Jaccard similarity (Moulton and Jiang, 2018) compares two distributions. When no
shingle repeats within a text, it is the ordinary Jaccard similarity of the two sets of shingles.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    Texts,
    hash_binary_array,
    offsets_to_parent_indices,
    to_python_list,
    run_starts,
    mix64,
    sliced_udf,
    build_struct_array,
)
from tastegrid.llm.words import Words

# 2**64 divided by the golden ratio, the standard SplitMix64 increment.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# A shingle's hash and its text's row index within the batch are packed into one 64-bit integer.
HASH_BITS = 46
MAX_ARRIVALS_PER_PASS = 64


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by hash and weighted by relative frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, size: int) -> "Shingles":
        """Build ``size``-word shingles. A shorter text yields one, or none if it has no words."""
        words = Words.of(strings)
        rows = offsets_to_parent_indices(words.offsets)
        n_words = np.diff(words.offsets)
        positions = np.arange(len(rows)) + rows * size
        padded_hashes = np.zeros(len(rows) + (len(strings) + 1) * size, np.uint64)
        padded_hashes[positions] = hash_binary_array(words.vocabulary)[words.ids]
        rolling_hashes = np.zeros(len(padded_hashes) - size, np.uint64)
        for shift in range(size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded_hashes[shift : shift + len(rolling_hashes)]
            )

        n_shingles = np.maximum(n_words - size + 1, 1)
        is_start = np.arange(len(rows)) < (words.offsets[:-1] + n_shingles)[rows]
        hashes = mix64(rolling_hashes[positions[is_start]]) >> (64 - HASH_BITS)
        keys = np.sort(rows[is_start].astype(np.uint64) << HASH_BITS | hashes)
        unique_indices = np.flatnonzero(run_starts(keys))
        rows = (keys[unique_indices] >> HASH_BITS).astype(np.int64)
        return cls(
            keys[unique_indices] & np.uint64(2**HASH_BITS - 1),
            np.diff(unique_indices, append=len(keys)) / n_shingles[rows],
            np.searchsorted(rows, np.arange(len(strings) + 1)),
        )

    def similarity(self, left_row: int, right_row: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts in the batch.

        This sums ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over their shared shingles i. Sorting by
        ``x / y`` turns the inner sums into cumulative sums.
        """
        left, right = (
            slice(*self.offsets[row : row + 2]) for row in (left_row, right_row)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left], self.hashes[right], True, True
        )
        x = self.weights[left][left_indices]
        y = self.weights[right][right_indices]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y))
        )

    def similarity_bounds(self, n_bins: int = 2048) -> np.ndarray:
        """Compute upper bounds on all pairwise similarities with one matrix product.

        If shared shingles make up fractions a and b of two texts' weights, their similarity is at
        most ``1 / (1/a + 1/b - 1)``. Binning the shingles can only increase those fractions.
        """
        _, shingle_ids, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = (doc_freq > 1)[shingle_ids]
        n_bins = max(min(n_bins, np.count_nonzero(doc_freq > 1)), 1)
        bins = (np.cumsum(doc_freq > 1) % n_bins)[shingle_ids[is_shared]]
        bin_weights = np.zeros((len(self.offsets) - 1, n_bins), np.float32)
        flat_indices = (
            offsets_to_parent_indices(self.offsets)[is_shared] * n_bins + bins
        )
        bin_weights.flat = np.bincount(
            flat_indices, self.weights[is_shared], bin_weights.size
        )
        inverse_overlap = 1 / (bin_weights @ np.sign(bin_weights).T + np.float32(1e-4))
        return 1 / (inverse_overlap + inverse_overlap.T - 1)

    def sketches(self, n_registers: int) -> np.ndarray:
        """Compute ProbMinHash sketches (Ertl, 2020) of ``n_registers`` one-byte registers per text.

        Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each
        arrival is assigned to a random register, which keeps the earliest. A shingle is pruned once
        its arrival time exceeds those of all its text's registers, as it can no longer update any.
        """
        min_times = np.full((len(self.offsets) - 1, n_registers), np.inf)
        signatures = np.zeros(min_times.shape, np.uint8)
        hashes = self.hashes
        weights = self.weights
        rows = offsets_to_parent_indices(self.offsets)
        last_times, n_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            n_new = min(n_drawn // 2 + 1, MAX_ARRIVALS_PER_PASS)
            steps = (
                np.arange(n_drawn + 1, n_drawn + n_new + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            draws = mix64(steps[:, None] + hashes)
            intervals = -np.log(((draws >> 24).astype(np.int64) + 0.5) * 2.0**-40)
            times = last_times + np.cumsum(intervals, axis=0) / weights
            registers = rows * n_registers + (
                (draws & 0xFFFFFF).astype(np.int64) * n_registers >> 24
            )
            np.minimum.at(min_times.ravel(), registers.ravel(), times.ravel())
            is_min = times == min_times.ravel()[registers]
            signatures.ravel()[registers[is_min]] = mix64(draws[is_min]) >> 56

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
            hashes = hashes[active]
            weights = weights[active]
            rows = rows[active]
            last_times = times[-1][active]
            n_drawn = n_drawn + n_new
        return signatures


@dataclass(frozen=True)
class LSHBanding:
    """Settings for sketching texts and assigning them to LSH buckets.

    Texts of similarity s share a bucket with probability ``1 - (1 - s**band_size)**n_bands``. With
    the defaults, the false negative rate is 6 in 100,000 at 0.8 and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    @property
    def n_registers(self) -> int:
        """The number of registers in a sketch."""
        return self.n_bands * self.band_size

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's 128-bit ``digest`` and its ``sketch`` (null if the text has no words)."""
        return sliced_udf(self._fingerprints, "digest BINARY, sketch BINARY", 1 << 19)(
            text
        )

    def buckets(self, sketch: Column | str) -> Column:
        """Hash a sketch into an array of buckets, one per band."""
        starts = range(1, self.n_registers, self.band_size)
        bands = {start: F.substring(sketch, start, self.band_size) for start in starts}
        return F.array(
            *(F.xxhash64(F.lit(start), band) for start, band in bands.items())
        )

    def _fingerprints(self, strings: pa.Array) -> pa.StructArray:
        shingles = Shingles.of(strings, self.shingle_words)
        sketches = list(map(bytes, shingles.sketches(self.n_registers)))
        digests = map(
            xxhash.xxh3_128_digest, to_python_list(Texts.of(strings).to_arrow())
        )
        return build_struct_array(
            digest=pa.array(digests, pa.binary()),
            sketch=pa.array(sketches, pa.binary(), mask=np.diff(shingles.offsets) == 0),
        )
