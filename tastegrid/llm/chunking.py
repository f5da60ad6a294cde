"""Content-defined chunking with a gear rolling hash.

A chunk boundary depends only on the surrounding bytes. A passage is therefore split at the same
positions wherever it occurs, and an insertion affects only the adjacent chunks.
"""

from dataclasses import dataclass

import numpy as np

from tastegrid.llm.batches import Texts, ranges, run_starts, mix64, sorted_distinct

WINDOW_BYTES = 16
# One random 16-bit number for each byte value.
GEAR = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)
MAX_HASH = np.uint16(0xFFFF)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR[byte]`` at each byte by recursive doubling."""
    hashes, stride = GEAR.take(data), 1
    while stride < WINDOW_BYTES:
        hashes[stride:] += hashes[:-stride] << stride
        stride *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text where the rolling hash is a local minimum within ``radius`` bytes.

    Chunk sizes average twice the radius and vary less than with bitmask-based boundaries, so any
    passage of a few hundred bytes contains complete chunks. Word starts are preferred, and UTF-8
    characters are never split. Periodic text, whose minima tie, is split into whole periods.
    ``max_bytes`` is an approximate upper bound on chunk size.
    """

    radius: int = 20
    max_bytes: int = 256

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return all chunk boundary offsets in a batch, including each text's start and end."""
        data, radius = texts.data, self.radius
        padded_ranks = np.full(len(data) + 2 * radius + 1, MAX_HASH)
        ranks = padded_ranks[radius : radius + len(data)]
        ranks[1:] = (gear_hashes(data[:-1]) >> 2) | (data[:-1] > ord(" ")).astype(
            np.uint16
        ) << 14
        ranks |= _is_utf8_continuation(data) * MAX_HASH

        # Mask the leading bytes of each text so that boundaries never depend on an adjacent text.
        sizes = np.diff(texts.offsets)
        ranks[
            ranges(texts.offsets[:-1], np.minimum(sizes, max(radius, WINDOW_BYTES)))
        ] = MAX_HASH
        window_min = _sliding_minimum(padded_ranks, 2 * radius + 1)
        minima = np.flatnonzero(
            (ranks == window_min[: len(data)]) & (ranks != MAX_HASH)
        )
        boundaries = sorted_distinct(
            np.concatenate((_thin_tied_minima(minima, radius), texts.offsets))
        )

        n_forced = (np.diff(boundaries) - 1) // self.max_bytes
        multiples = ranges(np.ones_like(n_forced), n_forced)
        forced_boundaries = (
            np.repeat(boundaries[:-1], n_forced) + self.max_bytes * multiples
        )
        for _ in range(3):
            forced_boundaries -= _is_utf8_continuation(data[forced_boundaries])
        return sorted_distinct(np.concatenate((boundaries, forced_boundaries)))


def _thin_tied_minima(minima: np.ndarray, radius: int) -> np.ndarray:
    """Keep the first minimum in each run of ties, then one per ``radius`` bytes."""
    is_run_start = np.diff(minima, prepend=-radius - 1) > radius
    run_offsets = np.maximum.accumulate(minima * is_run_start)
    return minima[is_run_start | run_starts((minima - run_offsets) // radius)]


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
