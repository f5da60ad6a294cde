"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000).

All methods are vectorized, so many phrases can be queried in one call.
"""

import numpy as np

from tastegrid.llm.batches import sizes_to_offsets, run_starts


class RankedBits:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = sizes_to_offsets(np.bitwise_count(self.words))
        self.n_zeros = len(bits) - self.before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_masks
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, a stable partition with zeros before ones."""
        ones = self.ones_before(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class FMIndex:
    """Counts and locates phrases in a text of positive integers, without storing the text.

    The Burrows-Wheeler transform is stored as a wavelet matrix (a level-wise wavelet tree), least
    significant bit first. Traversing all levels is then equivalent to a radix sort and yields a
    symbol's rank plus the number of smaller symbols: the LF-mapping step of a backward search.
    """

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        text = np.append(text, 0).astype(np.min_scalar_type(text.max(initial=1)))
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self.n_rows = len(text)
        self.sampled = RankedBits(is_sampled)
        self.samples = suffixes[is_sampled]
        self.levels = []
        symbols = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = (symbols >> level) & 1 == 1
            self.levels.append(RankedBits(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count of each ``symbols[stop - length:stop]``."""
        bounds = np.tile([[0], [self.n_rows]], len(stops))
        active, n_matched = np.flatnonzero(lengths), 0
        while len(active):
            n_matched += 1
            query_symbols = symbols[stops[active] - n_matched]
            rows = bounds[:, active]
            for level, bits in enumerate(self.levels):
                rows = bits.descend(rows, (query_symbols >> level) & 1 == 1)
            rows[:, query_symbols >> len(self.levels) > 0] = 0
            bounds[:, active] = rows
            active = active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            sample_indices = self.sampled.ones_before(rows[is_sampled])
            positions[pending[is_sampled]] = self.samples[sample_indices] + steps
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bits in self.levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end in a unique zero sentinel."""
    size = len(text)
    bit_width = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // bit_width
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bit_width
        keys |= padded[shift : shift + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        by_key = np.argsort(keys)
        order[slots] = suffixes = suffixes[by_key]
        is_run_start = run_starts(keys[by_key])
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
