"""Vectorized intersection of sorted list pairs using galloping search (Bentley and Yao, 1976).

Each value in the shorter list of a pair probes the longer list with an exponential search followed
by a binary search, resuming where the previous search ended. The cost therefore scales with the
shorter list. Because each search depends on the previous one, probe lists are split into short
lanes, and the lanes of all pairs are processed in lockstep.
"""

from typing import NamedTuple

import numpy as np

from tastegrid.llm.batches import sizes_to_offsets, offsets_to_parent_indices, ranges

LANE_LENGTH = 32


class Ranks(NamedTuple):
    """Each value's lower-bound index in the other side, and whether both sides contain it."""

    ranks: np.ndarray
    is_common: np.ndarray


def galloping_search(
    values: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    last_indices: np.ndarray,
) -> np.ndarray:
    """Return the first index at or after each start whose value is at least the target.

    Requires ``values[last_indices] >= targets``.
    """
    low, high, step = starts.copy(), starts.copy(), 1
    active = np.flatnonzero(values.take(high) < targets)
    while len(active):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + step, last_indices[active])
        active = active[values.take(high[active]) < targets[active]]
        step = 2 * step

    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = values.take(middle) < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        active = active[low[active] < high[active]]
    return high


def intersect(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> tuple[Ranks, Ranks]:
    """Return the ``Ranks`` of both sides, each given as flattened lists with offsets.

    The lists in a pair must be strictly increasing, and either both empty or end in the same value.
    """
    values = np.concatenate((left, right))
    starts = np.array((left_offsets[:-1], len(left) + right_offsets[:-1]))
    sizes = np.diff((left_offsets, right_offsets))
    shorter_first = np.argsort(sizes, axis=0)
    starts, sizes = (
        np.take_along_axis(array, shorter_first, axis=0) for array in (starts, sizes)
    )

    ranks = _search_list_pairs(values, starts, sizes)
    is_common = np.zeros(len(values), bool)
    probe_indices, longer_indices = map(ranges, starts, sizes)
    lower_bounds = ranks[probe_indices]
    is_match = values[lower_bounds] == values[probe_indices]
    is_common[probe_indices[is_match]] = is_common[lower_bounds[is_match]] = True

    # The longer list needs no search: its ranks are cumulative counts of smaller probe values.
    n_smaller = np.bincount(lower_bounds[~is_match], minlength=len(values))[
        longer_indices
    ]
    n_smaller[1:] += is_common[longer_indices[:-1]]
    ranks[longer_indices] = probe_indices[np.cumsum(n_smaller)]
    return (
        Ranks(ranks[: len(left)] - len(left), is_common[: len(left)]),
        Ranks(ranks[len(left) :], is_common[len(left) :]),
    )


def _search_list_pairs(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the lower bounds of each pair's first list in its second. Other entries are zero."""
    lane_offsets = sizes_to_offsets(-(-sizes[0] // LANE_LENGTH))
    pairs = offsets_to_parent_indices(lane_offsets)
    offsets_in_list = (np.arange(len(pairs)) - lane_offsets[pairs]) * LANE_LENGTH
    lengths = np.minimum(sizes[0, pairs] - offsets_in_list, LANE_LENGTH)
    longest_first = np.argsort(-lengths, kind="stable")
    pairs = pairs[longest_first]
    lane_starts = starts[0, pairs] + offsets_in_list[longest_first]
    cursors = starts[1, pairs]
    last_indices = (starts[1] + sizes[1] - 1)[pairs]

    ranks = np.zeros(len(values), np.int64)
    for position in range(lengths.max(initial=0)):
        n_lanes = np.count_nonzero(lengths > position)
        probe_indices = lane_starts[:n_lanes] + position
        targets = values.take(probe_indices)
        ranks[probe_indices] = lower_bounds = galloping_search(
            values, targets, cursors[:n_lanes], last_indices[:n_lanes]
        )
        cursors = lower_bounds + (values.take(lower_bounds) == targets)
    return ranks
