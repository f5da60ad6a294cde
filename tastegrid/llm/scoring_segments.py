"""Find high-scoring segments in a score sequence and compute their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """The range ``[first, stop)``, with cumulative scores ``low`` before it and ``high`` after."""

    first: int
    stop: int
    low: float
    high: float

    @property
    def score(self) -> float:
        """The sum of the scores in the segment."""
        return self.high - self.low


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    Each item of ``positive_scores`` holds a position and the cumulative sums before and after it.
    """
    segments: list[Segment] = []
    predecessors: list[int] = []
    for position, low, high in positive_scores:
        first, index = position, len(segments) - 1
        while True:
            while index >= 0 and segments[index].low >= low:
                index = predecessors[index]
            if index < 0 or segments[index].high >= high:
                break
            first = segments[index].first
            low = segments[index].low
            next_index = predecessors[index]
            del segments[index:], predecessors[index:]
            index = next_index
        segments.append(Segment(first, position + 1, low, high))
        predecessors.append(index)
    return segments


def neg_log_p_value(normalized_scores: Sequence[float]) -> float:
    """Return the negative log probability of segments scoring this high in a random sequence.

    A normalized score is the negative log of the number of such segments expected by chance. The
    top score follows a Gumbel distribution, and the sum of the top r has the tail distribution
    given by Karlin and Altschul (1993). The most significant r is used.
    """
    if not normalized_scores:
        return 0.0
    best, *others = sorted(normalized_scores, reverse=True)
    neg_log_p = best if best > 30 else -math.log(-math.expm1(-math.exp(-best)))
    total = best
    for r, score in enumerate((score for score in others if score > 1), start=2):
        total += score
        neg_log_p = max(
            neg_log_p,
            total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r),
        )
    return neg_log_p
