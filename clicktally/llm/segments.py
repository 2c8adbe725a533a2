"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _CandidateSegment(NamedTuple):
    """A segment that may still be extended, with the cumulative scores before and after it."""

    first: int
    last: int
    before: float
    after: float
    # Index of the nearest earlier segment with a lower starting cumulative score, or -1 if none.
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], gap_cost: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal segment, in order.

    ``hits`` contains the ``(position, score)`` pairs with a positive score, sorted by position.
    Every other position scores ``-gap_cost``.
    """
    segments: list[_CandidateSegment] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        total_before = total - gap_cost * (position - prev_position - 1)
        first = position
        total = total_before + score
        prev_position = position
        while True:
            lower_idx = len(segments) - 1
            while lower_idx >= 0 and segments[lower_idx].before >= total_before:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].after >= total:
                break
            first = segments[lower_idx].first
            total_before = segments[lower_idx].before
            del segments[lower_idx:]
        segments.append(
            _CandidateSegment(first, position, total_before, total, lower_idx)
        )
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    ]
