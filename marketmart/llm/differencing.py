"""Multiway number partitioning with the Karmarkar-Karp differencing method."""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

# A window is finalised once at most this fraction of its capacity is unused.
_SLACK = 1 / 32


class Part(NamedTuple):
    """A slice of `length` units from the piece at index `piece`, starting at offset `skipped`."""

    piece: int
    skipped: int
    length: int


def difference(lengths: Sequence[int], n_groups: int) -> list[list[int]]:
    """Partition the indices of positive `lengths` into at most `n_groups` with near-equal sums.

    Each length starts as a partial partition with one non-empty group. The two partitions with the
    largest imbalance (largest sum minus smallest sum) are merged, pairing the largest groups of one
    with the smallest of the other, until one partition remains. Empty groups are not stored, so the
    cost of a merge scales with the size of the smaller partition.
    """
    members = [[index] for index in range(len(lengths))]
    # Each partition is (negated imbalance, tie-breaker, largest sum, heap of (sum, group)).
    partitions = [
        (-size, index, size, [(size, index)]) for index, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, index, max_sum, groups = heapq.heappop(partitions)
        _, _, other_max_sum, other_groups = heapq.heappop(partitions)
        max_sum = max(max_sum, other_max_sum)
        if len(groups) < len(other_groups):
            groups, other_groups = other_groups, groups
        overlap = range(len(groups) + len(other_groups) - n_groups)
        ascending = [heapq.heappop(groups) for _ in overlap]
        descending = [heapq.heappop(other_groups) for _ in overlap][::-1]
        for (total, group), (other_total, other_group) in zip(ascending, descending):
            members[group] += members[other_group]
            other_groups.append((total + other_total, group))
            max_sum = max(max_sum, total + other_total)
        for entry in other_groups:
            heapq.heappush(groups, entry)
        min_sum = groups[0][0] if len(groups) == n_groups else 0
        heapq.heappush(partitions, (min_sum - max_sum, index, max_sum, groups))
    return [members[group] for *_, groups in partitions for _, group in sorted(groups)]


def fit_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Bin-pack pieces of the given `lengths`, each from 1 to `capacity`, into fixed-size windows.

    Start with the minimum number of windows that could hold the total length. If any overflow, add
    enough windows to hold the excess and repartition all those that are not yet finalised. The
    window count can always grow by one, and beyond that until the padding fraction would reach
    `max_padding`. At that limit, the excess is split off each overflowing window and repartitioned
    with the remaining parts. Pieces are therefore split only when they do not pack well whole.
    """
    if lengths and not 1 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"every length must be between 1 and {capacity}")
    finalised, pending = [], [
        Part(piece, 0, length) for piece, length in enumerate(lengths)
    ]
    n_windows = -(-_total_length(pending) // capacity)
    max_windows = max(
        n_windows + 1, int(_total_length(pending) / (capacity * (1 - max_padding)))
    )
    while True:
        groups = difference(
            [part.length for part in pending], n_windows - len(finalised)
        )
        windows = [[pending[member] for member in group] for group in groups]
        total_overflow = sum(
            max(_total_length(window) - capacity, 0) for window in windows
        )
        if not total_overflow:
            return finalised + windows
        pending = []
        for window in windows:
            while (
                n_windows >= max_windows
                and (overflow := _total_length(window) - capacity) > 0
            ):
                window.sort(key=lambda part: part.length)
                piece, offset, length = window.pop()
                if head_length := max(length - overflow, 0):
                    window.append(Part(piece, offset, head_length))
                pending.append(Part(piece, offset + head_length, length - head_length))
            if (1 - _SLACK) * capacity <= _total_length(window) <= capacity:
                finalised.append(window)
            else:
                pending += window
        min_windows = len(finalised) - (-_total_length(pending) // capacity)
        n_windows = max(
            min(n_windows - (-total_overflow // capacity), max_windows), min_windows
        )


def _total_length(parts: Sequence[Part]) -> int:
    return sum(part.length for part in parts)
