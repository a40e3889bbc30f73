"""Compute a bin-packing plan for a whole corpus from its histogram of piece lengths.

Pieces of equal length are interchangeable, as are bins with the same contents. Both the dominance
reduction and best-fit decreasing therefore process them in groups, so the running time and plan size
are bounded by the bin capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class BinRun(NamedTuple):
    """Consecutive bins starting at ``first_bin``, each with ``per_bin`` equal-length pieces starting at ``offset``."""

    length: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinRun]:
    """Assign dominating sets to bins, then pack the remaining pieces with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    runs, n_bins = [], 0
    for lengths, count in fixed_bins:
        runs += [
            BinRun(length, n_bins, count, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        n_bins += count
    return [*runs, *best_fit_decreasing(remaining, capacity, n_bins)]


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[list[int], int]], Counter]:
    """Return ``(lengths, count)`` for bins that belong to an optimal packing, and the remaining histogram.

    Implements the Martello and Toth (1990) reduction for sets of up to three pieces. Removing pieces
    never invalidates dominance, so each set is repeated as many times as the piece counts allow.
    """
    remaining, fixed_bins, prev_n_fixed = +Counter(histogram), [], -1
    while prev_n_fixed < len(fixed_bins):
        prev_n_fixed = len(fixed_bins)
        for length in sorted(remaining, reverse=True):
            while (
                length in remaining
                and (
                    partners := _find_dominating_partners(
                        remaining, length, capacity - length
                    )
                )
                is not None
            ):
                bin_contents = Counter([length, *partners])
                count = min(remaining[piece] // n for piece, n in bin_contents.items())
                remaining -= {piece: n * count for piece, n in bin_contents.items()}
                fixed_bins.append(([length, *partners], count))
    return fixed_bins, remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, next_bin: int = 0
) -> Iterator[BinRun]:
    """Assign each piece, longest first, to the fullest bin it fits in, opening a new bin if needed."""
    bin_groups: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        n_remaining = histogram[length]
        while n_remaining:
            index = bisect_left(bin_groups, (length,))
            if index < len(bin_groups):
                free_space, first_bin, n_open = bin_groups.pop(index)
            else:
                free_space = capacity
                first_bin = next_bin
                n_open = -(-n_remaining // (capacity // length))
                next_bin += n_open
            # The selected bin remains the best fit for pieces of this length until it runs out of space.
            per_bin = min(free_space // length, n_remaining)
            n_bins = min(n_open, n_remaining // per_bin)
            yield BinRun(length, first_bin, n_bins, per_bin, capacity - free_space)
            n_remaining -= n_bins * per_bin
            insort(bin_groups, (free_space - per_bin * length, first_bin, n_bins))
            if n_bins < n_open:
                insort(bin_groups, (free_space, first_bin + n_bins, n_open - n_bins))


def _find_dominating_partners(
    remaining: Counter, length: int, free_space: int
) -> list[int] | None:
    """Return up to two lengths that dominate all other ways to fill this piece's bin, or None if not found."""
    # The dominance checks need at most three pieces of each length.
    feasible_lengths = sorted(other for other in remaining if other <= free_space)
    candidates = np.repeat(
        feasible_lengths,
        [min(remaining[other] - (other == length), 3) for other in feasible_lengths],
    ).tolist()
    if not candidates:
        return []
    if (
        candidates[-1] == free_space
        or len(candidates) == 1
        or sum(candidates[:2]) > free_space
    ):
        return candidates[-1:]
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    if _max_pair_sum(np.array(candidates), free_space) <= candidates[-1]:
        return candidates[-1:]
    second_index = (
        bisect_right(candidates, free_space - candidates[-1], hi=len(candidates) - 1)
        - 1
    )
    if second_index < 0:
        return None
    longer = candidates[bisect_right(candidates, candidates[second_index]) :]
    return (
        [candidates[-1], candidates[second_index]]
        if len(longer) < 2 or sum(longer[:2]) > free_space
        else None
    )


def _max_pair_sum(sorted_lengths: np.ndarray, limit: int) -> int:
    """Return the largest combined length of two distinct pieces that does not exceed ``limit``."""
    partner_indices = (
        np.minimum(
            np.searchsorted(sorted_lengths, limit - sorted_lengths, "right"),
            np.arange(len(sorted_lengths)),
        )
        - 1
    )
    return (sorted_lengths + sorted_lengths[partner_indices])[
        partner_indices >= 0
    ].max()
