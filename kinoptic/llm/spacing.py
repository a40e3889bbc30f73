"""Detection of spurious spaces inside words, using Viterbi decoding with a character 4-gram model.

Every space has two transitions: it is either a word boundary or dropped. The model has three letters of context, so
the state at a word is just the number of consecutive spaces dropped before it, up to three. After a word of three or
more letters all paths converge, so the segments between such words are independent and are decoded in parallel.
"""

from __future__ import annotations

import numpy as np

from kinoptic.llm.text import RaggedArray

MEMORY, SYMBOLS = 3, 40
N_STATES = SYMBOLS**MEMORY
# Negative log probability that a space is inserted at a given position in a word.
SPURIOUS_SPACE_COST = 7.0


def find_word_continuations(
    words: RaggedArray, letters: RaggedArray, costs: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``words`` whose preceding space is dropped on the Viterbi path.

    ``words`` holds row indices into ``letters``, whose symbols are 1-based. ``costs[state * SYMBOLS + symbol]``
    is the cost of a symbol given the context letters encoded in ``state``. Symbol 0 marks the end of a word.
    """
    prefix_costs, end_costs = _word_boundary_costs(words.values, letters, costs)
    is_first = np.zeros(len(words.values), bool)
    is_first[words.offsets[:-1][words.lengths > 0]] = True
    follows_short = np.roll(letters.lengths[words.values] < MEMORY, 1) & ~is_first

    path_costs = np.full(prefix_costs.shape, np.inf)
    path_costs[0] = prefix_costs[0] + np.roll(end_costs[0], 1)
    path_costs[1] = np.where(is_first, np.inf, prefix_costs[1] + SPURIOUS_SPACE_COST)
    frontiers = [np.flatnonzero(~follows_short)]
    has_next = np.append(follows_short[1:], False)
    while len(prev := frontiers[-1][has_next[frontiers[-1]]]):
        prev_costs = path_costs[:, prev]
        drop_costs = (
            np.vstack([prev_costs[:-2], prev_costs[-2:].min(axis=0)])
            + SPURIOUS_SPACE_COST
        )
        path_costs[:, prev + 1] = prefix_costs[:, prev + 1] + np.vstack(
            [(prev_costs + end_costs[:, prev]).min(axis=0), drop_costs]
        )
        frontiers.append(prev + 1)

    n_dropped = (path_costs + end_costs).argmin(axis=0)
    for frontier in reversed(frontiers[1:]):
        joined = frontier[n_dropped[frontier] > 0]
        was_saturated = (n_dropped[joined] == MEMORY) & (
            path_costs[-1, joined - 1] < path_costs[-2, joined - 1]
        )
        n_dropped[joined - 1] = n_dropped[joined] - 1 + was_saturated
    return n_dropped > 0


def _word_boundary_costs(
    words: np.ndarray, letters: RaggedArray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the costs of each word's first three letters and of its end, indexed by the number of spaces dropped before it."""
    symbols = np.append(letters.values, np.zeros(MEMORY, int)).astype(np.int32)
    prefix_symbols = [
        (symbols[letters.offsets[:-1] + position] * (letters.lengths > position))[words]
        for position in range(MEMORY)
    ]
    suffix_states = sum(
        symbols[letters.offsets[1:] - 1 - lag] * SYMBOLS**lag for lag in range(MEMORY)
    )[words]
    prefix_costs, end_costs = np.zeros((2, MEMORY + 1, len(words)), np.float32)
    states = np.zeros(len(words), np.int32)
    for n_dropped in range(MEMORY + 1):
        for symbol in prefix_symbols:
            ngrams = states * SYMBOLS + symbol
            has_letter = symbol > 0
            prefix_costs[n_dropped] += costs.take(ngrams) * has_letter
            states = np.where(
                has_letter, ngrams - ngrams // N_STATES * N_STATES, states
            )
        states = np.where(has_letter, suffix_states, states)
        end_costs[n_dropped] = costs.take(states * SYMBOLS)
        states = np.roll(states, 1)
    return prefix_costs, end_costs
