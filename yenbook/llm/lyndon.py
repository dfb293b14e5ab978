"""Find all runs (maximal repetitions) in a sequence of symbols using Lyndon arrays.

A Lyndon word is smaller than each of its proper suffixes. Under one of two opposite alphabet orderings, every run
contains a *root*: one period that is the longest Lyndon word starting at its position (Bannai et al., "The 'Runs'
Theorem", 2017). The first phase of Baier's suffix sorter ("Linear-time Suffix Sorting", 2016) groups positions by
that word, which gives these lengths without sorting any suffixes. Each root is then extended in both directions with
longest common extension queries. No hashing is used, so all results are exact.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np


def compute_lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position, using Baier's grouping.

    The unprocessed positions split the sequence into Lyndon words, initially single symbols, and positions with the
    same word form a group. Groups are processed in descending order: each chain of a group's words is appended to the
    preceding word. Extended words move to new groups directly above their old one, ordered by the number of words appended.
    """
    size = len(symbols)
    _, initial_groups, counts = np.unique(
        symbols, return_inverse=True, return_counts=True
    )
    sorted_positions = np.argsort(initial_groups, kind="stable").tolist()
    members = [
        sorted_positions[start:end]
        for start, end in pairwise([0, *np.cumsum(counts).tolist()])
    ]
    group_ids = [*initial_groups.tolist(), None]
    lengths = [1] * size
    prev = list(range(-1, size))
    stack = list(range(len(members)))
    groups_above = defaultdict(list)
    while stack:
        if higher_groups := groups_above.pop(stack[-1], None):
            stack += reversed(higher_groups)
            continue
        group, extended = stack.pop(), defaultdict(list)
        for pos in members[group]:
            parent = prev[pos]
            if group_ids[pos] == group and group_ids[parent] != group:
                end = pos
                while group_ids[end] == group:
                    end += lengths[pos]
                prev[end] = parent
                if parent >= 0:
                    lengths[parent] = end - parent
                    extended[end - pos, group_ids[parent]].append(parent)
        for (_, old_group), parents in sorted(extended.items(), reverse=True):
            groups_above[old_group].append(len(members))
            for parent in parents:
                group_ids[parent] = len(members)
            members.append(parents)
    return np.array(lengths, np.int64)


class LongestCommonExtensions:
    """An index for longest common extension queries over a sequence of positive symbols and zero sentinels.

    Zeros match nothing, and the sequence must start and end with one. Level ``k`` ranks the substring of length
    ``2 ** k`` at each position, so that equal substrings have equal ranks (Karp, Miller and Rosenberg, 1972).
    A query takes one comparison per level, regardless of the match length.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self._levels: list[np.ndarray] = []
        substring_keys = np.where(symbols > 0, symbols, -np.arange(size))
        while True:
            distinct, ranks = np.unique(substring_keys, return_inverse=True)
            if len(distinct) == size:
                return
            substring_keys = ranks * size + np.roll(ranks, -(2 ** len(self._levels)))
            self._levels.append(ranks.astype(np.int32))

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * 2**level
        return lengths

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix ending just before each pair of positions, where ``left < right``."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            offset = np.minimum(lengths + 2**level, left)
            lengths += (ranks[left - offset] == ranks[right - offset]) * 2**level
        return lengths


def compute_runs(symbols: np.ndarray) -> np.ndarray:
    """Return one (start, period, length) row per run, sorted by those columns.

    A run is a substring of at least two periods that cannot be extended in either direction; its smallest period is
    reported. Symbols must be positive. Zero sentinels are required at both ends, and zeros are never part of a run.
    """
    positions = np.flatnonzero(symbols)
    extensions = LongestCommonExtensions(symbols)
    runs = []
    # Zero is the smallest symbol under both orderings, so no Lyndon word extends into a sentinel.
    for ordered in (symbols, np.where(symbols > 0, symbols.max() + 1 - symbols, 0)):
        periods = compute_lyndon_array(ordered)[positions]
        left = extensions.before(positions, positions + periods)
        right = extensions.after(positions, positions + periods)
        runs.append(
            np.column_stack([positions - left, periods, left + periods + right])[
                left + right >= periods
            ]
        )
    all_runs = np.concatenate(runs)
    return all_runs[
        np.unique(all_runs[:, 0] * len(symbols) + all_runs[:, 1], return_index=True)[1]
    ]
