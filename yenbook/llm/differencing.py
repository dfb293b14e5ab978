"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Sequence
from itertools import takewhile

# A slice of an item: (item index, start offset, length).
Piece = tuple[int, int, int]
# A packed window: (total length, list of item indices or pieces).
Window = tuple[int, list]


def balanced_windows(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition the items into at most ``num_windows`` windows of near-equal total length.

    Each item starts as its own partial partition. The two partitions with the largest spread are merged until one
    remains, pairing the largest window of one with the smallest of the other so that their imbalances cancel.
    A partition is a heap of its non-empty windows, and the smaller heap is merged into the larger.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_total, windows = heapq.heappop(partitions)
        _, _, other_max_total, other_windows = heapq.heappop(partitions)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        max_total = max(
            max_total, other_max_total, *_merge(windows, other_windows, num_windows)
        )
        spread = max_total - (windows[0][0] if len(windows) == num_windows else 0)
        heapq.heappush(partitions, (-spread, partition_id, max_total, windows))
    return partitions[0][3] if partitions else []


def _merge(
    windows: list[Window], other_windows: list[Window], num_windows: int
) -> list[int]:
    """Merge a partition into the ``windows`` heap, pairing largest with smallest. Returns each pair's total."""
    overlap = max(len(windows) + len(other_windows) - num_windows, 0)
    smallest = [heapq.heappop(windows) for _ in range(overlap)]
    other_windows.sort()
    merged = [
        (a + b, items + other_items)
        for (a, items), (b, other_items) in zip(
            smallest, reversed(other_windows[:overlap])
        )
    ]
    for window in merged + other_windows[overlap:]:
        heapq.heappush(windows, window)
    return [total for total, _ in merged]


def pack_within_capacity(
    lengths: Sequence[int], capacity: int, fill_threshold: float = 0.95
) -> list[Window]:
    """Pack items into balanced windows of at most ``capacity``. No single item may exceed the capacity.

    The window count starts at a lower bound and grows by the number of windows needed to hold the overflow.
    Windows that fit and reach ``fill_threshold`` of the capacity are frozen, so the added capacity goes to
    the remaining windows instead of lowering the fill ratio of all of them.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item is longer than the capacity of {capacity}")
    num_windows = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
        1,
    )
    full_windows, remaining_items = [], range(len(lengths))
    while True:
        balanced = balanced_windows(
            [lengths[item] for item in remaining_items], num_windows - len(full_windows)
        )
        windows = [
            (total, [remaining_items[i] for i in indices])
            for total, indices in balanced
        ]
        overflow = sum(max(total - capacity, 0) for total, _ in windows)
        if not overflow:
            return full_windows + windows
        num_windows, remaining_items = num_windows + math.ceil(overflow / capacity), []
        for total, items in windows:
            if fill_threshold * capacity <= total <= capacity:
                full_windows.append((total, items))
            else:
                remaining_items += items


def pack_with_padding_limit(
    lengths: Sequence[int], capacity: int, most_padding: float
) -> list[list[Piece]]:
    """Pack with ``pack_within_capacity``, splitting items if the padding ratio would exceed ``most_padding``.

    The smallest windows are dropped, and their items are split into a partial partition that matches the free space
    in the other windows. Differencing the two then fills the largest gaps exactly, at the cost of one split each. The
    result either meets the padding limit or uses the fewest windows that can hold the items.
    """
    windows = pack_within_capacity(lengths, capacity)
    windows = sorted(
        (total, [(item, 0, lengths[item]) for item in items])
        for total, items in windows
    )
    fractional_windows = sum(lengths) / capacity
    num_windows = max(
        math.ceil(fractional_windows),
        math.floor(fractional_windows / (1 - most_padding)),
        1,
    )
    dropped_windows, windows = windows[:-num_windows], windows[-num_windows:]
    unassigned_pieces = [piece for _, pieces in dropped_windows for piece in pieces]
    _merge(
        windows,
        _split_to_fit(unassigned_pieces, [capacity - total for total, _ in windows]),
        len(windows),
    )
    return [pieces for _, pieces in windows]


def _split_to_fit(pieces: list[Piece], gaps: list[int]) -> list[Window]:
    """Consume ``pieces``, splitting them into windows that exactly fill the leading gaps. The last may be shorter."""
    windows = []
    for gap in takewhile(lambda _: pieces, gaps):
        free_space, window_pieces = gap, []
        while pieces and (free_space or not pieces[-1][2]):
            item, start, length = pieces.pop()
            if length > free_space:
                pieces.append((item, start + free_space, length - free_space))
            window_pieces.append((item, start, min(length, free_space)))
            free_space -= min(length, free_space)
        windows.append((gap - free_space, window_pieces))
    return windows
