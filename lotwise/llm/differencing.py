"""Bin packing into fixed-capacity windows by largest differencing (Karmarkar and Karp, 1982).

A *partial partition* assigns a subset of the items to windows. Each item starts in its own partial
partition. The two partitions with the largest spread (maximum load minus minimum load) are merged
repeatedly until one remains, pairing the heaviest windows with the lightest to balance the loads.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# (total load, item indices)
Window = tuple[int, list[int]]
# A slice of an item: (item index, offset within the item, slice size).
Part = tuple[int, int, int]


def partition(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into ``num_windows`` windows of nearly equal load, omitting empty ones."""
    # Heap entries: (negated spread, tie-breaker, maximum load, min-heap of non-empty windows).
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapify(partials)
    while len(partials) > 1:
        _, tie_breaker, max_load, larger = heappop(partials)
        _, _, other_max_load, smaller = heappop(partials)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        # The heaviest windows on each side pair with empty ones on the other and need no merge.
        overlap = range(len(larger) + len(smaller) - num_windows)
        left = [heappop(larger) for _ in overlap]
        right = [heappop(smaller) for _ in overlap]
        for (load, items), (other_load, other_items) in zip(
            left, reversed(right), strict=True
        ):
            items += other_items
            smaller.append((load + other_load, items))
            max_load = max(max_load, load + other_load)
        for window in smaller:
            heappush(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partials, (min_load - max_load, tie_breaker, max_load, larger))
    return partials[0][3] if partials else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack positive ``sizes`` into a small number of windows, none exceeding ``capacity``.

    Start from a lower bound on the window count. Keep the windows that fit, and repartition the
    items of overflowing windows using at least one extra window until all of them fit.
    """
    if any(size > capacity for size in sizes):
        raise ValueError("an item is larger than a window")
    packed, pending, overflowing = [], list(range(len(sizes))), []
    while pending:
        pending_sizes = [sizes[item] for item in pending]
        min_windows = max(
            -(-sum(pending_sizes) // capacity),
            sum(2 * size > capacity for size in pending_sizes),
        )
        windows = partition(pending_sizes, max(min_windows, len(overflowing) + 1))
        windows = [(load, [pending[item] for item in items]) for load, items in windows]
        packed += [(load, items) for load, items in windows if load <= capacity]
        overflowing = [items for load, items in windows if load > capacity]
        pending = [item for items in overflowing for item in items]
    return packed


def compact_windows(
    windows: Sequence[Window], sizes: Sequence[int], capacity: int, max_windows: int
) -> list[list[Part]]:
    """Compact the items into at most ``max_windows`` windows and return each window's parts.

    The fullest windows are kept. Items from the rest are split to fill the free space, largest gap
    first. The retained windows must have enough total capacity for all items.
    """
    by_load = sorted(windows, reverse=True)
    compacted = [
        [(item, 0, sizes[item]) for item in items] for _, items in by_load[:max_windows]
    ]
    window_idx, free_space = len(compacted), 0
    for item in (item for _, items in by_load[max_windows:] for item in items):
        offset = 0
        while offset < sizes[item]:
            if not free_space:
                window_idx -= 1
                free_space = capacity - by_load[window_idx][0]
            size = min(free_space, sizes[item] - offset)
            compacted[window_idx].append((item, offset, size))
            offset = offset + size
            free_space = free_space - size
    return compacted
