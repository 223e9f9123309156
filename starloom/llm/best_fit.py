"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space, so placing whole
ranges at once is equivalent to placing items individually. Each length adds at most two bin
ranges, and filling a range at least halves its free space, so the plan has
``O(capacity * log(capacity))`` steps regardless of the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of equal-length items to consecutive bins, ``per_bin`` each, at offset ``filled``.

    Items are numbered from 0 in descending order of length.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    filled: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each item, longest first, to the fullest bin it fits in, opening new bins as needed."""
    open_bins = OpenBins(capacity)
    num_opened = 0
    num_placed = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if open_bins.most_room < length:
                num_new_bins = -(-remaining // (capacity // length))
                open_bins.add(capacity, range(num_opened, num_opened + num_new_bins))
                num_opened += num_new_bins
            free_space, bins = open_bins.pop_tightest(length)
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            num_items = len(used_bins) * per_bin
            yield Placement(
                length,
                num_placed,
                num_items,
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space - per_bin * length, used_bins)
            open_bins.add(free_space, bins[len(used_bins) :])
            num_placed = num_placed + num_items
            remaining = remaining - num_items


class OpenBins:
    """Open bins indexed by free space in a segment tree (Ding et al., 2024).

    Leaf ``r`` stores ``r`` if any bin has that much free space. Each internal node stores the
    maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: list[list[range]] = [[] for _ in range(capacity + 1)]

    @property
    def most_room(self) -> int:
        return self._tree[1]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def pop_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of bins with the least free space that fits ``length``. One must exist."""
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._tree[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
