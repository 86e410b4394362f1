"""Small NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np


def runs(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a list of items into consecutive runs whose sizes fit ``budget``. A larger item is a run of its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + budget, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item begins when they are laid end to end, and finally where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of every ``range(start, start + size)``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class UnionFind:
    """Union-find on the numbers below ``size``, which reduces any number of links to one per node."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the trees of each pair of nodes. Afterwards ``root`` has the smallest node of every node's tree."""
        while (apart := self.root[left] != self.root[right]).any():
            left = self.root[left[apart]]
            right = self.root[right[apart]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while (self.root != (higher := self.root[self.root])).any():
                self.root = higher
