"""Multi-index hashing primitives (Norouzi, Punjani and Fleet, CVPR 2012) shared by searches and joins.

A binary code is split into segments, each with its own table. If two codes differ in ``m * r + j`` bits or fewer,
where ``m`` is the number of segments, they differ in at most ``r`` bits in one of the first ``j + 1`` segments or in
at most ``r - 1`` in one of the others. Probing small Hamming balls in the tables therefore finds every such pair.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from beaconlake.llm import arrays

# Number of probes, and of matches, held in memory at a time.
_BATCH_SIZE = 1 << 18


def segments(bits: int, count: int) -> list[range]:
    """Return the bit ranges of ``count`` segments of nearly equal width, starting with the widest."""
    return [
        range(*bounds)
        for bounds in pairwise(-(-bits * index // count) for index in range(count + 1))
    ]


def flips(bits: int, radius: int) -> list[int]:
    """Return every bitmask of width ``bits`` with exactly ``radius`` bits set."""
    return [
        sum(set_bits)
        for set_bits in combinations([1 << bit for bit in range(bits)], radius)
    ]


class SegmentTable:
    """A direct-address table that maps each segment value to its row indexes."""

    def __init__(self, keys: np.ndarray, bits: int):
        self._rows = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=1 << bits)
        self._starts = arrays.sizes_to_offsets(self._sizes)

    def matches(
        self, keys: np.ndarray, masks: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (index into ``keys``, row index) pairs whose keys differ by one of ``masks``."""
        masks = np.array(masks, np.int64)
        for key_batch in arrays.runs(np.full(len(keys), len(masks)), _BATCH_SIZE):
            probes = (keys[key_batch, None] ^ masks).ravel()
            hits = np.flatnonzero(self._sizes[probes])
            starts = self._starts[probes[hits]]
            sizes = self._sizes[probes[hits]]
            for hit_batch in arrays.runs(sizes, _BATCH_SIZE):
                key_idx = np.repeat(
                    key_batch.start + hits[hit_batch] // len(masks), sizes[hit_batch]
                )
                yield key_idx, self._rows[
                    arrays.concat_ranges(starts[hit_batch], sizes[hit_batch])
                ]
