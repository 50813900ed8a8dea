"""A priority queue for small integer ranks that finds the minimum in a few 64-bit word reads."""

from __future__ import annotations

import numpy as np


class RankQueue:
    """A bucket queue of positions by rank, with a hierarchical bitmap of the non-empty buckets.

    Each bit in the lowest level represents a bucket, and each bit in a higher level represents a
    64-bit word of the level below. Deletion is lazy: callers must skip stale entries after popping.
    """

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks >= ``n_ranks`` are ignored."""
        valid_indices = (ranks < self._n_ranks).nonzero()[0]
        if not len(valid_indices):
            return
        order = valid_indices[ranks[valid_indices].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit
