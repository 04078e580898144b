"""Search for near fingerprints with a hierarchical index in Gray order.

Sorted by Gray rank, neighbouring fingerprints differ in few bits.  A node of the index
covers a run of neighbours and keeps the bits that all of them share: a mask and a
pattern.  Where two nodes' shared bits already differ too often, no pair beneath them can
be near, so both whole groups are left out.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 4
PAIRS_AT_ONCE = 1 << 19


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over fingerprints that are sorted by Gray rank.

    ``levels[0]`` holds the fingerprints, each later level a node per ``FAN_OUT`` below.
    """

    def __init__(self, fingerprints: np.ndarray):
        ones = np.full_like(fingerprints, 2**64 - 1)
        self.levels = [(ones, fingerprints)]
        low = high = fingerprints
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN_OUT)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            self.levels.append((~(low ^ high), low))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def near_pairs(self, other: "GrayIndex", distance: int):
        """Blocks of positions ``(here, there)`` that differ in at most ``distance`` bits.

        Descends into both indexes at once.  Compared with itself, an index gives each pair
        once, without pairs of a position with itself.
        """
        itself = other is self
        top = max(len(self.levels), len(other.levels)) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(self) and len(other) else []
        step = PAIRS_AT_ONCE // FAN_OUT**2
        children = np.arange(FAN_OUT)
        while waiting:
            # near pairs wait as they are, and only a few at a time are replaced by their children
            level, a, b = waiting.pop()
            if len(a) > step:
                waiting.append((level, a[step:], b[step:]))
                a, b = a[:step], b[:step]
            if level:
                level -= 1
                left = (a[:, None] * FAN_OUT + children)[:, :, None]
                right = (b[:, None] * FAN_OUT + children)[:, None, :]
                a, b = (x.ravel() for x in np.broadcast_arrays(left, right))
                real = (a < len(self._level(level)[0])) & (b < len(other._level(level)[0]))
                if itself:
                    real &= a <= b
                a, b = a[real], b[real]
            mask_a, bits_a = self._level(level)
            mask_b, bits_b = other._level(level)
            differing = (bits_a[a] ^ bits_b[b]) & mask_a[a] & mask_b[b]
            near = np.bitwise_count(differing) <= distance
            a, b = a[near], b[near]
            if level:
                waiting.append((level, a, b))
            else:
                apart = a < b if itself else slice(None)
                yield a[apart], b[apart]

    def _level(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """A level; above its own root a lower index stays at that root."""
        return self.levels[min(level, len(self.levels) - 1)]


class Groups:
    """Positions joined into groups; each group is known by its first position."""

    def __init__(self, size: int):
        self.first = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every ``i``."""
        first = self.first
        while True:
            x, y = first[a], first[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first[first] != first).any():
                first[:] = first[first]
