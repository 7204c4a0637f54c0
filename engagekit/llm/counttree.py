"""An R-tree over count vectors that finds pairs of sets that may overlap enough.

A set is a point: how many of its members fall into each hash group. Two sets share at
most the summed minima of their counts; a node's box of greatest counts bounds all points
below it, so pairs of nodes that cannot reach the similarity are never opened.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
CHUNK = 1 << 15


def may_link(counts_a, counts_b, size_a, size_b) -> np.ndarray:
    """Whether Jaccard 0.75 is possible: 7 * overlap >= 3 * (size + size) for some overlap."""
    shared = np.minimum(counts_a, counts_b).sum(1, dtype=np.int64)
    return 7 * shared >= 3 * (size_a + size_b)


class CountTree:
    """Points packed by size, then by their fullest groups, FANOUT to a node."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts.argmax(1), sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > 1:
            box, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(box, starts),
                                np.minimum.reduceat(least, starts)))

    def pairs(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of points with different labels that may link."""
        labels, found = labels[self.order], []
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > CHUNK:
                half = len(a) // 2
                stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            box, size = self.levels[level]
            if level == 0:
                apart = (a < b) & (labels[a] != labels[b]) & (
                    4 * np.minimum(size[a], size[b]) >= 3 * np.maximum(size[a], size[b]))
                a, b = a[apart], b[apart]
            open_ = may_link(box[a], box[b], size[a], size[b])
            a, b = a[open_], b[open_]
            if level == 0:
                found.append((self.order[a], self.order[b]))
                continue
            count = len(self.levels[level - 1][1])
            step = np.arange(FANOUT)
            a = (a[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            b = (b[:, None, None] * FANOUT + 0 * step[:, None] + step).ravel()
            inside = (a < count) & (b < count) & (a <= b)
            if inside.any():
                stack.append((level - 1, a[inside], b[inside]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))
