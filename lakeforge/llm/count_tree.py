"""An R-tree over count vectors that finds the points whose overlap with a query can reach a bound.

A set's tokens are hashed into groups and counted per group. Two sets share
at most the sum of the smaller counts of each group; a box of points shares at
most the sum of the smaller of the query's counts and the box's largest ones.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 32


def groups_for(size: int) -> int:
    """How many groups a set of ``size`` tokens is counted in: a power of two, two to four tokens each."""
    return 1 << max(3, int(np.ceil(np.log2(max(size, 1) / 4))))


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Counts of 64-bit token hashes per group."""
    groups = groups_for(len(tokens))
    return np.bincount(((tokens >> np.uint64(24)) & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype("<u2")


def folded(vector: np.ndarray, groups: int) -> np.ndarray:
    """The vector that counting in fewer ``groups`` would have given."""
    return vector.reshape(-1, groups).sum(axis=0)


class CountTree:
    """Points in rising order of their sets' ``sizes``, packed into boxes of boxes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.levels = [points]
        self.sizes = [sizes]
        while len(self.levels[-1]) > FAN_OUT:
            cuts = np.arange(0, len(self.levels[-1]), FAN_OUT)
            self.levels.append(np.maximum.reduceat(self.levels[-1], cuts, axis=0))
            self.sizes.append(np.minimum.reduceat(self.sizes[-1], cuts))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points not smaller than ``size`` whose Jaccard similarity with the query may reach ``percent``."""
        at = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            sizes = np.maximum(self.sizes[depth][at], size)
            at, sizes = at[sizes * percent <= 100 * size], sizes[sizes * percent <= 100 * size]
            shared = np.minimum(self.levels[depth][at], point).sum(axis=1)
            at = at[(100 + percent) * shared >= percent * (size + sizes)]
            if depth:
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                at = at[at < len(self.levels[depth - 1])]
        return at[self.sizes[0][at] >= size]


def candidate_pairs(vectors: list[np.ndarray], sizes: np.ndarray, percent: int):
    """Yield (i, others) for every set i and the sets at least as large that it may be similar to.

    Each pair appears once. Sets whose sizes allow the similarity are counted
    in the same number of groups or in twice as many, which fold together.
    """
    order = np.lexsort((np.arange(len(sizes)), sizes))
    groups = np.array([len(v) for v in vectors])
    for own in np.unique(groups):
        members = order[(groups[order] == own) | (groups[order] == 2 * own)]
        tree = CountTree(np.stack([folded(vectors[i], own) for i in members]), sizes[members])
        for place, i in enumerate(members):
            if groups[i] == own:
                found = tree.search(vectors[i], int(sizes[i]), percent)
                found = found[found > place]
                if len(found):
                    yield int(i), members[found]
