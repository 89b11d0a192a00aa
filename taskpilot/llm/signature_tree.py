"""Find similar sets with a tree of token bitmaps.

Every node holds the OR of its sets' token bitmaps and the range of their
sizes.  Two nodes are compared only while the largest overlap these allow
could link a set of one with a set of the other.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
FAN_OUT = 4


class SignatureTree:
    """Sets (sorted arrays of distinct 64-bit hashes) under a tree, and their groups linked so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        # similar sets mostly share their smallest hash, so they get near places
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])) if len(sets[i]) else (0, 0))
        self.order, self.sets, self.percent = order, [sets[i] for i in order], percent
        self.size = np.array([len(s) for s in self.sets], np.int64)
        width = 1 << max(9, min(14, int(8 * self.size.max(initial=1)).bit_length()))
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        bits = np.zeros(width, bool)
        for i, s in enumerate(self.sets):
            places = (s % np.uint64(width)).astype(np.int64)
            bits[places] = True
            self.bits[i] = np.packbits(bits).view(np.uint64)
            bits[places] = False
        # tokens that share a bit with another of their set
        self.hidden = self.size - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []
        # a level is (first set of each node, bitmaps, smallest size, largest size, most hidden tokens)
        starts = np.arange(0, len(sets), LEAF)
        self.levels = [self._level(starts, self.bits, self.size, self.size, self.hidden, starts)]
        while len(starts) > 1:
            _, b, low, high, hidden = self.levels[-1]
            children = np.arange(0, len(starts), FAN_OUT)
            starts = starts[children]
            self.levels.append(self._level(children, b, low, high, hidden, starts))

    @staticmethod
    def _level(children, bits, low, high, hidden, starts):
        return (
            starts,
            np.bitwise_or.reduceat(bits, children, axis=0),
            np.minimum.reduceat(low, children),
            np.maximum.reduceat(high, children),
            np.maximum.reduceat(hidden, children),
        )

    def _possible(self, overlap, low_a, high_a, low_b, high_b):
        """Whether sets of these sizes with at most ``overlap`` tokens in common can be similar enough."""
        p = self.percent
        sizes = (100 * high_a >= p * low_b) & (100 * high_b >= p * low_a)
        return sizes & ((100 + p) * overlap >= p * (low_a + low_b))

    def _link(self, i: int, j: int) -> None:
        both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        if 100 * both >= self.percent * (self.size[i] + self.size[j] - both):
            self.links.append((self.order[i], self.order[j]))
            self.group[self.group == self.group[j]] = self.group[i]

    def _leaves(self, a: int, b: int) -> None:
        x, y = np.arange(a, min(a + LEAF, len(self.sets))), np.arange(b, min(b + LEAF, len(self.sets)))
        overlap = np.bitwise_count(self.bits[x][:, None] & self.bits[y][None]).sum(axis=2, dtype=np.int64)
        overlap += np.minimum(self.hidden[x][:, None], self.hidden[y][None])
        sx, sy = self.size[x][:, None], self.size[y][None]
        near = self._possible(overlap, sx, sx, sy, sy) & (self.group[x][:, None] != self.group[y][None])
        for i, j in zip(*np.nonzero(near), strict=True):
            if x[i] < y[j] and self.group[x[i]] != self.group[y[j]]:
                self._link(x[i], y[j])

    def find_links(self) -> list[tuple[int, int]]:
        """Pairs of positions that connect all sets that are linked; pairs already connected are skipped."""
        pending = [(len(self.levels) - 1, 0, 0)]
        while pending:
            level, a, b = pending.pop()
            starts, bits, low, high, hidden = self.levels[level]
            if a != b:
                overlap = int(np.bitwise_count(bits[a] & bits[b]).sum()) + min(hidden[a], hidden[b])
                if not self._possible(overlap, low[a], high[a], low[b], high[b]):
                    continue
            ends = np.append(starts[1:], len(self.sets))
            own = self.group[starts[a] : ends[a]]
            if (own == own[0]).all() and (self.group[starts[b] : ends[b]] == own[0]).all():
                continue
            if level == 0:
                self._leaves(starts[a], starts[b])
                continue
            below = len(self.levels[level - 1][0])
            left = range(a * FAN_OUT, min((a + 1) * FAN_OUT, below))
            right = range(b * FAN_OUT, min((b + 1) * FAN_OUT, below))
            pending += [(level - 1, i, j) for i in left for j in right if i <= j]
        return self.links
