"""Gradient-boosted trees for yes-or-no questions, trained on a small table in memory."""

from __future__ import annotations

import numpy as np

BINS = 24


class BoostedTrees:
    """Complete trees of one depth; ``score`` is the log of the odds for yes."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.25, least_weight: float = 4.0):
        self.count, self.depth, self.rate, self.least = trees, depth, rate, least_weight
        self.base = 0.0
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(col, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for col in x.T]
        binned = np.stack([np.searchsorted(e, col, side="left") for e, col in zip(edges, x.T, strict=True)], axis=1)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-score))
            self.trees.append(tree := self._grow(binned, edges, y - chance, chance * (1 - chance)))
            score += self._leaf_values(tree, x)
        return self

    def _grow(self, binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(slope), np.int64)
        for k in range(inner):
            mine = np.flatnonzero(node == k)
            best = 1e-6
            if len(mine):
                total, heavy = slope[mine].sum(), weight[mine].sum()
                for f, borders in enumerate(edges):
                    if not len(borders):
                        continue
                    left = np.cumsum(np.bincount(binned[mine, f], slope[mine], len(borders) + 1))[:-1]
                    size = np.cumsum(np.bincount(binned[mine, f], weight[mine], len(borders) + 1))[:-1]
                    gain = left**2 / (size + 1) + (total - left) ** 2 / (heavy - size + 1) - total**2 / (heavy + 1)
                    gain[(size < self.least) | (heavy - size < self.least)] = 0
                    if gain.max() > best:
                        best, feature[k], cut[k] = gain.max(), f, borders[gain.argmax()]
                right = np.isfinite(cut[k]) & (binned[mine, feature[k]] > np.searchsorted(edges[feature[k]], cut[k]))
                node[mine] = 2 * k + 1 + right
        leaf = node - inner
        value = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        return feature, cut, value

    def _leaf_values(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        return value[node - len(feature)]

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((self._leaf_values(t, x) for t in self.trees), np.zeros(len(x)))
