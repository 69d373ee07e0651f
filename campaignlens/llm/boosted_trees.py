"""Gradient-boosted decision trees on binned features.

Trees grow level by level from histograms of gradients and are kept as flat
arrays, so scoring a block of rows walks all of them with a few numpy gathers
per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """``feature`` and ``cut`` hold the inner nodes of each tree in breadth-first
    order, ``leaf`` its leaf values; node i's children are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4,
               rate: float = 0.15, bins: int = 64, least_weight: float = 2.0,
               smoothing: float = 1.0) -> Forest:
    """Fit a forest; without rows, or with one label only, it is a constant."""
    inner = 2 ** depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if not len(rows) or labels.min() == labels.max():
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                      np.zeros((0, inner + 1)), start)
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)])
    total = np.full(n, start)
    made = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, wide = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (wide, width, bins)
            g, h = (np.bincount(place.ravel(), np.repeat(v, width), wide * width * bins)
                    .reshape(shape).cumsum(2) for v in (slope, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing)
                    - g_all ** 2 / (h_all + smoothing))
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(wide, -1).argmax(1)
            chosen, split = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(wide), chosen, split] > 1e-9
            feature[first:first + wide] = chosen
            cut[first:first + wide] = np.where(useful, edges[chosen, split], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf = rate * g / (h + smoothing)
        total += leaf[node - inner]
        made.append((feature, cut, leaf))
    return Forest(*(np.array(part) for part in zip(*made)), start)
