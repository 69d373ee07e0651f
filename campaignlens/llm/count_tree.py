"""Set similarity search with an R-tree over count vectors.

Hashing the elements of a set into groups gives a vector of group counts. The
overlap of two sets is at most the sum of the coordinate-wise minima of their
vectors, and so is the overlap with any set below a tree node, taken at the
node's upper corner. The tree therefore skips whole branches, and only pairs
that survive the bound are compared element by element.
"""

from __future__ import annotations

import numpy as np

GROUPS = 128
LEAF_SETS = 8


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays of distinct values share."""
    both = np.sort(np.concatenate([a, b]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


class CountTree:
    """An R-tree over the count vectors of ``sets`` (arrays of distinct hashes)."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.counts = count_vectors(sets)
        levels = [[np.arange(len(sets))]]
        while max(len(node) for node in levels[-1]) > LEAF_SETS:
            levels.append([half for node in levels[-1] for half in self._halves(node)])
        # each level holds every set once; node i has the children 2i and 2i + 1
        self.leaves = levels[-1]
        self.levels = [(np.stack([self.counts[node].max(0, initial=0) for node in level]),
                        np.array([self.sizes[node].min(initial=1 << 40) for node in level]))
                       for level in levels]

    def _halves(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split where the counts spread most, as a bulk-loaded tree does."""
        if len(node) < 2:
            return node, node[:0]
        counts = self.counts[node]
        widest = counts.var(0).argmax()
        order = node[np.lexsort((self.sizes[node], counts[:, widest]))]
        return order[:len(order) // 2], order[len(order) // 2:]

    def search(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Sets whose similarity with a set of these counts may reach ``percent``,
        the greatest possible overlap first."""
        nodes = np.zeros(1, np.int64)
        for depth, (corners, least) in enumerate(self.levels):
            if depth:
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            most = np.minimum(corners[nodes], counts).sum(1)
            nodes = nodes[most * (100 + percent) >= percent * (size + least[nodes])]
            if not len(nodes):
                return nodes
        found = np.concatenate([self.leaves[node] for node in nodes])
        most = np.minimum(self.counts[found], counts).sum(1)
        fits = most * (100 + percent) >= percent * (size + self.sizes[found])
        return found[fits][np.argsort(-most[fits], kind="stable")]


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """Elements of each set per group, a row per set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    groups = (np.concatenate(sets).astype(np.uint64) % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(owner * GROUPS + groups, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)


def linking_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int
                  ) -> list[tuple[int, int]]:
    """Similar pairs that join up everything which similar pairs connect.

    Pairs are taken within ``left``, or between ``left`` and ``right``. Two
    sets that earlier pairs already connect are not compared again, so a group
    of copies costs about one comparison per copy.
    """
    if not left or right is not None and not right:
        return []
    within = right is None
    tree = CountTree(left if within else right)
    counts = tree.counts if within else count_vectors(left)
    others = left if within else right
    shift = 0 if within else len(left)
    label = np.arange(shift + len(others))
    found = []
    for i, own in enumerate(left):
        candidates = tree.search(counts[i], len(own), percent)
        if within:
            candidates = candidates[candidates < i]
        while len(candidates := candidates[label[candidates + shift] != label[i]]):
            j, candidates = candidates[0], candidates[1:]
            shared = overlap(own, others[j])
            if 100 * shared >= percent * (len(own) + len(others[j]) - shared):
                found.append((i, int(j)))
                label[label == label[j + shift]] = label[i]
    return found
