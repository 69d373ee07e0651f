"""Known words coded bit by bit, by mixed predictors of each bit.

A word's code is a hash of its letters. The codes of all known words form a tree,
and wherever it branches a bit says which side comes next; a word that is alone on
its side needs no further bits. Predictors offer the chance of a bit on the logistic
scale: from the words on each side, from their uses in all training texts and in
those of one language, and, for the first bits, from what followed the word before.
A gate selects the weights that combine the offers, as for the bits of letters.

The first bits make up a word's class. A task holds all words of its classes, so
its counts are exact, and learns the weights of their further bits online.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from campaignlens.llm.context_mixing import GATES, PRIOR, gate_level, learn_step
from campaignlens.llm.words import hash_spans, text_blocks

CLASS_BITS = 7
CLASSES = 1 << CLASS_BITS
#: The log10 chance of a word within its class is kept in steps of this part of one.
STEPS = 2048


def code_class(codes: np.ndarray) -> np.ndarray:
    """The first bits of each code."""
    return (codes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def word_codes(words: pa.Array) -> np.ndarray:
    parts = [hash_spans(data, bounds[:-1], bounds[1:]) for _, _, data, bounds in text_blocks(words)]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _offers(sides: list[np.ndarray], less: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Offers and gate of bits, given what each predictor saw on the two ``sides``: first
    words, then uses. ``less`` is the side on which one use is hidden from the predictors."""
    offers, gate = np.empty((len(sides[0]), len(sides))), 0
    for k, side in enumerate(sides):
        left, right = side[:, 0] - (k > 0 and less == 0), side[:, 1] - (k > 0 and less == 1)
        offers[:, k] = np.log((right + PRIOR) / (left + PRIOR))
        if k >= len(sides) - 2:
            gate = gate * 4 + gate_level(left + right)
    return offers, gate


def _learn(examples: list[tuple[np.ndarray, ...]], predictors: int, batch: int = 128) -> np.ndarray:
    """Weights learned online from ``offers, gate, bit, n``, in a random but fixed order."""
    weights = np.full((GATES, predictors), 1 / predictors)
    offers, gate, bit, n = (np.concatenate(v) for v in zip(*examples))
    order = np.random.default_rng(3).permutation(len(n))
    for since in range(0, len(n), batch):
        part = order[since:since + batch]
        learn_step(weights, offers[part], gate[part], bit[part], n[part],
                   0.05 / (1 + 0.002 * since / batch))
    return weights


def _chances(sides: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """log10 chance of each side."""
    offers, gate = _offers(sides)
    lean = (offers * weights[gate]).sum(1)
    return -np.stack([np.logaddexp(0, lean), np.logaddexp(0, -lean)], 1) / np.log(10)


def within_class(codes: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """log10 chance of each word among those of its class, for every language.

    ``uses`` has a row for each word and a column for each language. All words of a
    class must be there."""
    languages = uses.shape[1]
    price = np.zeros(uses.shape)
    word = np.argsort(codes)
    codes = codes[word]
    # a use teaches what a word used before costs, so single uses teach nothing here
    again = uses * (uses.sum(1) > 1)[:, None]
    values = np.concatenate([np.ones((len(uses), 1), np.int64), uses, again], 1)[word]
    sums, paths, nodes = [np.zeros((0, 2, values.shape[1]), np.int64)], [], 0
    for bit in range(CLASS_BITS, 64):
        if not len(codes):
            break
        side = codes >> np.uint64(63 - bit)
        first = np.flatnonzero(np.concatenate([[True], side[1:] != side[:-1]]))
        sizes = np.diff(np.append(first, len(codes)))
        above = side[first] >> np.uint64(1)
        left = np.flatnonzero(above[1:] == above[:-1])
        node = np.full(len(first), -1, np.int32)
        node[left] = node[left + 1] = nodes + np.arange(len(left))
        nodes += len(left)
        total = np.add.reduceat(values, first)
        sums.append(np.stack([total[left], total[left + 1]], 1))
        node, more = np.repeat(node, sizes), np.repeat(sizes > 1, sizes)
        told = node >= 0
        paths.append((word[told].astype(np.int32), node[told], (side[told] & np.uint64(1)).astype(np.int8)))
        word, codes, values = word[more], codes[more], values[more]
    sums = np.concatenate(sums)
    every = sums[:, :, 1:languages + 1].sum(2)
    seen = [[sums[:, :, 0], every, sums[:, :, 1 + g]] for g in range(languages)]
    examples = []
    for g, sides in enumerate(seen):
        for bit in (0, 1):
            n = sums[:, bit, 1 + languages + g]
            used = n > 0
            examples.append((*_offers([s[used] for s in sides], bit), np.full(used.sum(), bit), n[used]))
    weights = _learn(examples, 3)
    for g, sides in enumerate(seen):
        chance = _chances(sides, weights)
        for word, node, side in paths:
            price[word, g] += chance[node, side]
    return price


def class_chances(words: np.ndarray, after: np.ndarray) -> np.ndarray:
    """log10 chance of a word's class for each language and class of the word before.

    ``words`` counts the words of each class, ``after`` the uses by language, class of
    the word before and class."""
    levels = []
    for bit in range(CLASS_BITS):
        sides = after.reshape(*after.shape[:2], 1 << bit, 2, -1).sum(4)
        seen = [words.reshape(1 << bit, 2, -1).sum(2), sides.sum((0, 1)),
                sides.sum(1, keepdims=True), sides.sum(0, keepdims=True)]
        levels.append((sides.reshape(-1, 2),
                       [np.broadcast_to(s, sides.shape).reshape(-1, 2) for s in seen]))
    examples = []
    for sides, seen in levels:
        for bit in (0, 1):
            used = sides[:, bit] > 0
            examples.append((*_offers([s[used] for s in seen], bit), np.full(used.sum(), bit),
                             sides[used, bit]))
    weights, price = _learn(examples, 4), np.zeros(after.shape)
    for _, seen in levels:
        chance = _chances(seen, weights).reshape(*after.shape[:2], -1)
        price += np.repeat(chance, CLASSES // chance.shape[2], 2)
    return price
