"""Spelling variants of the words of a corpus, each under the form that is used most.

Near words, one letter apart, come from an FM-index over the vocabulary, in which
every word ends in a delimiter of its own. One edit leaves either the first or
the last half of a word as it was. So a search matches one half exactly, from the
end of the word inwards, and extends across the other half, allowing one error.
Backward search extends to the left; the same search over the mirrored words
extends to the right.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.tables import settled, small, stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {capital: capital + 32 for capital in range(ord("A"), ord("Z") + 1)}
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Words that one FM-index holds, on average at most.
INDEX_WORDS = 20_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of Latin letters in the texts of ``docs``, with A-Z lower-cased."""

    def counted(found: Counter) -> pa.RecordBatch:
        words = [word.translate(_LOWER) for word in found]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(map(methodcaller("group"), _RUN.finditer(text.as_py() or "")))
                if len(found) > COUNTED_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index of distinct words.

    Suffixes are ranked within their word, and equal ones by the word's number, as
    every word has its own delimiter. A pattern's matches are an interval of ranks."""

    def __init__(self, words: list[str]):
        letters, self._first, sizes = _letters(words)
        self.words, self.alphabet = len(words), np.unique(letters)
        ends = self._first[1:] + np.arange(len(words))  # each word's delimiter
        codes = np.zeros(len(letters) + len(words), np.int64)
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        codes[inside] = np.searchsorted(self.alphabet, letters) + 1
        rank = codes + len(words) - 1
        rank[ends] = np.arange(len(words))
        seen = 1
        while True:  # ranks by the first 1, 2, 4, ... letters
            ahead = np.concatenate([rank[seen:], np.zeros(min(seen, len(rank)), np.int64)])
            distinct, rank = np.unique(rank * (len(codes) + len(self.alphabet) + 1) + ahead,
                                       return_inverse=True)
            if len(distinct) == len(codes):
                break
            seen *= 2
        before = np.concatenate([[0], codes[:-1]])
        self._size = len(codes) + 1
        self._steps = np.sort(before * self._size + rank)
        self._before = np.empty_like(before)
        self._before[rank] = before
        self.starting = np.argsort(rank[ends - sizes])  # words in the order of their ranks

    def encode(self, letters: np.ndarray) -> np.ndarray:
        """Codes of letters; one that no word has gets a code without matches."""
        at = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == letters
        return np.where(known, at + 1, len(self.alphabet) + 1)

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more letter on their left (0: a word's start)."""
        return (np.searchsorted(self._steps, code * self._size + low),
                np.searchsorted(self._steps, code * self._size + high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may precede its suffixes."""
        sizes, letters = high - low, len(self.alphabet)
        if sizes.sum() > letters * len(low):
            return np.repeat(np.arange(len(low)), letters), np.tile(np.arange(letters) + 1, len(low))
        interval = np.repeat(np.arange(len(low)), sizes)
        place = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs = np.unique(interval * (letters + 1) + self._before[low[interval] + place])
        pairs = pairs[pairs % (letters + 1) > 0]
        return pairs // (letters + 1), pairs % (letters + 1)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, where each word starts in them, and its length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return points, np.concatenate([[0], np.cumsum(sizes)]), sizes


def one_edit_apart(index: WordIndex, words: list[str], own: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked and an indexed word, by number, that share the asked word's last
    half and differ by one edit before it. ``own`` tells which asked words are indexed."""
    points, first, sizes = _letters(words)
    codes = index.encode(points)
    asked, left = np.arange(len(words)), sizes.copy()
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words)
    edited = np.zeros(len(words), bool)
    found: list[np.ndarray] = []
    while len(asked):
        # Half a word matched exactly, and not by the word itself alone: try each edit here.
        open_ = np.flatnonzero(~edited & (sizes[asked] - left >= sizes[asked] // 2)
                               & (high - low > own[asked]))
        which, letter = index.letters_before(low[open_], high[open_])
        which = open_[which]
        next_ = np.where(left[which] > 0, codes[first[asked[which]] + left[which] - 1], 0)
        which, letter = which[letter != next_], letter[letter != next_]
        other_low, other_high = index.extend(letter, low[which], high[which])
        replaced = left[which] > 0
        dropped = open_[left[open_] > 0]
        edits = (np.concatenate([asked[which], asked[which][replaced], asked[dropped]]),
                 np.concatenate([left[which], left[which][replaced] - 1, left[dropped] - 1]),
                 np.concatenate([other_low, other_low[replaced], low[dropped]]),
                 np.concatenate([other_high, other_high[replaced], high[dropped]]))
        # Everything else goes on with the word's next letter, or ends at its start.
        kept = np.flatnonzero(edited | (left > 0) & ((sizes[asked] - left < sizes[asked] // 2)
                                                     | (high - low > own[asked])))
        asked, left, low, high, edited = (x[kept] for x in (asked, left, low, high, edited))
        low, high = index.extend(np.where(left > 0, codes[first[asked] + left - 1], 0), low, high)
        whole = (left == 0) & (low < high)
        found.append(asked[whole] * index.words + index.starting[low[whole]])
        going = (left > 0) & (low < high)
        asked, left, low, high, edited = (x[going] for x in (asked, left - 1, low, high, edited))
        alive = edits[2] < edits[3]
        asked, left, low, high = (np.concatenate([x, more[alive]])
                                  for x, more in zip((asked, left, low, high), edits))
        edited = np.concatenate([edited, np.ones(alive.sum(), bool)])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // max(index.words, 1), pairs % max(index.words, 1)


def _search(cell: pa.Table) -> pa.Table:
    """Near words of the asked words of one cell: their number, and the best one."""
    cell = cell.sort_by("word")
    mirrored = bool(len(cell)) and cell.column("part")[0].as_py() % 2 == 1
    held, asked = cell.filter(cell.column("held")), cell.filter(pc.invert(cell.column("held")))
    words, queries = held.column("word").to_pylist(), asked.column("word").to_pylist()
    query, near = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if words and queries:
        own = pc.is_in(asked.column("word"), value_set=held.column("word").combine_chunks())
        texts = [[word[::-1] for word in side] if mirrored else side for side in (words, queries)]
        query, near = one_edit_apart(WordIndex(texts[0]), texts[1], own.to_numpy().astype(np.int64))
    if len(query) and not mirrored:  # words with the same first half are left to the mirrored search
        new = np.array([not words[j].startswith(queries[i][:len(queries[i]) // 2])
                        for i, j in zip(query.tolist(), near.tolist())])
        query, near = query[new], near[new]
    n = held.column("n").to_numpy()[near] if len(near) else near
    order = np.lexsort((near, -n, query))
    query, near, n = query[order], near[order], n[order]
    asked_at, first, count = np.unique(query, return_index=True, return_counts=True)
    return pa.table({"word": pa.array([queries[i] for i in asked_at], pa.string()),
                     "n_near": pa.array(count, pa.int64()), "form_n": pa.array(n[first], pa.int64()),
                     "form": pa.array([words[j] for j in near[first]], pa.string())})


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word, n_near, form_n, form`` of each word of ``vocabulary`` (distinct ``word``, with
    ``n``) that has near words: how many, and the most used of them.

    A word is asked for where its half is indexed. Near words differ in length by one at
    most, so every word is indexed by its halves of both possible lengths. Where many
    words share a half, blocks of them are searched one against another."""
    parts = max(1, -(-4 * vocabulary.count() // index_words))

    def part(text: str, mirrored: int, size: str):
        half = F.expr(f"right({text}, {size} div 2)")
        return F.pmod(F.xxhash64(half), F.lit(parts)) * 2 + mirrored

    places = []
    for text, mirrored in (("word", 0), ("reverse(word)", 1)):
        both = F.array_distinct(F.array(*[part(text, mirrored, f"(length(word) {step} 1)") for step in "-+"]))
        places += [F.transform(both, lambda p: F.struct(p.alias("part"), F.lit(True).alias("held"))),
                   F.array(F.struct(part(text, mirrored, "length(word)").alias("part"),
                                    F.lit(False).alias("held")))]
    placed = vocabulary.select("word", "n", F.inline(F.concat(*places)))
    sizes = settled(placed.groupBy("part").agg(F.ceil(F.count("*") / (4 * index_words)).alias("blocks")))
    block = F.pmod(F.xxhash64("word"), F.col("blocks"))
    cells = (placed.join(small(sizes), "part")
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumn("row", F.when(F.col("held"), block).otherwise(F.col("other")))
             .withColumn("column", F.when(F.col("held"), F.col("other")).otherwise(block)))
    found = (cells.select("part", "row", "column", "held", "word", "n").groupBy("part", "row", "column")
             .applyInArrow(_search, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: follow ``form`` from word to word to the last one, in steps that double."""
    at = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = settled(at.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if at.filter("moved").isEmpty():
            return at.drop("moved")


def spelling_variants(docs: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word in the texts of ``docs``.

    Words are runs of at least 5 Latin letters that occur 3 times or more. ``form`` is the
    most used near word (ties: first in code-point order) if it occurs at least ``times``
    as often as the word; else it and ``form_n`` are NULL. ``root`` is where the forms lead,
    or the word itself. NULL and empty texts have no words, repeated rows count each
    time, and an empty table gives an empty result. Only ``text`` is read.
    """
    words = stored(count_words(docs).filter((F.length("word") >= LEAST_LETTERS)
                                            & (F.col("n") >= LEAST_COUNT)))
    better = F.col("form_n") >= times * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(better, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(better, F.col("form_n")).alias("form_n")))
    roots = last_forms(judged.filter(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
