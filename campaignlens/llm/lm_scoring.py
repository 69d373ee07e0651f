"""Log probability of documents under a language model of the corpus.

The model codes a text bit by bit and mixes the predictors of each bit on the
logistic scale. The bits of a known word are those of its code, predicted from all
training texts, from those of one language and from the word before
(``word_codes``). The bits of a new word are those of its letters, predicted from
the letters before them (``context_mixing``). Within a text the prediction adapts:
a set of experts, one for each language and each degree of trust in words that
the text has already used, is weighted anew after every word by how well each has
predicted so far. What a word costs within its class depends on nothing else in
the text, so each distinct word is coded once for the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.context_mixing import letter_chances, spelled
from campaignlens.llm.tables import per_batch, stored
from campaignlens.llm.word_codes import (CLASSES, STEPS, class_chances, code_class, within_class,
                                         word_codes)
from campaignlens.llm.words import LOWER, find_words, hash_spans, text_blocks

#: Texts are handled in blocks of about this many bytes, each with its own word list.
BLOCK_BYTES = 8 << 20
#: Languages with counts of their own; rarer ones share one more set of counts.
LANGUAGES = 7
GROUPS = LANGUAGES + 1
#: Trust in the words already used in a text, one expert for each.
TRUST = (0.0, 0.1, 0.3)
#: Chances below this power of ten are kept apart, as floats can't hold them.
LEAST_POWER = -250
#: Distinct words that one task codes, at most; fewer where blocks of texts share them.
TASK_WORDS = 200_000
#: True for a word that training texts use.
KNOWN = f"exists(uses, u -> u >= {GROUPS})"


def _before(classes: np.ndarray) -> np.ndarray:
    """The class of the token before each one. An end stands before every text."""
    return np.concatenate([classes[-1:], classes[:-1]])


def _numbered(data: np.ndarray, bounds: np.ndarray
              ) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Codes and letters of the distinct words, the number of every token, which for an
    end is that of no word, and each text's first token."""
    spans = find_words(data, bounds)
    codes, at, tokens, counts = np.unique(
        hash_spans(data, spans.starts, spans.ends), return_index=True,
        return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")  # small numbers for frequent words
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    raw, at = data.tobytes(), at[order]
    words = [raw[a:b] for a, b in zip(spans.starts[at].tolist(), spans.ends[at].tolist())]
    tokens = np.insert(place[tokens], spans.first[1:], len(words))
    return codes[order], words, tokens, spans.first + np.arange(len(spans.first))


def _used_before(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's share of those before it in its text, and whether there are any."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(tokens)) - first[:-1][text]
    key = text * (int(tokens.max()) + 1) + tokens
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    used = np.empty(len(key), np.int64)
    used[order] = np.arange(len(key)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return used / np.maximum(place, 1), place > 0


def _word_blocks(docs: DataFrame) -> DataFrame:
    """A row per block of texts: its token numbers (compressed), the words they
    stand for with their classes, and the ``uses`` of words in training texts: place
    in ``words``, ``kind`` (class and language group) and count. ``after`` (compressed)
    counts there how often a class follows another one in a language. The empty word
    ends a text."""
    end = word_codes(pa.array([""]))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for since, to, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
            codes, words, tokens, first = _numbered(LOWER[data], bounds)
            texts = batch.slice(since, to - since)
            classes = code_class(np.concatenate([codes, end]))
            learned = ~texts.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            group = np.repeat(texts.column("group").to_numpy().astype(np.int32), np.diff(first))
            learned = np.repeat(learned, np.diff(first))
            uses = np.bincount((tokens * GROUPS + group)[learned],
                               minlength=(len(words) + 1) * GROUPS)
            now = classes.astype(np.int32)[tokens]
            follows = np.bincount((group * CLASSES ** 2 + _before(now) * CLASSES + now)[learned],
                                  minlength=GROUPS * CLASSES ** 2)
            # words of held-out texts alone are listed too, with count 0
            unused = np.flatnonzero(uses.reshape(-1, GROUPS).sum(1) == 0) * GROUPS
            used = np.concatenate([np.flatnonzero(uses), unused])
            lists = {"ids": texts.column("doc_id"), "held": texts.column("held_out"),
                     "sizes": pa.array(np.diff(bounds)), "first": pa.array(first),
                     "words": pa.array([*words, b""], pa.binary()).cast(pa.string()),
                     "uses": pa.StructArray.from_arrays(
                         [pa.array(v.astype(np.int32)) for v in (
                             used // GROUPS, classes[used // GROUPS] * GROUPS + used % GROUPS,
                             uses[used])],
                         names=["place", "kind", "n"])}
            # low bytes first, then the others: long runs of equal bytes compress well
            planes = tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T
            packed = {"tokens": zlib.compress(planes.tobytes(), 1),
                      "classes": classes.astype(np.uint8).tobytes(),
                      "after": zlib.compress(follows.astype("<i4").tobytes(), 1)}
            yield pa.RecordBatch.from_arrays(
                [texts.column("row")[:1], *(pa.array([v], pa.binary()) for v in packed.values()), *(
                    pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                    for v in lists.values())], names=["block", *packed, *lists])

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    return per_batch(numbered, run, "block long, tokens binary, classes binary, after binary, ids array<long>, "
                     "held array<boolean>, sizes array<long>, first array<long>, "
                     "words array<string>, uses array<struct<place: int, kind: int, n: int>>")


def _add_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cell, n``: the sum of the counts ``after`` of a task's blocks."""
    total = np.zeros(GROUPS * CLASSES ** 2, np.int64)
    for batch in batches:
        for packed in batch.column("after"):
            total += np.frombuffer(zlib.decompress(packed.as_py()), "<i4")
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])


def _coded_words(table: pa.Table, languages: int) -> pa.Table:
    """Add to the words of whole classes their class, their number ``n`` of uses and, for known words,
    what each language makes of them within their class, in ``STEPS``."""
    uses = table["uses"].combine_chunks()
    packed, sizes = uses.flatten().to_numpy(), np.diff(uses.offsets.to_numpy())
    counts = np.zeros((len(table), GROUPS), np.int64)
    counts[np.repeat(np.arange(len(table)), sizes), packed % GROUPS] = packed // GROUPS
    n = counts.sum(1)
    known = n > 0
    codes = word_codes(table["word"].combine_chunks())
    price = np.rint(-STEPS * within_class(codes[known], counts[known, :languages]))
    price = np.minimum(price, 32767).astype(np.int16).ravel()
    uses, within = (pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(values))
        for size, values in ((sizes, packed), (known * languages, price)))
    return pa.table({"word": table["word"], "class": code_class(codes).astype(np.int32),
                     "uses": uses, "n": n, "within": within})


class Totals(NamedTuple):
    """Of the training texts: ``tokens`` and ``distinct`` words, the log10 chance of a
    ``known`` and of a ``new`` word in each language, that of each class in a language
    and ``after`` a class, and the log10 share of the spelling chances that falls to
    ``unknown`` words."""

    tokens: int
    distinct: int
    known: np.ndarray
    new: np.ndarray
    after: np.ndarray
    unknown: float


def _score_block(block: pa.Table, found: pa.Table, totals: Totals) -> pa.Table:
    """Score the texts of one block, given the counts and chances of its words."""
    names = ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "bits_per_byte")
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), *[pa.float64()] * 3)
    out: list[list] = [[] for _ in names]
    if len(block) and len(found):
        ids, held, sizes, first = (
            block.column(c).combine_chunks().flatten() for c in ("ids", "held", "sizes", "first"))
        first = first.to_numpy()
        planes = np.frombuffer(zlib.decompress(block.column("tokens")[0].as_py()), np.uint8)
        tokens = np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()
        place = found.column("place").to_numpy()
        languages = len(totals.known)
        counts, power = np.zeros(len(found), np.int64), np.zeros(len(found))
        counts[place] = found.column("n").to_numpy()
        power[place] = found.column("spelled").to_numpy() - totals.unknown
        known = counts > 0
        within = np.zeros((len(found), languages))
        within[place[known[place]]] = found.column("within").combine_chunks().flatten(
            ).to_numpy().reshape(-1, languages) / -STEPS
        classes = np.frombuffer(block.column("classes")[0].as_py(), np.uint8)[tokens]
        # the class of a new word says nothing: its place is behind those of all pairs of classes
        cell = np.where(known[tokens], _before(classes).astype(np.int32) * CLASSES + classes,
                        CLASSES ** 2)

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first[:-1])

        base = np.log10(counts + 1) - np.log10(totals.tokens + totals.distinct + 1)
        beyond = np.where(known, 0, np.minimum(power - LEAST_POWER, 0))[tokens]
        used, later = _used_before(tokens, first)
        experts = []
        for g in range(languages):
            word = np.where(known, totals.known[g] + within[:, g],
                            totals.new[g] + np.maximum(power, LEAST_POWER))
            own = (10 ** word)[tokens] * np.append(10 ** totals.after[g], 1)[cell]
            for trust in TRUST:
                rest = beyond * (used == 0) if trust else beyond
                trust = trust * later
                experts.append(sums(np.log10(trust * used + (1 - trust) * own) + rest))
        # experts weighted by their past success, from equal weights on, predict a
        # text with the mean of the chances that each gives to the whole text
        experts = np.stack(experts)
        best = experts.max(0)
        score = best + np.log10((10 ** (experts - best)).mean(0))
        out = [ids, held, np.diff(first), sums(known[tokens].astype(np.int64)),
               sums(base[tokens]), score,
               -score / np.log10(2) / np.maximum(sizes.to_numpy(), 1)]
    return pa.table([pa.array(v, kind) if not isinstance(v, pa.Array) else v
                     for v, kind in zip(out, kinds)], names=names)


def new_words_priced(vocabulary: DataFrame, chances: DataFrame) -> DataFrame:
    """Add to ``vocabulary`` the log10 chance that a word is ``spelled`` so; 0 for known
    words, whose codes decide, as equal values take less room in a shuffle."""
    price = F.when(F.expr(KNOWN), 0).otherwise(F.col("spelled")).cast("float")
    return spelled(vocabulary, chances).withColumn("spelled", price)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` (``doc_id, text, lang, held_out``), learning from
    those that aren't held out. Languages guide the learning only.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``. Tokens are the words with A-Z in lower case, and
    one end per text; a NULL text is empty and has the end alone. ``n_known``
    counts tokens that occur in training texts, ``base_score`` is their
    add-one log10 probability, ``score`` the model's. Repeated rows count and
    are scored each.
    """
    learned = docs.filter(~F.coalesce("held_out", F.lit(False)))
    common = (learned.filter("lang is not null").groupBy("lang").count()
              .orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect())
    group = F.lit(len(common))
    for i, row in enumerate(common):
        group = F.when(F.col("lang") == row["lang"], i).otherwise(group)
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                          group.cast("int").alias("group"),
                          F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = stored(_word_blocks(columns), "zstd")
    after = np.zeros(GROUPS * CLASSES ** 2, np.int64)
    follows = blocks.select("after").mapInArrow(_add_after, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toArrow()
    after[follows["cell"].to_numpy()] = follows["n"].to_numpy()
    after = after.reshape(GROUPS, CLASSES, CLASSES)
    languages = int(max(np.flatnonzero(after.sum((1, 2))), default=0)) + 1
    after = after[:languages]
    tokens = after.sum((1, 2))
    listed = blocks.agg(F.sum(F.size("uses"))).first()[0] or 0
    tasks = min(listed // TASK_WORDS + 1, CLASSES)
    uses = blocks.select(F.expr("inline(transform(uses, u -> struct(words[u.place] AS word, "
                                f"u.kind div {GROUPS} % {tasks} AS task, u.kind % {GROUPS} AS group, "
                                "u.n AS n)))"))
    # a sum for each group, so that one shuffle brings a word's counts together
    sums = [F.sum(F.when(F.col("group") == g, F.col("n"))) * GROUPS + g for g in range(languages)]
    vocabulary = stored(
        uses.groupBy("task", "word").agg(F.array_compact(F.array(*sums)).alias("uses"))
        .groupBy("task").applyInArrow(lambda table: _coded_words(table, languages),
                                      "word string, class int, uses array<long>, n long, within array<smallint>"), "zstd")
    known = F.expr(KNOWN)
    distinct, once = np.zeros(CLASSES, np.int64), np.zeros(languages)
    used_once = F.when(F.col("n") == 1, F.array_max("uses") % GROUPS).alias("once")
    for row in vocabulary.filter(known).groupBy("class", used_once).count().collect():
        distinct[row["class"]] += row["count"]
        if row["once"] is not None:
            once[row["once"]] += row["count"]
    # a word used once was new to all other texts; rare languages lean on the share of all
    new = (once + (once.sum() + 0.5) / (tokens.sum() + 1)) / (tokens + 1)
    chances = letter_chances(vocabulary.select("word", known.alias("known")))
    taken = spelled(vocabulary.filter(known).select("word"), chances).agg(
        F.sum(F.pow(F.lit(10.0), "spelled"))).first()[0] or 0.0
    totals = Totals(int(tokens.sum()), int(distinct.sum()), np.log10(1 - new), np.log10(new),
                    class_chances(distinct, after), float(np.log10(max(1 - taken, 1e-9))))

    words = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("place", "word"))
    found = words.join(new_words_priced(vocabulary, chances), "word").select(
        "of_block", "place", "n", "within", "spelled")
    scored = (blocks.drop("words", "uses", "after").groupBy("block").cogroup(found.groupBy("of_block"))
              .applyInArrow(lambda block, rows: _score_block(block, rows, totals),
                            "doc_id long, held_out boolean, n_tokens long, n_known long, "
                            "base_score double, score double, bits_per_byte double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         "bits_per_byte")
