"""Near-duplicate documents: all pairs whose word n-gram sets are similar.

Two sets that differ in at most d elements agree in full on at least one of
d + 1 parts of the hash space. Documents that share such a part form a family;
families are small tables that one task can search with a count-vector R-tree
(``count_tree``), and a family too large for a task is searched block by block.
No pair is missed: the parts are chosen so that every linked pair meets.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.count_tree import linking_pairs
from campaignlens.llm.tables import likely_in, per_batch, settled
from campaignlens.llm.words import (LOWER, find_words, hash_spans, mix, text_blocks, windows)
from campaignlens.operators.graph import connected_components

#: What one task compares with itself or with another block, at most: documents and n-grams.
BLOCK_DOCS = 8_000
BLOCK_SHINGLES = 1 << 21
#: Texts whose n-grams a task holds at once, outside such comparisons.
SLICE_DOCS = 1_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A text with fewer words
    is one n-gram; one without words has none."""
    for _, _, data, bounds in text_blocks(texts):
        words = find_words(data, bounds)
        hashes = hash_spans(LOWER[data], words.starts, words.ends)
        at, found = windows(hashes, words, size)
        edges = np.searchsorted(at, words.first)
        for i, (first, last) in enumerate(zip(words.first[:-1], words.first[1:])):
            if last - first >= size:
                values = np.sort(found[edges[i]:edges[i + 1]])
                keep = np.ones(len(values), bool)
                keep[1:] = values[1:] != values[:-1]
                yield values[keep]
            else:
                yield mix(np.array([sum(int(h) * (2 * j + 3) for j, h in enumerate(
                    hashes[first:last])) % (1 << 64)][:last - first], np.uint64))


@functools.cache
def _bands(percent: int) -> np.ndarray:
    """First set size of each band; a set's partners lie in its own band or the next."""
    starts = [1]
    while starts[-1] < 1 << 32:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def part_keys(values: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fullest parts of a set, and keys of empty parts where those matter.

    Two sets of similarity ``percent`` or more have a key in common. There are
    ``spare`` more parts than needed, so the sets agree on more than ``spare`` parts.
    Each set leaves out its ``spare`` smallest parts, which many sets share by
    chance; the largest part that both agree on has ``spare`` smaller ones below it
    in either set, so both keep it."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = _bands(percent)
    band = int(np.searchsorted(starts, len(values), "right")) - 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    keys, hollow = [], []
    for scheme in range(max(band - 1, 0), band + 1):
        differ = int(starts[scheme + 1] - 1) * (100 - percent) // percent
        spare = 1 + differ // 3 if differ else 0
        parts = differ + 1 + spare
        place = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        edges = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
        code = (np.arange(parts, dtype=np.uint64) << np.uint64(12)) + np.uint64(scheme)
        made = mix(total[edges[1:]] - total[edges[:-1]] + mix(code)).view(np.int64)
        held = edges[1:] - edges[:-1]
        kept = np.lexsort((made, held))[spare:]
        keys.append(made[kept[held[kept] > 0]])
        hollow.append(made[kept[held[kept] == 0]])
    return np.concatenate(keys), np.concatenate(hollow)


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, hollow``; equal sets have one ``set_id``."""

    def sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for since in range(0, len(batch), SLICE_DOCS):
            yield sign_slice(batch.slice(since, SLICE_DOCS), known)

    def sign_slice(batch: pa.RecordBatch, known: set[int]) -> pa.RecordBatch:
        counts, ids, keys, hollow = [], [], [], []
        none = np.zeros(0, np.int64)
        for values in shingle_sets(batch.column("text"), size):
            counts.append(len(values))
            ids.append(int(np.sum(mix(values + np.uint64(7)), dtype=np.uint64).view(np.int64)))
            # a copy of a set in the same batch needs no keys of its own
            full, empty = (none, none) if ids[-1] in known else part_keys(values, percent)
            known.add(ids[-1])
            keys.append(full)
            hollow.append(empty)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(hollow, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_id", "keys", "hollow"])

    signed = per_batch(docs, sign, "doc_id long, n_shingles long, set_id long, "
                       "keys array<long>, hollow array<long>")
    # texts without words link with nothing: give each an id of its own
    return signed.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id"))
                             .otherwise(F.xxhash64("doc_id")))


def _families(signed: DataFrame) -> DataFrame:
    """``set_id, family``: sets that may be similar share a family."""
    keys = F.concat(F.transform("keys", lambda k: F.struct(k.alias("key"), F.lit(False).alias("empty"))),
                    F.transform("hollow", lambda k: F.struct(k.alias("key"), F.lit(True).alias("empty"))))
    same = Window.partitionBy("key")
    shared = settled(signed.select("set_id", F.inline(keys))
                     .withColumns({"first": F.min("set_id").over(same),
                                   "last": F.max("set_id").over(same)}).filter("first < last")
                     # the key matters only where an empty part makes a family of its own
                     .select("set_id", "first", F.when(F.col("empty"), F.col("key")).alias("key"))
                     .distinct())
    chains = connected_components(shared.filter("key is null").select(
        F.col("set_id").alias("a"), F.col("first").alias("b")))
    return (chains.select(F.col("node").alias("set_id"), F.col("component").alias("family"))
            .union(shared.filter("key is not null").select("set_id", "key")).distinct())


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Links inside each family of the table; ``side`` tells two blocks apart."""
    family = table.column("family").to_numpy()
    ids = table.column("doc_id").to_numpy()
    side = table.column("side").to_numpy()
    rows = table.column("shingles").combine_chunks()
    ends = rows.offsets.to_numpy()
    values = rows.values.to_numpy().view(np.uint64)
    order = np.lexsort((ids, side, family))
    cuts = np.flatnonzero(np.diff(family[order])) + 1
    a, b = [], []
    for members in np.split(order, cuts):
        left, right = members[side[members] == 0], members[side[members] == 1]
        sets = [[values[ends[i]:ends[i + 1]] for i in part] for part in (left, right)]
        pairs = linking_pairs(sets[0], sets[1] if len(right) else None, percent)
        other = right if len(right) else left
        a += [ids[left[i]] for i, _ in pairs]
        b += [ids[other[j]] for _, j in pairs]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` that each family needs."""
    sizes = members.groupBy("family").agg(F.greatest(
        F.count("*") / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES).alias("size"))
    return members.join(sizes, "family").withColumn("blocks", F.ceil("size").cast("long"))


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when 100 * shared >= ``percent`` * (n-grams in either),
    over sets of distinct ``size``-word n-grams with A-Z in lower case;
    ``component_id`` is the smallest id that links reach. Copies count as
    linked; a NULL text or one without words has no n-grams and stays alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = settled(_signatures(docs, size, percent).drop("keys", "hollow"))
    sets = signed.groupBy("set_id").agg(F.min("doc_id").alias("low"),
                                        F.max("n_shingles").alias("n"))
    # of equal sets, one is enough to find similar ones
    keyed = _signatures(likely_in(docs, "doc_id", settled(sets.select("low"))), size, percent)
    members = settled(_families(keyed).join(sets, "set_id")
                      .select(F.col("low").alias("_id"), "family", "n"))
    # similar sets are of similar size: a large family falls into ranges of set sizes,
    # each of them overlapping the next
    step = F.floor(F.log("n") / (1.0001 * math.log(100 / percent)))
    ranges = F.transform(F.array(step, step + 1), lambda s: F.xxhash64("family", s))
    members = settled(_with_blocks(members).select("_id", "n", F.explode(
        F.when(F.col("blocks") > 1, ranges).otherwise(F.array("family"))).alias("family")))
    tasks = members.count() // 500 + 1
    plan = (_with_blocks(members)
            .withColumn("own", F.pmod(F.xxhash64("_id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("_id", "family", F.least("own", "other").alias("low_block"),
                    F.greatest("own", "other").alias("high_block"),
                    (F.col("own") > F.col("other")).cast("int").alias("side"),
                    # small families share tasks, a block of a large one has its own
                    F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
                    .otherwise(F.xxhash64("family")).alias("task")))

    def collect(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for since in range(0, len(batch), SLICE_DOCS):
            part = batch.slice(since, SLICE_DOCS)
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"), size)],
                            pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], sets],
                                             names=[*part.schema.names[:-1], "shingles"])

    chosen = members.select("_id").distinct()
    grams = per_batch(likely_in(docs, "doc_id", chosen), collect, "doc_id long, shingles array<long>")
    links = (grams.join(plan, F.col("doc_id") == F.col("_id")).drop("_id")
             .groupBy("task", "low_block", "high_block")
             .applyInArrow(lambda table: _link(table, percent), "a long, b long"))
    groups = connected_components(links)
    found = (sets.join(groups, F.col("low") == F.col("node"), "left")
             .select("set_id", F.coalesce("component", "low").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_id").join(found, "set_id")
            .select("doc_id", "n_shingles", "component_id"))
