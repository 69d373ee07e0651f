"""Language identification with language-bitmask n-gram filters.

All languages share one Bloom filter whose slots hold a bit per language, so a
single lookup of a four-byte n-gram returns the mask of every language that
uses it. Counting the mask bits over a text gives, for each language, how many
of the text's n-grams it knows; the count is corrected for the filter's false
positives, and the language that covers most of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.tables import from_text, per_batch
from campaignlens.llm.words import per_text, text_blocks

UNKNOWN = "und"
#: An n-gram belongs to a language when it makes up at least this share of its n-grams.
LEAST_SHARE = 1 / 20_000
#: Training documents of each language, at most (give or take a few per cent).
SAMPLE_ROWS = 3_000
FILTER_BITS = 19
_HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))

_ALL = np.arange(256)
_LETTER = ((_ALL >= 97) & (_ALL <= 122)) | (_ALL >= 128)
_FOLD = np.where(_LETTER, _ALL, 32).astype(np.uint8)


class LanguageFilters(NamedTuple):
    """``slots[w]`` holds the bits of languages 64w to 64w + 63; ``false_rate``
    is the chance that a language's bit is set for an n-gram it doesn't use."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    usual: int


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams of letters start, and the n-grams: four folded bytes as one integer."""
    folded = _FOLD[data].astype(np.uint64)
    n = max(len(folded) - 3, 0)
    keys = sum((folded[j:n + j] << np.uint64(8 * j) for j in range(4)), np.zeros(n, np.uint64))
    use = np.ones(n, bool)
    for j in range(3):  # two blanks in a row say nothing about the language
        use &= (folded[j:n + j] != 32) | (folded[j + 1:n + j + 1] != 32)
    for j in range(1, 4):  # nor does an n-gram that runs into the next text
        cut = bounds[1:-1] - j
        use[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(use)
    return at, keys[at]


def _slots(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(keys * h >> np.uint64(64 - bits)).astype(np.int64) for h in _HASHES]


def _padded(texts: pa.Array) -> pa.Array:
    """Lower-cased texts between blanks, so that short texts have n-grams too."""
    return pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "  ", "")


def fit_languages(docs: DataFrame, least_share: float = LEAST_SHARE,
                  sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Learn from the text and non-NULL ``lang`` of ``docs``.

    At most ``1 / least_share`` n-grams of a language reach the filter, which
    bounds the model whatever the corpus holds."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string"), F.col("text").cast("string"), "doc_id")
    # the text counts too, as rows may share an id or have none
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("language")), F.lit(1 << 30))
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"), F.min(place).alias("first")).collect()
    rows = {r["lang"]: r["rows"] for r in sizes}
    if not rows:
        return LanguageFilters([], np.zeros((0, 1), np.uint64), np.zeros(0), 0)
    languages = sorted(rows)
    # up to its first row at least, so that no language is left without one
    until = F.create_map(*[F.lit(x) for r in sizes for x in (
        r["lang"], max(int((1 << 30) * min(1.0, sample_rows / r["rows"])), r["first"] + 1))])
    sample = known.filter(place < until[F.col("lang")])

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = np.array(batch.column("lang").to_pylist(), object)
        for since, to, data, bounds in text_blocks(_padded(batch.column("text"))):
            at, keys = _grams(data, bounds)
            text = np.searchsorted(bounds, at, "right") - 1
            for name in sorted(set(names[since:to])):
                gram, n = np.unique(keys[(names[since:to] == name)[text]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                     pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    counts = per_batch(sample.select("lang", "text"), count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    used = (counts.join(F.broadcast(totals), "lang")
            .filter(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas())
    slots = np.zeros((len(languages) // 64 + 1, 1 << FILTER_BITS), np.uint64)
    false_rate = np.zeros(len(languages))
    for i, name in enumerate(languages):
        own = used["gram"][used["lang"] == name].to_numpy(np.int64).astype(np.uint64)
        fill = np.concatenate([*_slots(own, FILTER_BITS), np.zeros(0, np.int64)])
        slots[i // 64, fill] |= np.uint64(1 << (i % 64))
        false_rate[i] = (len(np.unique(fill)) / (1 << FILTER_BITS)) ** len(_HASHES)
    return LanguageFilters(languages, slots, false_rate, int(np.argmax([rows[x] for x in languages])))


def coverage(texts: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that the
    language uses, corrected for false positives."""
    out = [np.zeros((0, len(filters.languages)))]
    for _, _, data, bounds in text_blocks(_padded(texts)):
        at, keys = _grams(data, bounds)
        edges = np.searchsorted(at, bounds)
        n = np.maximum(np.diff(edges), 1)
        first, second = _slots(keys, FILTER_BITS)
        masks = [slots[first] & slots[second] for slots in filters.slots]
        found = np.column_stack([
            per_text((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1), edges) / n
            for i in range(len(filters.languages))])
        out.append(np.clip((found - filters.false_rate) / (1 - filters.false_rate), 0, 1))
    return np.concatenate(out)


def identify_language(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score, coverage`` of every document.

    ``coverage`` is the share of the text's n-grams that the language uses, and
    ``score`` (0 to 1) the language's share of what it and the runner-up cover.
    A NULL text, one without a letter, or a model without languages gives
    ``und`` with score 0, repeated rows get equal answers, an empty table gives an empty one; a text with letters but no known n-gram gives the
    most frequent training language with score 0. Ties go to the first name.
    """

    def identify(texts: pa.Array) -> list[pa.Array]:
        n = len(texts)
        names, score, best = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        written = np.asarray(letters.to_numpy(zero_copy_only=False), bool)
        if filters.languages and n:
            found = coverage(texts, filters)
            top = np.where(found.any(1), found.argmax(1), filters.usual)
            best = np.where(written, found[np.arange(n), top], 0)
            found[np.arange(n), top] = 0
            score = best / np.maximum(best + found.max(1), 1e-9)
            names = np.where(written, np.array(filters.languages, object)[top], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(best)]

    return from_text(docs, key, identify, "lang_pred string, score double, coverage double")
