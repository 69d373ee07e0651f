"""Document rates that bring a corpus to target domain weights.

A classifier learned from labelled rows gives every document a soft membership
in each domain. Rates (how often a document is to be seen) then solve a
nonnegative least-squares problem: the expected tokens of each domain should
match its target. Each gradient pass over the corpus returns one total per
domain, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.tables import from_text, per_batch, settled
from campaignlens.llm.words import LOWER, find_words, hash_spans, per_text, text_blocks

#: Labelled rows of each domain that the classifier is fitted on, at most (give or take
#: a few per cent, and repeated rows).
SAMPLE_ROWS = 20_000
WORD_BUCKETS = 1 << 14
#: A text counts as at most so many independent words, which keeps memberships soft.
EVIDENCE_WORDS = 20
#: Share of the target by which the totals may miss it, and passes at most.
TOLERANCE = 1e-4
PASSES = 50


class Domains(NamedTuple):
    """``words[k]`` has the log chance of each word bucket in domain k."""

    names: list[str]
    prior: np.ndarray
    words: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text, and a row per text with its share in every domain."""
        counts, shares = [np.zeros(0, np.int64)], [np.zeros((0, len(self.names)))]
        for _, _, data, bounds in text_blocks(texts):
            buckets, first = _buckets(data, bounds)
            n = np.diff(first)
            scale = np.minimum(1, EVIDENCE_WORDS / np.maximum(n, 1))
            total = np.column_stack([_sums(words[buckets], first) for words in self.words])
            logs = np.log(self.prior) + total * scale[:, None]
            share = np.exp(logs - logs.max(1, keepdims=True))
            counts.append(n)
            shares.append(share / share.sum(1, keepdims=True))
        return np.concatenate(counts), np.concatenate(shares)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(data, bounds)
    hashes = hash_spans(LOWER[data], words.starts, words.ends)
    return (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), words.first


def fit_domains(labelled: DataFrame, domain: str, sample_rows: int = SAMPLE_ROWS) -> Domains:
    """Learn domains from ``labelled`` (``doc_id, text`` and the column ``domain``;
    rows with a NULL domain or a text without words are left out).

    All rows are counted, and each domain is sampled on its own: a domain is
    known however small its share of the corpus is."""
    known = labelled.select("doc_id", F.col(domain).cast("string").alias("domain"),
                            F.col("text").cast("string").alias("text")).filter(
        F.col("domain").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 30))
    sizes = {r["domain"]: r for r in known.groupBy("domain").agg(
        F.count("*").alias("rows"), F.min(place).alias("first")).collect()}
    if not sizes:
        return Domains([], np.zeros(0), np.zeros((0, WORD_BUCKETS)))
    # up to its first row at least, so that no domain is left without one
    until = F.create_map(*[F.lit(x) for name, r in sizes.items() for x in (
        name, max(int((1 << 30) * min(1.0, sample_rows / r["rows"])), r["first"] + 1))])
    sample = known.filter(place < until[F.col("domain")])

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, owner = np.unique(np.array(batch.column("domain").to_pylist(), str),
                                 return_inverse=True)
        total = np.zeros((len(names), WORD_BUCKETS + 1), np.int64)
        for since, to, data, bounds in text_blocks(batch.column("text")):
            buckets, first = _buckets(data, bounds)
            place = np.repeat(owner[since:to], np.diff(first)) * total.shape[1] + buckets
            total += np.bincount(place, minlength=total.size).reshape(total.shape)
        total[:, WORD_BUCKETS] = np.bincount(owner)  # the last column counts rows
        k, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[k].tolist(), pa.string()), pa.array(bucket, pa.int64()),
             pa.array(total[k, bucket])], names=["domain", "bucket", "n"])

    found = (per_batch(sample.select("domain", "text"), count,
                       "domain string, bucket long, n long")
             .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sizes)
    counts = np.zeros((len(names), WORD_BUCKETS + 1))
    counts[[names.index(x) for x in found["domain"]], found["bucket"]] = found["n"]
    counts, sampled = counts[:, :-1], counts[:, -1]
    total = counts.sum(1, keepdims=True)
    words = total[:, 0] * [sizes[name]["rows"] for name in names] / sampled
    return Domains(names, words / words.sum(), np.log((counts + 0.5) / (
        total + 0.5 * WORD_BUCKETS)))


class Rates(NamedTuple):
    """A document's rate is 1 changed by ``steps`` in turn, never going below 0.

    ``gap`` is the share of the target tokens by which the expected totals still miss
    the targets: over ``TOLERANCE`` where no rates reach them, or not in ``PASSES`` passes."""

    domains: Domains
    targets: dict[str, float]
    steps: np.ndarray
    gap: float = 0.0

    def of(self, shares: np.ndarray) -> np.ndarray:
        rate = np.ones(len(shares))
        for step in self.steps:
            rate = np.maximum(0, rate + shares @ step)
        return rate


def tempered(shares: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Flatter weights than ``shares``: rare domains gain, none takes over."""
    flat = shares ** power
    return flat / max(flat.sum(), 1e-9)


def fit_rates(docs: DataFrame, domains: Domains, weights: dict[str, float] | None = None,
              grow: bool = False) -> Rates:
    """Fit rates so that each domain's expected tokens are its weight of the total.

    Without ``weights``, the corpus' own shares are tempered. With ``grow`` the
    total rises until no domain has to lose tokens, else it stays as it is.
    Steps are projected gradient steps scaled by the domains' Gram matrix, for
    which a step of 1 always lowers the error.
    """
    unknown = sorted(name for name, weight in (weights or {}).items()
                     if weight and name not in domains.names)
    if unknown:
        raise ValueError(f"no labelled text for the weights of {', '.join(unknown)}")
    k = len(domains.names)

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n, shares = domains.memberships(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(n, pa.int64()), pa.array(list(shares), pa.list_(pa.float64()))],
            names=["n", "shares"])

    members = settled(per_batch(docs.select(F.col("text").cast("string")), measure,
                                "n long, shares array<double>"))

    def totals(steps: np.ndarray, gram: bool = False) -> np.ndarray:
        """Expected tokens per domain, or the token-weighted products of memberships."""
        rates = Rates(domains, {}, steps)

        def add(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            n = batch.column("n").to_numpy()
            shares = batch.column("shares").flatten().to_numpy().reshape(len(n), k)
            sums = (shares.T * n) @ shares if gram else (n * rates.of(shares)) @ shares
            yield pa.RecordBatch.from_arrays(
                [pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["sums"])

        rows = per_batch(members, add, "sums array<double>").select(F.posexplode("sums"))
        out = np.zeros(k * k if gram else k)
        for row in rows.groupBy("pos").agg(F.sum("col").alias("total")).collect():
            out[row["pos"]] = row["total"]
        return out.reshape(k, k) if gram else out

    steps = np.zeros((0, k))
    if not k:
        return Rates(domains, {}, steps)
    have = totals(steps)
    total = have.sum()
    share = (np.array([weights.get(name, 0.0) for name in domains.names]) if weights
             else tempered(have / max(total, 1e-9)))
    target = share / max(share.sum(), 1e-9) * total
    if grow:
        target = target * max(1.0, np.max(have[target > 0] / target[target > 0], initial=1))
    scale = np.linalg.pinv(totals(steps, gram=True), hermitian=True)

    def gap() -> float:
        return float(np.abs(have - target).sum() / max(target.sum(), 1))

    while gap() > TOLERANCE and len(steps) < PASSES:
        steps = np.vstack([steps, scale @ (target - have)])
        have = totals(steps)
    return Rates(domains, dict(zip(domains.names, target.tolist())), steps, gap())


def document_rates(docs: DataFrame, rates: Rates, key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, domain_shares, rate`` of every document.

    Tokens are words; ``domain_shares`` follows ``rates.domains.names``. NULL
    and empty texts belong to the domains as the labelled rows do; repeated
    rows get equal rates."""

    def rate(texts: pa.Array) -> list[pa.Array]:
        n, shares = rates.domains.memberships(texts)
        return [pa.array(n, pa.int64()), pa.array(list(shares), pa.list_(pa.float64())),
                pa.array(rates.of(shares))]

    return from_text(docs, key, rate, "n_tokens long, domain_shares array<double>, rate double")


def repeated_by_rate(rated: DataFrame, key: str = "doc_id", hashed: tuple[str, ...] = ()) -> DataFrame:
    """``key`` as often as the row's rate says, but at least once.

    The fraction of a rate becomes one more copy for that share of the rows,
    chosen by a hash of the columns ``hashed``, or else of ``key``."""
    chance = F.pmod(F.xxhash64(*(hashed or (key,)), F.lit("rate")), F.lit(1 << 30)) / (1 << 30)
    copies = F.greatest(F.floor(F.col("rate") + chance), F.lit(1)).cast("int")
    return rated.select(key, F.explode(F.array_repeat(F.lit(0), copies))).select(key)
