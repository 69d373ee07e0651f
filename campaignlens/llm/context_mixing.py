"""A spelling model that mixes context bit predictors.

A word is coded bit by bit. Each predictor has seen how often a bit was 1 after
its own context, the last one to five letters, and offers that chance on the
logistic scale. A gate, chosen by how much the longer contexts have seen,
selects the weights that combine the offers; the weights are learned online.

What a letter costs depends on it and the five letters before it alone. Such
runs of letters are counted over all training words and hashed to tasks by the
last two letters of the context. A task then holds every count that its longer
contexts need, so no two contexts share a slot, however many the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.tables import per_batch, settled
from campaignlens.llm.words import text_blocks

#: Letters of context of each predictor.
ORDERS = (1, 2, 3, 4, 5)
#: Stands before and after a word, in which it can't occur.
EDGE = 32
#: Runs of letters that one task handles, on average.
TASK_RUNS = 200_000
#: Letter costs that every task may hold; more are joined to the words that need them.
HELD_RUNS = 2_000_000
_PENDING = 1 << 20
_GATING = (2, 4)
GATES = 16
PRIOR = 0.4


def gate_level(seen: np.ndarray) -> np.ndarray:
    """How much a context has seen, in four levels."""
    return np.minimum(np.log2(seen + 1).astype(np.int64) // 2, 3)


def learn_step(weights: np.ndarray, offers: np.ndarray, gate: np.ndarray, bit: np.ndarray,
               n: np.ndarray, rate: float) -> None:
    """Move the ``weights`` of each gate towards the bits just seen, ``n`` times each."""
    lean = np.clip((offers * weights[gate]).sum(1), -30, 30)
    share = np.eye(GATES)[gate] * n[:, None]
    miss = (bit - 1 / (1 + np.exp(-lean)))[:, None] * offers
    weights += rate * (share.T @ miss) / np.maximum(share.sum(0), 1)[:, None]


def letter_runs(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(from_word, word, run)`` for blocks of words: each letter and the
    word's end as one number, whose lowest byte is the letter and whose higher
    ones are its context."""
    for since, _, data, bounds in text_blocks(words, 1 << 20):
        sizes = np.diff(bounds) + 1
        letters = np.insert(data, bounds[1:], EDGE).astype(np.int64)
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(len(letters))
        run = np.zeros(len(letters), np.int64)
        for back in range(ORDERS[-1], -1, -1):
            inside = at - back >= begin
            run = run << 8 | np.where(inside, letters[at - back * inside], EDGE)
        yield since, np.repeat(np.arange(len(sizes)), sizes), run


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``run, n`` of ``word, known``: in how many known words each run occurs."""
    pending: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        run, at = np.unique(np.concatenate([r for r, _ in pending]), return_inverse=True)
        return run, np.bincount(at, np.concatenate([n for _, n in pending])).astype(np.int64)

    for batch in batches:
        known = batch.column("known").to_numpy(zero_copy_only=False).astype(np.int64)
        for since, word, run in letter_runs(batch.column("word")):
            pending.append((run, known[since + word]))
            if sum(len(r) for r, _ in pending[1:]) > _PENDING:
                pending = [merged()]
                if len(pending[0][0]) > _PENDING:
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in pending.pop()],
                                                     names=["run", "n"])
    if pending:
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in merged()], names=["run", "n"])


def _offers(run: np.ndarray, n: np.ndarray, pairs: np.ndarray, leave_out: bool
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the letters: the predictors' logistic offers, the gate and the bit.

    ``pairs`` counts each letter after each other one. ``leave_out`` hides one
    use of a run from the predictors, as if its word were new to them."""
    for shift in range(7, -1, -1):
        bit = run >> shift & 1
        offers, gate = np.empty((len(run), len(ORDERS)), np.float32), 0
        for k, order in enumerate(ORDERS):
            if order == 1:
                after = pairs.reshape(256, 256 >> shift, -1).sum(2)
                place = run >> 8 & 255, (run & 255) >> shift
                ones = after[place[0], place[1] | 1]
                seen = ones + after[place[0], place[1] & ~1]
                ones = ones.astype(np.float64)
            else:
                context = (run & ((1 << 8 * (order + 1)) - 1)) >> (shift + 1)
                _, slot = np.unique(context, return_inverse=True)
                seen, ones = np.bincount(slot, n)[slot], np.bincount(slot, n * bit)[slot]
            if leave_out:
                seen, ones = seen - 1, ones - bit
            offers[:, k] = np.log((ones + PRIOR) / (seen - ones + PRIOR))
            if k in _GATING:
                gate = gate * 4 + gate_level(seen)
        yield offers, gate, bit


def _learn(run: np.ndarray, n: np.ndarray, pairs: np.ndarray, batch: int = 128,
           rate: float = 0.05) -> np.ndarray:
    """Weights learned online from the runs of one task."""
    weights = np.full((GATES, len(ORDERS)), 0.25)
    run, n = run[n > 0], n[n > 0]
    order = np.random.default_rng(3).permutation(len(run))
    coded = [tuple(v[order] for v in part) for part in _offers(run, n, pairs, True)]
    n = n[order]
    for since in range(0, len(run), batch):
        part = slice(since, since + batch)
        for offers, gate, bit in coded:
            learn_step(weights, offers[part], gate[part], bit[part], n[part],
                       rate / (1 + 0.002 * since / batch))
    return weights


def letter_chances(words: DataFrame) -> DataFrame:
    """``run, chance`` for every run of letters in ``words`` (``word, known``): the log10
    chance of its letter after its context in a new word, learned from how each known
    word was spelled when it was new. The last two letters select the weights, too: each
    task learns those of its contexts online and uses them as they are."""
    runs = settled(words.select("word", "known").mapInArrow(_count_runs, "run long, n long")
                   .groupBy("run").agg(F.sum("n").alias("n")))
    tasks = runs.count() // TASK_RUNS + 1
    # at most one row for each pair of byte values
    after = runs.groupBy(F.col("run").bitwiseAND(0xFFFF).alias("pair")).agg(
        F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(1 << 16, np.int64)
    pairs[after["pair"].to_numpy()] = after["n"].to_numpy()
    pairs = pairs.reshape(256, 256)
    last_two = F.shiftright("run", 8).bitwiseAND(0xFFFF)

    def rate(table: pa.Table) -> pa.Table:
        table = table.sort_by("run")  # the order of learning must not depend on the shuffle
        run, n, loss = table["run"].to_numpy(), table["n"].to_numpy(), 0
        weights = _learn(run, n, pairs)
        for offers, gate, bit in _offers(run, n, pairs, False):
            lean = (offers * weights[gate]).sum(1)
            loss = loss + np.logaddexp(0, np.where(bit == 1, -lean, lean))
        return pa.table({"run": run, "chance": -loss / np.log(10)})

    return settled(runs.groupBy(F.pmod(F.xxhash64(last_two), F.lit(tasks)))
                   .applyInArrow(rate, "run long, chance double"))


def spelled(words: DataFrame, chances: DataFrame, held_runs: int = HELD_RUNS) -> DataFrame:
    """Add to the distinct words of ``words`` the log10 chance that they are ``spelled`` so."""
    if chances.count() > held_runs:
        def split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for since, word, run in letter_runs(batch.column("word")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(pa.array(since + word)), pa.array(run)],
                    names=["word", "run"])

        letters = per_batch(words.select("word"), split, "word string, run long")
        return words.join(letters.join(chances, "run").groupBy("word").agg(
            F.sum("chance").alias("spelled")), "word")
    table = chances.select("run", F.col("chance").cast("float")).toArrow()
    runs, chance = table["run"].to_numpy(), table["chance"].to_numpy()
    order = np.argsort(runs)
    runs, chance = runs[order], chance[order]

    def spell(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(batch))
        for since, word, run in letter_runs(batch.column("word")):
            total[since:since + word[-1] + 1] += np.bincount(
                word, chance[np.searchsorted(runs, run)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)],
                                         names=[*batch.schema.names, "spelled"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return per_batch(words, spell, f"{names}, spelled double")
