"""The spelling model is a distribution, and both ways to look up its chances agree."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campaignlens.llm import context_mixing
from campaignlens.llm.context_mixing import letter_chances, spelled
from campaignlens.llm.lm_scoring import GROUPS, new_words_priced, score_documents
from campaignlens.llm.tables import held_out
from campaignlens.llm.word_codes import (CLASSES, class_chances, code_class, within_class,
                                         word_codes)


@pytest.mark.parametrize("task_runs", [200_000, 40])
def test_letters_after_one_context_share_one(spark, monkeypatch, task_runs):
    monkeypatch.setattr(context_mixing, "TASK_RUNS", task_runs)
    rng = np.random.default_rng(2)
    known = {"".join(rng.choice(["ka", "lo", "é", "mi", "n"], 4)) for _ in range(200)} | {""}
    # every ASCII letter that may follow "ka", most of them unseen, as one more made-up word each
    words = spark.createDataFrame([(w, True) for w in sorted(known)] + [
        ("ka" + chr(b), False) for b in range(128) if b != 32 and "ka" + chr(b) not in known]
        + [("ka", False)], "word string, known boolean")
    chances = letter_chances(words)
    context = int.from_bytes(b"   ka", "big")
    after = {r["run"] & 255: 10 ** r["chance"] for r in chances.filter(
        F.shiftright("run", 8) == context).collect()}
    assert set(range(128)) <= set(after)
    assert 0.95 < sum(after.values()) <= 1 + 1e-6  # the rest is for bytes above 127
    held, joined = (dict(spelled(words.select("word"), chances, limit).collect())
                    for limit in (1_000_000, 0))
    assert held == pytest.approx(joined, abs=1e-4)
    assert held["ka"] < 0 and len(held) == words.count()


def test_unseen_documents_score_above_their_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = score_documents(docs.withColumn("held_out", held_out("doc_id", 7, 2)))
    row = scored.filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.max("score")).first()
    assert row[0] > row[1] and row[2] < 0


def test_long_unknown_words_keep_their_cost(spark):
    docs = spark.createDataFrame(
        [(1, "ab ba ab", "x", False), (2, "ab " + "ba" * 3_000, "x", True),
         (3, "ab " + "ba" * 6_000, "x", True)],
        "doc_id long, text string, lang string, held_out boolean")
    score = {r["doc_id"]: r["score"] for r in score_documents(docs).collect()}
    assert score[3] < 1.9 * score[2] < -500


def test_only_new_words_carry_a_price_of_their_letters(spark):
    words = spark.createDataFrame([("ab", [3 * GROUPS]), ("ba", [GROUPS + 1]), ("bab", [0])],
                                  "word string, uses array<long>")
    chances = letter_chances(words.select("word", (F.col("word") != "bab").alias("known")))
    price = {r["word"]: r["spelled"] for r in new_words_priced(words, chances).collect()}
    assert price["ab"] == price["ba"] == 0 > price["bab"]


def test_mixed_bits_share_one_chance_among_known_words():
    rng = np.random.default_rng(4)
    codes = word_codes(pa.array([f"word{i}" for i in range(3_000)]))
    uses = rng.poisson(rng.pareto(1, (3_000, 1)) * [3, 0.5]) + np.array([1, 0])
    within, classes = 10 ** within_class(codes, uses), code_class(codes)
    for language in within.T:
        assert np.bincount(classes, language, CLASSES) == pytest.approx(np.ones(CLASSES))
    often = uses[:, 0] > 50
    assert within[often, 0].mean() > 5 * within[~often, 0].mean()
    after = rng.poisson(2, (2, CLASSES, CLASSES))
    after[:, 5, 9] = 4_000
    chance = 10 ** class_chances(np.bincount(classes, minlength=CLASSES), after)
    assert chance.sum(2) == pytest.approx(np.ones((2, CLASSES)))
    assert chance[0, 5, 9] > 3 * chance[0, 6, 9]


def test_known_words_depend_on_the_word_before(spark):
    # made-up texts: "ka" and "lo" are equally frequent, but each has its own follower
    rows = [(i, "ka mi " * 20 if i % 2 else "lo nu " * 20, "x", False) for i in range(60)]
    rows += [(100, "ka mi", "x", True), (101, "ka nu", "x", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    row = {r["doc_id"]: r for r in score_documents(docs).collect()}
    assert row[100]["base_score"] == pytest.approx(row[101]["base_score"])
    assert row[100]["score"] > row[101]["score"] + 0.3
