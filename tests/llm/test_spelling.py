"""Spelling variants against brute force. All words are made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.llm.spelling import near_words, spelling_variants

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def expected(texts):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    form, near = {}, {}
    for w in n:
        found = sorted((-n[u], u) for u in n if one_edit(w, u))
        near[w] = len(found)
        form[w] = found[0][1] if found and -found[0][0] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], near[w], n.get(form[w])))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcé"), rng.integers(4, 8))) for _ in range(250)]
    words += ["Xylophone", "xylophon", "xylophones", "Éclair", "éclair", "aaaaa", "aaaaaa", "q" * 3000, "q" * 3001]
    made = [" ".join(rng.choice(words, 120)) + rng.choice([".", " 12x", "×"]) for _ in range(60)]
    chain = ["chains " * 3, "chainsy " * 7, "chainsyz " * 15, "chainsyzz " * 40]
    return [*made, *made[:5], *chain, " ".join(words[-2:] * 3), None, "", "a b", "12 !?"]


def test_variants_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(None, t, "x") for t in texts], "doc_id long, text string, word string")
    found = spelling_variants(docs.repartition(3))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected(texts) and len(rows) == len(set(rows))
    assert {r[2] for r in rows if r[0].startswith("chains")} == {"chainsyzz"}


def test_words_that_share_a_half_are_searched_in_blocks(spark):
    rng = np.random.default_rng(4)
    words = sorted({"start" + "".join(rng.choice(list("ab"), 5)) for _ in range(200)} | {"other", "others"})
    table = spark.createDataFrame([(w, 3 + i) for i, w in enumerate(words)], "word string, n long")
    n = {w: 3 + i for i, w in enumerate(words)}
    near = {w: [u for u in words if one_edit(w, u)] for w in words}
    found = {r["word"]: (r["n_near"], r["form"], r["form_n"]) for r in near_words(table, 4).collect()}
    assert found == {w: (len(us), max(us, key=n.get), max(map(n.get, us))) for w, us in near.items() if us}


def test_no_words(spark):
    for rows in ([], [(1, None)], [(1, "few")]):
        assert spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
