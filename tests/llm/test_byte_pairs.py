"""Chunked encoding against the tokenizer library. All texts are made up for these tests."""

import base64
import os

import numpy as np
import pytest
import tiktoken

from campaignlens.llm.byte_pairs import decode_documents, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n\n a  b \t\r\n", "it's they'll '''s", "中文没有空格" * 50, "é́ ½ ² ⅷ 🙂🙂 ՘ \U0001e6c0 \x1c\x85",
       "<|endoftext|> </s>", "x" * 5000, " " * 3000 + "y", "ab1 " * 2000, "?!" * 1000 + "'s" * 300]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary):
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 12), (64, 16), (9, 9), (7, 1)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, library, chunk, overlap):
    rng = np.random.default_rng(1)
    parts = ["word", " ", "  ", "\n", "12", "é", "'s", "'", "?", "中", "\t", " a"]
    made = ["".join(rng.choice(parts, rng.integers(1, 150))) for _ in range(60)]
    rows = [(i % 50 or None, t, 1) for i, t in enumerate([*ODD, *made, *made[:5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens long").repartition(3)
    found = decode_documents(encode_documents(docs, vocabulary, chunk, overlap), vocabulary).collect()
    assert (sorted(((r["doc_id"] or 0), r["tokens"], bytes(r["bytes"])) for r in found)
            == sorted(((i or 0), library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows))


def test_no_documents(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert encode_documents(none, vocabulary).count() == 0
