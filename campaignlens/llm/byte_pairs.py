"""Byte-level BPE encoding of whole texts, and decoding.

The vocabulary merges bytes inside pre-tokens: words, numbers, runs of signs or of
white space. A long text is cut into overlapping chunks that tasks split into
pre-tokens independently. How a text splits from some place on doesn't depend on
what is before it. So once two neighbouring chunks share a boundary inside their
overlap, they agree from there on, and are stitched there. Then the tasks encode the
pieces between the stitches. Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import takewhile

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.tables import settled, stored
from campaignlens.llm.words import text_blocks

#: Characters of a chunk, and of its overlap with the next one.
CHUNK = 1 << 16
OVERLAP = 1 << 12
#: Characters of distinct pre-tokens whose ids a worker remembers.
REMEMBERED = 3_000_000
_DECODED_ROWS = 500


def _single_bytes(pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("bytes", pat_str=pattern, special_tokens={},
                             mergeable_ranks={bytes([i]): i for i in range(256)})


_HIGH = re.compile("[\U00010000-\U0010ffff]")


@lru_cache
def split_pattern(high: bool) -> re.Pattern:
    """How the vocabulary splits texts into pre-tokens. Without ``high`` the pattern leaves out
    code points above 0xFFFF, which makes it fast. Character classes are those of the tokenizer
    library, as Python's own follow another version of Unicode."""
    end = 0x110000 if high else 0x10000
    points = "".join(chr(c) for c in range(end) if not 0xD800 <= c < 0xE000)

    def members(category: str) -> str:
        found = np.array([ord(c) for c in _single_bytes(category).decode(
            _single_bytes(category).encode_ordinary(points))])
        ranges = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in ranges)

    letter, number, space = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+"
                      f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


class _PieceIds(dict):
    """Ids of pre-tokens as 32-bit integers, each encoded when it is first asked for."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self._encode, self.room = encoding.encode_ordinary, REMEMBERED

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self._encode(piece)).tobytes()
        self.room -= len(piece)
        return ids


class BytePairs:
    """A vocabulary: a file with a token's bytes in base64 and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # One pre-token at a time is encoded, so the library's own split takes it whole.
        self._encoding = tiktoken.Encoding("pre-token", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                           special_tokens={})
        self._known = _PieceIds(self._encoding)

    def encode(self, pieces: Iterable[str]) -> bytes:
        """Ids of a text's pre-tokens, as 32-bit integers."""
        if self._known.room < 0:
            self._known = _PieceIds(self._encoding)
        return b"".join(map(self._known.__getitem__, pieces))


@lru_cache
def _vocabulary(path: str) -> BytePairs:
    """One vocabulary per worker process and path."""
    return BytePairs(path)


@lru_cache
def _token_bytes(path: str) -> dict[int, bytes]:
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def _token_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def boundaries(text: str, ends_here: bool) -> list[int]:
    """Where pre-tokens of ``text`` start or end. Unless the whole text ends with it, what
    follows may change the last pre-token, so its end is left out."""
    ends = [found.end() for found in split_pattern(bool(_HIGH.search(text))).finditer(text)]
    return [0, *(end for end in ends if ends_here or end < len(text))]


def _cut(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, part, since, last, text``: overlapping chunks, spread over the tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(*batch.columns):
                text = value.as_py()
                for part, since in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pylist([{
                        "row": row.as_py(), "part": part, "since": since,
                        "last": since + chunk >= len(text),
                        "text": text[since:since + chunk + overlap]}])

    schema = "row long, part long, since long, last boolean, text string"
    return texts.select("row", "text").mapInArrow(cut, schema).repartition("row", "part")


def _stitches(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, part, start, stop``: each chunk's own piece, up to the first boundary that it
    shares with the next chunk. ``stop`` is NULL where there is none, and at the text's end."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for since, last, text in zip(*(batch.column(c).to_pylist() for c in ("since", "last", "text"))):
                found = np.array(boundaries(text, last))
                heads.append(since + found[found <= overlap])
                tails.append(since + found[found >= chunk])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "part", "last")),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (heads, tails))],
                names=["row", "part", "last", "head", "tail"])

    found = chunks.mapInArrow(find, "row long, part long, last boolean, head array<long>, tail array<long>")
    order = Window.partitionBy("row").orderBy("part")
    stop = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    return (found.withColumn("stop", F.when(~F.col("last"), stop))
            .withColumn("start", F.when(F.col("part") == 0, 0).otherwise(F.lag("stop").over(order)))
            .select("row", "part", "last", "start", "stop"))


def _encode_long(texts: DataFrame, vocabulary: str, chunk: int, overlap: int) -> list[DataFrame]:
    """``row, tokens`` of texts of any length. Texts with neighbouring chunks that share no
    boundary, such as one word longer than the overlap, are cut anew into longer chunks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = []
            for start, stop, text in zip(*(batch.column(c).to_pylist() for c in ("start", "stop", "text"))):
                found = split_pattern(bool(_HIGH.search(text))).finditer(text, start)
                own = found if stop is None else takewhile(lambda piece: piece.start() < stop, found)
                encoded.append(_vocabulary(vocabulary).encode(piece[0] for piece in own))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"),
                                              _token_lists(encoded)], names=["row", "part", "tokens"])

    done = []
    while not texts.isEmpty():
        chunks = stored(_cut(texts, chunk, overlap))
        pieces = settled(_stitches(chunks, chunk, overlap))
        apart = pieces.filter(~F.col("last") & F.col("stop").isNull()).select("row").distinct()
        own = (chunks.drop("last").join(pieces, ["row", "part"]).join(apart, "row", "left_anti")
               .select("row", "part", (F.col("start") - F.col("since")).alias("start"),
                       (F.col("stop") - F.col("since")).alias("stop"), "text"))
        encoded = own.mapInArrow(encode, "row long, part long, tokens array<int>")
        in_order = F.array_sort(F.collect_list(F.struct("part", "tokens")))
        done.append(encoded.groupBy("row").agg(
            F.flatten(F.transform(in_order, lambda piece: piece["tokens"])).alias("tokens")))
        texts = texts.join(apart, "row", "left_semi")
        chunk, overlap = 16 * chunk, 16 * overlap
    return done


def encode_documents(docs: DataFrame, vocabulary: str, chunk: int = CHUNK,
                     overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, tokens`` of every row of ``docs``: the token ids of its whole text.

    ``vocabulary`` is the path of a file of ranks that every worker can read. NULL and
    empty texts have no tokens; repeated rows are encoded once each, and an empty table
    gives an empty result. Names of special tokens in a text are ordinary text. Other
    columns than ``doc_id`` and ``text`` are not read. ``overlap`` is at most ``chunk``."""
    if not 0 < overlap <= chunk:
        raise ValueError("the overlap must be positive and no longer than a chunk")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for since, to, data, _ in text_blocks(batch.column("text")):
                known, split = _vocabulary(vocabulary), split_pattern(bool((data >= 0xF0).any()))
                encoded = [known.encode(split.findall(text))
                           for text in batch.column("text")[since:to].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[since:to], _token_lists(encoded)],
                                                 names=["doc_id", "tokens"])

    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = texts.filter(F.length("text") <= chunk).mapInArrow(encode, f"doc_id {key}, tokens array<int>")
    long = stored(texts.filter(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()))
    parts = [long.select("row", "doc_id").join(tokens, "row").select("doc_id", "tokens")
             for tokens in _encode_long(long, vocabulary, chunk, overlap)]
    return reduce(DataFrame.unionByName, parts, short)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encoded`` with ``bytes``, the raw bytes of their ``tokens``.

    They are the bytes of the text that was encoded; other lists of tokens may give bytes
    that are no valid text. A NULL list gives NULL."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(vocabulary).__getitem__
        for whole in batches:
            for since in range(0, len(whole), _DECODED_ROWS):
                batch = whole.slice(since, _DECODED_ROWS)
                texts = [None if not tokens.is_valid else b"".join(map(token, tokens.values.to_numpy().tolist()))
                         for tokens in batch.column("tokens")]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 names=[*batch.schema.names, "bytes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, bytes binary")
