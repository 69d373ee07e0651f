"""Packing documents into training sequences by powers of two.

A document of T tokens is cut into pieces whose lengths are the binary digits
of T (with as many full-length pieces as fit), and pieces of equal length make
up one bucket. Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding.
"""

from __future__ import annotations

import base64
import json
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.tables import per_batch
from campaignlens.llm.words import text_blocks

SEQUENCE_TOKENS = 2048
END_ID = 1
#: How the byte-level vocabulary splits texts before it merges bytes.
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A run of white space and the run of other characters after it. The vocabulary
#: never merges across the start of such a piece, so each distinct piece is
#: encoded once and remembered.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
REMEMBERED_PIECES = 150_000


class PieceEncoder:
    """Token ids of whole texts under a byte-level vocabulary, a file of ranks.

    The tokenizer file of the same name, ``.json``, lists the added tokens. Where a
    text spells one out it has that token's id, and the text ends and starts anew there."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks,
                                           special_tokens={})
        added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
        for token in added:
            if any(token[rule] for rule in ("single_word", "lstrip", "rstrip")):
                raise ValueError(f"added token {token['content']!r} has a matching rule")
        self._added = {token["content"]: struct.pack("<I", token["id"]) for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self._known = dict(self._added)

    def _pieces(self, text: str) -> list[str]:
        if self._cut is None or not self._cut.search(text):
            return _PIECE.findall(text)
        return [piece for part in self._cut.split(text)
                for piece in ([part] if part in self._added else _PIECE.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        pieces = [self._pieces(text) for text in texts]
        if len(self._known) > REMEMBERED_PIECES:
            self._known = dict(self._added)
        known, encode = self._known, self._encoding.encode_ordinary
        for piece in {piece for found in pieces for piece in found} - known.keys():
            ids = encode(piece)
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join([known[piece] for piece in found]) for found in pieces]


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and vocabulary."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces, longest first, each a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def pack_by_powers(docs: DataFrame, vocabulary: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the texts of ``docs`` into pieces of power-of-two length.

    ``vocabulary`` is the path of a byte-level vocabulary (a file of ranks, with
    its tokenizer file beside it) that every worker can read. Returns a row per piece: ``doc_id, start, length, doc_tokens,
    tokens, sequence_id, offset``; ``tokens`` holds the ids as little-endian
    32-bit integers and ``length`` names the bucket. A NULL or empty text is a
    document of the end id alone. Repeated rows are packed once each.
    """
    if longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        texts = pc.fill_null(batch.column("text"), "")
        for since, to, _, _ in text_blocks(texts):
            keys, starts, lengths, totals, tokens = [], [], [], [], []
            for key, ids in enumerate(encoder.encode(texts[since:to].to_pylist()), since):
                raw = ids + END_ID.to_bytes(4, "little")
                start = 0
                for length in binary_lengths(len(raw) // 4, longest):
                    keys.append(key)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(raw) // 4)
                    tokens.append(raw[4 * start:4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(keys, pa.int64())),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                 pa.array(tokens, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    pieces = per_batch(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), pack,
                       "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(),
                               "offset": F.lit(0).cast("long")})
