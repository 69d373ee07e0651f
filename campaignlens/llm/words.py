"""Words, lines and word windows of Arrow text columns, computed with numpy.

A text column is handled in blocks of whole texts that share one byte buffer,
so memory stays bounded however many rows an Arrow batch holds; a text longer
than a block is a block of its own. Words are maximal runs of bytes other than
space and ``\\x09``-``\\x0D``; NULL texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_HASH_BYTES = 1 << 18

_ALL = np.arange(256)
SPACE = (_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13))
LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
FIRST_BYTE = (_ALL & 0xC0) != 0x80


class Words(NamedTuple):
    """Spans of the words of one block; ``first[i]`` is text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(from_row, to_row, data, bounds)``: text i of the block is
    ``data[bounds[i]:bounds[i + 1]]``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, raw = texts.buffers()
    bounds = (np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1]
              .astype(np.int64) if len(texts) else np.zeros(1, np.int64))
    raw = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, to, raw[bounds[row]:bounds[to]], bounds[row:to + 1] - bounds[row]
        row = to


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text (or each text's words, given ``first``)."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~SPACE[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def _odd(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)


_BYTE_VALUE = _odd(256, 17)
_PLACE = _odd(1024, 29)
_STEP = _odd(64, 43)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (spans may be empty)."""
    lengths = ends - starts
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _HASH_BYTES)) + 1
    if not len(cuts):
        return _hash_spans(data, starts, lengths)
    return np.concatenate([_hash_spans(data, *part) for part in zip(
        np.split(starts, cuts), np.split(lengths, cuts))])


def _hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    global _PLACE
    out = np.zeros(len(starts), np.uint64)
    filled = lengths > 0
    if filled.any():
        starts, sizes = starts[filled], lengths[filled]
        if sizes.max() > len(_PLACE):
            _PLACE = _odd(int(sizes.max()) * 2, 29)
        begin = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(begin, sizes)
        values = _BYTE_VALUE[data[np.repeat(starts, sizes) + place]] * _PLACE[place]
        out[filled] = np.add.reduceat(values, begin)
    return mix(out + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and 64-bit hash of every run of ``size`` words inside one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out += hashes[j:n + j] * _STEP[j]
    text = words.text
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    return whole, mix(out[whole])


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Tie hashes to their text, so that equal values only meet inside one text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * _STEP[63])
