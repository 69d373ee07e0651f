"""Per-document text statistics that quality rules and classifiers share."""

from __future__ import annotations

import numpy as np

from campaignlens.llm.words import (FIRST_BYTE, LOWER, SPACE, find_words, hash_spans, per_text,
                                    windows, within_text)

_ALL = np.arange(256)
SYMBOL = np.isin(_ALL, list(b"#*$%&|<>"))
_UPPER = (_ALL >= 65) & (_ALL <= 90)
_LOWER = (_ALL >= 97) & (_ALL <= 122)
_DIGIT = (_ALL >= 48) & (_ALL <= 57)
_MARK = (_ALL > 32) & (_ALL < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
REPEAT_WINDOW = 8

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "mark_share", "upper_share",
            "digit_share", "foreign_share", "dup_line_share", "repeat_share", "distinct_share",
            "same_as_last_share", "short_word_share", "words_per_line", "longest_word")


def _repeats(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True where the value occurs more than once inside its text."""
    _, where, counts = np.unique(within_text(hashes, text), return_inverse=True,
                                 return_counts=True)
    return counts[where] > 1


def base_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], dict]:
    """The counts named in ``BASE`` for each text, and what they were made from.

    ``n_dup_lines`` counts lines holding a word that equal an earlier line;
    ``n_repeat_words`` counts the words lying in some 8-word window that
    occurs at least twice in the text, its first occurrence included.
    """
    n = len(bounds) - 1
    inside = ~SPACE[data]
    words = find_words(data, bounds)
    hashes = hash_spans(data, words.starts, words.ends)

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    ink = np.concatenate([[0], np.cumsum(inside)])
    full = ink[ends] > ink[starts]
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(bounds, starts, "right") - 1
    _, distinct = np.unique(within_text(hash_spans(data, starts, ends), line_text),
                            return_index=True)
    lines = np.bincount(line_text, minlength=n)

    at, runs = windows(hashes, words, REPEAT_WINDOW)
    at = at[_repeats(runs, words.text[at])]
    cover = np.bincount(at, minlength=len(hashes) + REPEAT_WINDOW + 1)
    cover = cover - np.bincount(at + REPEAT_WINDOW, minlength=len(cover))
    covered = np.cumsum(cover)[:len(hashes)] > 0

    counts = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(inside & FIRST_BYTE[data], bounds),
        "n_symbols": per_text(SYMBOL[data], bounds),
        "n_dup_lines": lines - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": per_text(covered, words.first),
    }
    return counts, {"words": words, "hashes": hashes, "lines": lines}


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of the numbers named in ``FEATURES`` per text; all 0 for an empty text."""
    counts, made = base_counts(data, bounds)
    words, lines = made["words"], made["lines"]
    n_words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    length = words.ends - words.starts
    text = words.text
    lower = hash_spans(LOWER[data], words.starts, words.ends)
    _, distinct = np.unique(within_text(lower, text), return_index=True)
    same = np.zeros(len(lower), bool)
    same[1:] = (lower[1:] == lower[:-1]) & (text[1:] == text[:-1])
    longest = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest, text, length)
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n_words,
        counts["n_symbols"] / chars, per_text(_MARK[data], bounds) / chars,
        per_text(_UPPER[data], bounds) / chars, per_text(_DIGIT[data], bounds) / chars,
        per_text(data >= 0xC0, bounds) / chars, counts["n_dup_lines"] / np.maximum(lines, 1),
        counts["n_repeat_words"] / n_words,
        np.bincount(text[distinct], minlength=len(n_words)) / n_words,
        per_text(same, words.first) / n_words, per_text(length <= 3, words.first) / n_words,
        counts["n_words"] / np.maximum(lines, 1), np.log1p(longest)])
