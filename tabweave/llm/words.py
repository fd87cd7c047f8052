"""Words of whole texts as 64-bit codes, computed on Arrow buffers without a Python loop per word.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.  Two different words share a code
with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 20
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))
_PLACES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
HEAD_BYTES, TAIL_BYTES = 5, 3


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit codes (a bijection)."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, which bounds the memory of array work on their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def _chunks(raw: np.ndarray, first_of_text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces of about a megabyte that end between words."""
    at = 0
    while at < len(raw):
        end = min(at + _CHUNK, len(raw))
        while end < len(raw) and not (first_of_text[end] or raw[end] in b" \t\n\v\f\r"):
            end += 1
        yield at, end
        at = end


def word_views(texts: pa.Array, parts: bool = True) -> tuple[list[np.ndarray], np.ndarray]:
    """Codes of the words of every text in order, and where each text's words start.

    With ``parts`` there are three codes for a word: of the whole word, of its first
    five bytes, and of its last three.
    """
    raw, starts = text_bytes(texts)
    first_of_text = np.zeros(len(raw) + 1, bool)
    first_of_text[starts] = True
    views: list[list[np.ndarray]] = [[], [], []]
    firsts = []
    for at, end in _chunks(raw, first_of_text):
        part = raw[at:end]
        blank = (part == 32) | ((part >= 9) & (part <= 13))
        after_break = first_of_text[at:end].copy()
        after_break[0] = True
        after_break[1:] |= blank[:-1]
        begins = after_break & ~blank
        first = np.flatnonzero(begins)
        if not len(first):
            continue
        low = (part + 32 * ((part >= 65) & (part <= 90)).astype(np.uint8)).astype(np.uint64) + np.uint64(1)
        low[blank] = 0
        word = np.maximum(np.cumsum(begins) - 1, 0)
        place = np.arange(len(part)) - first[word]
        value = low * _POWERS[place & 255] + (low * (place >> 8).astype(np.uint64)) * np.uint64(0x2545F4914F6CDD1D)
        views[0].append(mix(np.add.reduceat(value, first)))
        firsts.append(first + at)
        if parts:
            views[1].append(mix(np.add.reduceat(np.where(place < HEAD_BYTES, value, np.uint64(0)), first) + np.uint64(1)))
            length = np.add.reduceat((~blank).astype(np.int64), first)
            from_end = length[word] - 1 - place
            tail = np.where((from_end >= 0) & (from_end < TAIL_BYTES), low * _POWERS[from_end & 255], np.uint64(0))
            views[2].append(mix(np.add.reduceat(tail, first) + np.uint64(2)))
    if not firsts:
        return [np.empty(0, np.uint64)] * (3 if parts else 1), np.zeros(len(starts), np.int64)
    return ([np.concatenate(v) for v in views if v], np.searchsorted(np.concatenate(firsts), starts))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of every text in order, and where each text's words start."""
    (codes,), starts = word_views(texts, parts=False)
    return codes, starts


def shingles(codes: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct codes of the ``width``-word shingles of one text.

    A text of fewer words is one shingle as a whole; a text without words has none.
    """
    if not len(codes):
        return codes
    n = min(len(codes), width)
    total = np.full(len(codes) - n + 1, n, np.uint64)
    for k in range(n):
        total += codes[k:len(codes) - n + 1 + k] * _PLACES[k % 5] * np.uint64(2 * (k // 5) + 1)
    return np.unique(mix(total))
