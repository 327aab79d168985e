"""Words and word n-grams of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a longest run of ASCII letters, digits and non-ASCII characters;
ASCII letters count as lower case. Everything works on the UTF-8 bytes of a
batch at once, so the cost per word does not include Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at a time; a longer text is still taken whole.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``size`` of each."""
    if len(_powers[0]) < size:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows: (first row, UTF-8 bytes, row offsets into them).

    Null counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + chunk_bytes, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk in order, and where each row's words start (one more entry closes the last)."""
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = _FOLD[data]
    inside = _WORD[folded]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    after = np.zeros(size + 1, bool)
    after[1:] = inside
    after[:-1] &= ~inside
    cuts = offsets[(offsets > 0) & (offsets < size)]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a word may not run on into the next row
    first[cuts] = True
    after[cuts] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(after)
    up, down = _power_tables(max(size, CHUNK_BYTES))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up[:size], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words in order, and where each row's start.

    A row of fewer words, but not none, has one gram of all its words.
    """
    counts = np.diff(rows)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    grams = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        grams[:len(words) - j] += words[j:] * weights[j]
    keep = np.ones(len(words), bool)
    for j in range(1, size):  # the last size - 1 words of a row begin no full gram
        ends = rows[1:][counts >= j]
        keep[ends - j] = False
    for n in range(1, size):
        at = rows[:-1][counts == n]
        grams[at] = np.uint64(n)
        for j in range(n):
            grams[at] += words[at + j] * weights[j]
        keep[at] = True
    kept = np.zeros(len(words) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return mix(grams[keep]), kept[rows]
