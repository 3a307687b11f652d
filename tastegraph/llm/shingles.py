"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are maximal runs of bytes other than space and \\t..\\r, with A-Z lower-cased.
A text's set holds the hashes of its distinct runs of ``width`` words; a text with
fewer words has its whole sequence as the only member, and a text without words
has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the working memory of one task to about 100 times this.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _constants(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE = _constants(1, 256)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _constants(2, 64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in texts laid end to end, and each text's first word index.

    ``offsets`` holds the byte positions where texts start, and the end of the last.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < n]
    start[firsts] = inside[firsts]
    at = np.flatnonzero(start)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(n) - np.repeat(np.concatenate(([0], at)), np.diff(np.concatenate(([0], at, [n]))))
    longest = int(place.max()) + 1
    powers = np.cumprod(np.full(longest, _BASE, dtype=np.uint64))
    value = _BYTE[data] * powers[place]
    value[~inside] = 0
    return mix(np.add.reduceat(value, at)), np.searchsorted(at, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, first = word_hashes(data, offsets)
    runs = max(0, len(words) - width + 1)
    joined = np.zeros(runs, np.uint64)
    for k in range(width):
        joined += words[k:k + runs] * _PLACE[k]
    joined = mix(joined)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            h = np.sort(joined[a:b - width + 1])
            keep = np.ones(len(h), dtype=bool)
            np.not_equal(h[1:], h[:-1], out=keep[1:])
            out.append(h[keep])
        elif b > a:
            short = np.sum(words[a:b] * _PLACE[:b - a], dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of an Arrow string column in runs of whole texts: (first row, bytes, offsets).

    A null text has no bytes. A text longer than ``chunk_bytes`` is a run of its own.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
