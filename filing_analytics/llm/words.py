"""Hashes of words and word shingles for whole batches of texts, in numpy.

A word is a run of bytes without white space; A to Z count as lower case. The
texts of an Arrow batch are read as one byte array, so the cost is a few array
operations per byte and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is taken whole.
CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if n > 4 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, data, offsets``: rows first to last - 1, their bytes, and where each text begins and ends in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and for each text the number of its first word (one more entry than texts).

    ``between`` marks the byte values that separate words.
    """
    word = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal spans wherever they stand."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a text, and for each text the number of its first run.

    A text of fewer words has one run, all its words; one without words has none.
    """
    counts = np.diff(words)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words[:-1], runs)
    length = np.repeat(np.minimum(counts, k), runs)
    value = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    for i in range(k):
        value = value * np.uint64(_BASE) + np.where(i < length, padded[at + i], np.uint64(0))
    return mix(value), first


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``first, sets``: sorted distinct shingles of the texts from row ``first`` on."""
    for first, _, data, offsets in text_chunks(texts):
        starts, ends, words = word_spans(data, offsets)
        values, runs = shingles(span_hashes(data, starts, ends), words, k)
        yield first, [np.unique(values[a:b]) for a, b in zip(runs[:-1], runs[1:])]
