"""Hashes of words, word runs and byte ranges, computed for whole Arrow batches at once.

A batch of texts is one byte array with offsets.  Prefix sums of a polynomial
hash give the hash of any byte range in constant time, so words and windows of
thousands of texts are hashed in a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``data``, from which :func:`range_hash` cuts any range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end); equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows (null: empty)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def row_blocks(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; one longer text is a block of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = end


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    Words are maximal runs without ASCII white space; A-Z count as a-z.  A text
    with fewer words gives one hash of its whole word sequence, a text without
    words an empty set.
    """
    data, offsets = utf8(column)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last in row_blocks(offsets):
        at = offsets[first : last + 1] - offsets[first]
        block = _LOWER[data[offsets[first] : offsets[last]]]
        inside = ~_SPACE[block]
        cut = np.zeros(len(block) + 1, bool)
        cut[at] = True
        before = np.r_[False, inside[:-1]] if len(inside) else inside
        after = np.r_[inside[1:], False] if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        words = range_hash(prefix_hash(block), starts, ends)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        word_at = np.searchsorted(starts, at)
        for a, b in zip(word_at[:-1].tolist(), word_at[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
