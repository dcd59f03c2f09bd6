"""Words of an Arrow string column as positions and 64-bit hashes, computed on whole byte buffers.

A word is a run of bytes other than space and 0x09-0x0D. Hashes ignore the case of A-Z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row boundaries in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
                                  else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def row_blocks(bounds: np.ndarray, size: int):
    """Ranges of rows holding up to ``size`` bytes each; a longer row is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray,
               gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words in each row; ``gaps`` tells which bytes end a word."""
    ink = ~gaps[data]
    opens = np.append(ink, False)
    opens[1:-1] &= ~ink[:-1]
    closes = np.append(False, ink)
    closes[1:-1] &= ~ink[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] |= ink[inner]
    closes[inner] |= ink[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes), np.diff(np.searchsorted(starts, bounds))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(length, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span, from running sums over blocks of bytes."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        size = int(ends[last - 1] - low)
        powers, inverse = _powers(max(_BLOCK, 1 << (size - 1).bit_length()))
        running = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[low:low + size]] * powers[:size], out=running[1:])
        begin = starts[first:last] - low
        out[first:last] = (running[ends[first:last] - low] - running[begin]) * inverse[begin]
        first = last
    return mixed(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is many times faster here than NumPy's hash-based unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words inside each row, and how many each row has."""
    total = max(0, len(words) - n + 1)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(len(counts), np.int64)
    out = np.full(total, n, np.uint64)
    for k in range(n):
        out = mixed(out * np.uint64(_BASE) + words[k:k + total])
    if n > 1:
        row = np.repeat(np.arange(len(counts)), counts)
        out = out[row[:total] == row[n - 1:]]
    return out, np.maximum(counts - n + 1, 0)
