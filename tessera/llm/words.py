"""Vectorised word hashing shared by the corpus operators.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  Texts stay in their Arrow buffers; no Python string is
made per word.  Equal words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that any bits of the result can be used."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, _SLICE + 4096)
        table = np.full(size, _U(base))
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a string column, start and end of each word in them, and each text's first word."""
    data, bounds = text_buffer(column)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[full] = inside[full]
    ends_at = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    last[ends_at] = inside[ends_at]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, starts, ends, np.searchsorted(starts, bounds)


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and each text's offsets into them."""
    return hash_spans(*word_spans(column), lower=lower)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray,
               lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of words that ``word_spans`` has found."""
    out = np.empty(len(starts), _U)
    values = _BYTE_LOWER if lower else _BYTE
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + _SLICE, "right")))
        a, b = int(starts[done]), int(ends[upto - 1])
        total = np.zeros(b - a + 1, _U)
        np.cumsum(values[data[a:b]] * _power_table(_BASE, b - a), out=total[1:])
        s = starts[done:upto] - a
        out[done:upto] = (total[ends[done:upto] - a] - total[s]) * _power_table(_INVERSE, b - a)[s]
        done = upto
    return mix(out), offsets


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word windows of each text, sorted, and each text's offsets into them.

    A text with fewer words than ``width`` has its whole word sequence as its one shingle.
    """
    n = np.diff(offsets)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - offsets[:-1][text]
    value = np.zeros(len(words), _U)
    padded = np.concatenate([words, np.zeros(width, _U)])
    left = n[text] - place
    for k in range(width):
        value = np.where(left > k, mix(value * _U(_BASE) + padded[k:k + len(words)] + _U(k + 1)), value)
    keep = (left >= width) | (place == 0)
    text, value = text[keep], value[keep]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function from starts and ends to the 64-bit hashes of these ranges of 64-bit ``values``."""
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _power_table(_BASE, len(values)), out=total[1:])
    back = _power_table(_INVERSE, len(values) + 1)
    return lambda starts, ends: (total[ends] - total[starts]) * back[starts]


def byte_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function from starts and ends to the 64-bit hashes of these byte ranges of ``data``."""
    return range_hasher(_BYTE[data])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                target: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``target`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + target, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
