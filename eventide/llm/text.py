"""Vectorised work on the UTF-8 bytes of whole texts, shared by the text operators.

Tasks receive Arrow batches; the texts of a batch lie end to end in one buffer,
so words and fingerprints of all of them come from a few numpy passes instead
of a Python loop per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings of a column and where each begins; nulls are empty.

    Returns ``(data, offsets)`` with ``len(column) + 1`` offsets starting at 0.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if column.offset:
        column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def batches_of(table: pa.RecordBatch, column: str, max_bytes: int = 2 << 20):
    """Split a record batch so that the texts of each part stay near ``max_bytes``.

    A single longer text forms a part of its own.
    """
    sizes = np.asarray(pc.binary_length(table.column(column)).fill_null(0), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield table.slice(start, end - start)
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of an odd base modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 20)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def powers(n: int) -> tuple[np.ndarray, np.uint64]:
    """The factors of the first ``n`` bytes of a fingerprint, and the one that moves a fingerprint back by a byte."""
    return _power_table(_BASE, n), np.uint64(_INVERSE)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``out[i]`` is the polynomial fingerprint sum of ``data[:i]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes wherever they lie."""
    back = _power_table(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def words(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text number of all words (runs free of the bytes marked in ``between``).

    Words never cross from one text into the next.
    """
    solid = ~between[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = solid[tails]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@dataclass
class Words:
    """The words of a column's texts, A-Z lower-cased: word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``i`` owns the words from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def hashed_words(column: pa.Array) -> Words:
    data, offsets = column_bytes(column)
    data = LOWER[data]
    starts, ends, _ = words(data, offsets)
    return Words(data, starts, ends, span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column's texts, A-Z lower-cased, and the first word of each text.

    The second result has one more entry than the column; text ``i`` owns
    the hashes from entry ``i`` up to entry ``i + 1``.
    """
    found = hashed_words(column)
    return found.hashes, found.first
