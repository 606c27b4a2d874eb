"""Vectorised word hashing over Arrow text columns.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return).  Hashing whole record batches with NumPy costs a few operations per
byte, where a Python loop over words would cost a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # arrays of some 2 MB each, so that a worker needs little memory
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 64), _BASE)]))
    return _powers[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), offsets


def blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``BLOCK_BYTES``: first row, bytes, offsets from 0."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each row the number of words before it.

    A-Z count as a-z.  The second array has one entry more than there are
    rows, so row ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """
    (hashes,), bounds = term_hashes(data, offsets, _SPACE, (0,))
    return hashes, bounds


def term_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
                prefixes: Sequence[int]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the beginnings of every word, one array for each number of bytes in ``prefixes``.

    0 stands for the whole word.  ``separators`` says of each byte value whether
    it lies between words.  Bounds are those of :func:`word_hashes`.
    """
    none = [np.empty(0, np.uint64) for _ in prefixes], np.zeros(len(offsets), np.int64)
    if not len(data):
        return none
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    data, inside = data[starts[0]:], inside[starts[0]:]
    lengths = np.diff(starts, append=starts[0] + len(data))
    place = np.arange(len(data)) - np.repeat(starts - starts[0], lengths)
    values = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * inside
    values *= powers(int(lengths.max()))[place]
    found = [mix(np.add.reduceat(values * (place < size) if size else values, starts - starts[0]) + np.uint64(size))
             for size in prefixes]
    return found, np.searchsorted(starts, offsets)
