"""Words and hashes of whole Arrow string columns, computed with numpy.

A column's UTF-8 bytes are read in place and cut into pieces of whole texts,
so memory follows the piece (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
PIECE_ROWS = (1 << 12) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.arange(256)

#: Bytes that are not white space (space, tab to carriage return).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Lower-case ASCII letters, digits and every byte of a non-ASCII character.
LETTER_OR_DIGIT = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps, dtype=np.uint64))
    return found[0], found[1]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return all_bytes[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows: (first row, bytes, row offsets) of at most `limit` bytes or one row.

    A piece also holds at most PIECE_ROWS rows, so that 12 bits can name a row in it.
    """
    data, bounds = utf8(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, row + PIECE_ROWS)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def runs(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of member bytes within each row, and the runs' offsets by row."""
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        opens, closes = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
        first[opens] = inside[opens]
        last[closes] = inside[closes]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running polynomial over the piece."""
    powers, inverses = _powers(max(PIECE_BYTES.bit_length(), int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def windows(values: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `length` consecutive values within a row, and the position of each window's first value."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(count, bool)
    for back in range(1, length):
        cut = bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < count)]] = False
    total = values[:count].copy()
    for ahead in range(1, length):
        total *= np.uint64(_BASE)
        total += values[ahead : ahead + count]
    at = np.flatnonzero(inside)
    return mix(total[at] + np.uint64(length)), at


def owners(bounds: np.ndarray) -> np.ndarray:
    """The row of every value, from the values' offsets by row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.r_[True, twice[1:] != twice[:-1]]]
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(at: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of `count` positions lie in a window of `length` that begins at one of `at`."""
    if not len(at):
        return np.zeros(count, bool)
    steps = np.bincount(at, minlength=count + 1) - np.bincount(np.minimum(at + length, count), minlength=count + 1)
    return np.cumsum(steps[:-1]) > 0


def by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, as whole numbers."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
