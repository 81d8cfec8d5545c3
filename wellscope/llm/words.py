"""Whole Arrow columns of text cut into words at once, without a Python loop.

A word is a run of bytes other than space and the control characters tab to
carriage return. Words are told apart by 64-bit hashes, so counting, joining
and looking up words works on integer arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at a time; working arrays take about 40 times as much.
CHUNK_BYTES = 2_000_000
CHUNK_ROWS = 1 << 15

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# White space outside ASCII, as the numbers its UTF-8 bytes make, and where such bytes can start.
_WIDE_SPACE = np.array([int.from_bytes(chr(x).encode()) for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_WIDE_START = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, np.uint64)
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES)
        inverse = pow(_BASE, -1, 2**64)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, x, np.uint64))])
                      for x in (_BASE, inverse)]
    return _powers[0], _powers[1]


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls read as empty texts."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.cast(pa.large_string()).fill_null("")


def byte_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``limit`` bytes (one row at least, CHUNK_ROWS at most)."""
    ends = offsets_of(texts)[1:]
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = min(start + CHUNK_ROWS, max(start + 1, int(np.searchsorted(ends, base + limit, "right"))))
        yield texts.slice(start, stop - start)
        start = stop


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Where each text starts and ends, counted from the first text's start."""
    if not len(texts):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets - offsets[0]


def bytes_of(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts, end to end."""
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]


def wide_space_ends(data: np.ndarray) -> np.ndarray:
    """Places of the last bytes of white space outside ASCII."""
    at = np.flatnonzero(_WIDE_START[data])
    size = np.where(data[at] == 0xC2, 2, 3)
    number = np.zeros(len(at), np.int64)
    for i in range(3):
        number = np.where(i < size, number * 256 + data[np.minimum(at + i, len(data) - 1)], number)
    found = np.isin(number, _WIDE_SPACE)
    return (at + size - 1)[found]


class Words:
    """The words of a column: byte spans, hashes and the first word of each text.

    ``with_space`` gives each word the white space before it, so that the spans
    cover every byte; white space at the end of a text is then a span of its own.
    ``gaps`` says which of the 256 bytes part words; ``cuts`` marks bytes that start a further span there.
    """

    def __init__(self, texts: pa.Array, any_case: bool = False, with_space: bool = False, gaps: np.ndarray = _SPACE,
                 cuts: np.ndarray | None = None):
        self.offsets, self.data = offsets_of(texts), bytes_of(texts)
        size = len(self.data)
        space = gaps[self.data]
        first = self.offsets[:-1][np.diff(self.offsets) > 0]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        if with_space:
            begins = np.zeros(size, bool)
            begins[1:] = space[1:] & ~space[:-1]
            begins[np.minimum(wide_space_ends(self.data) + 1, size - 1)] = False
            begins[first] = True
            if cuts is not None:
                begins |= cuts
            self.starts = np.flatnonzero(begins)
            self.ends = np.append(self.starts[1:], size) if size else self.starts
        else:
            begins, closes = ~space, ~space
            begins[1:] &= space[:-1]
            begins[first] = ~space[first]
            closes[:-1] &= space[1:]
            closes[last] = ~space[last]
            self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self.hashes_of(self.starts, self.ends, any_case)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray, any_case: bool = False) -> np.ndarray:
        """Hashes of byte spans."""
        return rolled((_BYTE_ANY_CASE if any_case else _BYTE)[self.data], starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs of ``values`` that begin at ``starts``, end to end."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def rolled(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of 64-bit ``values``: equal runs have equal hashes, wherever they stand."""
    power, inverse = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds``; empty ranges give 0."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
