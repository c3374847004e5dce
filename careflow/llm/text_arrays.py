"""Columnar access to texts: words, lines and windows of an Arrow column as numpy arrays.

Texts are handled as UTF-8 bytes in slices of a bounded size, so a task's memory
depends on the slice (or on one very long text), not on its partition. Words,
lines and windows get 64-bit polynomial fingerprints computed for a whole slice
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Bytes that part words: space and the controls 9 to 13.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that part words when only letters, digits and non-ASCII text count.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _power_table(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value's information over all of its bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` times rising powers, from which the fingerprint of any span follows."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * _power_table("up", len(values)), out=sums[1:])
    return sums


def span_prints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans ``start`` to ``end`` (exclusive), equal for equal content."""
    return mixed((sums[end] - sums[start]) * _power_table("down", len(sums))[start])


def window_prints(values: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` values, by the position of the first."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    sums = prefix_sums(values)
    return mixed((sums[size:] - sums[:-size]) * _power_table("down", len(values) - size + 1))


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    change = np.bincount(start, minlength=n + 1).astype(np.int64) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


@dataclass
class Texts:
    """Consecutive texts of a column: ``data`` is their UTF-8, ``offsets`` their bounds in it."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def byte_sums(self) -> np.ndarray:
        return prefix_sums(_BYTE_VALUES[self.data])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def spans(self, separators: np.ndarray, cuts: np.ndarray | None = None) -> Spans:
        """The longest runs of bytes that are no separators, never across texts or ``cuts``."""
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        if cuts is not None:
            edge[cuts] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        start = np.flatnonzero(first)
        return Spans(self, start, np.flatnonzero(last) + 1, np.searchsorted(start, self.offsets))


@dataclass
class Spans:
    """Words of some texts: byte bounds, and ``bounds`` as the first word of each text."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def prints(self) -> np.ndarray:
        return span_prints(self.texts.byte_sums, self.start, self.end)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of the runs of ``size`` words within one text."""
        prints = window_prints(self.prints, size)
        whole = np.ones(len(prints), bool)
        for back in range(1, size):
            cut = self.bounds[1:-1] - back
            whole[cut[(cut >= 0) & (cut < len(whole))]] = False
        start = np.flatnonzero(whole)
        return start, prints[start]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, lower: bool = False) -> Iterator[Texts]:
    """A string column as slices of about ``limit`` bytes; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        own = data[offsets[at] : offsets[to]]
        yield Texts(at, LOWER[own] if lower else own, offsets[at : to + 1] - offsets[at])
        at = to
