"""Text columns as flat byte arrays, and fast hashes over them.

Operators that scan every byte of a corpus work on *slabs*: the UTF-8 bytes of
a few consecutive rows laid end to end, with the row borders beside them. A
slab holds whole rows and stays small, so that the arrays derived from it fit
in the processor's cache and in a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 19
# Any odd number has an inverse modulo 2**64, which window hashes divide by.
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(members: bytes) -> np.ndarray:
    """True at each byte value that ``members`` holds."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@dataclass(frozen=True)
class Slab:
    """Rows ``first`` to ``first + rows - 1`` of a column; row r holds ``data[borders[r]:borders[r + 1]]``."""

    first: int
    data: np.ndarray
    borders: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.borders) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row (from 0 in this slab) that holds each byte position."""
        return np.searchsorted(self.borders, positions, side="right") - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte count for each row."""
        running = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return running[self.borders[1:]] - running[self.borders[:-1]]


def slabs(column: pa.Array, size: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut a text column into slabs of about ``size`` bytes; a longer row is a slab of its own. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, content = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + size, side="right")) - 1)
        yield Slab(first, data[borders[first] : borders[last]], borders[first : last + 1] - borders[first])
        first = last


class WindowHash:
    """Hashes of any stretch of a slab from running sums: equal bytes give equal hashes, wherever they stand."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) > len(WindowHash._powers):
            size = max(len(data), SLAB_BYTES * 5 // 4)
            WindowHash._powers = self._grown(BASE, size)
            WindowHash._inverses = self._grown(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * WindowHash._powers[: len(data)], out=self.sums[1:])

    @staticmethod
    def _grown(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each ``data[start:end]``."""
        return mix((self.sums[ends] - self.sums[starts]) * WindowHash._inverses[np.minimum(starts, len(self.sums) - 2)])

    def windows(self, width: int) -> np.ndarray:
        """One hash for each stretch of ``width`` bytes, by its start."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width : width + count] - self.sums[:count]) * WindowHash._inverses[:count])


def words(slab: Slab, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a slab; a row border always ends a word.

    ``separators`` marks the byte values that stand between words.
    """
    inside = np.zeros(len(slab.data) + 2, bool)
    inside[1:-1] = ~separators[slab.data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = slab.borders[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)
