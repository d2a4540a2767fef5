"""Vectorised work on Arrow text columns: bytes, words, lines and their hashes as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes 0x20 and 0x09 to 0x0D separate words; every other byte belongs to one.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Maps the bytes of A-Z to a-z and leaves all others, so UTF-8 stays intact.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# The longest stretch of text whose words are hashed at once.
HASH_BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def slices(array: pa.Array, max_bytes: int = HASH_BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``max_bytes`` each; a longer text has its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(array):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, stop
        start = stop


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``, a null is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        column = pc.fill_null(array, "").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        return cls(raw[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, where: np.ndarray) -> np.ndarray:
        """How many bytes of each text satisfy a boolean array over ``data``."""
        total = np.concatenate([[0], np.cumsum(where)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside`` bytes, cut where a text ends."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        borders = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[borders] = inside[borders]
        last[:-1] &= ~inside[1:]
        inner = borders[borders > 0] - 1
        last[inner] = inside[inner]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, HASH_BLOCK + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 2 * HASH_BLOCK:
            _powers[base] = table
    return table


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ordered ranges that do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BLOCK, "right")))
        at = starts[i]
        block = data[at : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _power_table(_BASE, len(block))[: len(block)], out=total[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (total[b] - total[a]) * _power_table(_BASE_INVERSE, len(block) + 1)[a]
        i = j
    return mixed(out)


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions and hashes of ``width`` consecutive words of one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    joined = hashes[:n].copy()
    for k in range(1, width):
        joined *= np.uint64(_BASE)
        joined += hashes[k : k + n]
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return at, mixed(joined[at])


def by_slice(array: pa.Array, judge, max_bytes: int = HASH_BLOCK) -> pa.Array:
    """Apply ``judge`` to bounded slices of a text column and join the results."""
    parts = [judge(array.slice(a, b - a)) for a, b in slices(array, max_bytes)]
    return pa.concat_arrays(parts) if parts else judge(array)


def column_pieces(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = HASH_BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices that hold about ``max_bytes`` of the named text column."""
    for batch in batches:
        for a, b in slices(batch.column(text), max_bytes):
            yield batch.slice(a, b - a)
