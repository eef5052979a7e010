"""Words of Arrow text columns as NumPy arrays.

Operators that run inside ``mapInArrow`` work on whole batches at once: the
bytes of all texts lie in one array, words are pairs of byte positions, and a
word's 64-bit hash comes from prefix sums, so no Python object is made for a
word.  A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 13

_BASE = 0x94D049BB133111EB
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, at least ``n`` of them."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), BLOCK_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x, np.uint64)]) for x in (_BASE, inverse))
    return _powers


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of a column; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @staticmethod
    def of(column: pa.Array) -> Texts:
        """A null counts as an empty text."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass(frozen=True)
class Spans:
    """Pieces of texts in order: byte positions, the text of each, and each text's first piece."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a block take at most ``size`` bytes; a longer text is a block by itself.

    Arrays made from a block take some hundred times its size, so small blocks keep workers small.
    """
    for batch in batches:
        offsets = Texts.of(batch.column(column)).offsets
        row = 0
        while row < len(batch):
            end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
            end = min(max(end, row + 1), row + BLOCK_ROWS, len(batch))
            yield batch.slice(row, end - row)
            row = end


def words(texts: Texts) -> Spans:
    space = SPACE[texts.data]
    edge = np.zeros(len(space) + 1, bool)
    edge[texts.offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    start = np.flatnonzero(before & ~space)
    return Spans(start, np.flatnonzero(after & ~space) + 1, np.searchsorted(start, texts.offsets))


def prefix_sums(data: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span; ``fold`` maps bytes first."""
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers_up_to(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _powers_up_to(len(sums))[1][start])


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` items start that stay inside one text, and their hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    ends = np.repeat(first[1:], np.diff(first))[:n]
    start = np.flatnonzero(np.arange(size, n + size) <= ends)
    return start, mix(total[start])


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` of each pair."""
    offsets = np.cumsum(length) - length
    return values[np.repeat(start - offsets, length) + np.arange(int(length.sum()))]


def sums_by(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, given each text's first item."""
    total = np.r_[np.zeros(1, values.dtype), np.cumsum(values)]
    return total[first[1:]] - total[first[:-1]]
