"""Words of many texts at once, as numpy arrays over one Arrow text column.

Splitting and hashing words with array operations costs a few nanoseconds a
byte, an order of magnitude less than a Python string per word, and needs
memory in proportion to the slice of texts in hand, not to the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

#: White space that separates words: tab to carriage return, and the space.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240611)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A random code for each byte, to hash runs of bytes with.
EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same with A-Z counted as a-z.
LOWERED = EXACT.copy()
LOWERED[65:91] = EXACT[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values evenly (one value in, one value out)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbours, at the place of the first; the last places hold fewer."""
    runs = hashes.copy()
    for k in range(1, size):
        whole = max(0, len(runs) - k)
        runs[:whole] = mix(runs[:whole]) + hashes[k : k + whole]
    return mix(runs)


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest slice so far."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                factors = np.full(n + 1, base, dtype=np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))
        return cls.up, cls.down


class RunHashes:
    """Hashes of any run of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _Powers.of(len(codes))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, size: int) -> np.ndarray:
        """A 32-bit hash of each run of ``size`` codes."""
        runs = self._sums[size:] - self._sums[:-size]
        runs *= self._down[: len(runs)]
        return (runs >> np.uint64(32)).astype(np.uint32)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins (one more entry than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def portions(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts in Python at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or of one longer text."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, end
        at = end


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray  # bytes of the slice
    starts: np.ndarray  # of each word, in data
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than texts
    runs: RunHashes

    @property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.runs.of(self.starts, self.ends)


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE, codes: np.ndarray = LOWERED) -> Words:
    """Runs of bytes that are not separators, never across two texts; ``codes`` tells which bytes count as equal."""
    begin, end = int(offsets[0]), int(offsets[-1])
    data, edges = data[begin:end], offsets - begin
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = starts ^ inside[1:] ^ inside[:-1]
    # A word that runs on into the next text ends and begins anew there.
    meets = edges[1:-1]
    meets = meets[(meets > 0) & (meets < len(data))]
    meets = meets[inside[meets] & inside[meets + 1]]
    starts[meets] = True
    ends[meets] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, starts, ends, np.searchsorted(starts, edges), RunHashes(codes[data]))
