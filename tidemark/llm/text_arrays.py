"""Words, lines and their hashes for whole Arrow batches of texts, as numpy arrays.

A word is a run of characters other than the ASCII white space (space, tab to carriage
return). White space is single bytes in UTF-8, so all of this works on the raw bytes of a
batch. A hash of any byte range comes from one running sum over the batch, so the cost
does not depend on how many ranges are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 512 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: One odd random value for each byte, so that runs of one byte do not cancel out.
_EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]

_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to n."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers.clear()
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def range_hasher(values: np.ndarray):
    """A function from arrays of starts and ends to the hashes of those ranges of 64-bit values."""
    n = len(values)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


class Texts:
    """Some texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hasher(self, lower: bool = False):
        """A function from arrays of starts and ends to the hashes of those byte ranges.

        lower: A-Z count as a-z."""
        return range_hasher((_LOWER if lower else _EXACT)[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the index of its first word."""
        text = np.ones(len(self.data) + 1, bool)
        text[:-1] = ~_SPACE[self.data]
        text[-1] = False
        starts, ends = text[:-1].copy(), text[:-1].copy()
        starts[1:] &= ~text[:-2]
        ends &= ~text[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        starts[edges] = text[edges]
        edges = edges[edges > 0] - 1
        ends[edges] = text[edges]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, split at line feeds, and for each text the index of its first line."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([self.offsets[1:], feeds])
        owner = np.concatenate([np.arange(len(self)), owner_of(self.offsets, feeds)])
        starts, ends = starts[np.lexsort([starts, owner])], ends[np.lexsort([ends, owner])]
        return starts, ends, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(self)))])


def owner_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position the index of the range that holds it; offsets are the ranges' bounds."""
    return np.searchsorted(offsets, positions, "right") - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, null as empty, in blocks of about `limit` bytes.

    `first` of a block is the row of its first text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if bounds else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of k words, and for each text the index of its first run.

    first: as words() gives it. A text with 1 to k - 1 words has one run: all its words."""
    counts, n = np.diff(first), len(hashes)
    runs = np.where(counts >= k, counts - k + 1, counts > 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    full = np.zeros(n, np.uint64)
    if n >= k:
        total = hashes[: n - k + 1].copy()
        for i in range(1, k):
            total *= _BASE
            total += hashes[i : n - k + 1 + i]
        full[: n - k + 1] = mix(total)
    found = full[np.repeat(first[:-1] - out[:-1], runs) + np.arange(out[-1])]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        total = np.zeros(1, np.uint64)
        for h in hashes[first[i] : first[i + 1]]:
            total = total * _BASE + h
        found[out[i]] = mix(total + np.uint64(counts[i]))[0]
    return found, out


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values in each range."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
