"""Words, lines and word windows of Arrow text columns as numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return. Words
and lines are named by 64-bit hashes of their bytes, which are computed for a whole block of texts at once: each
byte has a random value, a running sum of value times base^position gives the hash of any byte range by one
subtraction. Blocks hold about a megabyte of text, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, U64), np.ones(1, U64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the public splitmix64 generator)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def running_total(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


def repeats(doc: np.ndarray, hashes: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Places of entries that repeat another one of their text; of n equal entries, n - 1 or, if first_too, n."""
    keys = mix(hashes + doc.astype(U64) * U64(_BASE))
    order = np.argsort(keys)
    keys = keys[order]
    same = np.zeros(len(keys), bool)
    same[1:] = keys[1:] == keys[:-1]
    if first_too:
        same[:-1] |= same[1:]
    return order[same]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, 2 * BLOCK_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of 64-bit values, the same wherever the range lies."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))


@dataclass
class TextBlock:
    """Some consecutive texts: their UTF-8 bytes, and the words of all of them in order."""

    first_row: int
    data: np.ndarray      # bytes of the texts, one after another
    bounds: np.ndarray    # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    doc: np.ndarray       # text of each word
    fold_case: bool

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    def word_bounds(self) -> np.ndarray:
        """Text i has the words word_bounds()[i]:word_bounds()[i + 1]."""
        return np.searchsorted(self.starts, self.bounds)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range."""
        return sequence_hashes((_FOLDED if self.fold_case else _VALUES)[self.data], starts, ends)

    def word_hashes(self) -> np.ndarray:
        return self.range_hashes(self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, byte after, and text of each line that holds a word. Lines end at a newline."""
        if not len(self.data):
            return self.starts, self.ends, self.doc
        starts = np.unique(np.concatenate((self.bounds[:-1], np.flatnonzero(self.data == 10) + 1)))
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        ends = ends - (self.data[ends - 1] == 10)
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[worded], ends[worded]
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are chosen."""
        return np.diff(running_total(chosen)[self.bounds])

    def per_doc(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count entries, or sum their whole-number weights, by text."""
        return np.bincount(doc, weights, self.n_docs).astype(np.int64)


def text_blocks(column: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Iterator[TextBlock]:
    """The texts of a column in blocks. A null text counts as an empty one. fold_case: A-Z hash like a-z."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, n)
        bounds = offsets[row:stop + 1] - offsets[row]
        data = raw[offsets[row]:offsets[stop]]
        inside = ~_IS_SPACE[data]
        begin, end = inside.copy(), inside.copy()
        if len(data):
            begin[1:] &= ~inside[:-1]
            end[:-1] &= ~inside[1:]
            filled = bounds[:-1] < bounds[1:]
            first, last = bounds[:-1][filled], bounds[1:][filled] - 1
            begin[first], end[last] = inside[first], inside[last]
        starts = np.flatnonzero(begin)
        doc = np.searchsorted(bounds, starts, "right") - 1
        yield TextBlock(row, data, bounds, starts, np.flatnonzero(end) + 1, doc, fold_case)
        row = stop


def window_hashes(words: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words that lie within one text, and the first word of each."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    h = np.zeros(n, U64)
    for k in range(width):
        h = h * U64(_BASE) + words[k:k + n]
    at = np.flatnonzero(doc[:n] == doc[width - 1:])
    return mix(h[at]), at
