"""Hashes of words and of runs of words, for whole Arrow columns at once.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return. Words and other stretches that don't overlap
have any length: each symbol is multiplied by a random-looking weight of its
place, so no pattern of symbols cancels out. Overlapping runs of a fixed, small
number of words have polynomial (Rabin-Karp) hashes modulo 2**64, in which an odd
base has an inverse, so each is a difference of two prefix sums. Work is done in
slices of bounded size; only a single text longer than a slice makes a larger one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_WORD_BASE = 0xC2B2AE3D27D4EB4F

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_AS_WRITTEN = np.arange(1, 257, dtype=np.uint64)
_AS_WRITTEN[_BLANK] = 0
_LOWER_ASCII = _AS_WRITTEN.copy()
_LOWER_ASCII[65:91] += np.uint64(32)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that every bit depends on all."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_weights = np.zeros(0, dtype=np.uint64)


def _weights_of_places(n: int) -> np.ndarray:
    """A weight for each of the first n places of a stretch, kept for later calls. They
    are digits of a cryptographic hash: weights of plainer origin may be small multiples
    of each other, and then words that differ in two letters get the same hash."""
    global _weights
    if len(_weights) < n:
        _weights = np.frombuffer(hashlib.shake_128(b"places").digest(8 * max(2 * n, 1024)), dtype="<u8").astype(np.uint64)
    return _weights


def _stretch_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the values from each start up to the next one or the end. Zeros at
    the end of a stretch don't count."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(np.append(starts, len(values)))
    places = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[starts[0]:] * _weights_of_places(int(lengths.max()))[places], starts - starts[0]))


@dataclass
class Words:
    """Words of a slice of texts: hash, byte range in ``data``, the text each
    belongs to, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def stretches(self, firsts: np.ndarray) -> np.ndarray:
        """Hash of the words from each first up to the next one or the end."""
        return _stretch_hashes(self.hashes, firsts)

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; runs that leave their
        text are included, see ``whole_runs``."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _powers_of(_WORD_BASE, len(self.hashes)), out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * _powers_of(pow(_WORD_BASE, -1, 1 << 64), n))

    def whole_runs(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on are all of one text."""
        n = len(self.hashes) - size + 1
        return self.text[:n] == self.text[size - 1:] if n > 0 else np.zeros(0, dtype=bool)


def hash_words(column: pa.Array, lower_ascii: bool = False) -> Words:
    """Words of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_binary())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = ~_BLANK[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = _stretch_hashes((_LOWER_ASCII if lower_ascii else _AS_WRITTEN)[data], starts)
    bounds = np.searchsorted(starts, offsets)
    return Words(hashes, starts, stops, np.repeat(np.arange(n), np.diff(bounds)), bounds, data)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of at most ``size`` bytes of text, or one
    row where a single text is longer."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum over each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values, done = extreme(values[:-done], values[done:]), done * 2
    rest = width - done
    return extreme(values[:-rest], values[rest:]) if rest else values
