"""Shingle sets of texts and their minima under many universal hash functions."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .word_hashes import hash_words, mix

_BLOCK = 1 << 14


@dataclass(frozen=True)
class Bands:
    """``count`` bands of ``rows`` minima each. Two sets of similarity s meet in
    at least one band with probability 1 - (1 - s**rows)**count."""

    count: int = 40
    rows: int = 6

    def multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd factors and offsets of the hash functions x -> a*x + b modulo 2**64."""
        draws = np.random.default_rng(20240229).integers(0, 2**63, (2, self.count * self.rows), dtype=np.uint64)
        return draws[0] * np.uint64(2) + np.uint64(1), draws[1]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words (ASCII letters
    lower-cased), sorted and laid end to end, and where each text's begin. A
    text with fewer words has one shingle, all its words; one without, none."""
    words = hash_words(column, lower_ascii=True)
    lengths = np.diff(words.bounds)
    whole = words.whole_runs(size)
    runs, owner = words.run_hashes(size)[whole], words.text[:len(whole)][whole]
    ends = np.searchsorted(owner, np.arange(len(column) + 1))
    sets = []
    for i, n in enumerate(lengths):
        if n >= size:
            sets.append(np.unique(runs[ends[i]:ends[i + 1]]))
        elif n:
            at = words.bounds[i]
            total = np.uint64(n)
            for h in words.hashes[at:at + n]:
                total = mix(np.array([total ^ h]))[0]
            sets.append(np.array([total]))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds


def minima(values: np.ndarray, bounds: np.ndarray, bands: Bands) -> np.ndarray:
    """One row per set, one column per hash function: the least hash value.
    Empty sets get the largest value throughout. Sets go through in blocks that
    fit the processor's cache."""
    factors, offsets = bands.multipliers()
    out = np.full((len(bounds) - 1, len(factors)), np.iinfo(np.uint64).max, dtype=np.uint64)
    at = 0
    while at < len(values):
        to = min(at + _BLOCK, len(values))
        first = int(np.searchsorted(bounds, at, side="right")) - 1
        last = int(np.searchsorted(bounds, to, side="left"))
        cuts = np.clip(bounds[first:last], at, to) - at
        filled = np.flatnonzero(np.diff(np.append(cuts, to - at)) > 0)
        block, cuts, rows = values[at:to], cuts[filled], first + filled
        for j, (a, b) in enumerate(zip(factors, offsets)):
            out[rows, j] = np.minimum(out[rows, j], np.minimum.reduceat(block * a + b, cuts))
        at = to
    return out


def band_keys(signature: np.ndarray, bands: Bands) -> np.ndarray:
    """One hash per text and band; the band's number is part of it."""
    keys = np.tile(np.arange(bands.count, dtype=np.uint64), (len(signature), 1))
    cells = signature.reshape(len(signature), bands.count, bands.rows)
    for r in range(bands.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, r])
    return keys


def set_digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
