"""Hashed byte n-grams of whole string columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FACTOR = 0x100000001B3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins (one entry more
    than texts). A null counts as an empty text."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def ngram_buckets(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bucket, out of 2**bits, of the ``size`` bytes from each byte on."""
    n = max(0, len(data) - size + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(_FACTOR) + data[i:n + i]
    return ((hashes * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)
