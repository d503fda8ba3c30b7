"""Vectorised access to text columns inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Text handled at a time; a longer single text is handled alone.
SLICE_BYTES = 1 << 20
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[np.uint64, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into stretches of rows with about ``limit`` bytes of text each; empty ones are left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in one array, and where each row starts, with the end as a last entry. Null is empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[at[0]:at[-1]], at - at[0]


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``count`` powers of the hash base, modulo 2^64."""
    known = _powers.get(base, np.ones(1, np.uint64))
    if len(known) < count:
        grown = np.full(max(count, 2 * len(known)), base, np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first byte of each word: a run of bytes without white space, within one row."""
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), starts
    lengths = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = np.where(inside, _BYTE_VALUES[data], np.uint64(0))[starts[0]:] * powers(int(lengths.max()))[within]
    hashes = mixed(np.add.reduceat(values, starts - starts[0]))
    return hashes, np.searchsorted(at, starts, "right") - 1, starts


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, by its first word."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k:k + count]
    return mixed(total)


def _sums(data: np.ndarray) -> np.ndarray:
    """The polynomial hash of the data before each place."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=total[1:])
    return total


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` bytes, by its first byte."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    total = _sums(data)
    return mixed((total[width:] - total[:-width]) * powers(len(data) - width + 1, _INVERSE))


def between(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash for the bytes from each ``start`` to its ``stop``; the length counts too."""
    total = _sums(data)
    return mixed((total[stop] - total[start]) * powers(len(data) + 1, _INVERSE)[start] + (stop - start).astype(np.uint64))
