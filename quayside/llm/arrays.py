"""Whole texts as byte arrays: the vectorised steps that several operators share.

Spark hands a task its rows in Arrow batches; ``slices`` cuts a batch into runs of
whole texts of a few megabytes, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Texts:
    """Consecutive texts: their bytes, and text ``i`` at ``bounds[i]:bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts; a null text is an empty one."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each text
    (one entry more than texts). Words are runs of bytes that are not white space."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(WHITE[texts.data], out=inside[1:-1])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    cuts = texts.bounds[1:-1]  # a word that runs from one text into the next is two words
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(texts.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, texts.bounds)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``, from one running sum: a polynomial in
    the odd ``base``, whose inverse powers take out where a run starts."""
    powers = np.full(len(data) + 1, base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(len(data) + 1, np.uint64(pow(int(base), -1, 1 << 64)), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * BASE)


def gram_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``length`` consecutive entries (empty if there are fewer)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, np.uint64(seed), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            total = total * BASE + hashes[k: k + count]
    return mix(total)


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Mask of the ``size`` places that some ``[start, start + length)`` covers."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0
