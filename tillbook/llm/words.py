"""Words and word shingles of whole texts as 64-bit hashes, computed per Arrow batch.

Texts are handled as UTF-8 bytes in one numpy pass per slice of about a
quarter of a megabyte, so no Python code runs per word.  ASCII capitals are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SHINGLE = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# White space that separates words: tab, line feed, vertical tab, form feed, return, space.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Word hashes of several texts; those of text d are hashes[bounds[d]:bounds[d + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array and the n + 1 offsets of its texts (null: no bytes)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd 64-bit base, as many as the longest text so far needs."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            values = np.full(max(n, SLICE_BYTES * 2), self.base % 2**64, np.uint64)
            values[0] = 1
            self.values = np.cumprod(values, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = Powers(_BASE), Powers(pow(_BASE, -1, 2**64))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums s for which (s[e] - s[b]) * base ** -b depends on data[b:e] alone."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _UP.upto(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, equal for equal bytes wherever they stand."""
    raw = (sums[ends] - sums[starts]) * _DOWN.upto(len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def rolling(sums: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes; its high bits are the better ones."""
    n = max(0, len(sums) - size)
    return (sums[size:] - sums[:n]) * _DOWN.upto(len(sums))[:n]


def words(texts: pa.Array) -> Words:
    """Hashes and byte spans of the white-space separated words of each text."""
    data, offsets = buffer(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    hashes = span_hashes(prefix_sums(_LOWER[data]), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the bounds of each text's run list.

    A text of fewer words has its whole sequence as the only run; a text
    without words has none.
    """
    n = len(found.hashes)
    counts = np.diff(found.bounds)
    last = np.repeat(found.bounds[1:], counts)
    at = np.arange(n)
    value = np.zeros(n, np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        word = np.where(at + k < last, padded[k:k + n], np.uint64(k + 1))
        value = mix(value * np.uint64(0x100000001B3) + word)
    first = np.repeat(found.bounds[:-1], counts) == at
    keep = (at + size <= last) | (first & (last - at < size))
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return value[keep], np.concatenate([[0], np.cumsum(sizes)])
