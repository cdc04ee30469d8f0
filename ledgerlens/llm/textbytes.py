"""Whole columns of text as NumPy arrays of UTF-8 bytes.

The Python steps of this package work on Arrow batches. They view the texts of
a batch as one byte array with offsets and find, hash and count words in it
with array operations, so no Python code runs per word. Work goes in slices of
about ``SLICE_BYTES`` of text, which bounds the memory a batch takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Factor of the rolling word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random number for each byte value.
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Maps A-Z to a-z and leaves every other byte, so UTF-8 text stays valid.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the byte values in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a column as one byte array and the offset of each text in it (NULL: empty)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes of text (one longer text makes a run of its own)."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def runs(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes in ``members``; runs stop where a text ends."""
    inside = members[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)


def _rolled(codes: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """A hash of ``codes[at:to]`` for each pair of bounds, from one running sum."""
    powers, inverses = _POWERS if len(codes) < 2 * SLICE_BYTES else (_powers(_BASE, len(codes) + 1), _powers(_INVERSE, len(codes) + 1))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mixed((sums[to] - sums[at]) * inverses[at])


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; equal runs have equal hashes in every process."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")))
        base = starts[first]
        out[first:last] = _rolled(_BYTE_CODES[data[base : ends[last - 1]]], starts[first:last] - base, ends[first:last] - base)
        first = last
    return out


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes (none if there are fewer words)."""
    at = np.arange(max(0, len(words) - length + 1))
    return _rolled(words, at, at + length)


def ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For every byte, the ``order`` bytes up to it as one integer; zero bytes stand before each text."""
    padded = np.zeros(len(data) + order * (len(offsets) - 1), dtype=np.uint8)
    at = np.arange(len(data)) + order * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded[at] = data
    grams = np.zeros(len(padded), dtype=np.int64)
    for back in range(order):
        grams[back:] |= padded[: len(padded) - back].astype(np.int64) << (8 * back)
    return grams[at]
