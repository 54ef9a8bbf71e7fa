"""Words of whole texts as numpy arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are cut and hashed on their UTF-8 bytes,
many texts at a time, so no Python object is made for a word. Work is done in
slices of about `SLICE_BYTES` of text, which bounds the memory of a task; a single
longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 3 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTES_LOWER = _BYTES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd constant and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
                powers = np.full(n, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts: `first[i]:first[i + 1]` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; `lower` treats A-Z as a-z."""
        up, down = _Powers.of(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((_BYTES_LOWER if lower else _BYTES)[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def cut(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts `data[offsets[i]:offsets[i + 1]]`."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SEPARATOR[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive words, by its first word; the last `size - 1` are short."""
    out = np.zeros(len(words), dtype=np.uint64)
    for shift in range(size):
        out *= np.uint64(_STEP)
        out[: max(len(words) - shift, 0)] += words[shift:]
    return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (from 0) of a string or binary column; null is an empty text."""
    kind = pa.large_binary()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(kind)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the bytes and offsets of their texts, at most about `most` bytes at a time."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end
