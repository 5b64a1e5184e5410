"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a run of bytes outside 0x20 and 0x09-0x0D. These bytes never occur
inside a multi-byte UTF-8 character, so splitting bytes splits characters too.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.cumprod(np.full(64, _STEP))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Chunk:
    """Some consecutive rows of a text column: word ``i`` of row ``r`` has index ``rows[r] + i``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.rows))


def byte_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for pieces of about ``limit`` bytes; rows stay whole, null is empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, positions, values = column.buffers()
    if len(column) == 0:
        return
    ends = np.frombuffer(positions, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        until = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[until]], ends[row:until + 1] - ends[row]
        row = until


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes as they are."""
    return data + np.uint8(32) * (data - np.uint8(65) < 26)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time, all words together."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = mix((eights[starts] & _FIRST_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _STEP)
    words, done = np.flatnonzero(left > 8), 8
    while len(words):
        rest = np.minimum(left[words] - done, 8)
        hashes[words] = mix(hashes[words] * _STEP ^ (eights[starts[words] + done] & _FIRST_BYTES[rest]))
        done += 8
        words = words[left[words] > done]
    return hashes


def word_chunks(column: pa.Array, lower: bool = False, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split every row into words and hash them; ``lower`` hashes A-Z as a-z."""
    for row, data, offsets in byte_chunks(column, limit):
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_and(data != 0x20, data - np.uint8(0x09) > 4, out=inside[1:-1])
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        joints = joints[inside[joints] & inside[joints + 1]]  # words that touch across two rows
        begins[joints] = True
        stops[joints - 1] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = _hash_words(lower_case(data) if lower else data, starts, ends)
        yield Chunk(row, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the index of its first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _PLACES[k + 7]
    return mix(total)


def shingle_sets(chunk: Chunk, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter row is one shingle, an empty row none."""
    every = grams(chunk.hashes, size)
    for lo, hi in zip(chunk.rows[:-1], chunk.rows[1:]):
        if hi - lo >= size:
            yield distinct(every[lo:hi - size + 1])
        elif hi > lo:
            yield grams(chunk.hashes[lo:hi], int(hi - lo)) + np.uint64(1)
        else:
            yield np.zeros(0, np.uint64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
