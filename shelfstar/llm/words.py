"""Vectorised word splitting and hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Splitting and hashing work on the column's UTF-8 buffer as a whole, so a
task spends a few nanoseconds a byte instead of a Python step a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfstar.llm.pages import runs

_BASE = np.uint64(0x9E3779B97F4A7C17)  # odd, and 3 modulo 4: few factors of two in powers less one
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_CHUNK = 1 << 19
_SLICE = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _CHUNK + 1)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, x))])
            for x in (_BASE, _INVERSE)
        )
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary() if pa.types.is_large_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of whole texts, about two megabytes each: the arrays made of a text take many times its room."""
    for batch in batches:
        begins = runs(text_buffer(batch["text"])[1][:-1] // _SLICE)
        for a, b in zip(begins, np.append(begins[1:], len(batch)), strict=True):
            yield batch.slice(a, b - a)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of each span of bytes; spans ascend and don't overlap. ``fold`` reads A-Z as a-z."""
    codes = _BYTE_CODES
    if fold:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + _CHUNK, "right")), i + 1)
        first, last = int(starts[i]), int(ends[j - 1])
        up, down = powers(last - first + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(codes[data[first:last]] * up[: last - first], out=sums[1:])
        s = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[s]) * down[s]
        i = j
    return mix(out)


@dataclass
class Words:
    """Words of a batch of texts, in order."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray  # 64-bit hash of each word

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(column: pa.Array | pa.ChunkedArray, fold: bool = False, marks: bool = True) -> Words:
    """Split texts into words and hash them; ``fold`` hashes A-Z as a-z, without ``marks`` ASCII punctuation parts words too."""
    data, offsets = text_buffer(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(_SPACE if marks else _SPACE | _MARKS)[data]
    change = inside[1:] != inside[:-1]
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    # a text may end in a word and the next one begin with a word: cut there
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, first, hash_spans(data, starts, ends, fold))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive hashes, by the run's first index."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(0, n, _CHUNK):
        part = hashes[i : i + _CHUNK + length - 1]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        m = len(part) - length + 1
        out[i : i + m] = (sums[length : length + m] - sums[:m]) * down[:m]
    return mix(out + np.uint64(length))


def gather_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The elements of all spans, one span after the other."""
    ends = np.cumsum(lengths)
    out = np.empty(int(ends[-1]) if len(ends) else 0, data.dtype)
    i = done = 0
    while i < len(ends):  # an index over all elements at once would take eight times the room of a text
        j = max(int(np.searchsorted(ends, done + _CHUNK, "right")), i + 1)
        before = ends[i:j] - lengths[i:j]
        index = np.repeat(starts[i:j] - before, lengths[i:j])
        index += np.arange(done, done + len(index))
        np.take(data, index, out=out[done : done + len(index)])
        done += len(index)
        i = j
    return out


def span_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each span, modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """String array of consecutive UTF-8 texts."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
