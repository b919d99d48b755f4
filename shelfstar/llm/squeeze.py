"""Texts and arrays of numbers compressed for shuffles, which move all of them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def with_squeezed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page, doc_id, text) with compressed texts; a null one is empty."""
    for batch in batches:
        texts = [zlib.compress(x or b"", 1) for x in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page"], batch["doc_id"], pa.array(texts, pa.binary())], ["page", "doc_id", "text"])


def inflated(column: pa.ChunkedArray) -> pa.Array:
    """The texts that ``with_squeezed_texts`` compressed."""
    return pa.array([zlib.decompress(x) for x in column.to_pylist()], pa.large_binary())


def squeezed(values: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: all lowest bytes first, as the highest are mostly zero."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def one_expanded(value: bytes) -> np.ndarray:
    """The numbers of one value."""
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(value), np.uint8).reshape(4, -1).T).ravel().view("<u4")


def expanded(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all values of a column, one value after the other."""
    return np.concatenate([np.zeros(0, "<u4"), *map(one_expanded, column.to_pylist())])


def squeezed_words(hashes: np.ndarray) -> bytes:
    """Compressed 32-bit hashes of words, which repeat: the number of different ones, these from the most frequent on, and the place of each hash among them."""
    words, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(words), np.uint32)
    place[order] = np.arange(len(words))
    return squeezed(np.concatenate([[len(words)], words[order], place[at.ravel()]]))


def expanded_words(value: bytes) -> np.ndarray:
    """The hashes that ``squeezed_words`` compressed."""
    values = one_expanded(value)
    n = int(values[0])
    return values[1 : n + 1][values[n + 1 :]]


def squeezed_floats(values: np.ndarray) -> bytes:
    """Compressed 32-bit floating-point numbers, rounded to one part in 65,536."""
    bits = np.ascontiguousarray(values, np.float32).view(np.uint32).ravel()
    return squeezed((bits + np.uint32(1 << 7)) >> np.uint32(8))


def expanded_floats(value: bytes) -> np.ndarray:
    """The numbers that ``squeezed_floats`` compressed."""
    return (one_expanded(value) << np.uint32(8)).astype(np.uint32).view(np.float32)


def squeezed_keys(ascending: np.ndarray) -> bytes:
    """Compressed 64-bit keys that ascend: the steps between them."""
    steps = np.diff(ascending, prepend=np.uint64(0))
    return zlib.compress(np.ascontiguousarray(steps.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def expanded_keys(value: bytes) -> np.ndarray:
    """The keys that ``squeezed_keys`` compressed."""
    steps = np.ascontiguousarray(np.frombuffer(zlib.decompress(value), np.uint8).reshape(8, -1).T).ravel().view("<u8")
    return np.cumsum(steps, dtype=np.uint64)
