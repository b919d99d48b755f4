"""Documents dealt into pages, and keys that pages ask about dealt into shards.

A page is a set of documents fixed by a hash of their ids, small enough for one
task. Pages reduce their own documents to distinct keys (hashes of windows,
words, n-grams), so a key that a third of all documents hold is asked for once
a page. Each shard holds one range of keys from all pages and answers them.
The session's ``spark.sql.shuffle.partitions``, which grows with the data,
sets how many pages and shards there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing id: later than every other document.
NO_ID = np.iinfo(np.int64).max


def shard_count(docs: DataFrame) -> int:
    """One shard for each task of a shuffle."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def page_count(docs: DataFrame) -> int:
    """Two pages for each task of a shuffle, which evens out what tasks get."""
    return 2 * shard_count(docs)


def page_of(id_column: Column, pages: int) -> Column:
    """Page of a document, by its id."""
    return F.pmod(F.xxhash64(id_column.cast("long")), F.lit(pages)).cast("int")


def in_pages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(page, doc_id, text) of all documents."""
    return docs.select(page_of(F.col(id_col), page_count(docs)).alias("page"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def ids_of(table: pa.Table) -> np.ndarray:
    """The documents' ids; a missing one is NO_ID."""
    return table["doc_id"].fill_null(NO_ID).to_numpy()


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards that ascending 64-bit keys fall in, and where each shard's keys begin (with the end)."""
    shard = ((keys >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int32)
    found, begins = np.unique(shard, return_index=True)
    return found, np.append(begins, len(keys))


def runs(ascending: np.ndarray) -> np.ndarray:
    """Index of the first of each run of equal values."""
    if not len(ascending):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], ascending[1:] != ascending[:-1]]))


def is_in(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values are among the ascending ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ascending, values)
    at[at == len(ascending)] = 0
    return ascending[at] == values


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Arrays stored as binary values, one after the other."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)
