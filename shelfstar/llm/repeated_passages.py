"""Removal of passages that an earlier document already holds.

A window is a run of ``window`` words. Words covered by a window whose word
sequence also starts in a document with a smaller id are removed. The search
doubles lengths: it begins with short runs of words, of which every window
picks one by its smallest hash, and only windows whose run is found in another
document are looked up at twice that length, until the window's own length is
reached or none is left. Most of a corpus drops out at the first length, for
which about a quarter of all positions are looked up.

Two windows are equal if their 64-bit hashes are. Windows are judged on the
input, so removing one passage never brings back or removes another.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.pages import by_shard, ids_of, in_pages, is_in, joined, page_count, page_of, runs, shard_count
from shelfstar.llm.words import Words, gather_spans, hash_windows, split_words, strings

_SHORTEST = 8
_REQUEST = "page int, shard int, keys binary, docs binary"
_ANSWER = "page int, keys binary"


def window_lengths(window: int) -> list[int]:
    """Lengths to look up, each twice the one before, up to the window's own."""
    lengths = [window]
    while lengths[0] > _SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_keys(words: Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the hash of the run of ``length`` words that stands for it.

    The run is the one with the smallest hash in the window, so equal windows have equal runs.
    """
    whole = np.diff(words.first) >= window
    starts = words.first[:-1][whole]
    counts = np.diff(words.first)[whole] - window + 1
    at = gather_spans(np.arange(len(words.hashes)), starts, counts)
    runs_of = hash_windows(words.hashes, length)
    smallest = runs_of[: len(runs_of) - (window - length)].copy() if len(at) else runs_of[:0]
    for k in range(1, window - length + 1):
        np.minimum(smallest, runs_of[k : k + len(smallest)], out=smallest)
    return at, smallest[at]


def first_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys ascending, the smallest document of each, and that document for each of the input's keys."""
    order = np.argsort(keys, kind="stable")
    begins = runs(keys[order])
    smallest = np.minimum.reduceat(docs[order], begins) if len(begins) else docs[:0]
    each = np.empty(len(keys), np.int64)
    each[order] = np.repeat(smallest, np.diff(np.append(begins, len(keys))))
    return keys[order][begins], smallest, each


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", layout: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every document, without the passages that an earlier one holds.

    Kept words are joined by one space; with ``layout`` they keep the white
    space of the text instead. A null text has no words and gives an empty
    text. Documents with fewer words than a window stay whole. A missing id
    counts as later than all others, and rows with one id as one document.
    The columns named in ``carry`` follow unchanged; others are not read.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    shards = shard_count(docs)
    pages = in_pages(docs, id_col, text_col)
    lengths = window_lengths(window)

    def ask(table: pa.Table, known: np.ndarray | None, length: int, before: int) -> pa.Table:
        words = split_words(table["text"])
        ids = ids_of(table)[words.text_of()]
        at, keys = window_keys(words, length, window)
        if known is not None:
            _, earlier = window_keys(words, before, window)
            distinct, smallest, _ = first_documents(earlier, ids[at])
            _, largest, _ = first_documents(earlier, -ids[at])
            alive = is_in(earlier, known) | is_in(earlier, distinct[smallest != -largest])
            at, keys = at[alive], keys[alive]
        keys, smallest, _ = first_documents(keys, ids[at])
        found, begins = by_shard(keys, shards)
        spans = list(zip(begins[:-1], begins[1:], strict=True))
        return pa.table({
            "page": pa.array([table["page"][0].as_py()] * len(found), pa.int32()),
            "shard": pa.array(found, pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "docs": pa.array([smallest[a:b].tobytes() if length == window else b"" for a, b in spans], pa.binary()),
        })

    def answer(table: pa.Table, last: bool) -> pa.Table:
        """To each page its keys that other pages hold too; at the last length, in an earlier document."""
        keys = joined(table["keys"], np.uint64)
        sizes = np.array([len(x) // 8 for x in table["keys"].to_pylist()])
        page = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(keys, kind="stable")
        begins = runs(keys[order])
        counts = np.diff(np.append(begins, len(keys)))
        told = np.repeat(counts > 1, counts)
        if last:
            docs_ = joined(table["docs"], np.int64)[order]
            told &= docs_ > np.repeat(np.minimum.reduceat(docs_, begins), counts)
        order = np.sort(order[told])
        cuts = np.searchsorted(page[order], np.arange(len(sizes) + 1))
        told_any = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "page": table["page"].take(told_any),
            "keys": pa.array([keys[order[cuts[k] : cuts[k + 1]]].tobytes() for k in told_any], pa.binary()),
        })

    def cut(table: pa.Table, known: np.ndarray) -> pa.Table:
        words = split_words(table["text"])
        ids = ids_of(table)[words.text_of()]
        at, keys = window_keys(words, window, window)
        _, _, first = first_documents(keys, ids[at])
        repeated = at[(ids[at] > first) | is_in(keys, known)]
        cover = np.bincount(repeated, minlength=len(words.hashes) + 1) - np.bincount(
            repeated + window, minlength=len(words.hashes) + 1
        )[: len(words.hashes) + 1]
        keep = np.cumsum(cover)[: len(words.hashes)] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])
        n_words = np.diff(words.first)
        n_kept = np.diff(kept[words.first])
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_words - n_kept, pa.int64()),
            "text": with_layout(table["text"], words, keep) if layout else joined_words(words, keep, n_kept),
            **{x: table[x] for x in carry},
        })

    def asking(length: int, before: int):
        return lambda table, known=None: ask(table, known, length, before)

    whole = docs.select(page_of(F.col(id_col), page_count(docs)).alias("page"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *carry)
    kinds = "".join(f", {x} {docs.schema[x].dataType.simpleString()}" for x in carry)
    known = None
    for before, length in zip([0, *lengths], lengths, strict=False):
        f = asking(length, before)
        asked = _with_answers(pages, known, f, _REQUEST) if before else pages.groupBy("page").applyInArrow(_single(f), _REQUEST)
        known = asked.groupBy("shard").applyInArrow(_single(answer, length == window), _ANSWER)
    return _with_answers(whole, known, cut, "doc_id long, n_words long, n_removed long, text string" + kinds)


def _single(f, *rest):
    """``f`` as a function of the table alone."""
    return lambda table: f(table, *rest)


def _with_answers(pages: DataFrame, answers: DataFrame, f, schema: str) -> DataFrame:
    """``f`` of each page's documents and the ascending keys that it was told."""

    def both(documents: pa.Table, told: pa.Table) -> pa.Table:
        if not documents.num_rows:
            raise ValueError("an answer came for a page without documents")
        return f(documents, np.sort(joined(told["keys"], np.uint64)))

    return pages.groupBy("page").cogroup(answers.groupBy("page")).applyInArrow(both, schema)


def joined_words(words: Words, keep: np.ndarray, n_kept: np.ndarray) -> pa.Array:
    """Texts of the kept words, joined by one space."""
    lengths = (words.ends - words.starts)[keep] + 1
    data = gather_spans(np.append(words.data, np.uint8(32)), words.starts[keep], lengths)
    ends = np.cumsum(lengths)
    data[ends - 1] = 32
    last = np.cumsum(n_kept)[n_kept > 0] - 1
    sizes = np.zeros(len(n_kept), np.int64)
    sizes[n_kept > 0] = np.diff(np.append(0, ends[last])) - 1
    return strings(np.delete(data, ends[last] - 1), sizes)


def with_layout(column: pa.ChunkedArray, words: Words, keep: np.ndarray) -> pa.Array:
    """Texts without the removed words and the white space behind them."""
    sizes = np.array([len(x.encode()) if x else 0 for x in column.to_pylist()], np.int64)
    ends = np.cumsum(sizes)
    stays = np.ones(len(words.data) + 1, np.int8)
    gone = np.flatnonzero(~keep)
    until = np.minimum(np.append(words.starts[1:], len(words.data))[gone], ends[words.text_of()[gone]])
    marks = np.bincount(words.starts[gone], minlength=len(stays)) - np.bincount(until, minlength=len(stays))
    stays = np.cumsum(marks)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(stays)])
    return strings(words.data[stays], before[ends] - before[ends - sizes])


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document once passages of 13 words found earlier are removed."""
    cut = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
