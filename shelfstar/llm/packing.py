"""Packing of documents into training sequences of one length.

Best fit, longest first: a document goes to the bin with the least room that
still takes it. Bins are kept in order of their room; if the tightest one holds
a copy of the document, or enough documents of its source, the search goes on
to its successors until a bin is compatible. A bin knows its sources and groups
of copies as bitmaps.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.similar_documents import similar_documents
from shelfstar.llm.words import mix, span_sums, split_words

_ROWS = "doc_id long, piece int, start long, length long, bin string, position int, bin_offset long"


def best_fit(items: Iterable[tuple[int, int, int]], capacity: int, per_source: int) -> list[tuple[int, int]]:
    """Bin and offset of each item (length, source, copies); lengths must not exceed the capacity.

    ``source`` and ``copies`` are small numbers; copies is -1 for an item without copies.
    """
    items = list(items)
    rooms: list[tuple[int, int]] = []  # (room, bin), ascending
    sources: list[list[int]] = []  # per bin: bitmap k has the sources with more than k documents
    copies: list[int] = []
    out: list[tuple[int, int]] = [(0, 0)] * len(items)
    for k in sorted(range(len(items)), key=lambda k: (-items[k][0], k)):
        length, source, group = items[k]
        source_bit, group_bit = 1 << source, 1 << group if group >= 0 else 0
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (sources[rooms[at][1]][-1] & source_bit or copies[rooms[at][1]] & group_bit):
            at += 1
        if at < len(rooms):
            room, own = rooms.pop(at)
        else:
            room, own = capacity, len(sources)
            sources.append([0] * per_source)
            copies.append(0)
        out[k] = (own, capacity - room)
        plane = next(i for i, bits in enumerate(sources[own]) if not bits & source_bit)
        sources[own][plane] |= source_bit
        copies[own] |= group_bit
        insort(rooms, (room - length, own))
    return out


def pack(
    docs: DataFrame, capacity: int = 4096, per_source: int = 4, group_docs: int = 8192, id_col: str = "doc_id", n_docs: int | None = None
) -> DataFrame:
    """(doc_id, piece, start, length, bin, position, bin_offset): where every part of every document goes.

    ``docs`` has the id, ``length``, ``source`` and ``copies``, the same value
    for documents that are copies of each other. Documents longer than a bin
    fill whole bins first and only the rest is fitted; those of length zero or
    null take a place without room. A bin holds no two documents with one value
    of ``copies`` (null: no copies) and at most ``per_source`` of one source
    (null is a source). Documents are dealt at random into groups of about
    ``group_docs``, each packed by one task, so a large source or group of
    copies is spread over all of them. Rows with one id are packed one by one.
    ``n_docs`` is the number of rows, where it is known without working them out.
    """
    groups = max(1, math.ceil((docs.count() if n_docs is None else n_docs) / group_docs))
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.lit("bin")), F.lit(groups)).cast("int").alias("bins"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("long").alias("length"),
        "source",
        "copies",
    )

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("length", "ascending")])
        group = table["bins"][0].as_py()
        sources = {x: k for k, x in enumerate(dict.fromkeys(table["source"].to_pylist()))}
        held = Counter(x for x in table["copies"].to_pylist() if x is not None)
        copied = {x: k for k, x in enumerate(x for x, n in held.items() if n > 1)}
        rows, rests = [], []
        for doc, length, source, copies in zip(*(table[x].to_pylist() for x in ("doc_id", "length", "source", "copies")), strict=True):
            whole = max(0, length - 1) // capacity
            rows += [(doc, k, k * capacity, capacity, f"{group}-{len(rows) + k}w", 0, 0) for k in range(whole)]
            rests.append((doc, whole, length - whole * capacity, sources[source], copied.get(copies, -1)))
        places = best_fit([x[2:] for x in rests], capacity, per_source)
        order: dict[int, int] = {}
        for (doc, piece, length, _, _), (own, offset) in sorted(zip(rests, places, strict=True), key=lambda x: x[1]):
            order[own] = order.get(own, -1) + 1
            rows.append((doc, piece, piece * capacity, length, f"{group}-{own}", order[own], offset))
        names = [x.split()[0] for x in _ROWS.split(", ")]
        kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
        return pa.table({x: pa.array([r[k] for r in rows], kinds[_ROWS.split(", ")[k].split()[1]]) for k, x in enumerate(names)})

    return dealt.groupBy("bins").applyInArrow(lambda table: fill(table), _ROWS)


def with_lengths(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, source, length, copies): words of each text, and a hash of its words that copies share."""

    def measure(batches):
        for batch in batches:
            words = split_words(batch["text"], fold=True)
            counts = np.diff(words.first)
            place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
            copies = span_sums(mix(words.hashes + mix(place.astype(np.uint64))), words.first).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array(counts), pa.array(copies, mask=counts == 0)], ["doc_id", "source", "length", "copies"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col("source").cast("string"), F.col(text_col).alias("text"))
    return texts.mapInArrow(measure, "doc_id long, source string, length long, copies long")


def with_near_copies(lengths: DataFrame, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``lengths`` with one value of ``copies`` for all documents linked by similar n-grams of words.

    Rows without an id keep the value that only equal texts share.
    """
    near = similar_documents(docs, n, percent).where("doc_id IS NOT NULL").select("doc_id", "component_id").dropDuplicates(["doc_id"])
    both = lengths.join(near.hint("shuffle_hash"), "doc_id", "left")
    return both.select("doc_id", "source", "length", F.when(F.col("copies").isNotNull(), F.coalesce("component_id", "copies")).alias("copies"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 4,096 words, apart from its near copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(with_near_copies(with_lengths(docs), docs), n_docs=docs.count())
