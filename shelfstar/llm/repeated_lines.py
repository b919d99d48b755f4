"""Removal of lines that many documents hold, such as menus, notices and licence headers.

Lines become 64-bit keys. Keys are range-partitioned together with document
and position, so a line that a third of all documents hold is spread over many
tasks, and each task streams its sorted rows once, holding no more than the
rows of one undecided key. Only keys that reach over the edge of a partition
are summed up afterwards. What comes back is a compressed bitmap per document
of the lines to keep, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.pages import shard_count
from shelfstar.llm.words import gather_spans, hash_spans, strings, text_buffer, text_slices

_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_ORDER = ["key", "doc_id", "position"]


def line_spans(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, first byte and byte after each line, and each text's first line (with the end)."""
    data, offsets = text_buffer(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    lines = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    return data, starts, ends, np.concatenate([[0], np.cumsum(lines)])


def _keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row for each line that has a key; ``fresh`` marks a key's first line in its document."""
    for batch in text_slices(batches):
        data, starts, ends, first = line_spans(batch["text"])
        solid = np.flatnonzero(~_SPACE[data])
        a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        lines = np.flatnonzero(b > a)
        starts, ends = solid[a[lines]], solid[b[lines] - 1] + 1
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = chars[ends] - chars[starts] >= min_chars
        lines = lines[long]
        keys = hash_spans(data, starts[long], ends[long], fold=True).view(np.int64)
        doc = np.searchsorted(first, lines, "right") - 1
        order = np.lexsort((lines, keys, doc))
        fresh = np.ones(len(lines), bool)
        fresh[order[1:]] = (keys[order][1:] != keys[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), batch["doc_id"].take(pa.array(doc)), pa.array(lines - first[doc]), pa.array(np.diff(first)[doc]), pa.array(fresh)],
            ["key", "doc_id", "position", "n_lines", "fresh"],
        )


def _stream(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows of keys that enough documents hold, and of the partition's first and last key, which may go on elsewhere."""
    held: list[pa.RecordBatch] = []
    current, seen, leads, opening = None, 0, True, True
    spread = False  # rows of the current key have left as an edge's: the rest must too

    def out(rows: pa.RecordBatch, edge: bool, first: bool, enough: bool) -> pa.RecordBatch:
        lead = np.zeros(len(rows), bool)
        lead[:1] = first
        extra = [pa.array(lead), pa.array(np.full(len(rows), edge)), pa.array(np.full(len(rows), enough))]
        return pa.RecordBatch.from_arrays([*rows.columns, *extra], [*rows.schema.names, "lead", "edge", "enough"])

    tail: list[tuple[pa.RecordBatch, bool]] = []  # flushed rows of the current key wait here, as it may be the last
    for batch in batches:
        keys = batch["key"].to_numpy()
        fresh = np.concatenate([[0], np.cumsum(batch["fresh"].to_numpy(zero_copy_only=False))])
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
        counts = np.diff(fresh[np.append(begins, len(keys)).astype(int)]) if len(keys) else []
        for k, a in enumerate(begins):
            b = begins[k + 1] if k + 1 < len(begins) else len(keys)
            if keys[a] != current:
                for rows, first in tail:
                    yield out(rows, opening or spread, first, True)
                if opening:
                    for i, rows in enumerate(held):
                        yield out(rows, True, i == 0, False)
                opening = opening and current is None
                current, seen, leads, held, tail, spread = keys[a], 0, True, [], [], False
            seen += counts[k]
            last = k + 1 == len(begins)
            if seen < min_docs and not (opening or last):
                continue  # a whole key, and few documents hold it
            held.append(batch.slice(a, b - a))
            if seen >= min_docs:
                for rows in held:
                    tail.append((rows, leads))
                    leads = False
                held = []
                while len(tail) > 1:  # only the key's latest rows can still be the partition's last
                    rows, first = tail.pop(0)
                    spread = True
                    yield out(rows, True, first, True)
    for rows, first in tail:
        yield out(rows, True, first, True)
    for i, rows in enumerate(held):
        yield out(rows, True, i == 0, False)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for gone, n in zip(batch["gone"], batch["n_lines"].to_pylist(), strict=True):
            keep = np.ones(n, bool)
            keep[gone.values.to_numpy()] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "keep"])


def lines_to_keep(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, keep) for every document that loses lines; ``keep`` is a zlib-compressed bitmap, first line first.

    A line's key is the line without white space at its ends and with A-Z in
    lower case. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose their lines; with ``keep_first`` the first one,
    by document and position, stays. Null texts have no keys. Rows without an
    id are not judged and not counted, and ids must not repeat.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    schema = "key long, doc_id long, position long, n_lines long, fresh boolean"
    keys = texts.mapInArrow(lambda batches: _keys(batches, min_chars), schema)
    ordered = keys.repartitionByRange(shard_count(docs), *_ORDER).sortWithinPartitions(*_ORDER)
    found = ordered.mapInArrow(lambda batches: _stream(batches, min_docs), schema + ", lead boolean, edge boolean, enough boolean").checkpoint()
    # a few keys a partition: its first, its last and those that fill whole batches of rows
    edges = found.where("edge").groupBy("key").agg(
        F.sum(F.col("fresh").cast("long")).alias("holders"), F.min(F.struct("doc_id", "position")).alias("earliest")
    )
    inner = found.where("NOT edge").withColumns({"first": F.col("lead")})
    outer = found.where("edge").join(F.broadcast(edges), "key").where(F.col("holders") >= min_docs).withColumns(
        {"first": F.struct("doc_id", "position") == F.col("earliest")}
    )
    columns = ["doc_id", "position", "n_lines", "first"]
    gone = inner.select(columns).union(outer.select(columns))
    if keep_first:
        gone = gone.where("NOT first")
    gone = gone.groupBy("doc_id").agg(F.collect_list("position").alias("gone"), F.first("n_lines").alias("n_lines"))
    return gone.mapInArrow(_bitmaps, "doc_id long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch], carry: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, starts, ends, first = line_spans(batch["text"])
        stays = np.ones(len(starts), bool)
        for k, packed in enumerate(batch["keep"].to_pylist()):
            if packed is not None:
                n = int(first[k + 1] - first[k])
                stays[first[k] : first[k + 1]] = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=n)
        kept = np.concatenate([[0], np.cumsum(stays)])[first]
        n_kept = np.diff(kept)
        lengths = (ends - starts)[stays] + 1
        text = gather_spans(np.append(data, np.uint8(10)), starts[stays], lengths)
        until = np.cumsum(lengths)
        text[until - 1] = 10
        last = until[kept[1:][n_kept > 0] - 1]
        sizes = np.zeros(len(n_kept), np.int64)
        sizes[n_kept > 0] = np.diff(np.append(0, last)) - 1
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(first)), pa.array(np.diff(first) - n_kept), strings(np.delete(text, last - 1), sizes), *[batch[x] for x in carry]],
            ["doc_id", "n_lines", "n_dropped", "text", *carry],
        )


def keep_lines(docs: DataFrame, keep: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of every document with only the lines that its bitmap keeps.

    Documents without a bitmap stay whole; a null text is one empty line. The
    columns named in ``carry`` follow unchanged.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *carry)
    both = texts.join(keep.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "keep", *carry)
    kinds = "".join(f", {x} {docs.schema[x].dataType.simpleString()}" for x in carry)
    return both.mapInArrow(lambda batches: _apply(batches, carry), "doc_id long, n_lines long, n_dropped long, text string" + kinds)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digest of every document without the lines that ten or more documents hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = keep_lines(docs, lines_to_keep(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
