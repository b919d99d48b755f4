"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Texts become sets of n-grams. Both the Jaccard distance and the number of
n-grams in which two sets differ are metrics, and the join prunes by both:

1. Rings. A set's difference from the empty set is its size. By the triangle
   inequality two similar sets lie in one ring of sizes or near the edge
   between two, so sets near a ring's lower edge are copied up into it.
2. Cells. A ring's n-grams are dealt by a hash into parts, more than twice as
   many as two similar sets can differ in. With ``most`` the largest number of
   parts that can differ, two such sets share one of the ``most`` + 1 parts that
   fewest documents hold. Sets that share such a part share a cell, and chained
   cells make up a region. Counting first keeps passages that many documents
   quote from making cells. (Against sampled documents as pivots nearly all
   documents lie at distances of 0.95 to 1, where no cell would be smaller than
   the whole.)
3. Pivots. Within a region distances do tell sets apart. Pivots divide it into
   Voronoi cells; a set that is up to twice the join distance farther from
   another pivot than from its own is copied to that pivot's cell too, and each
   cell is joined in the same way until it is small.

Every pair that may be similar is decided by its n-grams, none by an estimate.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.operators.components import connected_components
from shelfstar.llm.pages import NO_ID, by_shard, ids_of, in_pages, joined, page_count, page_of, runs, shard_count
from shelfstar.llm.words import gather_spans, hash_windows, mix, span_sums, split_words

_SMALL = 48
_PIVOTS = 8
_PARTS = 16  # few n-grams in fewer parts would often leave nearly all of them empty
_EMPTY = 255  # parts without n-grams come last


def ngram_sets(column: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, one text after the other, and the n + 1 offsets.

    A text with fewer than n words has its whole word sequence as its one n-gram; without words it has none.
    A-Z count as a-z.
    """
    words = split_words(column, fold=True)
    sizes = np.diff(words.first)
    counts = np.maximum(sizes - n + 1, np.minimum(sizes, 1))
    at = gather_spans(np.arange(len(words.hashes)), words.first[:-1], counts)
    hashes = np.zeros(len(words.hashes), np.uint64)
    long = hash_windows(words.hashes, n)
    hashes[: len(long)] = long
    for k in range(1, n):
        short = words.first[:-1][sizes == k]
        if len(short):
            hashes[short] = hash_windows(words.hashes, k)[short]
    text = np.repeat(np.arange(len(sizes)), counts)
    hashes = hashes[at]
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):  # sorting all by text and hash takes many times as long
        hashes[a:b].sort()
    if len(hashes):
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
        hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(sizes) + 1))


def first_copies(sets: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id among the texts with the same set; an empty set is nobody's copy."""
    digest = span_sums(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), offsets) ^ span_sums(sets, offsets) * np.uint64(3)
    sizes = np.diff(offsets)
    order = np.lexsort((ids, sizes, digest))
    same = np.zeros(len(ids), bool)
    same[1:] = (digest[order][1:] == digest[order][:-1]) & (sizes[order][1:] == sizes[order][:-1]) & (sizes[order][1:] > 0)
    out = np.empty(len(ids), np.int64)
    out[order] = ids[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))]
    return out


def rings(largest: int) -> np.ndarray:
    """Largest set size of each ring, up to one that holds ``largest``."""
    out = [1]
    while out[-1] < largest:
        out.append(max(out[-1] + 1, out[-1] * 3 // 2))
    return np.array(out)


def parts_of(sets: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Each ring's sets, the keys of their parts (one row a set), which parts hold n-grams, and how many to share a cell by.

    Similar sets in one ring differ in ``most`` n-grams, so in ``most`` parts, at most.
    In any order of keys that all sets follow, the first ``most`` + 1 keys of both have one in common.
    """
    out = []
    sizes = np.diff(offsets)
    ends = rings(int(sizes.max(initial=1)) * 100 // percent + 1)
    for ring, (below, top) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        own = np.flatnonzero((sizes <= top) & (sizes * 100 >= percent * (below + 1)) & (sizes > 0))
        if not len(own):
            continue
        most = int(2 * top * (100 - percent) // (100 + percent))
        parts = max(2 * most + 1, _PARTS)
        grams = gather_spans(sets, offsets[own], sizes[own])
        part = (mix(grams + np.uint64(ring)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        slot = np.repeat(np.arange(len(own)) * parts, sizes[own]) + part.astype(np.int64)
        filled = np.bincount(slot, minlength=len(own) * parts)
        sums = np.zeros(len(own) * parts, np.uint64)
        np.add.at(sums, slot, mix(grams ^ np.uint64(0x2545F4914F6CDD1D)))
        where = np.tile(np.arange(parts, dtype=np.uint64), len(own)) + np.uint64(ring << 32)
        out.append((own, mix(sums + mix(where)).reshape(len(own), parts), filled.reshape(len(own), parts) > 0, most + 1))
    return out


class Region:
    """Sets that may be similar, and what is known of their components."""

    def __init__(self, sets: np.ndarray, offsets: np.ndarray, percent: int):
        _, self.grams = np.unique(sets, return_inverse=True)
        self.offsets, self.sizes, self.percent = offsets, np.diff(offsets), percent
        self.root = np.arange(len(self.sizes))
        self.marked = np.zeros(int(self.grams.max(initial=-1)) + 1, np.int64)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """N-grams that a set shares with each of the others."""
        own = self.grams[self.offsets[one] : self.offsets[one + 1]]
        self.marked[own] = 1
        hits = np.concatenate([[0], np.cumsum(self.marked[gather_spans(self.grams, self.offsets[others], self.sizes[others])])])
        self.marked[own] = 0
        ends = np.cumsum(self.sizes[others])
        return hits[ends] - hits[ends - self.sizes[others]]

    def link(self, one: int, others: np.ndarray, shared: np.ndarray) -> None:
        """Unite the set's component with those of the others that are similar to it."""
        union = self.sizes[one] + self.sizes[others] - shared
        near = self.root[others[100 * shared >= self.percent * union]]
        if len(near):
            near = np.unique(np.append(near, self.root[one]))
            self.root[np.isin(self.root, near)] = near[0]

    def join(self, rows: np.ndarray) -> None:
        """Find the components among the rows."""
        if len(rows) > _SMALL:
            pivots = rows[np.linspace(0, len(rows) - 1, _PIVOTS).astype(int)]
            away = np.empty((_PIVOTS, len(rows)))
            for k, pivot in enumerate(pivots):
                shared = self.shared(pivot, rows)
                self.link(pivot, rows, shared)
                away[k] = 1 - shared / (self.sizes[pivot] + self.sizes[rows] - shared)
            nearest = away.min(axis=0)
            cells = [rows[near] for near in away <= nearest + 2 * (1 - self.percent / 100) + 1e-9]
            if max(map(len, cells)) <= 0.7 * len(rows):
                for cell in cells:
                    self.join(cell)
                return
        for k, one in enumerate(rows[:-1]):
            others = rows[k + 1 :]
            others = others[self.root[others] != self.root[one]]
            others = others[(100 * self.sizes[others] >= self.percent * self.sizes[one]) & (100 * self.sizes[one] >= self.percent * self.sizes[others])]
            if len(others):
                self.link(one, others, self.shared(one, others))


class Page:
    """A page's n-gram sets, and the parts of the distinct ones among them."""

    def __init__(self, table: pa.Table, n: int, percent: int):
        self.ids = ids_of(table)
        sets, offsets = ngram_sets(table["text"], n)
        self.sizes = np.diff(offsets)
        self.first = first_copies(sets, offsets, self.ids)
        self.distinct = np.flatnonzero((self.first == self.ids) & (self.ids != NO_ID))
        sizes = self.sizes[self.distinct]
        sets = gather_spans(sets, offsets[self.distinct], sizes)
        self.rings = parts_of(sets, np.concatenate([[0], np.cumsum(sizes)]), percent)
        held = [keys[full] for _, keys, full, _ in self.rings]
        self.keys, self.at, self.counts = np.unique(
            np.concatenate(held) if held else np.zeros(0, np.uint64), return_inverse=True, return_counts=True
        )


def _ask(table: pa.Table, n: int, percent: int, shards: int) -> pa.Table:
    """Parts that a page's distinct sets hold, with the number of sets that hold each.

    Half a key is enough within a shard: parts that it takes for one only count as commoner than they are.
    """
    page = Page(table, n, percent)
    found, begins = by_shard(page.keys, shards)
    halves, counts = page.keys.astype(np.uint32), np.minimum(page.counts, 255).astype(np.uint8)
    spans = list(zip(begins[:-1], begins[1:], strict=True))
    return pa.table({
        "page": pa.array([table["page"][0].as_py()] * len(found), pa.int32()),
        "shard": pa.array(found, pa.int32()),
        "keys": pa.array([halves[a:b].tobytes() for a, b in spans], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
    })


def _count(table: pa.Table) -> pa.Table:
    """How common each part is among all pages: 0 if one set holds it, and 8 more for each doubling."""
    sizes = np.array([len(x) for x in table["counts"].to_pylist()])
    _, at = np.unique(joined(table["keys"], np.uint32), return_inverse=True)
    total = np.bincount(at, joined(table["counts"], np.uint8))
    common = np.minimum(8 * np.log2(total), _EMPTY - 1).astype(np.uint8)[at]
    ends = np.cumsum(sizes)
    return pa.table({
        "page": table["page"],
        "shard": table["shard"],
        "common": pa.array([common[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary()),
    })


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.Array:
    """A list for each row, of the values that it owns; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(rows + 1)), pa.int32()), pa.array(values, pa.int64()))


def _placed(table: pa.Table, told: pa.Table, n: int, percent: int) -> pa.Table:
    """Size of each text's set, the first of its copies in the page, and its cells.

    Only the first document of a cell in the page lists the cell; the others name that document as ``near``.
    """
    page = Page(table, n, percent)
    common = joined(told.sort_by("shard")["common"], np.uint8)[page.at]
    cells, owners, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for own, keys, full, share in page.rings:
        rank = np.full(keys.shape, _EMPTY, np.uint64)
        rank[full] = common[done : done + np.count_nonzero(full)]
        done += np.count_nonzero(full)
        chosen = np.argpartition(rank << np.uint64(56) | keys >> np.uint64(8), share - 1, axis=1)[:, :share]
        shared = np.take_along_axis(rank, chosen, axis=1) > 0
        cells.append(np.take_along_axis(keys, chosen, axis=1)[shared])
        owners.append(np.repeat(page.distinct[own], np.count_nonzero(shared, axis=1)))
    cells, owners = np.concatenate(cells), np.concatenate(owners)
    order = np.lexsort((page.ids[owners], cells))
    cells, owners = cells[order], owners[order]
    begins = runs(cells)
    leads = np.zeros(len(cells), bool)
    leads[begins] = True
    least = np.repeat(page.ids[owners[begins]], np.diff(np.append(begins, len(cells))))
    near = np.unique(np.stack([owners[~leads], least[~leads]]), axis=1)
    order = np.argsort(owners[leads], kind="stable")
    return pa.table({
        "doc_id": table["doc_id"],
        "n_shingles": pa.array(page.sizes, pa.int64()),
        "first": pa.array(page.first, pa.int64(), mask=page.ids == NO_ID),
        "cells": _lists(cells[leads][order].view(np.int64), owners[leads][order], len(page.ids)),
        "near": _lists(near[1], near[0], len(page.ids)),
    })


def _sent(table: pa.Table, regions: pa.Table, bins: int, block: int) -> pa.Table:
    """Texts of a page's documents that lie in regions, once for each pair of blocks that joins them.

    A text takes less room than the hashes of its n-grams.
    """
    where = dict(zip(regions["node"].to_pylist(), zip(regions["component"].to_pylist(), regions["size"].to_pylist(), strict=True), strict=True))
    table = table.filter(pa.array([x in where for x in table["doc_id"].to_pylist()], pa.bool_()))
    rows = []
    for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True):
        region, size = where[doc]
        blocks = -(-size // block)
        own = int(mix(np.array([doc], np.int64).view(np.uint64))[0]) % blocks
        for other in range(blocks):
            pair = min(own, other) * blocks + max(own, other)
            if other != own or blocks == 1 or own == 0:
                rows.append((hash((region, pair)) % bins, region, pair, doc, text))
    names = ("bin", "region", "pair", "doc_id", "text")
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds, strict=True))})


def _join(table: pa.Table, n: int, percent: int) -> pa.Table:
    """Links that hold the components of each region in the table together."""
    region, pair, docs = (table[x].to_numpy() for x in ("region", "pair", "doc_id"))
    grams, offsets = ngram_sets(table["text"], n)
    order = np.lexsort((docs, pair, region))
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(region[order]) != 0) | (np.diff(pair[order]) != 0)]))
    links = []
    for a, b in zip(begins, np.append(begins[1:], len(order)), strict=True):
        rows = order[a:b]
        sets = [grams[offsets[k] : offsets[k + 1]] for k in rows]
        found = Region(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]), percent)
        found.join(np.arange(len(rows)))
        held = found.root != np.arange(len(rows))
        links.append(np.stack([docs[rows][held], docs[rows][found.root[held]]]))
    links = np.concatenate(links, axis=1)
    return pa.table({"a": links[0], "b": links[1]})


def similar_documents(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = 4096
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked if their distinct n-grams of words have a Jaccard
    similarity of at least ``percent`` hundredths; component_id is the smallest
    id reachable by links. Texts that are null or have no words have no n-grams
    and no links. A row without an id has no links and no component. Rows with
    one id count as one document in links. Other columns are not read.

    A region of more than ``block`` documents is cut into blocks of about that
    size, and each pair of blocks is joined by a task of its own.
    """
    if not 0 < percent <= 100 or n < 1:
        raise ValueError("percent must be from 1 to 100 and n at least 1")
    shards = shard_count(docs)
    pages = in_pages(docs, id_col, text_col)
    grouped = pages.groupBy("page")
    asked = grouped.applyInArrow(_of_table(_ask, n=n, percent=percent, shards=shards), "page int, shard int, keys binary, counts binary")
    told = asked.groupBy("shard").applyInArrow(_of_table(_count), "page int, shard int, common binary")

    def place(table: pa.Table, told: pa.Table) -> pa.Table:
        return _placed(table, told, n, percent)

    placed = grouped.cogroup(told.groupBy("page")).applyInArrow(
        place, "doc_id long, n_shingles long, first long, cells array<bigint>, near array<bigint>"
    ).checkpoint()
    # a cell has one row a page at most
    cells = placed.select(F.col("doc_id").alias("a"), F.explode("cells").alias("cell"))
    cells = cells.select("a", F.min("a").over(Window.partitionBy("cell")).alias("b")).where("a != b").distinct()
    met = cells.union(placed.select("doc_id", F.explode("near")))
    regions = connected_components(met)
    regions = regions.join(regions.groupBy("component").agg(F.count("*").alias("size")), "component")
    regions = regions.select(page_of(F.col("node"), page_count(docs)).alias("page"), "node", "component", "size")

    def sent(table: pa.Table, told: pa.Table) -> pa.Table:
        return _sent(table, told, 4 * shards, block)

    sets = grouped.cogroup(regions.groupBy("page")).applyInArrow(sent, "bin int, region long, pair long, doc_id long, text string")
    links = sets.groupBy("bin").applyInArrow(_of_table(_join, n=n, percent=percent), "a long, b long")
    components = connected_components(links)
    return placed.join(components, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def _of_table(f, **fixed):
    """``f`` with its other arguments fixed, as a function of the table alone."""
    g = partial(f, **fixed)
    return lambda table: g(table)


def documents_with_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more of their 3-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
