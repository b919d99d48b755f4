"""Phrases: words that stand side by side far more often than chance.

Only phrases made of frequent phrases can be frequent. A sample of the
documents proposes phrases; one pass over all documents then counts these and
their border, the phrases that are not proposed though all their parts are.
If the border holds frequent phrases, the sample missed something, and another
pass counts every phrase around these that is made of frequent pairs, which
closes the search. All counts are exact, whatever the sample holds.

Phrases are counted by 64-bit keys; a last pass looks up the words of the
frequent ones. Tasks test which phrases to build on in a Bloom filter of
limited size, whose false positives cost needless counts and change no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfstar.llm.pages import is_in, runs
from shelfstar.llm.words import gather_spans, hash_spans, hash_windows, mix, strings, text_buffer, text_slices

_BLANK, _END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = _END
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_COUNTS = "key long, size int, n long"
_PAGE_BITS = 1 << 16
_PROBES = 3


@dataclass
class Pieces:
    """Words of a batch of texts and how many words follow each within its piece."""

    text: np.ndarray  # all words in lower case, a space after each
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray  # differ by language too
    room: np.ndarray  # words from this one to the end of its piece
    row: np.ndarray  # text of each word

    def keys(self, size: int) -> np.ndarray:
        """Key of the phrase of ``size`` words that begins at each word, as far as there is one."""
        return self.hashes if size == 1 else hash_windows(self.hashes, size)


def split_pieces(batch: pa.RecordBatch) -> Pieces:
    """Words of (lang, text), which end at blanks, and pieces, which end at marks, line breaks and the text's end."""
    large = pa.large_string()
    texts = pc.binary_join_element_wise(batch["text"].cast(large).fill_null(""), pa.scalar("", large), pa.scalar("\n", large))
    data, offsets = text_buffer(texts)
    data = _FOLD[data]
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    row = np.searchsorted(offsets, starts, "right") - 1
    langs = batch["lang"].cast(pa.large_string()).dictionary_encode()
    names, at = text_buffer(langs.dictionary)
    salt = hash_spans(names, at[:-1], at[1:])[langs.indices.to_numpy()] if len(batch) else np.zeros(0, np.uint64)
    piece = np.searchsorted(np.flatnonzero(kind == _END), starts)
    begins = runs(piece)
    until = np.append(begins[1:], len(starts)).astype(np.int64)
    room = np.repeat(until, np.diff(np.append(begins, len(starts)))) - np.arange(len(starts))
    lengths = ends - starts + 1
    text = gather_spans(data, starts, lengths)
    after = np.cumsum(lengths)
    text[after - 1] = 32
    return Pieces(text, after - lengths, after - 1, mix(hash_spans(data, starts, ends) + np.uint64(3) * salt[row]), room, row)


class PhraseFilter:
    """Bloom filter of phrases; ``bits`` is a power of two."""

    def __init__(self, bits: int):
        self.data = np.zeros(bits // 8, np.uint8)

    @staticmethod
    def places(hashes: np.ndarray, bits: int) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return np.stack([(hashes + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(_PROBES)]).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in self.places(hashes, 8 * len(self.data)):
            found &= (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found

    def plus(self, phrases: DataFrame) -> PhraseFilter:
        """A filter that also has the column ``key`` of phrases. The driver gets its set pages, never keys."""
        bits = 8 * len(self.data)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.unique(self.places(batch["key"].to_numpy().view(np.uint64), bits))
                yield pa.RecordBatch.from_arrays([pa.array(at // _PAGE_BITS), pa.array(at % _PAGE_BITS)], ["page", "bit"])

        def page(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            marked = np.zeros(_PAGE_BITS, bool)
            marked[rows["bit"].to_numpy()] = True
            return pa.table({"page": [key[0].as_py()], "data": pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())})

        rows = phrases.select("key").mapInArrow(places, "page long, bit long").distinct()
        out = PhraseFilter(bits)
        out.data[:] = self.data
        for found in rows.groupBy("page").applyInArrow(page, "page long, data binary").toLocalIterator():
            begin = found["page"] * _PAGE_BITS // 8
            out.data[begin : begin + _PAGE_BITS // 8] |= np.frombuffer(found["data"], np.uint8)
        return out


def _at(where: np.ndarray, words: Pieces, size: int, *filters: PhraseFilter) -> list[np.ndarray]:
    """For each filter, which phrases of ``size`` words it has among those that begin at the marked words."""
    at = np.flatnonzero(where)
    keys = words.keys(size)[at] if len(at) else np.zeros(0, np.uint64)
    out = [np.zeros(len(where), bool) for _ in filters]
    for found, known in zip(out, filters, strict=True):
        found[at] = known.has(keys)
    return out


def _after(where: np.ndarray, words: int = 1) -> np.ndarray:
    """What is marked so many words later."""
    return np.concatenate([where[words:], np.zeros(min(words, len(where)), bool)])


def _border(words: Pieces, known: PhraseFilter, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where phrases of 2, 3 ... ``size`` words begin whose two parts, one word shorter, are known."""
    [shorter] = _at(words.room > 0, words, 1, known)
    for k in range(2, size + 1):
        both = shorter & _after(shorter) & (words.room >= k)
        yield k, both
        if k < size:
            [shorter] = _at(both, words, k, known)


def _around(words: Pieces, known: PhraseFilter, missed_by: PhraseFilter, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where longer phrases begin that are made of known pairs and hold a known phrase that the other filter lacks."""
    pairs, old = _at(words.room >= 2, words, 2, known, missed_by)
    chain, missed = pairs, pairs & ~old
    for k in range(3, size + 1):
        chain = chain & _after(pairs, k - 2) & (words.room >= k)
        missed = (missed | _after(missed)) & chain
        yield k, missed
        if k < size:
            new, old = _at(chain, words, k, known, missed_by)
            missed = missed | (new & ~old)


def _counted(words: Pieces, at: np.ndarray, size: int) -> list[pa.Array]:
    """Key, size and number of each phrase of ``size`` words that begins at one of the words ``at``."""
    keys, n = np.unique(words.keys(size)[at], return_counts=True) if len(at) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int32)), pa.array(n)]


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, key, size, n) of all single words of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_pieces(batch)
            _, first = np.unique(words.hashes, return_index=True)
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(words.row[first])), *_counted(words, np.arange(len(words.starts)), 1)], ["lang", "key", "size", "n"])

    return texts.mapInArrow(count, "lang string, " + _COUNTS).groupBy("lang", "key", "size").agg(F.sum("n").alias("n"))


def expand(texts: DataFrame, known: PhraseFilter, min_count: float, size: int) -> tuple[DataFrame, PhraseFilter]:
    """Phrases (key, size, n) of 2 to ``size`` words counted ``min_count`` times or more, and the filter with them.

    ``known`` has all frequent words and any longer phrases. The first pass
    counts all phrases made of known ones, and so every pair of frequent words.
    If frequent ones are new to the filter, what they make possible is counted
    too: a frequent phrase not counted before is made of frequent pairs and
    holds a new one.
    """

    def counts(begins: Callable[[Pieces], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                words = split_pieces(batch)
                for k, where in begins(words):
                    yield pa.RecordBatch.from_arrays(_counted(words, np.flatnonzero(where), k), ["key", "size", "n"])

        rows = texts.mapInArrow(count, _COUNTS).groupBy("key", "size").agg(F.sum("n").alias("n"))
        return rows.where(F.col("n") >= min_count).checkpoint()

    share = texts.sparkSession.sparkContext.broadcast
    old = share(known)
    found = counts(lambda words: _border(words, old.value, size))
    grown = known.plus(found.where(F.col("size") < size))
    if np.array_equal(grown.data, known.data):
        return found, grown
    new = share(grown)
    more = counts(lambda words: _around(words, new.value, old.value, size))
    # a false positive of the filter can have had a phrase counted before
    found = found.union(more).groupBy("key", "size").agg(F.max("n").alias("n"))
    return found, grown.plus(more.where(F.col("size") < size))


def name_phrases(texts: DataFrame, counts: DataFrame, known: PhraseFilter, size: int) -> DataFrame:
    """(lang, phrase, size, n) of counted phrases; ``known`` has all of them but the longest.

    A frequent phrase stands in many places, and one is enough to read it from:
    at first each place has a chance of one in 32. A second pass looks
    everywhere for the phrases left over.
    """
    share = texts.sparkSession.sparkContext.broadcast
    known = share(known)

    def names(wanted: PhraseFilter, chance: int) -> DataFrame:
        wanted = share(wanted)

        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            named = np.zeros(0, np.uint64)  # a task names a phrase once
            for batch in text_slices(batches):
                words = split_pieces(batch)
                turn = np.bitwise_xor.reduce(words.hashes)
                for k, where in [(1, words.room > 0), *_border(words, known.value, size)]:
                    [found] = _at(where, words, k, wanted.value)
                    at = np.flatnonzero(found)
                    keys = words.keys(k)[at] if len(at) else np.zeros(0, np.uint64)
                    keys, first = np.unique(keys, return_index=True)
                    new = ((keys ^ turn) % np.uint64(chance) == 0) & ~is_in(keys, named)
                    at, keys = at[first[new]], keys[new]
                    named = np.sort(np.concatenate([named, keys]))
                    starts, ends = words.starts[at], words.ends[at + k - 1]
                    phrases = strings(gather_spans(words.text, starts, ends - starts), ends - starts)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["lang"].take(pa.array(words.row[at])), phrases], ["key", "lang", "phrase"])

        found = texts.mapInArrow(name, "key long, lang string, phrase string").groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("name"))
        return found.join(counts, "key").checkpoint()

    nothing = PhraseFilter(8 * len(known.value.data))
    some = names(nothing.plus(counts), 32)
    rest = names(nothing.plus(counts.join(some, "key", "left_anti")), 1).join(some, "key", "left_anti")
    return some.unionByName(rest).select("name.lang", "name.phrase", "size", "n")


def frequent_phrases(
    docs: DataFrame, min_count: int = 100, size: int = 5, sample: float = 0.1, filter_bits: int = 1 << 30, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, phrase, size, n) of all phrases of 1 to ``size`` words that occur ``min_count`` times, and (lang, n_words).

    Every occurrence in every document counts, overlapping ones too; ``sample``
    is the share of documents that propose phrases. The filter takes up to
    ``filter_bits`` / 8 bytes. A null language is ``und``; null texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    some = texts.where(F.pmod("draw", F.lit(1 << 20)) < int(sample * (1 << 20))).drop("draw")
    texts = texts.drop("draw")
    every = count_words(texts).checkpoint()
    words = every.where(F.col("n") >= min_count)
    bits = 1 << 20
    while bits < min(64 * words.count(), filter_bits):
        bits *= 2
    known = PhraseFilter(bits).plus(words)
    _, proposed = expand(some, known, max(2, min_count * sample / 2), size)
    phrases, known = expand(texts, proposed, min_count, size)
    named = name_phrases(texts, words.select("key", "size", "n").union(phrases), known, size)
    return named, every.groupBy("lang").agg(F.sum("n").alias("n_words"))


def collocations(counts: DataFrame, totals: DataFrame, covered: int = 100) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases among ``counts``.

    A phrase is cut where its parts explain it best: ``score`` is a thousand
    times its count ``a`` over what the counts ``l`` and ``r`` of the parts let
    expect among ``n`` words, rounded down, at the cut with the lowest score
    (the first of equal ones). Phrases inside a longer one that has at least
    ``covered`` percent of their occurrences are left out.
    """
    phrases = counts.where("size > 1")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)")).withColumnRenamed("n", "a")
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.withColumns({"above": wide("a") * 1000 * wide("n_words"), "below": wide("l") * wide("r")})
    best = cuts.groupBy("lang", "phrase", "a", F.col("n_words").alias("n")).agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").withColumn("parts", F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, locate(' ', phrase) + 1)")))
    longer = longer.select("lang", F.explode("parts").alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    whole = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True)))
    return whole.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur a hundred times."""
    found = collocations(*frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where("rank <= 2000")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
