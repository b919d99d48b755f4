"""Toxicity by a chain of linear classifiers over the words of a text.

Categories are predicted one after the other, and each classifier also sees the
probabilities of the categories before it. For training these come from models
that haven't seen the document, so later classifiers learn how far to trust
them. Models are fitted on a bounded sample of labelled documents and applied
to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.words import hash_spans, mix, split_words

_BITS = 20
_BEGINNINGS = (4, 5)


@dataclass
class Link:
    """A category's classifier."""

    name: str
    words: np.ndarray  # word codes it looks for, ascending
    weights: np.ndarray  # one for each, then for the categories before, then the constant; none if nothing was labelled
    limit: float  # probability from which the category is assigned


def word_codes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of each text's words and word beginnings, ascending, and the offsets of the texts.

    Beginnings of four and five bytes stand for words that occur in many forms.
    """
    words = split_words(column, fold=True, marks=False)
    text, hashes = [words.text_of()], [words.hashes]
    for n in _BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > n)
        text.append(text[0][long])
        hashes.append(mix(hash_spans(words.data, words.starts[long], words.starts[long] + n, fold=True) + np.uint64(n)))
    pairs = np.unique((np.concatenate(text).astype(np.int64) << _BITS) | (np.concatenate(hashes) >> np.uint64(64 - _BITS)).astype(np.int64))
    return (pairs & ((1 << _BITS) - 1)).astype(np.int32), np.searchsorted(pairs >> _BITS, np.arange(len(words.first)))


def _features(codes: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which texts hold which words."""
    out = np.zeros((len(offsets) - 1, len(words)), np.float32)
    if len(words):
        at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
        hit = words[at] == codes
        out[np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[hit], at[hit]] = 1
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights = np.zeros(x.shape[1])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-3))
    for _ in range(12):
        p = _logistic(x @ weights)
        slope = x.T @ (y - p) - ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def telling_words(codes: np.ndarray, offsets: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The n words whose share of texts differs most between the classes, in standard errors."""
    text = np.repeat(np.arange(len(y)), np.diff(offsets))
    inside = np.bincount(codes, y[text], minlength=1 << _BITS)
    total = np.bincount(codes, minlength=1 << _BITS)
    share = y.mean()
    score = np.abs(inside - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    score[total < 5] = 0
    best = np.argsort(-score, kind="stable")[:n]
    return np.sort(best[score[best] > 3]).astype(np.int32)


def fit_chain(codes: np.ndarray, offsets: np.ndarray, labels: dict[str, np.ndarray], n_words: int = 256, folds: int = 4) -> list[Link]:
    """A classifier for each category in order; later ones are trained on out-of-fold probabilities of earlier ones."""
    fold = np.arange(len(offsets) - 1) % folds
    before = np.zeros((len(fold), 0), np.float32)
    chain = []
    for name, y in labels.items():
        words = telling_words(codes, offsets, y, n_words)
        x = np.column_stack([_features(codes, offsets, words), before])
        held_out = np.zeros(len(y))
        for k in range(folds):
            test = fold == k
            held_out[test] = _logistic(np.column_stack([x[test], np.ones(test.sum())]) @ fit(x[~test], y[~test]))
        limits = np.linspace(0.05, 0.95, 91)
        f1 = [2 * (y * (held_out >= t)).sum() / max((held_out >= t).sum() + y.sum(), 1) for t in limits]
        best = np.flatnonzero(np.isclose(f1, max(f1)))
        chain.append(Link(name, words, fit(x, y), float(limits[best[len(best) // 2]])))
        before = np.column_stack([before, held_out.astype(np.float32)])
    return chain


def apply_chain(docs: DataFrame, chain: list[Link], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, p_<category>, <category>) of every document: a probability and a decision for each category.

    A null text is an empty one and gets the chance of a text without telling words.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = word_codes(batch["text"])
            before = np.zeros((batch.num_rows, 0))
            columns, names = [batch["doc_id"]], ["doc_id"]
            for link in chain:
                names += [f"p_{link.name}", link.name]
                if not len(link.weights):
                    columns += [pa.nulls(batch.num_rows, pa.float64()), pa.nulls(batch.num_rows, pa.bool_())]
                    continue
                x = np.column_stack([_features(codes, offsets, link.words), before, np.ones(batch.num_rows)])
                p = _logistic(x @ link.weights)
                before = np.column_stack([before, p])
                columns += [pa.array(p), pa.array(p >= link.limit)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(["doc_id long", *(f"`p_{x.name}` double, `{x.name}` boolean" for x in chain)])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(predict, schema)


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = 20_000) -> list[Link]:
    """Fit a chain on (doc_id, text) and labels (doc_id and a 0/1 column for each category, in order).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their ids. Labels that are null or without a document are left out. A chain
    without any labelled document judges nothing: its columns are null.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), *categories).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")  # max_labelled rows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = word_codes(batch["text"])
            packed = pa.array([codes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], packed, *(batch[x] for x in categories)], ["doc_id", "codes", *categories])

    schema = ", ".join(["doc_id long, codes binary", *(f"`{x}` {dict(texts.dtypes)[x]}" for x in categories)])
    rows = sorted(texts.select("doc_id", "text", *categories).mapInArrow(read, schema).collect())
    if not rows:
        return [Link(x, np.zeros(0, np.int32), np.zeros(0), 1.0) for x in categories]
    codes = [np.frombuffer(r["codes"], np.int32) for r in rows]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in codes])])
    return fit_chain(np.concatenate(codes), offsets, {x: np.array([float(r[x]) for r in rows]) for x in categories})


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance and verdict for every document of being junk, and then of being toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("junk", 1 - F.col("quality"))
    return apply_chain(docs, train_chain(docs, labels, ["junk", "toxic"]))
