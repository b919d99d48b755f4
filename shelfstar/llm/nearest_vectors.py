"""Nearest vectors by inner product, with a vantage-point tree for each shard.

Vectors get one more component that brings all of a shard to the same length;
the largest inner product is then the smallest Euclidean distance, and the
triangle inequality prunes. A branch is skipped if it must lie farther away
than the k-th best so far divided by ``relax``: one is exact, larger values
skip more. Queries go down a tree together, so each step is one array
operation over the queries that reach a node.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LEAF = 256


class VantageTree:
    """Tree over the rows of an array, with the search state of a batch of queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids = vectors[order], ids[order]
        squares = np.einsum("nd,nd->n", self.vectors, self.vectors)
        self.radius2 = squares.max(initial=0.0)
        self.lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.radius2 - squares, 0))])
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        vantage = self.lifted[rows[len(rows) // 2]]
        away = np.sqrt(((self.lifted[rows] - vantage) ** 2).sum(axis=1))
        border = float(np.median(away))
        inside = away <= border
        if inside.all():  # so many copies of the vantage point that no border parts them
            return rows
        return vantage, border, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best, best first, without its own id; missing ones score -inf."""
        self.queries, self.query_ids, self.relax = queries, query_ids, relax
        self.lengths2 = np.einsum("nd,nd->n", queries, queries)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(self.ids):
            self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            for at in range(0, len(node), _LEAF):
                self._scan(node[at : at + _LEAF], who)
            return
        vantage, border, inside, outside = node
        flat = self.queries[who] @ vantage[:-1]
        away = np.sqrt(np.maximum(self.lengths2[who] + vantage @ vantage - 2 * flat, 0))
        near = away <= border
        self._visit(inside, who[near])
        self._visit(outside, who[~near])
        reach = np.sqrt(np.maximum(self.lengths2[who] + self.radius2 - 2 * self.scores[who, -1], 0))
        open_ = np.abs(away - border) <= reach / self.relax + 1e-6
        self._visit(outside, who[near & open_])
        self._visit(inside, who[~near & open_])

    def _scan(self, rows: np.ndarray, who: np.ndarray) -> None:
        # einsum adds up each product in the same order, so equal vectors get equal scores
        scores = np.einsum("qd,nd->qn", self.queries[who], self.vectors[rows])
        scores[self.query_ids[who][:, None] == self.ids[rows][None, :]] = -np.inf
        better = (scores >= self.scores[who, -1:]).any(axis=1)
        who, scores = who[better], scores[better]
        scores = np.concatenate([self.scores[who], scores], axis=1)
        ids = np.concatenate([self.found[who], np.broadcast_to(self.ids[rows], (len(who), len(rows)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(ids, best, axis=1)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
    query_rows: int = 16384,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k nearest vectors by inner product, nearest first.

    ``queries`` has the columns of ``vectors``; a query's own id is no answer,
    and ties go to the smaller id. Vectors that are null, zero or hold a null,
    infinite or undefined component take no part, nor do rows without an id.
    All must have one length. Every vector is indexed; shards and blocks of
    queries keep their sizes as tables grow, and each meets each once.
    """
    if relax < 1:
        raise ValueError("relax must be at least 1")

    def usable(rows: DataFrame) -> DataFrame:
        parts = F.col("vector")
        odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & parts.isNotNull() & ~odd & F.exists(parts, lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = vectors.select(dealt(shards).alias("shard"), every(blocks).alias("block"), "id", "vector")
    right = queries.select(every(shards).alias("shard"), dealt(blocks).alias("block"), "id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return flat.reshape(len(ids), -1) if len(ids) else np.zeros((0, 0)), ids

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        (data, ids), (points, point_ids) = matrix(own), matrix(asked)
        if not len(ids) or not len(point_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        scores, found = VantageTree(data, ids).search(points, point_ids, k, relax)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(point_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})

    keys = ("shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
