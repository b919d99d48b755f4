from __future__ import annotations

import numpy as np
import pytest

from shelfstar.llm.nearest_vectors import nearest_vectors


def rows_of(n, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 6)) * rng.uniform(0.5, 2, size=(n, 1))
    vectors[n // 2 : n // 2 + n // 3] = vectors[0]  # a third are the same vector
    return vectors


@pytest.mark.parametrize(("relax", "least"), [(1.0, 1.0), (1.3, 0.9)])
def test_recall(spark, relax, least):
    data = rows_of(1500, 3)
    odd = [(5000, None), (5001, [0.0] * 6), (5002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5003, [float("nan")] * 6), (None, [9.0] * 6)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, df.where("vec_id % 100 = 0"), 20, relax, shard_rows=600, query_rows=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(data[r.query_id] @ data[r.vec_id])
    assert len(found) == 15
    hits = 0
    for q, ids in found.items():
        scores = np.round((data * data[q]).sum(axis=1), 12)
        best = [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != q][:20]
        assert len(ids) == 20
        hits += len(set(best) & set(ids)) if relax > 1 else 20 * (best == ids)
    assert hits >= least * 300


def test_few_rows(spark):
    df = spark.createDataFrame([(20, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    got = nearest_vectors(df, df.where("vec_id = 20")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 2.0), (2, 2, 2.0)]
    assert nearest_vectors(df.limit(0), df.limit(0)).collect() == []
