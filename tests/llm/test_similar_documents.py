from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from shelfstar.operators.components import connected_components
from shelfstar.llm.similar_documents import parts_of, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))}


def by_hand(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 4096), (5, 80, 4096), (2, 60, 40), (1, 100, 4096)])
def test_same_as_by_hand(spark, n, percent, block):
    rng = random.Random(n)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One"), (6, "one two"), (7, "ONE\ttwo"), (8, "é Ü x"), (9, "é ü x")]
    bases = [[f"w{rng.randint(0, 300)}" for _ in range(rng.choice([4, 12, 60, 150]))] for _ in range(12)]
    for i in range(10, 260):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = f"w{rng.randint(0, 300)}"
        rows.append((i, " ".join(words[: rng.choice([len(words), len(words) - 1])])))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent, block=block).collect()}
    assert got == by_hand(rows, n, percent)


def test_empty_table_and_missing_id(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(None, 1, None), (1, 1, 1)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
    assert len(rows) == 70


def test_parts_are_added_up_without_sorting_the_ngrams():
    sets = np.sort(np.random.default_rng(1).integers(0, 1 << 63, (1000, 400)).astype(np.uint64), axis=1).ravel()
    offsets = np.arange(0, len(sets) + 1, 400)
    tracemalloc.start()
    parts_of(sets, offsets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75 * len(sets)
