from __future__ import annotations

import collections
import random

import pytest

from shelfstar.llm.repeated_lines import keep_lines, lines_to_keep


def by_hand(rows, min_docs, keep_first):
    fold = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s.strip(" \t\n\v\f\r"))
    lines = {i: (t or "").split("\n") for i, t in rows}
    holders = collections.Counter(k for ls in lines.values() for k in {fold(x) for x in ls})
    out, seen = {}, set()
    for i in sorted(lines):
        kept = []
        for line in lines[i]:
            key = fold(line)
            if not key or holders[key] < min_docs or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        out[i] = (len(lines[i]), len(lines[i]) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize(("min_docs", "keep_first"), [(10, False), (2, True), (30, True)])
def test_same_as_by_hand(spark, min_docs, keep_first):
    rng = random.Random(min_docs)
    pool = ["", " ", "Menu", " MENU\t", "menu", "é", "É", "Home page", *[f"line {i}" for i in range(40)]]
    rows = [(1, None), (2, ""), (3, "\n"), (4, "menu\nmenu\n")]
    rows += [(i, "\n".join([rng.choice(pool) for _ in range(rng.randint(0, 12))] + ["menu"] * (i % 3))) for i in range(5, 200)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int")
    got = keep_lines(docs, lines_to_keep(docs, min_docs, keep_first=keep_first)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == by_hand(rows, min_docs, keep_first)


def test_empty_table_and_missing_id(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert keep_lines(docs, lines_to_keep(docs)).collect() == []
    docs = spark.createDataFrame([(None, "a\na"), (1, "a")], "doc_id long, text string")
    got = keep_lines(docs, lines_to_keep(docs, 1)).collect()
    assert {(r.doc_id, r.n_dropped, r.text) for r in got} == {(None, 0, "a\na"), (1, 1, "")}
