from __future__ import annotations

import collections
import random

from shelfstar.llm.packing import best_fit, pack, packed_documents, with_lengths


def test_takes_the_tightest_compatible_bin():
    items = [(60, 0, -1), (50, 1, 0), (40, 2, 0), (40, 0, -1), (10, 3, 0)]
    # 40 fits the first bin exactly; the next 40 goes to the second; 10 has a copy in both others
    assert best_fit(items, 100, 2) == [(0, 0), (1, 0), (0, 60), (1, 50), (2, 0)]


def test_every_word_has_one_place(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice([None, 0, 3, 90, 250, 1000]), rng.choice([None, 1, 2, i])) for i in range(600)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, length long, copies long, bin string")
    got = pack(docs, capacity=300, per_source=2, group_docs=200).collect()
    by_doc, by_bin = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append((r.start, r.length))
        by_bin[r.bin].append(r)
    facts = {r[0]: r for r in rows}
    assert by_doc.keys() == facts.keys()
    for i, parts in by_doc.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == (facts[i][2] or 0)
    for held in by_bin.values():
        held.sort(key=lambda r: r.position)
        at = 0
        for r in held:
            assert r.bin_offset == at
            at += r.length
        assert at <= 300
        assert max(collections.Counter(facts[r.doc_id][1] for r in held).values()) <= 2
        copies = [facts[r.doc_id][3] for r in held if facts[r.doc_id][3] is not None]
        assert len(copies) == len(set(copies))


def test_lengths_and_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "A\nb", None), (3, "b a", "s"), (4, None, "s")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in with_lengths(docs).collect()}
    assert [got[i].length for i in range(1, 5)] == [2, 2, 2, 0]
    assert got[1].copies == got[2].copies != got[3].copies and got[4].copies is None
    assert pack(with_lengths(docs.limit(0))).collect() == []


def test_near_copies_lie_apart(spark, tmp_path):
    words = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join([*words, f"end{i}"]), f"s{i}") for i in range(6)] + [(9, "", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    places = packed_documents(spark, str(tmp_path)).collect()
    assert len(places) == 7 and len({r.bin for r in places if r.doc_id < 6}) == 6
