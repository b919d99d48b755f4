from __future__ import annotations

import random

from shelfstar.llm.fingerprints import compare_versions, differences, digests


def test_peeling_finds_every_difference(spark):
    rng = random.Random(3)
    rows = [(0, [], []), (1, [5], []), (2, [], [7])]
    for i in range(3, 150):
        pool = [rng.getrandbits(63) for _ in range(rng.choice([4, 30, 200]))]
        rows.append((i, [x for x in pool if rng.random() < 0.7], [x for x in pool if rng.random() < 0.7]))
    pairs = spark.createDataFrame(rows, "pair long, one array<long>, other array<long>")
    found = differences(pairs).collect()
    assert {r.pair: r.differing or 0 for r in found} == {i: len(set(a) ^ set(b)) for i, a, b in rows}
    assert {r.pair: {(o.h, o.n) for o in r.out} for r in found} == {i: {(x, 1) for x in set(a) - set(b)} | {(x, -1) for x in set(b) - set(a)} for i, a, b in rows}


def test_equal_texts_have_equal_fingerprints(spark):
    rng = random.Random(6)
    texts = [None, "", "one line", *["\n".join(f"line {rng.random()}" for _ in range(n)) for n in (3, 9, 17, 40, 200)]]
    rows = [(i * 100 + k, a, b, rng.choice(texts), k) for i, a in enumerate(texts) for k, b in enumerate(texts)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, fingerprint int")
    prints = {}
    for r in compare_versions(versions).collect():
        prints.setdefault(texts[r.doc_id // 100] or "", set()).add(r.fingerprint)
        prints.setdefault(texts[r.doc_id % 100] or "", set()).add(r.edited_fingerprint)
    assert [len(p) for p in prints.values()] == [1] * (len(texts) - 1)
    assert len(set().union(*prints.values())) == len(texts) - 1


def test_fingerprints_alone_give_back_what_an_edit_changed(spark):
    rng = random.Random(4)
    texts = ["\n".join(f"line {rng.random()}" for _ in range(n)) for n in (1, 30, 31, 300, 290, 2)]
    halves = [(t, t[: len(t) - len(t) // 2] + texts[(i + 1) % len(texts)][: len(t) // 2]) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in compare_versions(spark.createDataFrame([(i, *h, None) for i, h in enumerate(halves)], "doc_id long, text string, edited string, other string")).collect()}
    for i, (text, edited) in enumerate(halves):
        sets = []
        for t in (text, edited):
            row = spark.createDataFrame([(t,)], "text string").select(digests("text").alias("d")).first()
            sets.append(set(row.d))
        assert (set(got[i].removed), set(got[i].added)) == (sets[0] - sets[1], sets[1] - sets[0])
        assert len(got[i].removed) + len(got[i].added) == len(sets[0] ^ sets[1])
        tables = []
        for table, held in ((got[i].fingerprint, sets[0]), (got[i].edited_fingerprint, sets[1])):
            strata, *cells = table.split("-")
            assert int(strata) / 2 < max(len(held) / 8, 1) <= int(strata)
            tables.append((int(strata), [[int(x, 16 if k > 2 else 10) for k, x in enumerate(c.split(":"))] for c in cells]))
        common, left = min(tables)[0], {}
        for sign, (_, cells) in zip((1, -1), tables, strict=True):
            for stratum, cell, n, digest, _ in cells:  # a larger table folds down to the smaller one
                of = left.setdefault((stratum % common, cell), [0, 0])
                of[0] += sign * n
                of[1] ^= digest
        single = {digest for n, digest in left.values() if abs(n) == 1}
        assert len(single & {x % 2**64 for x in sets[0] ^ sets[1]}) > 0.8 * len(sets[0] ^ sets[1])
