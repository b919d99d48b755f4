from __future__ import annotations

import random

import numpy as np

from shelfstar.llm.toxicity import apply_chain, train_chain


def test_held_out_accuracy(spark):
    # invented words stand for insults and threats; threats occur mostly with insults
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 5))) for _ in range(rng.randint(20, 60))]
        insult = int(rng.random() < 0.3)
        threat = int(rng.random() < (0.5 if insult else 0.02))
        for kind, word in ((insult, "Blarg"), (threat, "zonk" + rng.choice(["ed", "ing", "er"]))):
            if kind:
                words.insert(rng.randrange(len(words)), word + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), insult, threat))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows if r[0] % 3] + [(1, None, 1), (10**6, 1, 1)], "doc_id long, insult int, threat int")
    chain = train_chain(docs, labels, ["insult", "threat"])
    assert [x.name for x in chain] == ["insult", "threat"]
    assert len(chain[1].weights) == len(chain[1].words) + 2  # the insult's probability, and the constant
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "blarg")], "doc_id long, text string")
    got = {r.doc_id: r for r in apply_chain(docs.union(odd), chain).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([got[i].insult == bool(x) for i, _, x, _ in held_out]) > 0.98
    assert np.mean([got[i].threat == bool(x) for i, _, _, x in held_out]) > 0.97
    assert not got[-1].insult and got[-1].p_insult == got[-2].p_insult and got[None].insult


def test_without_labels_nothing_is_judged(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, 1), (9, 1, 1)], "doc_id long, junk int, toxic int")
    chain = train_chain(docs, labels, ["junk", "toxic"])
    assert {tuple(r) for r in apply_chain(docs, chain).collect()} == {(1, None, None, None, None), (2, None, None, None, None)}
    assert apply_chain(docs.limit(0), chain).collect() == []
