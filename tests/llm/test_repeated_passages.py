from __future__ import annotations

import random
import re

import pytest

from shelfstar.llm.repeated_passages import remove_repeated_passages, window_lengths

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    first, out = {}, {}
    words = {i: WORD.findall(t or "") for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("window", [1, 5, 13, 20])
def test_same_as_by_hand(spark, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(40)] for _ in range(4)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "é ü " * 30), (6, "é ü " * 30 + "end")]
    for i in range(7, 60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 60))]
        if i % 2:
            words[len(words) // 2 : len(words) // 2] = rng.choice(passages)[rng.randint(0, 9) :]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, page string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, window).collect()}
    assert got == by_hand(rows, window)


def test_layout_keeps_white_space(spark):
    text = "one two\nthree  four five six"
    docs = spark.createDataFrame([(1, text), (2, "a\n b " + text + "\nend é"), (None, text)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs, 5, layout=True).collect()}
    assert got == {1: text, 2: "a\n b end é", None: ""}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []


def test_lengths_double():
    assert window_lengths(13) == [7, 13] and window_lengths(50) == [7, 13, 25, 50] and window_lengths(3) == [3]
