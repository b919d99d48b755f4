from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfstar.llm.phrases import collocations, frequent_phrases


def by_hand(rows, min_count, longest=5):
    """{(lang, phrase): (a, l, r, n, score)} by the plain definition."""
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    out = {}
    for (lang, *words), a in frequent.items():
        inside = any(
            p[0] == lang and len(p) - 1 > len(words) and b >= a and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))
            for p, b in frequent.items())
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            out[lang, " ".join(words)] = (a, left, right, totals[lang], score)
    return out


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_same_as_by_hand_whatever_the_sample(spark, sample):
    rng = random.Random(1)
    pool = ["new", "york", "New York", "new york city", "a b c d e f", "the the", "é", "É", ".", ",", "\n", "\t", "x" * 40, "one", "en", "fr"]
    rows = [(i, rng.choice(["en", "fr", None, ""]), " ".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(500)]
    rows += [(None, "en", None), (5, "en", "new york"), (5, "en", "new york"), (6, "de", "a.b"), (7, "en", "the " * 9000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, n int")
    got = collocations(*frequent_phrases(docs, 8, sample=sample)).collect()
    want = by_hand(rows, 8)
    assert len(got) == len(want) > 50
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in got} == want


def test_scores_beyond_64_bits(spark):
    big = 9 * 10**12
    counts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big - 1)], "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", 10**14)], "lang string, n_words long")
    assert collocations(counts, totals).first().score == 1000 * (big - 1) * 10**14 // (big * big)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations(*frequent_phrases(docs)).agg(F.count("*")).first()[0] == 0
