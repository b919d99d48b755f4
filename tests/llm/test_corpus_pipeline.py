from __future__ import annotations

import random
from collections import Counter

from corpus_pipeline import without_common_lines, without_repeated_passages


def test_missing_and_repeated_ids_keep_their_rows(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    common, passage = "Read our terms.", text(60)
    rows = [(i, f"{text(5)}\n{common}", "en", "web", 0) for i in range(12)]
    rows += [(None, f"{text(5)}\n{common}", "fr", "a", 0), (None, text(6), None, None, 0), (3, f"{text(4)}\n{text(3)}\n{common}", "de", "b", 0)]
    rows += [(20, text(7), "en", "c", 0)] * 2 + [(21, f"{passage} {text(3)}", "en", "d", 0), (None, f"{text(2)} {passage}", "es", "e", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    facts = lambda found: Counter((r.doc_id, r.lang, r.source) for r in found)
    lines = without_common_lines(spark, docs, "").collect()
    assert facts(lines) == Counter((r[0], r[2], r[3]) for r in rows)
    assert [r.doc_id for r in lines if common in r.text] == [0]
    assert Counter(r.text for r in lines) == Counter(t if i == 0 else t.removesuffix(f"\n{common}") for i, t, *_ in rows)
    passages = without_repeated_passages(spark, docs, "").collect()
    assert facts(passages) == Counter((r[0], r[2], r[3]) for r in rows)
    assert [r.doc_id for r in passages if passage in r.text] == [21]
