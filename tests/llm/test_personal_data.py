"""All addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from shelfstar.llm.personal_data import PLAIN, documents_with_personal_data, find_spans, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def by_patterns(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_same_as_patterns():
    rng = random.Random(3)
    pieces = [*"@@@....++-- ()_%é\n", "1", "25", "256", "007", "a", "B", "x.y", "4539578763621486", "4539 5787-6362 1486", "+1 (555) 010-9999", "10.0.0.1", "me@mail.example", "token"]
    for _ in range(30000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert [s for s in find_spans(text) if s[0] in PLAIN] == by_patterns(text), repr(text)


@pytest.mark.parametrize(("text", "kind", "found"), [
    ("an José.Díaz@correo.example!", "foreign_email", "José.Díaz@correo.example"),
    ("see ftp://anna:pw1@files.example/x", "login", "anna:pw1"),
    ('TOKEN = "b44e15e09fd3"', "account", "b44e15e09fd3"),
    ("Account no. 4711-0815", "account", "4711-0815"),
    ("IBAN: DE89 3704 0044 0532 0130 00, thanks", "account", "DE89 3704 0044 0532 0130 00"),
    ("accounts 47110815", "account", None),
    ("my token of thanks", "account", None),
    ("https://files.example/a@b", "login", None),
])
def test_what_cues_and_schemes_add(text, kind, found):
    assert [text[a:b] for k, a, b in find_spans(text) if k == kind] == ([found] if found else [])


def test_very_long_texts():
    assert find_spans("1" * 200_000 + ".2.3.4") == []
    assert find_spans("a" * 200_000 + "@b.c") == [("email", 0, 200_004)]


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, 0), (1, "", 0), (None, "é a@b.c", 0), (2, "a@b.c a@b.c 1.2.3.4", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in personal_data(docs).collect()]
    assert got == [(1, []), (1, []), (None, [("email", 2, 7)]), (2, [("email", 0, 5), ("email", 6, 11), ("ip", 12, 19)])]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    listed = {(r.doc_id, r.n_email, r.n_ip, r.spans) for r in documents_with_personal_data(spark, str(tmp_path)).collect()}
    assert listed == {(1, 0, 0, ""), (None, 1, 0, "email:2:7"), (2, 2, 1, "email:0:5,email:6:11,ip:12:19")}
    assert personal_data(docs.where("false")).collect() == []
