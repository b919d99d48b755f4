"""Personal data in texts: e-mail addresses, network addresses, card, phone and account numbers, logins.

One pass of an Aho-Corasick automaton over a text finds anchors: at-signs,
schemes, pairs of digits and words that announce an identifier. A small parser
for each kind then reads outwards from an anchor to the borders of what it
belongs to and checks it, so text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of spans in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "foreign_email", "login", "account")
#: The kinds that are fully described by a pattern.
PLAIN = KINDS[:4]

#: Words that announce an account number, a document number or a credential.
CUES = (
    "account", "acct", "api key", "api_key", "apikey", "compte", "cuenta", "customer id", "iban", "konto", "kontonummer",
    "kundennummer", "login", "passport", "passwort", "password", "pasaporte", "passeport", "secret", "ssn", "token", "user id",
)

_DIGITS = "0123456789"
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# letters of alphabets that part words by spaces: Latin, Greek, Cyrillic, Armenian
_FOREIGN_DOMAIN = re.compile("[A-Za-z0-9À-֏-]+(?:\\.[A-Za-z0-9À-֏-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER = re.compile(r"[^\s/?#@\"'<>]+(?=@)")
_GIVEN = re.compile(r"(?:[ \t]{0,3}(?:no|nr|number|id)\b\.?)?[ \t:=#\"']{1,5}([A-Za-z0-9]+(?:[-_][A-Za-z0-9]+)*)")
_IBAN = re.compile(r"[ \t:=#\"']{1,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")

Span = tuple[str, int, int]


@cache
def _anchors() -> ahocorasick.Automaton:
    """Anchors with the parser that each one calls and its length."""
    found = ahocorasick.Automaton()
    words = {"@": "email", "://": "login"}
    for a in _DIGITS:
        words[f"+{a}"] = "phone"
        for b in _DIGITS:
            words |= {f"{a}.{b}": "ip", f"{a}{b}": "card", f"{a} {b}": "card", f"{a}-{b}": "card"}
    for cue in CUES:
        words |= dict.fromkeys([cue, cue.capitalize(), cue.upper()], "account")
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _email(text: str, at: int, free: int) -> Span | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return ("email", start, domain.end()) if domain else None


def _foreign_email(text: str, at: int) -> Span | None:
    """An address with letters beyond A to Z."""
    start = at
    while start and (text[start - 1] in _LOCAL or "À" <= text[start - 1] <= "֏"):
        start -= 1
    while start < at and text[start] in "._%+-":
        start += 1
    domain = _FOREIGN_DOMAIN.match(text, at + 1) if start < at else None
    return ("foreign_email", start, domain.end()) if domain and not text[start : domain.end()].isascii() else None


def _account(text: str, start: int, end: int) -> Span | None:
    """What follows a cue that stands as a word of its own, if it can be an identifier."""
    if start and text[start - 1].isalnum():
        return None
    iban = _IBAN.match(text, end)
    if iban:
        plain = iban[1].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return ("account", *iban.span(1))
    given = _GIVEN.match(text, end)
    if given and len(given[1]) >= 6 and sum(c in _DIGITS for c in given[1]) >= 4:
        return ("account", *given.span(1))
    return None


def find_spans(text: str) -> list[Span]:
    """All personal data of a text as (kind, start, end), counted in code points, the end exclusive.

    Spans of one kind don't overlap: the leftmost comes first and takes as much
    as it can. What then fails its check (parts of a network address up to 255,
    13 to 19 digits and Luhn's check digit for a card, 9 to 15 digits for a
    phone number) is dropped, and its characters are not tried again.
    """
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where each kind may begin again
    for last, (kind, length) in _anchors().iter(text):
        start = last + 1 - length
        span, good = None, True
        if kind == "email":
            span = _email(text, last, free["email"])
            other = _foreign_email(text, last)
            if other:
                spans.append(other)
        elif start < free[kind]:
            continue
        elif kind == "ip":
            while start > free["ip"] and text[start - 1] in _DIGITS:
                start -= 1
            match = _IP.match(text, start)
            if match:
                span = ("ip", *match.span())
                good = all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in match[0].split("."))
        elif kind == "card":
            end = _CARD.match(text, start).end()
            span = ("card", start, end)
            digits = text[start:end].replace(" ", "").replace("-", "") if end - start < 38 else ""
            good = 13 <= len(digits) <= 19 and passes_luhn(digits)
        elif kind == "phone":
            match = _PHONE.match(text, start)
            if match:
                span = ("phone", *match.span())
                good = 9 <= sum(c in _DIGITS for c in match[0]) <= 15
        elif kind == "login":
            match = _USER.match(text, last + 1)
            span = match and ("login", *match.span())
        else:
            span = _account(text, start, last + 1)
        if span:
            free[kind] = span[2]
            if good:
                spans.append(span)
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py() or "")] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row: kind, start and end of all personal data, as ``find_spans`` gives them.

    A null or empty text has no spans. Repeated ids and rows without an id keep
    a row each; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(_find, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in PLAIN]
    return found.select("doc_id", *counts, F.sha2(listed(of(*PLAIN)), 256).alias("base_sha256"), listed("spans").alias("spans"))
