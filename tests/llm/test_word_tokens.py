from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfstar.llm.word_tokens import _words_of, decode, encode, word_tokenizer_file

ODD = [None, "", " \n", "Hello wörld!! a  b\n c", "́b x <|endoftext|>z <|ENDoftext|> don't 1234", "İstanbul ΣΑΣ ŉ ſ ß ĳ",
       "a b　c d", "日本語 한국어 한", "é é ²³ ½ ª", "x\x00y\x1cz\x85", "🙂🙂 ok", "we'll they're I'VE", "a<|startoftext|>", "\xad soft\xadhyphen"]


def test_same_as_the_tokenizer(spark):
    rng = random.Random(1)
    letters = "abcdeéüÄñ'!?.,12İſßŒœ"
    texts = ODD + [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(40)) for _ in range(60)]
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    got = {r.doc_id: r for r in decode(encode(docs, word_tokenizer_file()), word_tokenizer_file()).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, np.uint32).tolist() == ids, text
        assert got[i].n_tokens == len(ids)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, word_tokenizer_file()), word_tokenizer_file()).collect() == []


def test_pages_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr("shelfstar.llm.word_tokens._SLICE", 50)
    texts = [" ".join(f"w{i * k % 7} Ab{k}" for k in range(i)) for i in range(40)]
    words = [w for part in _words_of(pa.chunked_array([[zlib.compress(t.encode()) for t in texts]])) for w in np.diff(part.first)]
    assert words == [len(t.split()) for t in texts]
    long = [(i, f"{t} {'more words ' * 150_000}") for i, t in enumerate(texts[:3])]
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    docs = spark.createDataFrame(long, "doc_id long, text string").coalesce(1)
    for r in encode(docs, word_tokenizer_file()).collect():
        assert np.frombuffer(r.ids, np.uint32).tolist() == tokenizer.encode(long[r.doc_id][1], add_special_tokens=False).ids
