from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfstar.llm.token_files import BLOCK_IDS, compress, expand, read_token_file, write_token_file
from shelfstar.llm.word_tokens import encode, word_tokenizer_file
from shelfstar.session import fresh_folder


@pytest.mark.parametrize("kind", ["random", "repeated", "one value", "single"])
def test_blocks_round_trip(kind):
    rng = np.random.default_rng(5)
    n = 3 * BLOCK_IDS + 77
    ids = {
        "random": rng.integers(0, 900, n), "repeated": np.tile(rng.integers(0, 900, 50), n)[:n],
        "one value": np.zeros(n, np.int64), "single": np.array([3]),
    }[kind]
    frequencies = np.full(1024, 1024)
    blocks = compress(ids, frequencies)
    counts = np.array([min(BLOCK_IDS, len(ids) - k) for k in range(0, len(ids), BLOCK_IDS)])
    assert np.array_equal(expand(blocks, counts, frequencies), ids)
    assert np.array_equal(expand(blocks[-1:], counts[-1:], frequencies), ids[-counts[-1] :])  # each block stands alone
    if kind == "repeated":
        assert sum(map(len, blocks)) < len(ids) / 5
    if kind == "random":
        assert sum(map(len, blocks)) < 1.3 * len(ids) * np.log2(900) / 8


def test_file_round_trip(spark):
    rng = random.Random(2)
    texts = [None, "", "a <|endoftext|> b", "# # #"] + [" ".join(rng.choices(["the", "toy", "shop's", "é", "12"], k=rng.randint(0, 400))) for _ in range(120)]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)) + [(None, "late")], "doc_id long, text string")
    path = fresh_folder(spark, "token-file")
    write_token_file(encode(docs, word_tokenizer_file()), docs, path, end_id=2)
    got = {r.doc_id: r for r in read_token_file(spark, path).collect()}
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    start = 0
    for i, text in [*rows, (None, "late")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[i].ids, np.uint32).tolist() == ids
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        start += len(ids)
    assert len(got) == len(rows) + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = fresh_folder(spark, "token-file")
    write_token_file(encode(docs, word_tokenizer_file()), docs, path, end_id=2)
    assert read_token_file(spark, path).collect() == []
