"""Byte-pair encoding of whole corpora through a table of their distinct words.

Texts are split at white space, which no token crosses. Pages of documents send
their distinct words to shards, a shard encodes each distinct word of the
corpus once, and the ids join the words back by position. Decoding joins ids to
the vocabulary's pieces, a table no longer than the vocabulary.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstar.llm.pages import by_shard, in_pages, runs, shard_count
from shelfstar.llm.squeeze import expanded, inflated, squeezed, with_squeezed_texts
from shelfstar.llm.words import Words, gather_spans, split_words, strings

#: Printable letters, digits and signs that normalisation leaves alone but for their case.
_PLAIN = regex.compile("[!-~¡-įı-ž]+")
_SLICE = 1 << 21


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, to send to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes single words, as the tokenizer does in any text that has white space around them."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        setup = json.loads(content)
        self.added = [x["content"] for x in setup["added_tokens"]]
        self.pattern = None
        steps = [x.get("type") for x in (setup["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (setup["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split" and [x["type"] for x in rest] == ["ByteLevel"]:
            if split["invert"] and split["behavior"] == "Removed" and not rest[0]["add_prefix_space"] and not rest[0]["use_regex"]:
                self.pattern = regex.compile(split["pattern"]["Regex"])
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        self.letters = {b: chr(b) if b in plain else chr(next(others)) for b in range(256)}  # byte-level alphabet
        self.known: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        ids = self.known.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else "".join(self.letters[b] for b in piece.encode())
            ids = [x.id for x in self.tokenizer.model.tokenize(letters)]
            if len(piece) < 5 and len(self.known) < 100_000:
                self.known[piece] = ids
        return ids

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        out: list[list[int] | None] = [None] * len(words)
        slow = []
        for k, word in enumerate(words):
            if self.pattern and _PLAIN.fullmatch(word) and not any(x in word for x in self.added):
                out[k] = [i for piece in self.pattern.findall(word.lower()) for i in self._piece(piece)]
            else:
                slow.append(k)
        for k, code in zip(slow, self.tokenizer.encode_batch([words[k] for k in slow], add_special_tokens=False), strict=True):
            out[k] = code.ids
        return out


def _words_of(texts: pa.ChunkedArray) -> Iterator[Words]:
    """Words of compressed texts, about two megabytes of text at a time: the arrays made of a text take many times its room."""
    held, size = [], 0
    for text in map(zlib.decompress, texts.to_pylist()):
        held.append(text)
        size += len(text)
        if size >= _SLICE:
            yield split_words(pa.array(held, pa.large_binary()))
            held, size = [], 0
    if held:
        yield split_words(pa.array(held, pa.large_binary()))


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending hashes of the distinct words, their bytes with a line feed after each, and where each begins (with the end)."""
    keys, at = np.unique(words.hashes, return_index=True)
    lengths = (words.ends - words.starts)[at] + 1
    data = gather_spans(np.append(words.data, np.uint8(10)), words.starts[at], lengths)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    data[ends[1:] - 1] = 10
    return keys, data, ends


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every document; ``ids`` holds 32-bit little-endian token ids.

    ``tokenizer`` is the path of a tokenizer file on the driver. The ids are
    those of the tokenizer on the whole text without added special tokens;
    strings of special tokens in a text become those tokens. A null or empty
    text has no tokens. Rows with a missing or repeated id are encoded too.
    """
    shards = shard_count(docs)
    content = read_tokenizer(tokenizer)
    pages = in_pages(docs, id_col, text_col).mapInArrow(with_squeezed_texts, "page int, doc_id long, text binary").groupBy("page")

    def ask(table: pa.Table) -> pa.Table:
        parts = [_distinct_words(words)[1].tobytes() for words in _words_of(table["text"])]
        keys, data, ends = _distinct_words(split_words(pa.array(parts, pa.large_binary())))
        found, begins = by_shard(keys, shards)
        spans = list(zip(begins[:-1], begins[1:], strict=True))
        return pa.table({
            "page": pa.array([table["page"][0].as_py()] * len(found), pa.int32()),
            "shard": pa.array(found, pa.int32()),
            "words": pa.array([zlib.compress(data[ends[a] : ends[b]], 1) for a, b in spans], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        words = split_words(inflated(table["words"]))
        _, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        # made anew for each shard: a worker that kept it would hold it through the later steps
        codes = WordEncoder(content).encode([data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
        counts = np.fromiter(map(len, codes), np.int64, len(codes))
        ids = np.fromiter((i for code in codes for i in code), np.uint32, int(counts.sum()))
        begins = np.cumsum(counts) - counts
        own = [inverse[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return pa.table({
            "page": table["page"],
            "shard": table["shard"],
            "counts": pa.array([squeezed(counts[x]) for x in own], pa.binary()),
            "ids": pa.array([squeezed(gather_spans(ids, begins[x], counts[x])) for x in own], pa.binary()),
        })

    def place(table: pa.Table, told: pa.Table) -> pa.Table:
        parts = [(words.hashes, np.diff(words.first)) for words in _words_of(table["text"])]
        hashes = np.concatenate([x for x, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([x for _, x in parts]))])
        told = told.sort_by("shard")  # shards hold ascending ranges of hashes, and each answers in its words' order
        counts = expanded(told["counts"]).astype(np.int64)
        ids = expanded(told["ids"])
        at = np.unique(hashes, return_inverse=True)[1]
        each = counts[at]
        data = gather_spans(ids, (np.cumsum(counts) - counts)[at], each)
        ends = np.concatenate([[0], np.cumsum(each)])[first]
        return pa.table({
            "doc_id": table["doc_id"],
            "n_tokens": pa.array(np.diff(ends), pa.int64()),
            "ids": pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
        })

    asked = pages.applyInArrow(lambda table: ask(table), "page int, shard int, words binary")
    told = asked.groupBy("shard").applyInArrow(lambda table: answer(table), "page int, shard int, counts binary, ids binary")
    return pages.cogroup(told.groupBy("page")).applyInArrow(place, "doc_id long, n_tokens long, ids binary")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of whole documents, about half a million ids each: decoding takes many times their room."""
    for batch in batches:
        begins = runs(np.cumsum([len(x or b"") for x in batch["ids"].to_pylist()]) >> 21)
        for a, b in zip(begins, np.append(begins[1:], len(batch)), strict=True):
            yield batch.slice(a, b - a)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text of its ``ids``, special tokens included, as ``decoded``.

    For tokenizer files without a decoder, whose texts are their pieces joined
    by a space. Null ids give an empty text.
    """
    content = read_tokenizer(tokenizer)
    if json.loads(content)["decoder"]:
        raise ValueError("the tokenizer file names a decoder; only plain joins of pieces are supported")
    vocabulary = Tokenizer.from_str(content).get_vocab()
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    kept = [x for x in encoded.columns if x != "decoded"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = [x.encode() + b" " for x in pieces]
        lengths = np.array([len(x) for x in data])
        begins = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(data), np.uint8)
        for batch in _slices(batches):
            coded = batch["ids"].to_pylist()
            counts = np.array([len(x or b"") // 4 for x in coded], np.int64)
            ids = np.frombuffer(b"".join(x or b"" for x in coded), np.uint32)
            sizes = np.concatenate([[0], np.cumsum(lengths[ids])])
            ends = sizes[np.cumsum(counts)]
            text = gather_spans(data, begins[ids], lengths[ids])
            own = np.diff(np.append(0, ends))
            text = np.delete(text, ends[own > 0] - 1)
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), strings(text, np.maximum(own - 1, 0))], [*kept, "decoded"])

    schema = ", ".join(f"`{x}` {kind}" for x, kind in encoded.select(kept).dtypes)
    return encoded.select(kept).mapInArrow(read, f"{schema}, decoded string")


def word_tokenizer_file() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    path = word_tokenizer_file()
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
