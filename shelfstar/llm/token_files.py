"""Token ids in compressed files, in ascending order of documents.

A file row holds the documents of one range of ids: an index of documents and
lengths, the frequency of each token id, and blocks of ids. Each block is coded
by itself and has a checksum, so one can be read without the others. A range
coder spends on each id as many bits as the model's surprise:

- order 2 and order 1 predict the id that last followed the same two ids, and
  the same one; how far each is trusted adapts to how often it has been right;
- order 0 takes what is left, by the row's frequencies.

Both directions step through all blocks of a row side by side, one id of every
block at a time, as array operations.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.pages import NO_ID, shard_count
from shelfstar.llm.word_tokens import encode, word_tokenizer_file
from shelfstar.session import fresh_folder

BLOCK_IDS = 1024
_TOTAL_BITS, _ORDER0_BITS, _SLOT_BITS = 26, 20, 10
_U = np.uint64
_HALF = _U(32)
_LOW = _U(0xFFFFFFFF)
_FULL = _U(1 << 32)
_TRUST = 4  # levels of trust in a prediction: how often it was right in a row
_FILE = (
    "part int, n_ids long, doc_ids binary, lengths binary, symbols binary, frequencies binary, "
    "blocks array<struct<n_ids int, crc32 long, data binary>>"
)


class Mixer:
    """Predictions for the next id of every block, learnt from the ids before it."""

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.lanes = np.arange(blocks)
        self.ends = np.cumsum(frequencies).astype(np.uint64)
        self.begins = self.ends - frequencies.astype(np.uint64)
        self.guess = [np.zeros(blocks << _SLOT_BITS, np.int32) for _ in range(2)]
        self.trust = [np.zeros(blocks << _SLOT_BITS, np.uint8) for _ in range(2)]
        self.right = [np.full(blocks * _TRUST, 1.0) for _ in range(2)]
        self.tried = [np.full(blocks * _TRUST, 4.0) for _ in range(2)]
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """Set the guesses, and the shares of order 2, order 1 and order 0 in the coder's total."""
        base = self.lanes << _SLOT_BITS
        mask = (1 << _SLOT_BITS) - 1
        one = self.last * 0x9E3779B1 & 0xFFFFFFFF
        two = (one ^ self.before * 0x85EBCA6B) * 0xC2B2AE35 & 0xFFFFFFFF
        self.at = [base + (x >> 15 & mask) for x in (two, one)]
        self.guessed = [self.guess[k][self.at[k]] for k in range(2)]
        self.level = [self.lanes * _TRUST + self.trust[k][self.at[k]] for k in range(2)]
        room = float((1 << _TOTAL_BITS) - (2 << _ORDER0_BITS))
        shares = [self.right[k][self.level[k]] / self.tried[k][self.level[k]] for k in range(2)]
        self.share2 = (shares[0] * room).astype(np.uint64)
        self.share1 = (shares[1] * (room - self.share2)).astype(np.uint64)
        self.share0 = _U(1 << _TOTAL_BITS) - self.share2 - self.share1

    def order0(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin = self.share0 * self.begins[ids] >> _U(_ORDER0_BITS)
        return begin, (self.share0 * self.ends[ids] >> _U(_ORDER0_BITS)) - begin

    def learn(self, ids: np.ndarray) -> None:
        missed = np.ones(len(ids), bool)
        for k in range(2):
            hit = self.guessed[k] == ids
            self.right[k][self.level[k]] += hit & missed
            self.tried[k][self.level[k]] += missed
            self.guess[k][self.at[k]] = ids
            self.trust[k][self.at[k]] = np.where(hit, np.minimum(self.trust[k][self.at[k]] + 1, _TRUST - 1), 0)
            missed &= ~hit
        self.before, self.last = self.last, ids


def _settle(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Lanes whose upper half is ready to leave; an interval across its edge is cut there."""
    ready = np.flatnonzero(size < _FULL)
    split = ready[(low[ready] >> _HALF) != ((low[ready] + size[ready] - _U(1)) >> _HALF)]
    size[split] = _FULL - (low[split] & _LOW)
    return ready


def compress(ids: np.ndarray, frequencies: np.ndarray) -> list[bytes]:
    """Code ids (indices of ``frequencies``, which add up to 2**20) in blocks of BLOCK_IDS."""
    blocks = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros(blocks * BLOCK_IDS, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK_IDS).T)
    model = Mixer(blocks, frequencies)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, filled = np.zeros((blocks, BLOCK_IDS + 3), ">u4"), np.zeros(blocks, np.int64)
    for now in grid[: min(len(ids), BLOCK_IDS)]:
        model.predict()
        second, first = now == model.guessed[0], now == model.guessed[1]
        begin, width = model.order0(now)
        begin = np.where(second, _U(0), np.where(first, model.share2, begin + model.share2 + model.share1))
        width = np.where(second, model.share2, np.where(first, model.share1, width))
        unit = size >> _U(_TOTAL_BITS)
        low = low + unit * begin
        size = unit * width
        ready = _settle(low, size)
        out[ready, filled[ready]] = low[ready] >> _HALF
        filled[ready] += 1
        low[ready] <<= _HALF
        size[ready] <<= _HALF
        model.learn(now)
    lanes = np.arange(blocks)
    out[lanes, filled], out[lanes, filled + 1] = low >> _HALF, low & _LOW
    return [row[: n + 2].tobytes() for row, n in zip(out, filled, strict=True)]


def expand(blocks: list[bytes], counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The ids of blocks that ``compress`` wrote; ``counts`` has the number of ids in each."""
    model = Mixer(len(blocks), frequencies)
    symbol = np.repeat(np.arange(len(frequencies)), frequencies)
    words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 2), np.uint64)
    for k, block in enumerate(blocks):
        words[k, : len(block) // 4] = np.frombuffer(block, ">u4")
    code = (words[:, 0] << _HALF) | words[:, 1]
    read = np.full(len(blocks), 2)
    low, size = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**64 - 1, np.uint64)
    out = np.empty((int(counts.max()), len(blocks)), np.int64)
    for row in out:
        model.predict()
        unit = size >> _U(_TOTAL_BITS)
        value = np.minimum(code // unit, _U((1 << _TOTAL_BITS) - 1))  # lanes past their end read anything
        known = model.share2 + model.share1
        second, first = value < model.share2, value < known
        rest = np.where(first, _U(0), value - known)
        slot = (((rest + _U(1)) << _U(_ORDER0_BITS)) - _U(1)) // model.share0
        row[:] = np.where(second, model.guessed[0], np.where(first, model.guessed[1], symbol[np.minimum(slot, _U(len(symbol) - 1)).astype(np.int64)]))
        begin, width = model.order0(row)
        begin = np.where(second, _U(0), np.where(first, model.share2, begin + known))
        width = np.where(second, model.share2, np.where(first, model.share1, width))
        low = low + unit * begin
        code = code - unit * begin
        size = unit * width
        ready = _settle(low, size)
        low[ready] <<= _HALF
        size[ready] <<= _HALF
        code[ready] = (code[ready] << _HALF) | words[ready, np.minimum(read[ready], words.shape[1] - 1)]
        read[ready] += 1
        model.learn(row.copy())
    return np.concatenate([out[:n, k] for k, n in enumerate(counts)])


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Counts as shares of 2**20, at least one each."""
    total = 1 << _ORDER0_BITS
    if len(counts) > total // 2:
        raise ValueError("too many different token ids in one range of documents")
    shares = 1 + (counts * (total - len(counts)) // counts.sum()).astype(np.int64)
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


def _pack(table: pa.Table, end_id: int) -> pa.Table:
    """One file row from the documents of a range."""
    order = np.lexsort((table["n_tokens"].to_numpy(), table["doc_id"].fill_null(NO_ID).to_numpy()))
    table = table.take(pa.array(order))
    end = np.uint32(end_id).tobytes()
    coded = [x + end for x in table["ids"].to_pylist()]
    ids = np.frombuffer(b"".join(coded), "<u4")
    counts = np.bincount(ids)  # no longer than the vocabulary
    symbols = np.flatnonzero(counts)
    index = (np.cumsum(counts > 0) - 1)[ids]
    frequencies = _scaled(counts[symbols])
    blocks = [
        {"n_ids": min(BLOCK_IDS, len(ids) - at), "crc32": zlib.crc32(ids[at : at + BLOCK_IDS].tobytes()), "data": data}
        for at, data in zip(range(0, len(ids), BLOCK_IDS), compress(index, frequencies), strict=True)
    ]
    small = lambda x, kind: zlib.compress(np.asarray(x).astype(kind).tobytes(), 6)
    return pa.table({
        "part": table["part"][:1].combine_chunks(),
        "n_ids": pa.array([len(ids)], pa.int64()),
        "doc_ids": [small(table["doc_id"].fill_null(NO_ID).to_numpy(), "<i8")],
        "lengths": [small([len(x) // 4 for x in coded], "<u4")],
        "symbols": [small(symbols, "<u4")],
        "frequencies": [small(frequencies, "<u4")],
        "blocks": pa.array([blocks], pa.list_(pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())]))),
    })


def write_token_file(encoded: DataFrame, documents: DataFrame, path: str, end_id: int) -> None:
    """Write the ids of (doc_id, n_tokens, ids), each document closed by ``end_id``, to a new folder.

    ``documents`` has the same doc_id values; they alone are read to cut the rows.

    Documents ascend by doc_id from row to row and within a row; those without
    an id come last. A document without tokens has its end id alone.
    """
    n = shard_count(encoded)
    quantiles = documents.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.2 / n) if n > 1 else []
    edges = F.array(*[F.lit(int(x)) for x in sorted(set(quantiles))]) if quantiles else F.array().cast("array<bigint>")
    part = F.size(F.filter(edges, lambda x: x <= F.coalesce("doc_id", F.lit(int(NO_ID)))))
    dealt = encoded.select(part.cast("int").alias("part"), "doc_id", "n_tokens", "ids")
    dealt.groupBy("part").applyInArrow(lambda table: _pack(table, end_id), _FILE).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the file; ``start`` counts the ids of all before it.

    A block whose ids don't match its checksum fails the read.
    """
    rows = spark.read.schema(_FILE).parquet(path)

    def unpack(batches):
        for batch in batches:
            for k in range(len(batch)):  # a row holds the ids of a whole range of documents
                row = batch.slice(k, 1).to_pylist()[0]
                get = lambda name, kind, row=row: np.frombuffer(zlib.decompress(row[name]), kind)
                counts = np.array([x["n_ids"] for x in row["blocks"]])
                index = expand([x["data"] for x in row["blocks"]], counts, get("frequencies", "<u4").astype(np.int64))
                ids = get("symbols", "<u4")[index]
                at = 0
                for block in row["blocks"]:
                    if zlib.crc32(ids[at : at + block["n_ids"]].tobytes()) != block["crc32"]:
                        raise ValueError(f"a block of part {row['part']} is damaged")
                    at += block["n_ids"]
                lengths = get("lengths", "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                docs = get("doc_ids", "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(docs), pa.int32()), pa.array(docs, mask=docs == NO_ID), pa.array(ends - lengths), pa.array(lengths),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary())],
                    ["part", "doc_id", "within", "n_tokens", "ids"],
                )

    documents = rows.mapInArrow(unpack, "part int, doc_id long, within long, n_tokens long, ids binary")
    # one row for each part, so a single task sums them up
    before = rows.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before"))
    return documents.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def document_token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a token file of the whole table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_folder(spark, "token-file")
    write_token_file(encode(docs, word_tokenizer_file()), docs, path, end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
