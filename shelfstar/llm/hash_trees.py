"""Hash trees over table rows: one root that stands for a data set, and a proof for each row.

Each source has a tree of its own, and the trees' roots are the leaves of the
tree of the whole table. Builders work on aligned segments of leaves, fixed by
row number, so that a source of any size is dealt over many tasks. A builder
appends nodes to its segment's log as they are completed, children before
parents. Where a node stands in the log follows from the sizes of the subtrees
before it, so a proof takes its siblings straight from their places.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.merge import assign_surrogate_keys

FAN = 3
SIZE = 32
_TOP = -1  # the tree whose leaves are the sources' roots
_SEGMENT = "tree long, block long, leaves long, nodes binary"

#: A level of a proof: the node's place in its run, and the others of the run.
Step = tuple[int, Sequence[bytes]]


def join_nodes(run: Sequence[bytes]) -> bytes:
    """Parent of a run of nodes: the digest of their digests in hexadecimal."""
    return sha256(b"".join(run).hex().encode()).digest()


def levels_over(leaves: int) -> int:
    """Levels above the leaves until a single node remains."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def completion_log(leaves: Sequence[bytes], levels: int) -> bytes:
    """All nodes over the leaves up to ``levels``, each appended when its last child is done."""
    log, runs = [], [[] for _ in range(levels + 1)]

    def close(level: int) -> None:
        node = join_nodes(runs[level])
        runs[level] = []
        add(node, level + 1)

    def add(node: bytes, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == FAN and level < levels:
            close(level)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if runs[level]:
            close(level)
    return b"".join(log)


def log_position(level: int, index: int, leaves: int) -> int:
    """Place of a node in the log of a segment with so many leaves."""
    begin = index * FAN**level
    digits, rest = 0, begin
    while rest:
        rest, digit = divmod(rest, FAN)
        digits += digit
    before = (FAN * begin - digits) // (FAN - 1)
    below = min(leaves - begin, FAN**level)
    return before + sum(-(-below // FAN**j) for j in range(level + 1)) - 1


def siblings(nodes: bytes, leaf: int, leaves: int, levels: int) -> list[Step]:
    """Steps from a leaf to the root of its segment."""
    steps = []
    for level in range(levels):
        index = leaf // FAN**level
        first = index - index % FAN
        run = range(first, min(first + FAN, -(-leaves // FAN**level)))
        places = [log_position(level, i, leaves) * SIZE for i in run if i != index]
        steps.append((index - first, [nodes[p : p + SIZE] for p in places]))
    return steps


def fold(node: bytes, steps: Sequence[Step]) -> bytes:
    """Root that a node leads to with the siblings of a proof."""
    for place, others in steps:
        node = join_nodes([*others[:place], node, *others[place:]])
    return node


def _pack(steps: Sequence[Step]) -> bytes:
    return b"".join(bytes([place, len(others)]) + b"".join(others) for place, others in steps)


def _unpack(packed: bytes) -> list[Step]:
    steps, i = [], 0
    while i < len(packed):
        place, n = packed[i], packed[i + 1]
        steps.append((place, [packed[j : j + SIZE] for j in range(i + 2, i + 2 + n * SIZE, SIZE)]))
        i += 2 + n * SIZE
    return steps


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as byte count, colon and text, a null as a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _segments(leaves: DataFrame, height: int) -> DataFrame:
    """Logs of all segments of ``leaves`` (tree, index, digest, leaves: how many the tree has)."""
    width = FAN**height

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        total = rows["leaves"][0].as_py()
        nodes = completion_log(rows["digest"].to_pylist(), height if total > width else levels_over(total))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "leaves": [total], "nodes": pa.array([nodes], pa.binary())})

    block = F.floor(F.col("index") / width).alias("block")
    return leaves.select("tree", "index", "digest", "leaves", block).groupBy("tree", "block").applyInArrow(build, _SEGMENT)


def _grow(leaves: DataFrame, most: int, height: int) -> list[DataFrame]:
    """Segments of each round, from the leaves up; roots of one round's segments are the next one's leaves."""
    width = FAN**height
    rounds = [_segments(leaves, height).checkpoint()]
    while most > width:
        most = -(-most // width)
        roots = rounds[-1].where(F.col("leaves") > width).select(
            "tree", F.col("block").alias("index"), _root("nodes").alias("digest"), F.ceil(F.col("leaves") / width).alias("leaves"))
        rounds.append(_segments(roots, height).checkpoint())
    return rounds


def _root(nodes: str) -> Column:
    """Last node of a log."""
    return F.expr(f"substring({nodes}, -{SIZE}, {SIZE})")


def _climb(below: DataFrame, segments: DataFrame, height: int) -> DataFrame:
    """(tree, index, path) of the nodes (tree, index) that are leaves of ``segments``, which have the paths above them."""
    width = FAN**height

    def paths(nodes: pa.Table, segment: pa.Table) -> pa.Table:
        total, log, above = (segment[c][0].as_py() for c in ("leaves", "nodes", "path"))
        index = nodes["index"].to_pylist()
        own = min(width, total - index[0] // width * width)
        levels = height if total > width else levels_over(total)
        out = [_pack(siblings(log, i % width, own, levels)) + above for i in index]
        return pa.table({"tree": nodes["tree"], "index": nodes["index"], "path": pa.array(out, pa.binary())})

    keyed = below.select("tree", "index", F.floor(F.col("index") / width).alias("block"))
    return keyed.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(paths, "tree long, index long, path binary")


def _descend(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest round's segments with the path from each segment's root to the table's root.

    ``above`` holds the path of each tree's own root (tree, path).
    """
    width = FAN**height
    done = None
    for segments in reversed(rounds):
        top = segments.where(F.col("leaves") <= width).join(above, "tree")
        if done is not None:
            inner = segments.where(F.col("leaves") > width)
            paths = _climb(inner.select("tree", F.col("block").alias("index")), done, height)
            top = top.unionByName(inner.join(paths.withColumnRenamed("index", "block"), ["tree", "block"]))
        done = top.select("tree", "block", "leaves", "nodes", "path")
    return done


def prove_rows(
    docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), received: dict[str, str] | None = None,
    id_col: str = "doc_id", source_col: str = "source", height: int = 7,
) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, proof, folded_root, verified) of every row.

    The leaf is the digest of ``columns``; ``root`` stands for the whole table,
    ``subroot`` for the rows of the same source, in ascending order of id (rows
    without an id first, equal ids by digest). ``proof`` holds the siblings from
    the leaf to the root, 32 bytes each. ``received`` names columns that hold a
    value as someone received it, by the column that they stand in for:
    ``folded_root`` is the root that the received row leads to, and ``verified``
    says whether it is the table's. Digests are in hexadecimal. Repeated rows
    each have a leaf; a null value differs from an empty one; an empty table
    gives no rows. ``height`` levels of a tree are built by one task.
    """
    width = FAN**height
    came = [F.col((received or {}).get(c, c)) for c in columns]
    rows = docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"), row_digest([F.col(c) for c in columns]).alias("digest"), row_digest(came).alias("received"))
    order = ["source", "doc_id", "digest", "received"]
    rows = assign_surrogate_keys(rows, [F.col(c).asc_nulls_first() for c in order], -1, "number")
    trees = rows.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("leaves"))
    trees = assign_surrogate_keys(trees, [F.col("source").asc_nulls_first()], -1, "tree").withColumnRenamed("source", "of")
    most, n_trees = trees.agg(F.max("leaves"), F.count("*")).first()
    leaves = rows.join(trees, F.col("source").eqNullSafe(F.col("of"))).withColumn("index", F.col("number") - F.col("first"))

    rounds = _grow(leaves, most or 0, height)
    roots = None
    for segments in rounds:
        ended = segments.where(F.col("leaves") <= width).select("tree", _root("nodes").alias("subroot"))
        roots = ended if roots is None else roots.union(ended)
    top = roots.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.col("subroot").alias("digest"), F.lit(n_trees).alias("leaves"))
    upper = _grow(top, n_trees, height)
    summit = upper[-1].select("tree", F.lit(b"").alias("path"))
    over = _climb(top, _descend(upper, summit, height), height).select(F.col("index").alias("tree"), "path")
    segments = _descend(rounds, over, height).join(roots, "tree").withColumn("root", upper[-1].select(_root("nodes")).scalar())
    return _proofs(leaves, segments, height, docs.schema[id_col].dataType.simpleString())


def _proofs(leaves: DataFrame, segments: DataFrame, height: int, id_type: str) -> DataFrame:
    width = FAN**height

    def prove(rows: pa.Table, segment: pa.Table) -> pa.Table:
        total, log, above, subroot, root = (segment[c][0].as_py() for c in ("leaves", "nodes", "path", "subroot", "root"))
        upper = _unpack(above)
        index = rows["index"].to_pylist()
        own = min(width, total - index[0] // width * width)
        levels = height if total > width else levels_over(total)
        proofs, folded = [], []
        for i, node in zip(index, rows["received"].to_pylist(), strict=True):
            steps = siblings(log, i % width, own, levels) + upper
            proofs.append(b"".join(x for _, others in steps for x in others))
            folded.append(fold(node, steps))
        n = len(index)
        return pa.table({
            "doc_id": rows["doc_id"], "source": rows["source"], "leaf": [x.hex() for x in rows["digest"].to_pylist()],
            "subroot": [subroot.hex()] * n, "root": [root.hex()] * n, "proof": pa.array(proofs, pa.binary()),
            "folded_root": [x.hex() for x in folded], "verified": [x == root for x in folded]})

    schema = f"doc_id {id_type}, source string, leaf string, subroot string, root string, proof binary, folded_root string, verified boolean"
    keyed = leaves.select("tree", F.floor(F.col("index") / width).alias("block"), "index", "doc_id", F.col("source").cast("string"), "digest", "received")
    return keyed.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(prove, schema)
