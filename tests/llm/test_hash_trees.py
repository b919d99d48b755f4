from __future__ import annotations

import random
from hashlib import sha256

import pytest

from shelfstar.llm.hash_trees import completion_log, join_nodes, levels_over, log_position, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree int, received string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_and_proofs(nodes):
    """Root of a list of nodes and the siblings on each one's way, by the plain definition."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for i, place in enumerate(at):
            run = runs[place // 3]
            proofs[i] += run[: place % 3] + run[place % 3 + 1 :]
            at[i] = place // 3
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


def by_hand(rows):
    """{(doc_id, leaf): (subroot, root, joined siblings)}"""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row[:5])))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [root_and_proofs([leaf for _, _, leaf in sorted(sources[s])]) for s in order]
    root, above = root_and_proofs([t[0] for t in trees])
    out = {}
    for s, (subroot, proofs), upper in zip(order, trees, above, strict=True):
        for (has_id, i, leaf), own in zip(sorted(sources[s]), proofs, strict=True):
            out.setdefault((i if has_id else None, leaf), []).append((subroot, root, "".join(own + upper)))
    return out


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27])
def test_places_follow_from_subtree_sizes(leaves):
    level = [bytes([i]) * 32 for i in range(leaves)]
    levels = levels_over(leaves)
    log = completion_log(level, levels)
    for depth in range(levels + 1):
        for i, node in enumerate(level):
            at = log_position(depth, i, leaves) * 32
            assert log[at : at + 32] == node
        level = [join_nodes(level[i : i + 3]) for i in range(0, len(level), 3)]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_same_as_by_hand(spark, height):
    rng = random.Random(height)
    sizes = {None: 4, "": 1, "é": 10, "z": 28, "a": 3, "b": 2, "c": 1, "d": 1, "e": 9, "f": 1, "g": 1}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i, source, rng.choice(["en", None]), rng.choice([None, 7]), rng.choice(["", None, "a\nb", "é"])))
    rows += [(None, "z", None, None, None), (5, "z", "en", 1, "twice"), (5, "z", "en", 1, "twice")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, (r[4] or "").replace("\n", "") if r[4] is not None else None) for r in rows], SCHEMA)
    got = prove_rows(docs, received={"text": "received"}, height=height).collect()
    want = by_hand(rows)
    assert len(got) == len(rows)
    changed = {leaf_of(r) for r in rows if r[4] == "a\nb"}
    for r in got:
        assert (r.subroot, r.root, r.proof.hex()) in want[(r.doc_id, r.leaf)]
        assert r.verified == (r.leaf not in changed) == (r.folded_root == r.root)


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x", 0, "x")], SCHEMA)
    [row] = prove_rows(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == b"" and row.verified
    assert prove_rows(docs.where("false")).collect() == []
