"""Document fingerprints that reveal which paragraphs two versions differ in.

A text is a set of paragraph digests. An invertible Bloom lookup table adds
each digest to three of its cells; subtracting two tables cancels what both
texts hold, and cells left with a single digest, as their check values tell, give
it away and are peeled until nothing is left. A text's table is sized by this text, in
strata of about STRATUM digests, and pairs whose table can't be peeled get a larger one.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.pages import shard_count
from shelfstar.session import fresh_folder

#: Characters of a paragraph; longer lines are cut into several.
PARAGRAPH = 128
STRATUM = 16
_ROUNDS = 10


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs: its lines, cut after PARAGRAPH characters."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PARAGRAPH}}}"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda x: F.xxhash64(x)))


def _cell(digest: Column, k: int, width: Column | int) -> Column:
    """The k-th cell of a digest, in the k-th third of a table of three times ``width`` cells."""
    width = F.lit(width) if isinstance(width, int) else width
    return (F.pmod(F.xxhash64(digest, F.lit(k)), width) + width * k).cast("int")


def _with(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f`` of a value that is worked out once, however often ``f`` uses it."""
    return F.transform(F.array(value), f)[0]


def _peeled(cells: Column, width: int) -> Column:
    """(left, out): cells of a subtracted table that can't be peeled, and the digests that came out, with n = 1 or -1 for the text that holds them."""

    def step(state: Column, _: Column) -> Column:
        pure = F.filter(state["left"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["h"])))
        out = F.array_distinct(F.transform(pure, lambda c: F.struct(
            c["h"].alias("h"), c["n"].alias("n"), c["check"].alias("check"), F.array(*[_cell(c["h"], k, width) for k in range(3)]).alias("at")
        )))

        def take(found: Column) -> Column:
            rest = F.transform(state["left"], lambda c: F.aggregate(
                F.filter(found, lambda o: F.array_contains(o["at"], c["cell"])), c,
                lambda s, o: F.struct(
                    s["cell"].alias("cell"), (s["n"] - o["n"]).alias("n"), s["h"].bitwiseXOR(o["h"]).alias("h"), s["check"].bitwiseXOR(o["check"]).alias("check")
                ),
            ))
            rest = F.filter(rest, lambda c: (c["n"] != 0) | (c["h"] != 0))
            return F.struct(rest.alias("left"), F.concat(state["out"], F.transform(found, lambda o: F.struct(o["h"].alias("h"), o["n"].alias("n")))).alias("out"))

        return _with(out, take)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), F.struct(cells.alias("left"), F.array().cast("array<struct<h:bigint,n:int>>").alias("out")), step)


def _sided(out: Column, n: int) -> Column:
    """Peeled digests that only one of the texts holds: the first for n = 1, the second for n = -1."""
    return F.transform(F.filter(out, lambda o: o["n"] == n), lambda o: o["h"])


def _strata(digests: str) -> Column:
    """Strata of a set's table, a power of two: room for as many digests again."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(2 * F.size(digests) / STRATUM, F.lit(1))))).cast("int")


def _stratum() -> Column:
    return F.coalesce(F.pmod(F.xxhash64("h", F.lit("stratum")), "strata"), F.lit(0)).cast("int").alias("stratum")


def tables(docs: DataFrame, versions: list[str], width: int = STRATUM) -> DataFrame:
    """(doc_id, <version>_table ...): the table of each set of digests, which depends on this set alone.

    A table is written as the number of strata, then stratum, cell, digest
    count, exclusive or of digests and of check values of each cell in use.
    """
    sets = F.array(*[F.struct(F.lit(k).alias("of"), _strata(v).alias("strata"), F.col(v).alias("digests")) for k, v in enumerate(versions)])
    # all rows of a document stay in the task that holds it, so the groupings below shuffle nothing
    entries = docs.repartition(shard_count(docs), "doc_id").select("doc_id", F.inline(sets)).select("doc_id", "of", "strata", F.explode_outer("digests").alias("h"))
    entries = entries.select("*", _stratum(), F.explode(F.array(*[_cell(F.col("h"), k, width) for k in range(3)])).alias("cell"))
    cells = entries.groupBy("doc_id", "of", "strata", "stratum", "cell").agg(
        F.count("h").alias("n"), F.bit_xor("h").alias("digests"), F.bit_xor(F.xxhash64("h")).alias("checks"))
    hexed = lambda x: F.lower(F.hex(x))
    cell = F.when(F.col("n") > 0, F.struct("stratum", "cell", F.concat_ws(":", "stratum", "cell", "n", hexed("digests"), hexed("checks")).alias("text")))
    whole = cells.groupBy("doc_id", "of", "strata").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    table = F.concat_ws("-", "strata", F.transform("cells", lambda c: c["text"]))
    return whole.groupBy("doc_id").agg(*[F.first(F.when(F.col("of") == k, table), ignorenulls=True).alias(f"{v}_table") for k, v in enumerate(versions)])


def peeled_differences(docs: DataFrame, versions: list[str], width: int = STRATUM) -> DataFrame:
    """(doc_id, <version>_out ...): the digests in which each later set differs from the first.

    ``docs`` has a unique ``doc_id`` and an array of distinct digests for each
    of ``versions``. The digests are peeled from the difference of two tables
    of the first set's size, and null if this can't be done.
    """
    first = versions[0]
    numbered = lambda v, k: F.transform(v, lambda h: F.struct(h.alias("h"), F.lit(k).alias("of")))
    held = F.concat(*[numbered(v, k) for k, v in enumerate(versions)])
    entries = docs.repartition(shard_count(docs), "doc_id").select("doc_id", _strata(first).alias("strata"), F.explode_outer(held).alias("e"))
    entries = entries.select("doc_id", "strata", "e.h", "e.of").select("doc_id", _stratum(), "h", "of", F.xxhash64("h").alias("check"))
    entries = entries.select("*", F.explode(F.array(*[_cell(F.col("h"), k, width) for k in range(3)])).alias("cell"))
    sums = []
    for k, v in enumerate(versions):
        sums.append(F.count(F.when(F.col("of") == k, 1)).cast("int").alias(f"{v}_n"))
        sums += [F.coalesce(F.bit_xor(F.when(F.col("of") == k, F.col(x))), F.lit(0).cast("long")).alias(f"{v}_{x}") for x in ("h", "check")]
    cells = entries.groupBy("doc_id", "stratum", "cell").agg(*sums)
    left, peeled, whole = [], [], []
    for v in versions[1:]:
        n, h, check = F.col(f"{first}_n") - F.col(f"{v}_n"), F.col(f"{first}_h").bitwiseXOR(F.col(f"{v}_h")), F.col(f"{first}_check").bitwiseXOR(F.col(f"{v}_check"))
        left.append(F.collect_list(F.when((n != 0) | (h != 0), F.struct("cell", n.alias("n"), h.alias("h"), check.alias("check")))).alias(f"{v}_cells"))
        peeled.append(_peeled(F.col(f"{v}_cells"), width).alias(f"{v}_peeled"))
        stuck = F.max(F.size(f"{v}_peeled.left") > 0)
        whole.append(F.when(~stuck, F.flatten(F.collect_list(f"{v}_peeled.out"))).alias(f"{v}_out"))
    return cells.groupBy("doc_id", "stratum").agg(*left).select("doc_id", *peeled).groupBy("doc_id").agg(*whole)


def differences(pairs: DataFrame) -> DataFrame:
    """(pair, differing, out): the digests that only one of the sets ``one`` and ``other`` of each pair holds, and their number.

    ``out`` has n = 1 for digests of ``one`` and -1 for those of ``other``.

    ``pairs`` has a unique ``pair`` and two arrays of distinct digests. Pairs
    whose tables leave cells unpeeled are tried again with tables four times as
    wide, until all are done.
    """
    done, width = None, STRATUM
    while True:
        sizes = F.size("one") + F.size("other")
        signed = F.concat(
            F.transform("one", lambda h: F.struct(h.alias("h"), F.lit(1).alias("n"))), F.transform("other", lambda h: F.struct(h.alias("h"), F.lit(-1).alias("n")))
        )
        # all rows of a pair stay in the task that holds it, so the groupings below shuffle nothing
        entries = pairs.repartition(shard_count(pairs), "pair").select("pair", F.ceil(sizes / STRATUM).alias("strata"), F.explode_outer(signed).alias("e"))
        entries = entries.select("pair", F.pmod(F.xxhash64("e.h", F.lit("stratum")), F.greatest("strata", F.lit(1))).alias("stratum"), "e.h", "e.n")
        entries = entries.select("*", F.explode(F.array(*[_cell(F.col("h"), k, width) for k in range(3)])).alias("cell"))
        cells = entries.groupBy("pair", "stratum", "cell").agg(
            F.sum("n").cast("int").alias("n"), F.bit_xor("h").alias("h"), F.bit_xor(F.xxhash64("h")).alias("check")
        )
        left = F.struct("cell", "n", "h", "check")
        tables = cells.groupBy("pair", "stratum").agg(F.collect_list(F.when((F.col("n") != 0) | (F.col("h") != 0), left)).alias("cells"))
        tables = tables.select("pair", _peeled(F.col("cells"), width).alias("peeled"))
        tried = tables.groupBy("pair").agg(
            F.flatten(F.collect_list("peeled.out")).alias("out"), F.max(F.size("peeled.left") > 0).alias("stuck")
        ).checkpoint()
        good = tried.where("NOT stuck").select("pair", F.size("out").alias("differing"), "out")
        done = good if done is None else done.union(good)
        stuck = tried.where("stuck").select("pair")
        if stuck.isEmpty():
            return done
        pairs, width = pairs.join(stuck, "pair", "left_semi"), width * 4


def likeness(differing: Column, one: Column, other: Column) -> Column:
    """Jaccard similarity of two digest sets from their sizes and the number of digests in which they differ."""
    both = one + other
    return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing)).cast("double")


def compare_versions(versions: DataFrame, id_col: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """Fingerprints of texts and of their versions, and what these and other texts have in common with them.

    ``versions`` has a unique id, ``text``, ``edited`` (a later version) and
    ``other`` (another text); nulls are empty texts. Returns doc_id,
    ``fingerprint`` and ``edited_fingerprint``, which depend on nothing but the
    text they are made of; ``near_edited`` and ``near_other``, from 0 to 1 (two
    empty texts are alike); and the paragraph digests ``removed`` and ``added``
    that only the text or only its later version holds. The columns named in
    ``carry`` follow unchanged.
    """
    sets = versions.select(
        F.col(id_col).alias("doc_id"), *carry, digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), digests(F.col("other")).alias("following"))
    sets = _written(sets)
    found = _written(peeled_differences(sets, ["own", "changed", "following"]))
    # texts too different for tables of the first one's size
    missed = sets.join(found.where("changed_out IS NULL OR following_out IS NULL").select("doc_id", "changed_out", "following_out"), "doc_id")
    pair = lambda v: missed.where(f"{v}_out IS NULL").select(F.struct("doc_id", F.lit(v).alias("version")).alias("pair"), F.col("own").alias("one"), F.col(v).alias("other"))
    larger = differences(pair("changed").union(pair("following"))).groupBy("pair.doc_id").agg(
        *[F.first(F.when(F.col("pair.version") == v, F.col("out")), ignorenulls=True).alias(f"{v}_larger") for v in ("changed", "following")]
    )
    out = lambda v: F.coalesce(f"{v}_out", f"{v}_larger")
    sizes = [F.size(v).alias(f"{v}_size") for v in ("own", "changed", "following")]
    # the tables are the bulk of the result: they are made last, where the document's other rows come to, and never sent on
    prints = tables(sets, ["own", "changed"])
    return prints.join(sets.select("doc_id", *carry, *sizes), "doc_id").join(found, "doc_id").join(larger, "doc_id", "left").select(
        "doc_id", *carry, F.col("own_table").alias("fingerprint"), F.col("changed_table").alias("edited_fingerprint"),
        likeness(F.size(out("changed")), F.col("own_size"), F.col("changed_size")).alias("near_edited"),
        likeness(F.size(out("following")), F.col("own_size"), F.col("following_size")).alias("near_other"),
        _sided(out("changed"), 1).alias("removed"), _sided(out("changed"), -1).alias("added"),
    )


def _written(rows: DataFrame) -> DataFrame:
    """The rows, read back from a compressed table in the shared folder."""
    path = fresh_folder(rows.sparkSession, "fingerprints")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
