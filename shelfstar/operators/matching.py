"""Products that were entered more than once, also under misspelled names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.text import is_blank
from shelfstar.operators.components import connected_components


def compared_name(name: str | Column) -> Column:
    """The name in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _one_typing_error(names: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes of distinct names (node, name) that one typing error tells apart.

    Each name is written without each of its characters, and with each two
    neighbours swapped. A dropped character or a swap leads to the other name
    itself; two names that differ in one character agree without it. So names
    meet by equality, and the work grows with the names' lengths, not with the
    number of pairs. No digit may differ.
    """
    solid = lambda c: ~c.rlike("[0-9]")
    at = names.select("node", "name", F.explode(F.expr("sequence(1, length(name))")).alias("i"))
    at = at.selectExpr("node", "i", "substring(name, i, 1) AS c", "substring(name, i + 1, 1) AS d", "left(name, i - 1) AS head", "substring(name, i + 1) AS tail")
    dropped = at.where(solid(F.col("c"))).select("node", "i", F.concat("head", "tail").alias("name"))
    swapped = at.where(solid(F.col("c")) & solid(F.col("d")) & (F.col("d") != "")).select(
        "node", F.expr("concat(head, d, c, substring(tail, 2))").alias("name"))
    same = dropped.select("node", "name").union(swapped).join(names.withColumnRenamed("node", "other"), "name")
    # names that agree without their i-th character: no more than there are characters
    least = F.min("node").over(Window.partitionBy("name", "i"))
    replaced = dropped.select(F.col("node").alias("a"), least.alias("b"))
    return same.select(F.col("node").alias("a"), F.col("other").alias("b")).union(replaced).where("a != b").distinct()


def products_under_two_ids(products: DataFrame) -> DataFrame:
    """(idProduct, main_id, name, price) of products whose name another product has too, or nearly so.

    Names match if they are equal, or equal but for one character inserted,
    dropped or replaced or two neighbours swapped, none of them a digit.
    Products linked by matches share the smallest id as ``main_id``. Products
    without a name match nothing.
    """
    named = products.where(~is_blank("name")).select("id", "name", "price", compared_name("name").alias("compared"))
    names = named.groupBy(F.col("compared").alias("name")).agg(F.min("id").alias("node"))
    groups = connected_components(_one_typing_error(names))
    main = names.join(groups, "node", "left").select(F.col("name").alias("compared"), F.coalesce("component", "node").alias("main_id"))
    found = named.join(main, "compared")
    several = found.groupBy("main_id").agg(F.count("*").alias("n")).where("n > 1")
    return found.join(several, "main_id", "left_semi").select(F.col("id").alias("idProduct"), "main_id", "name", "price")
