"""Stock that stores should send to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.reports import recent_units, stock_per_pair


def stock_transfers(inventory: DataFrame, sales: DataFrame, stores: DataFrame, products: DataFrame, days: int = 28) -> DataFrame:
    """Units of each product that one store should send to another.

    A store needs what it sold in the last ``days`` days; it can give what it
    has beyond that, or lacks the rest. The store with most to give serves the
    one that lacks most. Laid end to end in this order, what stores give and
    what they lack divide the same line into sections, and each section between
    two ends is a transfer. So one pass in the order of these ends finds all of
    them, without pairing stores first.
    """
    stock = (stock_per_pair(inventory).join(stores.select(F.col("id").alias("idStore")), "idStore", "left_semi")
             .join(products.select(F.col("id").alias("idProduct")), "idProduct", "left_semi"))
    need = F.greatest(F.coalesce("units", F.lit(0)), F.lit(0))
    spare = stock.join(recent_units(sales, days), ["idStore", "idProduct"], "left").select(
        "idStore", "idProduct", (F.coalesce("stock", F.lit(0)) - need).alias("spare")).where("spare != 0")
    largest_first = Window.partitionBy("idProduct", F.col("spare") > 0).orderBy(F.abs("spare").desc(), "idStore")
    ends = spare.select("idProduct", "spare", "idStore", F.sum(F.abs("spare")).over(largest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    backwards = Window.partitionBy("idProduct").orderBy(F.col("end").desc(), F.col("spare"))
    store_at = lambda side: F.last(F.when(side, F.col("idStore")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    sections = ends.select("idProduct", store_at(F.col("spare") > 0).alias("from_store"), store_at(F.col("spare") < 0).alias("to_store"),
                           (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"))
    return sections.where("from_store IS NOT NULL AND to_store IS NOT NULL AND units > 0")
