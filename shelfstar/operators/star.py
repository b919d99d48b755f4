"""Star joins of the sales and stock facts to their dimensions.

All joins are inner equi-joins: a fact row with no matching dimension row
drops out, including rows with a NULL date or an id defaulted to 0.

Join strategy: the calendar holds one row per day, a size fixed by the
calendar's span and not by the sales volume, so it is always broadcast.
Stores and products grow with the business, so they carry no hint: Spark
broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
size at run time) and falls back to a shuffled join when they are larger.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.functions.defaults import PRODUCT_DEFAULTS, SALES_DEFAULTS, fill_defaults

CALENDAR_COLUMNS = ["date", "datekey", "year", "monthNo", "monthName", "yearMonth", "week",
                    "yearWeek"]


def sales_as_loaded(sales: DataFrame) -> DataFrame:
    """Sale lines with the lenient load's defaults: NULL ids and units to 0, receipt to '0'."""
    return fill_defaults(sales, SALES_DEFAULTS)


def products_as_loaded(products: DataFrame) -> DataFrame:
    """Products with the load's defaults: category to 'n/a', cost and price to 0.00."""
    return fill_defaults(products, PRODUCT_DEFAULTS)


def calendar_from_dimension(dim: DataFrame) -> DataFrame:
    """The warehouse calendar dimension in source column names and text types."""
    return dim.select(
        "date", "datekey", F.col("year").cast("string").alias("year"),
        F.col("monthNo").cast("string").alias("monthNo"), "monthName",
        F.col("`yyyy-mm`").alias("yearMonth"), F.col("week").cast("string").alias("week"),
        F.col("`yyyy-ww`").alias("yearWeek"))


def dimension_by_source_id(dim: DataFrame) -> DataFrame:
    """A warehouse dimension keyed by the source id that facts carry.

    Facts hold source ids while dimension rows get surrogate ids, so facts
    join on the dimension's ``rowKey`` read as a number.
    """
    return dim.drop("id").withColumn("id", F.col("rowKey").cast(T.LongType()))


def join_sales_calendar(sales: DataFrame, calendar: DataFrame,
                        columns: list[str] | None = None) -> DataFrame:
    """Sale lines with calendar attributes of their date (calendar broadcast)."""
    cal = calendar.select(*(["date"] + [c for c in (columns or CALENDAR_COLUMNS) if c != "date"]))
    return sales.join(F.broadcast(cal), "date", "inner")


def join_sales_product(sales: DataFrame, products: DataFrame,
                       columns: tuple[str, ...] = ("price", "cost")) -> DataFrame:
    """Sale lines with the current attributes of their product (idProduct = id)."""
    prod = products.select(F.col("id").alias("_pid"), *[
        F.col(c).alias("product_name" if c == "name" else c) for c in columns])
    return sales.join(prod, sales["idProduct"] == prod["_pid"], "inner").drop("_pid")


def join_sales_store(sales: DataFrame, stores: DataFrame,
                     columns: tuple[str, ...] = ("name", "city", "location")) -> DataFrame:
    """Sale lines with their store's attributes (idStore = id)."""
    st = stores.select(F.col("id").alias("_sid"), *[
        F.col(c).alias("store_name" if c == "name" else c) for c in columns])
    return sales.join(st, sales["idStore"] == st["_sid"], "inner").drop("_sid")


def join_sales_star(sales: DataFrame, calendar: DataFrame, products: DataFrame,
                    calendar_columns: list[str] | None = None,
                    product_columns: tuple[str, ...] = ("price", "cost")) -> DataFrame:
    """Sale lines joined to the calendar, then to products."""
    return join_sales_product(join_sales_calendar(sales, calendar, calendar_columns), products,
                              product_columns)


def join_inventory_star(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows with store and product names (both ``name`` columns renamed)."""
    st = stores.select(F.col("id").alias("_sid"), F.col("name").alias("store_name"))
    pr = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    return (inventory.join(st, inventory["idStore"] == st["_sid"], "inner")
            .join(pr, F.col("idProduct") == pr["_pid"], "inner").drop("_sid", "_pid"))


def price_history(extracts: list[tuple[DataFrame, dt.date]]) -> DataFrame:
    """One row per product and period of unchanged price and cost, from product extracts and their days of effect.

    A product's first values hold from ever on (``valid_from`` is NULL) and its
    last ones for good (``valid_to`` is NULL); ``valid_to`` is the day after the period.
    """
    rows = [products_as_loaded(df).select(F.col("id").alias("idProduct"), F.lit(day).alias("_day"), "price", "cost")
            for df, day in extracts]
    by_day = Window.partitionBy("idProduct").orderBy("_day")
    values = F.struct("price", "cost")
    changes = reduce(DataFrame.union, rows).withColumn("_old", F.lag(values).over(by_day)).where(
        F.col("_old").isNull() | (F.col("_old") != values))
    return changes.select("idProduct", F.when(F.col("_old").isNotNull(), F.col("_day")).alias("valid_from"),
                          F.lead("_day").over(by_day).alias("valid_to"), "price", "cost")


def join_price_history(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales with the price and cost in force on their ``date``."""
    day = F.col("date")
    in_force = ((F.col("valid_from").isNull() | (F.col("valid_from") <= day))
                & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    return sales.join(history.withColumnRenamed("idProduct", "_pid"), (F.col("idProduct") == F.col("_pid")) & in_force
                      ).drop("_pid", "valid_from", "valid_to")
