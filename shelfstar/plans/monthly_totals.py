"""Monthly sales totals that are stored and kept current from what each load changed.

Totals of lines and units per month, store and product belong to a state of the
sales fact and lie in ``monthly_totals/<fact state>/<calendar state>/`` below
the warehouse root. Bringing them up to date compares the fact's current state with the
newest one that has totals, writes the changed lines with their old and new
values to ``changes/<old state>/<new state>/``, and books these on the stored
totals: a report never counts the whole fact again. Both states are bucketed on blocks of
the lines' keys, so the comparison shuffles neither.

Prices and costs are joined when totals are read, so that a new price restates
every month. Each write goes to a folder of its own, and readers take a complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.merge import BLOCK
from shelfstar.operators.partitions import kept_in_blocks
from shelfstar.operators.star import calendar_from_dimension, dimension_by_source_id
from shelfstar.schemas import TARGET_TABLES
from shelfstar.sources.warehouse import Warehouse, _hadoop_path, path_exists

MONTH_KEYS = ["yyyy_mm", "idStore", "idProduct"]
_TOTALS = "yyyy_mm string, idStore long, idProduct long, lines long, units long"
_VALUES = ["date", "idStore", "idProduct", "unitsSold"]
_LINE = "struct<date: date, idStore: bigint, idProduct: bigint, unitsSold: smallint>"


def _complete(spark: SparkSession, folder: str) -> str | None:
    """A completely written copy below ``folder``; all copies hold the same rows."""
    path, fs = _hadoop_path(spark, folder)
    copies = sorted(x.getPath().toString() for x in fs.listStatus(path)) if fs.exists(path) else []
    return next((x for x in copies if path_exists(spark, f"{x}/_SUCCESS")), None)


def _write(rows: DataFrame, folder: str) -> str:
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    with kept_in_blocks(rows.sparkSession):
        rows.write.mode("errorifexists").parquet(path)
    return path


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """(rowKey, old, new) of every sale line whose values differ between two states read with their blocks; ``old`` or ``new`` is NULL where a state lacks the line."""
    of = lambda state, name: state.select(BLOCK, "rowKey", F.struct(*_VALUES).alias(name))
    return of(before, "old").join(of(after, "new"), [BLOCK, "rowKey"], "full").where(~F.col("old").eqNullSafe(F.col("new"))).drop(BLOCK)


def month_totals(lines: DataFrame, calendar: DataFrame, weight: Column | None = None) -> DataFrame:
    """Lines and units per month, store and product; a line counts ``weight`` times, and not at all if the calendar lacks its date."""
    weight = F.lit(1) if weight is None else weight
    daily = lines.groupBy("date", "idStore", "idProduct").agg(
        F.sum(weight).alias("lines"), F.sum(weight * F.col("unitsSold").cast("long")).alias("units"))
    months = F.broadcast(calendar.select("date", F.col("yearMonth").alias("yyyy_mm")))
    return daily.join(months, "date").groupBy(MONTH_KEYS).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))


def book_changes(totals: DataFrame, changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stored totals after changed lines left their old months, stores and products and came to their new ones."""
    moves = F.array(F.struct(F.lit(-1).alias("weight"), F.col("old").alias("line")), F.struct(F.lit(1).alias("weight"), F.col("new").alias("line")))
    moved = changes.select(F.inline(moves)).where("line IS NOT NULL").select("weight", "line.*")
    every = totals.unionByName(month_totals(moved, calendar, F.col("weight")))
    return every.groupBy(MONTH_KEYS).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units")).where("lines != 0")


def update_monthly_totals(wh: Warehouse) -> DataFrame:
    """Bring the stored totals up to the warehouse's current sales, and return them.

    The first call, and the first one after the calendar was loaded anew, counts all lines.
    """
    spark, calendar_state = wh.spark, wh.current_state(TARGET_TABLES["calendar"])
    states = [r["target_path"] for r in wh.state_history(TARGET_TABLES["sales"])]
    if not states or calendar_state is None:
        return spark.createDataFrame([], _TOTALS)
    name = lambda path: path.rstrip("/").rsplit("/", 1)[-1]
    folder = lambda state: f"{wh.root}/monthly_totals/{name(state)}/{name(calendar_state)}"
    current = states[-1]
    known = next((s for s in reversed(states) if _complete(spark, folder(s)) and path_exists(spark, s)), None)
    if known != current:
        calendar, sales = calendar_from_dimension(wh.read_table("calendar")), wh.read_state("sales", current, blocks=True)
        if known is None:
            totals = month_totals(sales, calendar)
        else:
            feed = f"{wh.root}/changes/{name(known)}/{name(current)}"
            path = _complete(spark, feed) or _write(changed_lines(wh.read_state("sales", known, blocks=True), sales), feed)
            changes = spark.read.schema(f"rowKey string, old {_LINE}, new {_LINE}").parquet(path)
            totals = book_changes(spark.read.schema(_TOTALS).parquet(_complete(spark, folder(known))), changes, calendar)
        _write(totals, folder(current))
    return spark.read.schema(_TOTALS).parquet(_complete(spark, folder(current)))


def valued_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Totals with turnover and cost at the products' present prices; both are NULL for an unknown product."""
    prices = dimension_by_source_id(products).select(F.col("id").alias("idProduct"), "price", "cost")
    money = lambda price: (F.col("units").cast("decimal(20,0)") * F.col(price)).cast("decimal(38,2)")
    return totals.join(prices, "idProduct", "left").select(*MONTH_KEYS, "lines", "units", money("price").alias("turnover"), money("cost").alias("cogs"))
