"""Sales, turnover, basket and stock reports.

Every report takes the fact and dimension DataFrames it needs, already in
their loaded form (defaults filled). Money stays decimal; sums of money are
``decimal(38,2)``. Grouped sums are computed partially on each map task
before the shuffle, so a hot store, product or basket costs one partial row
per task, not one task per hot key.

Prices and costs are the product's current values, so a later price update
restates all past turnover and cost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.functions.text import basket_key, equals_all, loose_equals
from shelfstar.operators.partitions import spread
from shelfstar.operators.star import (join_inventory_star, join_sales_calendar, join_sales_product,
                                      join_sales_star, join_sales_store)

MONEY_SUM = T.DecimalType(38, 2)
LINE_MONEY = T.DecimalType(25, 2)

# Calendar grains: output column name and the calendar expression behind it.
GRAINS: dict[str, tuple[str, str]] = {
    "year": ("year", "CAST(year AS INT)"),
    "month": ("yyyy_mm", "yearMonth"),
    "week": ("yyyy_ww", "yearWeek"),
    "day": ("date", "date"),
}


def line_turnover() -> Column:
    return (F.col("unitsSold") * F.col("price")).cast(LINE_MONEY)


def line_cost() -> Column:
    return (F.col("unitsSold") * F.col("cost")).cast(LINE_MONEY)


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def product_totals(lines: DataFrame, keys: list[str | Column], products: DataFrame,
                   columns: tuple[str, ...] = ("price",), with_lines: bool = False) -> DataFrame:
    """Units (and line counts) per ``keys`` and product, with the product's current attributes.

    Lines are summed per key and product before they meet the products, so
    the product join sees one row per group instead of one per sale line:
    when products are too large to broadcast, only these partial totals are
    shuffled, not the fact. Prices are per product, so ``units * price`` per
    group equals the sum of the line values exactly.
    """
    agg = [F.sum("unitsSold").alias("_units")]
    if with_lines:
        agg.append(F.count(F.lit(1)).alias("_lines"))
    per = lines.groupBy(*keys, "idProduct").agg(*agg)
    return join_sales_product(per, products, columns)


def group_turnover() -> Column:
    return (F.col("_units") * F.col("price")).cast(MONEY_SUM)


def group_cost() -> Column:
    return (F.col("_units") * F.col("cost")).cast(MONEY_SUM)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value (text ignores case and trailing spaces)."""
    return df.where(equals_all(**values))


def sum_global(df: DataFrame, column: str | Column, alias: str) -> DataFrame:
    """Ungrouped SUM: skips NULLs, one NULL row on empty input."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(F.sum(c).alias(alias))


# --- the five original reports -------------------------------------------

def units_sold_in_month(sales: DataFrame, calendar: DataFrame, year: int, month_name: str,
                        store: int) -> DataFrame:
    """Units sold by one store in one calendar month (month name ignores case and trailing spaces)."""
    cal = calendar.where((F.col("year").cast(T.IntegerType()) == year)
                         & loose_equals("monthName", month_name))
    lines = join_sales_calendar(sales.where(F.col("idStore") == store), cal, ["date"])
    return sum_global(lines, "unitsSold", "units").select(F.col("units").cast(T.LongType()))


def units_sold_in_store(sales: DataFrame, store: int) -> DataFrame:
    """All-time units of one store, dated or not; NULL when the store has no line."""
    return sum_global(sales.where(F.col("idStore") == store), "unitsSold", "units").select(
        F.col("units").cast(T.LongType()))


def cost_in_month(sales: DataFrame, calendar: DataFrame, products: DataFrame, year: int,
                  month_name: str, store: int) -> DataFrame:
    """Sum of unit cost over one store's lines in one month, not multiplied by units."""
    cal = calendar.where((F.col("year").cast(T.IntegerType()) == year)
                         & loose_equals("monthName", month_name))
    lines = join_sales_calendar(sales.where(F.col("idStore") == store), cal, ["date"])
    per = product_totals(lines, [], products, ("cost",), with_lines=True)
    return per.agg(money_sum(F.col("_lines") * F.col("cost")).alias("cost"))

def receipt_turnover(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Value of each basket: sum of units times current price over its lines."""
    lines = join_sales_product(sales, products, ("price",))
    return lines.groupBy(basket_key().alias("receipt")).agg(money_sum(line_turnover()).alias("turnover"))


def avg_of_groups(groups: DataFrame, measure: str, alias: str, scale: int = 4) -> DataFrame:
    """Mean over group totals, each group weighing the same, rounded to ``scale`` places."""
    return groups.agg(F.round(F.avg(measure), scale).cast(T.DoubleType()).alias(alias))


def average_turnover(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean basket value over all baskets."""
    return avg_of_groups(receipt_turnover(sales, products), "turnover", "averageTurnover")


def stock_lookup(inventory: DataFrame, stores: DataFrame, products: DataFrame, store_name: str,
                 product_name: str) -> DataFrame:
    """InStock of each stock row whose store and product names match (no aggregation)."""
    st = stores.where(loose_equals("name", store_name))
    pr = products.where(loose_equals("name", product_name))
    return join_inventory_star(inventory, st, pr).select(F.col("InStock").cast(T.IntegerType()))


# --- breakdowns by period, store and product ------------------------------

def _period_frame(lines: DataFrame, grain: str) -> tuple[str, DataFrame]:
    name, expr = GRAINS[grain]
    return name, lines.withColumn("_period", F.expr(expr))


def units_by_period(sales: DataFrame, calendar: DataFrame, grain: str,
                    by: tuple[str, ...] = ("idStore", "idProduct")) -> DataFrame:
    """Units sold per calendar period (year, month, ISO week or day) and the ``by`` columns."""
    lines = join_sales_calendar(sales, calendar)
    name, lines = _period_frame(lines, grain)
    return (lines.groupBy(F.col("_period").alias(name), *by)
            .agg(F.sum("unitsSold").cast(T.LongType()).alias("units")))


def turnover_by_period(sales: DataFrame, calendar: DataFrame, products: DataFrame, grain: str,
                       by: tuple[str, ...] = ("idStore", "idProduct")) -> DataFrame:
    """Turnover (units times current price) per period and the ``by`` columns."""
    name, lines = _period_frame(join_sales_calendar(sales, calendar), grain)
    keys = ["_period", *[c for c in by if c != "idProduct"]]
    per = product_totals(lines, keys, products, ("price",))
    if "idProduct" in by:
        return per.select(F.col("_period").alias(name), *by, group_turnover().alias("turnover"))
    return per.groupBy(F.col("_period").alias(name), *by).agg(money_sum(group_turnover()).alias("turnover"))

def cost_by_period(sales: DataFrame, calendar: DataFrame, products: DataFrame, grain: str,
                   by: tuple[str, ...] = ("idStore", "idProduct")) -> DataFrame:
    """Cost of goods (units times unit cost) per period and the ``by`` columns."""
    name, lines = _period_frame(join_sales_calendar(sales, calendar), grain)
    keys = ["_period", *[c for c in by if c != "idProduct"]]
    per = product_totals(lines, keys, products, ("cost",))
    if "idProduct" in by:
        return per.select(F.col("_period").alias(name), *by, group_cost().alias("cogs"))
    return per.groupBy(F.col("_period").alias(name), *by).agg(money_sum(group_cost()).alias("cogs"))

def total_turnover(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Turnover over all lines that have a product, dated or not."""
    per = product_totals(sales, [], products, ("price",))
    return per.agg(money_sum(group_turnover()).alias("turnover"))

def total_units_sold(sales: DataFrame) -> DataFrame:
    """Units over all lines; NULL on an empty table."""
    return sum_global(sales, "unitsSold", "units").select(F.col("units").cast(T.LongType()))


def average_items_per_basket(sales: DataFrame) -> DataFrame:
    """Mean units per basket (units, not lines; returns subtract)."""
    baskets = sales.groupBy(basket_key()).agg(F.sum("unitsSold").alias("items"))
    return avg_of_groups(baskets, "items", "averageItems")


def stock_by(inventory: DataFrame, stores: DataFrame, products: DataFrame,
             by: tuple[str, ...]) -> DataFrame:
    """Stock on hand per store, per product or per pair (NULL counts skipped)."""
    rows = join_inventory_star(inventory, stores, products)
    return rows.groupBy(*by).agg(F.sum("InStock").cast(T.LongType()).alias("stock"))


def stock_by_store(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    return stock_by(inventory, stores, products, ("idStore", "store_name"))


def stock_by_product(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    rows = join_inventory_star(inventory, stores, products)
    return rows.groupBy("idProduct", "product_name").agg(
        F.sum("InStock").cast(T.LongType()).alias("stock"),
        F.count_distinct("idStore").alias("stores"))


def stock_by_store_product(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    return stock_by(inventory, stores, products, ("idStore", "idProduct"))


def stock_value_by_store(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Units on hand per store, valued at unit cost and at retail price.

    ``products`` has the load's defaults (missing money is 0.00). Stock is
    summed per store and product before the product join, so only those
    partial totals meet the products.
    """
    per = (inventory.groupBy("idStore", "idProduct").agg(F.sum("InStock").alias("_units")))
    priced = join_sales_product(per, products, ("price", "cost"))
    named = join_sales_store(priced, stores, ("name",))
    return named.groupBy("idStore", "store_name").agg(
        F.sum("_units").cast(T.LongType()).alias("stock"),
        money_sum(group_cost()).alias("stock_at_cost"),
        money_sum(group_turnover()).alias("stock_at_price"))


def stock_value_by_product(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Units on hand per product across stores, valued at unit cost and at retail price.

    Stock rows count when their store and product exist; ``products`` has the
    load's defaults.
    """
    known = inventory.join(stores.select(F.col("id").alias("idStore")), "idStore", "left_semi")
    per = known.groupBy("idStore", "idProduct").agg(F.sum("InStock").alias("_units"))
    priced = join_sales_product(per, products, ("name", "price", "cost"))
    return priced.groupBy("idProduct", "product_name").agg(
        F.sum("_units").cast(T.LongType()).alias("stock"),
        money_sum(group_cost()).alias("stock_at_cost"),
        money_sum(group_turnover()).alias("stock_at_price"))


def units_by_weekday_store(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Units and turnover per ISO weekday (1 Monday .. 7 Sunday) and store, over dated lines.

    Lines of an unknown product count in the units and add no turnover.
    """
    lines = join_sales_calendar(sales, calendar, ["date"]).withColumn(
        "weekday", F.extract(F.lit("DAYOFWEEK_ISO"), F.col("date")).cast(T.IntegerType()))
    per = lines.groupBy("weekday", "idStore", "idProduct").agg(F.sum("unitsSold").alias("_units"))
    prices = products.select(F.col("id").alias("idProduct"), "price")
    return per.join(prices, "idProduct", "left").groupBy("weekday", "idStore").agg(
        F.sum("_units").cast(T.LongType()).alias("units"),
        F.coalesce(money_sum(group_turnover()), F.lit(0).cast(MONEY_SUM)).alias("turnover"))


def turnover_and_cost_by_month_store(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Units, turnover and cost of goods per month and store."""
    lines = join_sales_calendar(sales, calendar, ["date", "yearMonth"])
    per = product_totals(lines, ["yearMonth", "idStore"], products, ("price", "cost"))
    return per.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idStore").agg(
        F.sum("_units").cast(T.LongType()).alias("units"),
        money_sum(group_turnover()).alias("turnover"), money_sum(group_cost()).alias("cogs"))


def abc_product_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's turnover, its place in the running share of the total, and class A, B or C.

    Products are ranked by turnover, equal ones by id. Those that begin below
    80% of the total are A, below 95% B, the rest and those without turnover C.
    The running total adds up bands of similar turnover first (a few thousand
    at most), then the products within each band, so no task sorts them all.
    """
    units = sales.groupBy(F.col("idProduct").alias("id")).agg(F.sum("unitsSold").alias("_units"))
    turnover = F.coalesce(F.col("_units") * F.col("price"), F.lit(0)).cast(MONEY_SUM)
    per = products.join(units, "id", "left").select(F.col("id").alias("idProduct"), turnover.alias("turnover"))
    per = per.withColumn("_band", F.when(F.col("turnover") > 0, F.floor(64 * F.log2(F.col("turnover").cast(T.DoubleType())))))
    bands = per.where("_band IS NOT NULL").groupBy("_band").agg(money_sum(F.col("turnover")).alias("_sum"))
    higher = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("_band", F.coalesce(F.sum("_sum").over(higher), F.lit(0)).cast(MONEY_SUM).alias("_before"),
                         F.sum("_sum").over(Window.partitionBy()).cast(MONEY_SUM).alias("_total"))
    own = Window.partitionBy("_band").orderBy(F.col("turnover").desc(), "idProduct").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per.where("_band IS NOT NULL").join(F.broadcast(bands), "_band").withColumn(
        "_upto", (F.col("_before") + F.sum("turnover").over(own)).cast(MONEY_SUM))
    before = (F.col("_upto") - F.col("turnover")) * 100
    share = F.try_divide(F.col("_upto").cast(T.DoubleType()), F.col("_total").cast(T.DoubleType()))
    ranked = ranked.select("idProduct", "turnover", share.alias("cumulative_share"),
                           F.when(before < F.col("_total") * 80, "A").when(before < F.col("_total") * 95, "B")
                           .otherwise("C").alias("class"))
    rest = per.where("_band IS NULL").select(
        "idProduct", "turnover", F.lit(None).cast(T.DoubleType()).alias("cumulative_share"), F.lit("C").alias("class"))
    return ranked.union(rest)


# --- margin, baskets, rankings -------------------------------------------

def gross_margin_by_month_store(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Turnover, cost of goods, margin and margin share per month and store."""
    lines = join_sales_calendar(sales, calendar, ["date", "yearMonth"])
    per = product_totals(lines, ["yearMonth", "idStore"], products, ("price", "cost"))
    agg = per.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idStore").agg(
        money_sum(group_turnover()).alias("turnover"), money_sum(group_cost()).alias("cogs"))
    margin = (F.col("turnover") - F.col("cogs")).cast(MONEY_SUM)
    return agg.withColumn("margin", margin).withColumn(
        "margin_pct", F.when(F.col("turnover") != 0,
                             F.col("margin").cast(T.DoubleType()) / F.col("turnover").cast(T.DoubleType())))

def average_basket_by_store_month(sales: DataFrame, calendar: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Baskets and mean basket value per month and store (a basket counts once per pair)."""
    lines = join_sales_star(sales, calendar, products, ["date", "yearMonth"], ("price",))
    baskets = lines.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idStore", basket_key().alias("b")).agg(
        F.sum(line_turnover()).alias("value"))
    return baskets.groupBy("yyyy_mm", "idStore").agg(
        F.count(F.lit(1)).alias("baskets"),
        (F.sum("value").cast(T.DoubleType()) / F.count(F.lit(1))).alias("avg_basket"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Number of baskets holding each number of lines, and their share of all baskets."""
    sizes = sales.groupBy(basket_key().alias("b")).agg(F.count(F.lit(1)).alias("lines_per_basket"))
    dist = sizes.groupBy("lines_per_basket").agg(F.count(F.lit(1)).alias("baskets"))
    total = dist.agg(F.sum("baskets")).scalar()
    return dist.withColumn("share", F.col("baskets").cast(T.DoubleType()) / total.cast(T.DoubleType()))


def top_products_by_month_turnover(sales: DataFrame, calendar: DataFrame, products: DataFrame,
                                   k: int = 10) -> DataFrame:
    """The ``k`` products with the highest turnover per month, ties to the smaller id.

    The rank filter sits right on the window, so Spark inserts a per-task
    group limit before the shuffle: each task ships at most ``k`` rows per
    month, however many products a month has.
    """
    per = turnover_by_period(sales, calendar, products, "month", by=("idProduct",))
    w = Window.partitionBy("yyyy_mm").orderBy(F.col("turnover").desc(), F.col("idProduct").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("yyyy_mm", F.col("rank").cast(T.IntegerType()), "idProduct", "turnover"))


def store_rank_by_year_turnover(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Stores ranked by turnover within each year; equal turnovers share a rank."""
    per = turnover_by_period(sales, calendar, products, "year", by=("idStore",))
    w = Window.partitionBy("year").orderBy(F.col("turnover").desc())
    return per.withColumn("rank", F.rank().over(w).cast(T.IntegerType()))


def previous_month(yyyy_mm: Column) -> Column:
    """'YYYY-MM' of the calendar month before."""
    return F.date_format(F.add_months(F.to_date(F.concat(yyyy_mm, F.lit("-01"))), -1), "yyyy-MM")


def turnover_month_over_month(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly turnover per store beside the immediately preceding month's, with growth.

    The store's last month with sales counts only if it is the month before;
    after a month without sales there is NULL.
    """
    monthly = turnover_by_period(sales, calendar, products, "month", by=("idStore",))
    w = Window.partitionBy("idStore").orderBy("yyyy_mm")
    follows = F.lag("yyyy_mm").over(w) == previous_month(F.col("yyyy_mm"))
    joined = monthly.withColumn("prev_turnover", F.when(follows, F.lag("turnover").over(w)))
    growth = F.try_divide((F.col("turnover") - F.col("prev_turnover")).cast(T.DoubleType()),
                          F.col("prev_turnover").cast(T.DoubleType()))
    return joined.select("yyyy_mm", "idStore", "turnover", "prev_turnover", growth.alias("growth"))


def units_year_to_date_by_store(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly units per store and their running total within the calendar year."""
    lines = join_sales_calendar(sales, calendar, ["date", "year", "yearMonth"])
    monthly = lines.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idStore", "year").agg(
        F.sum("unitsSold").cast(T.LongType()).alias("units"))
    w = (Window.partitionBy("idStore", "year").orderBy("yyyy_mm")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("yyyy_mm", "idStore", "units",
                          F.sum("units").over(w).cast(T.LongType()).alias("ytd_units"))


def category_turnover_share(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Turnover per product category and year, and its share of the year's turnover.

    Categories compare trimmed and case-insensitively; the output shows the
    trimmed, lower-cased text.
    """
    lines = join_sales_calendar(sales, calendar, ["date", "year"])
    per = product_totals(lines, ["year"], products, ("price", "category"))
    agg = per.groupBy(F.col("year").cast(T.IntegerType()).alias("year"),
                      F.lower(F.trim(F.col("category"))).alias("category")).agg(
        money_sum(group_turnover()).alias("turnover"))
    year_total = F.sum("turnover").over(Window.partitionBy("year"))
    return agg.withColumn("share", F.try_divide(F.col("turnover").cast(T.DoubleType()),
                                                year_total.cast(T.DoubleType())))


def turnover_by_city_location(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Units and turnover per store city and location (trimmed, case and accents kept)."""
    per = product_totals(sales, ["idStore"], products, ("price",))
    lines = join_sales_store(per, stores, ("city", "location"))
    return lines.groupBy(F.trim("city").alias("city"), F.trim("location").alias("location")).agg(
        F.sum("_units").cast(T.LongType()).alias("units"),
        money_sum(group_turnover()).alias("turnover"))

def returns_by_store_month(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Returned units (negative unitsSold) and their value per month and store."""
    returns = join_sales_calendar(sales.where(F.col("unitsSold") < 0), calendar, ["date", "yearMonth"])
    per = product_totals(returns, ["yearMonth", "idStore"], products, ("price",), with_lines=True)
    return per.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idStore").agg(
        F.sum("_lines").cast(T.LongType()).alias("return_lines"),
        (-F.sum("_units")).cast(T.LongType()).alias("returned_units"),
        (-F.sum(group_turnover())).cast(MONEY_SUM).alias("returned_value"))

def return_rate_by_product_month(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units sold, units returned and the return rate per month and product, over dated lines.

    Sold units are the positive unitsSold, returned units minus the negative
    ones; return_rate = returned / sold as a double, NULL when nothing was sold.
    """
    lines = join_sales_calendar(sales, calendar, ["date", "yearMonth"])
    units = F.col("unitsSold")
    per = lines.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idProduct").agg(
        F.sum(F.when(units > 0, units).otherwise(0)).cast(T.LongType()).alias("sold_units"),
        (-F.sum(F.when(units < 0, units).otherwise(0))).cast(T.LongType()).alias("returned_units"))
    return per.withColumn("return_rate", F.when(
        F.col("sold_units") > 0,
        F.col("returned_units").cast(T.DoubleType()) / F.col("sold_units").cast(T.DoubleType())))


# --- stock against recent sales -------------------------------------------

def recent_units(sales: DataFrame, days: int = 28) -> DataFrame:
    """Units per (idStore, idProduct) over the ``days`` days ending at the latest sale date."""
    latest = sales.agg(F.max("date")).scalar()
    recent = sales.where(F.col("date") > F.date_sub(latest, days))
    return recent.groupBy("idStore", "idProduct").agg(F.sum("unitsSold").alias("units"))


def stock_per_pair(inventory: DataFrame) -> DataFrame:
    return (inventory.where(F.col("idStore").isNotNull() & F.col("idProduct").isNotNull())
            .groupBy("idStore", "idProduct").agg(F.sum("InStock").alias("stock")))


def stock_days_of_cover(inventory: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Days of stock left per stocked pair at the selling rate of the recent window.

    ``stock`` is NULL for a pair whose counts are all NULL, and so is its cover.
    """
    stock = stock_per_pair(inventory)
    units = recent_units(sales, days)
    joined = stock.join(units, ["idStore", "idProduct"], "left")
    rate = F.coalesce(F.col("units"), F.lit(0)).cast(T.DoubleType()) / F.lit(float(days))
    return joined.select(
        "idStore", "idProduct", F.col("stock").cast(T.LongType()).alias("stock"),
        rate.alias("daily_rate"),
        F.when(rate > 0, F.col("stock").cast(T.DoubleType()) / rate).alias("days_cover"))


def sold_but_out_of_stock(inventory: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Stocked pairs with no stock on hand but positive units in the recent window."""
    stock = stock_per_pair(inventory).withColumn("stock", F.coalesce(F.col("stock"), F.lit(0)))
    units = recent_units(sales.where(F.col("idStore").isNotNull() & F.col("idProduct").isNotNull()),
                         days)
    return (stock.where(F.col("stock") <= 0).join(units.where(F.col("units") > 0),
                                                  ["idStore", "idProduct"], "inner")
            .select("idStore", "idProduct", F.col("stock").cast(T.LongType()),
                    F.col("units").cast(T.LongType()).alias("units_28d")))


def stock_turnover_by_product(inventory: DataFrame, stores: DataFrame, products: DataFrame, sales: DataFrame,
                              days: int = 28) -> DataFrame:
    """Units sold in the recent window against units on hand, per stocked product.

    A low stock_turnover marks a slow mover; it is NULL without stock on hand.
    """
    stock = join_inventory_star(inventory, stores, products).groupBy("idProduct").agg(
        F.sum("InStock").cast(T.LongType()).alias("stock"))
    units = recent_units(sales, days).groupBy("idProduct").agg(F.sum("units").alias("_units"))
    sold = F.coalesce(F.col("_units"), F.lit(0)).cast(T.LongType())
    return stock.join(units, "idProduct", "left").select(
        "idProduct", "stock", sold.alias("units_28d"),
        F.when(F.col("stock") > 0, sold.cast(T.DoubleType()) / F.col("stock").cast(T.DoubleType())).alias("stock_turnover"))


def period_texts() -> dict[str, Column]:
    """The year, month, week and day that a line with calendar attributes belongs to."""
    return {"year": F.col("year"), "month": F.col("yearMonth"), "week": F.col("yearWeek"), "day": F.col("date").cast("string")}


def calendar_periods() -> Column:
    """(grain, period) of each of a line's ``period_texts``."""
    return F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), p.alias("period")) for g, p in period_texts().items()]))


def totals_all_periods(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Units, turnover and cost per year, month, week and day, by store and product, with all subtotals.

    ``idStore`` or ``idProduct`` is NULL where a row covers all of them. Lines
    are dealt once by store and product, so that the sums of every period are
    made where the lines are. Subtotals are first made for days, and only
    these few rows are added up to longer periods.
    """
    days = ["date", "year", "yearMonth", "yearWeek"]
    lines = sales.select("date", "idStore", "idProduct", F.col("unitsSold").cast("long").alias("_units"))
    lines = spread(lines, "idStore", "idProduct")
    prices = products.select(F.col("id").alias("idProduct"), "price", "cost")
    valued = lambda sums: sums.join(prices, "idProduct", "left").withColumns({"_turnover": group_turnover(), "_cost": group_cost()})
    units = F.sum("_units").alias("_units")
    added = [units, *(money_sum(F.col(c)).alias(c) for c in ("_turnover", "_cost"))]
    every = F.lit(None).cast("long")

    dated = join_sales_calendar(lines, calendar, days)
    parts = [valued(dated.groupBy(F.lit(grain).alias("grain"), text.alias("period"), "idStore", "idProduct").agg(units))
             for grain, text in period_texts().items()]
    by_store = valued(lines).groupBy("date", "idStore").agg(*added)
    by_product = valued(lines.groupBy("date", "idProduct").agg(units))
    for daily, keys in ((by_store, ["idStore"]), (by_product, ["idProduct"]), (by_store, [])):
        if not keys:
            daily = daily.groupBy("date").agg(*added)
        periods = join_sales_calendar(daily, calendar, days).select("*", calendar_periods())
        parts.append(periods.groupBy("grain", "period", *keys).agg(*added).withColumns({c: every for c in ("idStore", "idProduct") if c not in keys}))
    money = lambda c: F.coalesce(F.col(c).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))
    columns = ["grain", "period", "idStore", "idProduct", F.col("_units").alias("units"), money("_turnover").alias("turnover"), money("_cost").alias("cogs")]
    return reduce(DataFrame.union, [x.select(columns) for x in parts])
