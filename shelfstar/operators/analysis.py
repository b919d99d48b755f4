"""Data investigations: repeated lines, odd baskets, late rows, changes between extracts.

These answer questions a warehouse team asks before trusting a load: which
lines were scanned twice, which baskets mix stores or days, which rows
arrived late, what a later extract changes, and which facts the reports drop
because a dimension row is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.functions.text import basket_key
from shelfstar.operators.partitions import spread
from shelfstar.operators.reports import MONEY_SUM, line_turnover
from shelfstar.operators.star import join_sales_calendar, join_sales_product, join_sales_store

SALES_FIELDS = ["date", "idStore", "idProduct", "unitsSold", "receipt"]
PRODUCT_FIELDS = ["name", "category", "cost", "price"]


def repeated_sale_lines(sales: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in every field but the id (NULL equals NULL).

    The grouping keys are the five fields themselves, so NULLs group
    together and text compares exactly.
    """
    return (sales.groupBy(*SALES_FIELDS)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") > 1)
            .select("first_id", "copies", "ids"))


def receipts_spanning_stores_or_days(sales: DataFrame) -> DataFrame:
    """Baskets whose lines disagree on store or on (non-NULL) date.

    Distinct stores and dates are counted after a pre-aggregation to one row
    per (basket, store, date), so even a huge basket is reduced before its rows meet.
    Sets need no further shuffle, as counting two columns' distinct values would.
    """
    lines = sales.select(basket_key().alias("receipt"), "idStore", "date")
    per = spread(lines, "receipt", "idStore", "date").groupBy("receipt", "idStore", "date").agg(
        F.count(F.lit(1)).alias("n"))
    baskets = spread(per, "receipt").groupBy("receipt").agg(
        F.sum("n").cast(T.LongType()).alias("lines"),
        F.size(F.collect_set("idStore")).cast(T.LongType()).alias("stores"),
        F.size(F.collect_set("date")).cast(T.LongType()).alias("dates"))
    return baskets.where((F.col("stores") > 1) | (F.col("dates") > 1))


def late_arriving_sales(first: DataFrame, later: DataFrame) -> DataFrame:
    """Lines new in the later extract but dated before the first extract's latest date."""
    cutoff = first.agg(F.max("date")).scalar()
    new = later.join(first.select("id"), "id", "left_anti")
    return (new.where(F.col("date").isNotNull() & (F.col("date") < cutoff))
            .select("id", "date", F.date_format("date", "yyyy-MM").alias("yyyy_mm"),
                    F.datediff(cutoff, F.col("date")).cast(T.IntegerType()).alias("days_late")))


def _changed_list(pairs: list[tuple[str, Column]]) -> Column:
    """Names of the fields whose 'changed' condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                    lambda x: x.isNotNull())


def sales_changes(first: DataFrame, later: DataFrame) -> DataFrame:
    """Each later line classified 'new', 'unchanged' or 'corrected', with the changed fields."""
    old = first.select("id", *[F.col(c).alias(f"_old_{c}") for c in SALES_FIELDS],
                       F.lit(True).alias("_seen"))
    joined = later.join(old, "id", "left")
    pairs = [(c, ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))) for c in SALES_FIELDS]
    changed = _changed_list(pairs)
    kind = (F.when(F.col("_seen").isNull(), F.lit("new"))
            .when(F.size(changed) == 0, F.lit("unchanged")).otherwise(F.lit("corrected")))
    return joined.select("id", kind.alias("kind"),
                         F.when(F.col("_seen").isNull(), F.array().cast("array<string>"))
                         .otherwise(changed).alias("changed"))


def product_changes(first: DataFrame, later: DataFrame) -> DataFrame:
    """Per product in both extracts, which attributes the later one changes."""
    old = first.select("id", *[F.col(c).alias(f"_old_{c}") for c in PRODUCT_FIELDS])
    joined = later.join(old, "id", "inner")
    flags = {f"{c}_changed": ~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in PRODUCT_FIELDS}
    unchanged = ~(flags["name_changed"] | flags["category_changed"] | flags["cost_changed"]
                  | flags["price_changed"])
    return joined.select("id", *[v.alias(k) for k, v in flags.items()], unchanged.alias("unchanged"),
                         F.col("_old_price").alias("old_price"), F.col("price").alias("new_price"))


def orphan_sales_lines(sales: DataFrame, stores: DataFrame, products: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Lines that reports drop because their store, product or date has no dimension row.

    Each dimension contributes its key and a presence marker through a left
    join; dimension keys are unique, so no line is repeated.
    """
    st = stores.select(F.col("id").alias("_sid"), F.lit(True).alias("_has_store"))
    pr = products.select(F.col("id").alias("_pid"), F.lit(True).alias("_has_product"))
    cal = calendar.select(F.col("date").alias("_d"), F.lit(True).alias("_has_date"))
    joined = (sales.join(st, sales["idStore"] == st["_sid"], "left")
              .join(pr, F.col("idProduct") == pr["_pid"], "left")
              .join(F.broadcast(cal), F.col("date") == cal["_d"], "left"))
    flags = joined.select("id", F.col("_has_store").isNull().alias("no_store"),
                          F.col("_has_product").isNull().alias("no_product"),
                          F.col("_has_date").isNull().alias("no_date"))
    return flags.where(F.col("no_store") | F.col("no_product") | F.col("no_date"))


def calendar_coverage_gaps(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sale dates with no calendar row, and the undated lines, with their lines and units.

    Lines are first reduced to one row per date, so only distinct dates meet
    the calendar.
    """
    per_date = sales.groupBy("date").agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum("unitsSold").cast(T.LongType()).alias("units"))
    return per_date.join(F.broadcast(calendar.select("date")), "date", "left_anti")


def price_change_restatement(sales: DataFrame, calendar: DataFrame, before: DataFrame,
                             after_update: DataFrame) -> DataFrame:
    """Monthly turnover under the current prices and under the prices of a later extract.

    ``before`` and ``after_update`` hold products with defaults filled. The
    price after is the later extract's where it has the product, else the
    current one; products in neither drop out.
    """
    prices = (before.select("id", F.col("price").alias("price_before"))
              .join(after_update.select("id", F.col("price").alias("_new")), "id", "full_outer")
              .select(F.col("id").alias("_pid"), "price_before",
                      F.coalesce(F.col("_new"), F.col("price_before")).alias("price_after"),
                      F.col("price_before").isNotNull().alias("_in_before")))
    lines = join_sales_calendar(sales, calendar, ["date", "yearMonth"])
    per = lines.groupBy("yearMonth", "idProduct").agg(F.sum("unitsSold").alias("_units"))
    lines = per.join(prices, per["idProduct"] == prices["_pid"], "inner")
    units = F.col("_units")
    agg = lines.groupBy(F.col("yearMonth").alias("yyyy_mm")).agg(
        F.sum(F.when(F.col("_in_before"), units * F.col("price_before")).otherwise(F.lit(0)))
        .cast(MONEY_SUM).alias("turnover_before"),
        F.sum(units * F.col("price_after")).cast(MONEY_SUM).alias("turnover_after"))
    return agg.withColumn("delta", (F.col("turnover_after") - F.col("turnover_before")).cast(MONEY_SUM))


def sales_with_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each dated line with its calendar attributes, copied as text."""
    lines = join_sales_calendar(sales, calendar, ["date", "datekey", "year", "monthName",
                                                  "yearMonth", "yearWeek"])
    return lines.select("id", "date", "idStore", "idProduct", "unitsSold", "datekey", "year",
                        "monthName", F.col("yearMonth").alias("yyyy_mm"),
                        F.col("yearWeek").alias("yyyy_ww"))


def sales_with_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its product's current price and cost, and its line value and cost."""
    lines = join_sales_product(sales, products, ("price", "cost"))
    money = T.DecimalType(25, 2)
    return lines.select("id", "idProduct", "unitsSold", "price", "cost",
                        (F.col("unitsSold") * F.col("price")).cast(money).alias("line_turnover"),
                        (F.col("unitsSold") * F.col("cost")).cast(money).alias("line_cost"))


def sales_star_wide(sales: DataFrame, calendar: DataFrame, products: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """One wide row per line that has a calendar day, a product and a store."""
    lines = join_sales_calendar(sales, calendar, ["date", "yearMonth"])
    lines = join_sales_product(lines, products, ("name", "category", "price", "cost"))
    lines = join_sales_store(lines, stores, ("name", "city"))
    money = T.DecimalType(25, 2)
    return lines.select("id", "date", F.col("yearMonth").alias("yyyy_mm"), "store_name", "city",
                        "product_name", "category", "unitsSold", "receipt",
                        line_turnover().cast(money).alias("turnover"),
                        (F.col("unitsSold") * F.col("cost")).cast(money).alias("cost"))
