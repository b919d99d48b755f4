"""Named report queries over a folder of source extracts.

Each function takes ``(spark, folder)``, reads the extracts it needs from
``folder`` under their declared schemas, applies the loads' defaults ("as
loaded") and runs one report. Nothing is persisted: a report builds only the
tables it needs.

Beside each query is the same report in DuckDB SQL over views named like the
source tables (``src_sales``, ...). The tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators import baskets, matching, reports, transfers
from shelfstar.operators.star import join_inventory_star, products_as_loaded, sales_as_loaded
from shelfstar.sources.files import read_source


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_as_loaded(read_source(spark, folder, "sales"))


def _store_sales(spark: SparkSession, folder: str, store: int) -> DataFrame:
    """One store's lines as loaded. The store filter runs on the stored column,
    before defaults, so it reaches the Parquet scan; a store id other than the
    default 0 selects the same lines either way."""
    return sales_as_loaded(read_source(spark, folder, "sales").where(F.col("idStore") == store))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return products_as_loaded(read_source(spark, folder, "products"))


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "calendar")


def _stores(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "stores")


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "inventory")


# Common SQL pieces: sales and products as loaded, and money line values.
_SALES_SQL = """(SELECT id, date, COALESCE(idStore, 0) AS idStore, COALESCE(idProduct, 0) AS idProduct,
       COALESCE(unitsSold, 0)::SMALLINT AS unitsSold, COALESCE(receipt, '0') AS receipt
  FROM src_sales)"""
_PRODUCTS_SQL = """(SELECT id, name, COALESCE(category, 'n/a') AS category,
       COALESCE(cost, 0)::DECIMAL(18,2) AS cost, COALESCE(price, 0)::DECIMAL(18,2) AS price
  FROM src_products)"""


def units_sold_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold by store 3 in April 2021."""
    return reports.units_sold_in_month(_store_sales(spark, folder, 3), _calendar(spark, folder), 2021,
                                       "april", 3)


UNITS_SOLD_IN_MONTH_SQL = f"""
SELECT SUM(s.unitsSold)::BIGINT AS units
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date
WHERE CAST(c.year AS INTEGER) = 2021 AND lower(rtrim(c.monthName)) = 'april' AND s.idStore = 3
"""


def units_sold_in_store(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units sold by store 5."""
    return reports.units_sold_in_store(_store_sales(spark, folder, 5), 5)


UNITS_SOLD_IN_STORE_SQL = """
SELECT SUM(unitsSold)::BIGINT AS units FROM src_sales WHERE idStore = 5
"""


def cost_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of unit cost over store 2's lines in May 2021."""
    return reports.cost_in_month(_store_sales(spark, folder, 2), _calendar(spark, folder),
                                 _products(spark, folder), 2021, "may", 2)


COST_IN_MONTH_SQL = f"""
SELECT SUM(p.cost)::DECIMAL(38,2) AS cost
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
WHERE CAST(c.year AS INTEGER) = 2021 AND lower(rtrim(c.monthName)) = 'may' AND s.idStore = 2
"""


def receipt_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Value of each basket."""
    return reports.receipt_turnover(_sales(spark, folder), _products(spark, folder))


RECEIPT_TURNOVER_SQL = f"""
SELECT lower(rtrim(s.receipt)) AS receipt, SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
FROM {_SALES_SQL} s JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
GROUP BY 1
"""


def average_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Mean basket value over all baskets."""
    return reports.average_turnover(_sales(spark, folder), _products(spark, folder))


AVERAGE_TURNOVER_SQL = f"""
SELECT round(AVG(turnover), 4)::DOUBLE AS averageTurnover
FROM ({RECEIPT_TURNOVER_SQL}) t
"""


def stock_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of 'GLOW RACE CAR' in 'toyvale online'."""
    return reports.stock_lookup(_inventory(spark, folder), _stores(spark, folder),
                                read_source(spark, folder, "products"), "toyvale online",
                                "GLOW RACE CAR")


STOCK_LOOKUP_SQL = """
SELECT i.InStock::INTEGER AS InStock
FROM src_inventory i JOIN src_stores s ON i.idStore = s.id JOIN src_products p ON i.idProduct = p.id
WHERE lower(rtrim(s.name)) = 'toyvale online' AND lower(rtrim(p.name)) = 'glow race car'
"""


def units_by_month_store_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_period(_sales(spark, folder), _calendar(spark, folder), "month",
                                   ("idStore", "idProduct"))


UNITS_BY_MONTH_STORE_PRODUCT_SQL = f"""
SELECT c.yearMonth AS yyyy_mm, s.idStore, s.idProduct, SUM(s.unitsSold)::BIGINT AS units
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2, 3
"""


def units_by_week_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_period(_sales(spark, folder), _calendar(spark, folder), "week", ("idStore",))


UNITS_BY_WEEK_STORE_SQL = f"""
SELECT c.yearWeek AS yyyy_ww, s.idStore, SUM(s.unitsSold)::BIGINT AS units
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2
"""


def units_by_day_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_period(_sales(spark, folder), _calendar(spark, folder), "day", ("idProduct",))


UNITS_BY_DAY_PRODUCT_SQL = f"""
SELECT c.date AS date, s.idProduct, SUM(s.unitsSold)::BIGINT AS units
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2
"""


def units_by_year_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_period(_sales(spark, folder), _calendar(spark, folder), "year", ("idStore",))


UNITS_BY_YEAR_STORE_SQL = f"""
SELECT CAST(c.year AS INTEGER) AS year, s.idStore, SUM(s.unitsSold)::BIGINT AS units
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2
"""


def turnover_by_month_store_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_by_period(_sales(spark, folder), _calendar(spark, folder),
                                      _products(spark, folder), "month", ("idStore", "idProduct"))


TURNOVER_BY_MONTH_STORE_PRODUCT_SQL = f"""
SELECT c.yearMonth AS yyyy_mm, s.idStore, s.idProduct,
       SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
GROUP BY 1, 2, 3
"""


def turnover_by_year_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_by_period(_sales(spark, folder), _calendar(spark, folder),
                                      _products(spark, folder), "year", ("idStore",))


TURNOVER_BY_YEAR_STORE_SQL = f"""
SELECT CAST(c.year AS INTEGER) AS year, s.idStore, SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
GROUP BY 1, 2
"""


def total_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_turnover(_sales(spark, folder), _products(spark, folder))


TOTAL_TURNOVER_SQL = f"""
SELECT SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
FROM {_SALES_SQL} s JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
"""


def total_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_units_sold(read_source(spark, folder, "sales"))


TOTAL_UNITS_SOLD_SQL = "SELECT SUM(unitsSold)::BIGINT AS units FROM src_sales"


def cost_of_goods_by_month_store_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_by_period(_sales(spark, folder), _calendar(spark, folder),
                                  _products(spark, folder), "month", ("idStore", "idProduct"))


COST_OF_GOODS_BY_MONTH_STORE_PRODUCT_SQL = f"""
SELECT c.yearMonth AS yyyy_mm, s.idStore, s.idProduct, SUM(s.unitsSold * p.cost)::DECIMAL(38,2) AS cogs
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
GROUP BY 1, 2, 3
"""


def average_items_per_basket(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_items_per_basket(_sales(spark, folder))


AVERAGE_ITEMS_PER_BASKET_SQL = f"""
SELECT round(AVG(items), 4)::DOUBLE AS averageItems
FROM (SELECT lower(rtrim(receipt)) AS b, SUM(unitsSold) AS items FROM {_SALES_SQL} s GROUP BY 1) t
"""


def stock_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_store(_inventory(spark, folder), _stores(spark, folder),
                                  read_source(spark, folder, "products"))


_INVENTORY_STAR_SQL = """(SELECT i.id, i.idStore, s.name AS store_name, i.idProduct, p.name AS product_name,
       i.InStock
  FROM src_inventory i JOIN src_stores s ON i.idStore = s.id JOIN src_products p ON i.idProduct = p.id)"""

STOCK_BY_STORE_SQL = f"""
SELECT idStore, store_name, SUM(InStock)::BIGINT AS stock FROM {_INVENTORY_STAR_SQL} t GROUP BY 1, 2
"""


def stock_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_product(_inventory(spark, folder), _stores(spark, folder),
                                    read_source(spark, folder, "products"))


STOCK_BY_PRODUCT_SQL = f"""
SELECT idProduct, product_name, SUM(InStock)::BIGINT AS stock, COUNT(DISTINCT idStore)::BIGINT AS stores
FROM {_INVENTORY_STAR_SQL} t GROUP BY 1, 2
"""


def stock_by_store_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_store_product(_inventory(spark, folder), _stores(spark, folder),
                                          read_source(spark, folder, "products"))


STOCK_BY_STORE_PRODUCT_SQL = f"""
SELECT idStore, idProduct, SUM(InStock)::BIGINT AS stock FROM {_INVENTORY_STAR_SQL} t GROUP BY 1, 2
"""


def stock_value_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per store valued at unit cost and retail price."""
    return reports.stock_value_by_store(_inventory(spark, folder), _stores(spark, folder),
                                        _products(spark, folder))


STOCK_VALUE_BY_STORE_SQL = f"""
SELECT i.idStore, s.name AS store_name, SUM(i.InStock)::BIGINT AS stock,
       SUM(i.InStock * p.cost)::DECIMAL(38,2) AS stock_at_cost,
       SUM(i.InStock * p.price)::DECIMAL(38,2) AS stock_at_price
FROM src_inventory i JOIN src_stores s ON i.idStore = s.id JOIN {_PRODUCTS_SQL} p ON i.idProduct = p.id
GROUP BY 1, 2
"""


def stock_value_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per product across stores valued at unit cost and retail price."""
    return reports.stock_value_by_product(_inventory(spark, folder), _stores(spark, folder),
                                          _products(spark, folder))


STOCK_VALUE_BY_PRODUCT_SQL = f"""
SELECT i.idProduct, p.name AS product_name, SUM(i.InStock)::BIGINT AS stock,
       SUM(i.InStock * p.cost)::DECIMAL(38,2) AS stock_at_cost,
       SUM(i.InStock * p.price)::DECIMAL(38,2) AS stock_at_price
FROM src_inventory i JOIN src_stores s ON i.idStore = s.id JOIN {_PRODUCTS_SQL} p ON i.idProduct = p.id
GROUP BY 1, 2
"""


def units_by_weekday_store(spark: SparkSession, folder: str) -> DataFrame:
    """Units and turnover per ISO weekday and store."""
    return reports.units_by_weekday_store(_sales(spark, folder), _calendar(spark, folder),
                                          _products(spark, folder))


UNITS_BY_WEEKDAY_STORE_SQL = f"""
SELECT isodow(s.date)::INTEGER AS weekday, s.idStore, SUM(s.unitsSold)::BIGINT AS units,
       COALESCE(SUM(s.unitsSold * p.price), 0)::DECIMAL(38,2) AS turnover
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date LEFT JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
GROUP BY 1, 2
"""


def inventory_star(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock row with its store and product names."""
    rows = join_inventory_star(_inventory(spark, folder), _stores(spark, folder),
                               read_source(spark, folder, "products"))
    return rows.select("id", "idStore", "store_name", "idProduct", "product_name",
                       F.col("InStock").cast("int").alias("InStock"))


INVENTORY_STAR_SQL = f"""
SELECT id, idStore, store_name, idProduct, product_name, InStock::INTEGER AS InStock
FROM {_INVENTORY_STAR_SQL} t
"""


def gross_margin_by_month_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gross_margin_by_month_store(_sales(spark, folder), _calendar(spark, folder),
                                               _products(spark, folder))


GROSS_MARGIN_BY_MONTH_STORE_SQL = f"""
SELECT yyyy_mm, idStore, turnover, cogs, (turnover - cogs)::DECIMAL(38,2) AS margin,
       CASE WHEN turnover <> 0 THEN (turnover - cogs)::DOUBLE / turnover::DOUBLE END AS margin_pct
FROM (SELECT c.yearMonth AS yyyy_mm, s.idStore,
             SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover,
             SUM(s.unitsSold * p.cost)::DECIMAL(38,2) AS cogs
      FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date
      JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id GROUP BY 1, 2) t
"""


def average_basket_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_basket_by_store_month(_sales(spark, folder), _calendar(spark, folder),
                                                 _products(spark, folder))


AVERAGE_BASKET_BY_STORE_MONTH_SQL = f"""
SELECT yyyy_mm, idStore, COUNT(*)::BIGINT AS baskets, AVG(value)::DOUBLE AS avg_basket
FROM (SELECT c.yearMonth AS yyyy_mm, s.idStore, lower(rtrim(s.receipt)) AS b,
             SUM(s.unitsSold * p.price) AS value
      FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date
      JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id GROUP BY 1, 2, 3) t
GROUP BY 1, 2
"""


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_size_distribution(_sales(spark, folder))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT lines_per_basket, COUNT(*)::BIGINT AS baskets,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM (SELECT lower(rtrim(receipt)) AS b, COUNT(*)::BIGINT AS lines_per_basket FROM {_SALES_SQL} s GROUP BY 1) t
GROUP BY 1
"""


def top_products_by_month_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_month_turnover(_sales(spark, folder), _calendar(spark, folder),
                                                  _products(spark, folder))


TOP_PRODUCTS_BY_MONTH_TURNOVER_SQL = f"""
SELECT yyyy_mm, rank::INTEGER AS rank, idProduct, turnover FROM (
  SELECT yyyy_mm, idProduct, turnover,
         row_number() OVER (PARTITION BY yyyy_mm ORDER BY turnover DESC, idProduct ASC) AS rank
  FROM (SELECT c.yearMonth AS yyyy_mm, s.idProduct, SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
        FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date
        JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id GROUP BY 1, 2) t) r
WHERE rank <= 10
"""


def store_rank_by_year_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_rank_by_year_turnover(_sales(spark, folder), _calendar(spark, folder),
                                               _products(spark, folder))


STORE_RANK_BY_YEAR_TURNOVER_SQL = f"""
SELECT year, idStore, turnover, (rank() OVER (PARTITION BY year ORDER BY turnover DESC))::INTEGER AS rank
FROM ({TURNOVER_BY_YEAR_STORE_SQL}) t
"""


def turnover_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_month_over_month(_sales(spark, folder), _calendar(spark, folder),
                                             _products(spark, folder))


TURNOVER_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT c.yearMonth AS yyyy_mm, s.idStore, SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
  FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date
  JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id GROUP BY 1, 2)
SELECT a.yyyy_mm, a.idStore, a.turnover, b.turnover AS prev_turnover,
       CASE WHEN b.turnover <> 0 THEN (a.turnover - b.turnover)::DOUBLE / b.turnover::DOUBLE END AS growth
FROM m a LEFT JOIN m b ON a.idStore = b.idStore
 AND b.yyyy_mm = strftime(CAST(a.yyyy_mm || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def units_year_to_date_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_year_to_date_by_store(_sales(spark, folder), _calendar(spark, folder))


UNITS_YEAR_TO_DATE_BY_STORE_SQL = f"""
SELECT yyyy_mm, idStore, units,
       (SUM(units) OVER (PARTITION BY idStore, year ORDER BY yyyy_mm
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS ytd_units
FROM (SELECT c.yearMonth AS yyyy_mm, c.year, s.idStore, SUM(s.unitsSold)::BIGINT AS units
      FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2, 3) t
"""


def category_turnover_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_turnover_share(_sales(spark, folder), _calendar(spark, folder),
                                           _products(spark, folder))


CATEGORY_TURNOVER_SHARE_SQL = f"""
SELECT year, category, turnover, turnover::DOUBLE / SUM(turnover) OVER (PARTITION BY year)::DOUBLE AS share
FROM (SELECT CAST(c.year AS INTEGER) AS year, lower(trim(p.category)) AS category,
             SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
      FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date
      JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id GROUP BY 1, 2) t
"""


def turnover_by_city_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_by_city_location(_sales(spark, folder), _stores(spark, folder),
                                             _products(spark, folder))


TURNOVER_BY_CITY_LOCATION_SQL = f"""
SELECT trim(st.city) AS city, trim(st.location) AS location, SUM(s.unitsSold)::BIGINT AS units,
       SUM(s.unitsSold * p.price)::DECIMAL(38,2) AS turnover
FROM {_SALES_SQL} s JOIN src_stores st ON s.idStore = st.id JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
GROUP BY 1, 2
"""


def returns_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_by_store_month(_sales(spark, folder), _calendar(spark, folder),
                                          _products(spark, folder))


RETURNS_BY_STORE_MONTH_SQL = f"""
SELECT c.yearMonth AS yyyy_mm, s.idStore, COUNT(*)::BIGINT AS return_lines,
       (-SUM(s.unitsSold))::BIGINT AS returned_units,
       (-SUM(s.unitsSold * p.price))::DECIMAL(38,2) AS returned_value
FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date JOIN {_PRODUCTS_SQL} p ON s.idProduct = p.id
WHERE s.unitsSold < 0 GROUP BY 1, 2
"""


def return_rate_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and returned, and the return rate, per month and product."""
    return reports.return_rate_by_product_month(_sales(spark, folder), _calendar(spark, folder))


RETURN_RATE_BY_PRODUCT_MONTH_SQL = f"""
SELECT yyyy_mm, idProduct, sold_units, returned_units,
       CASE WHEN sold_units > 0 THEN returned_units::DOUBLE / sold_units::DOUBLE END AS return_rate
FROM (SELECT c.yearMonth AS yyyy_mm, s.idProduct,
             SUM(CASE WHEN s.unitsSold > 0 THEN s.unitsSold ELSE 0 END)::BIGINT AS sold_units,
             (-SUM(CASE WHEN s.unitsSold < 0 THEN s.unitsSold ELSE 0 END))::BIGINT AS returned_units
      FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2) t
"""


def stock_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_days_of_cover(_inventory(spark, folder), read_source(spark, folder, "sales"))


STOCK_DAYS_OF_COVER_SQL = """
WITH st AS (SELECT idStore, idProduct, SUM(InStock)::BIGINT AS stock FROM src_inventory
            WHERE idStore IS NOT NULL AND idProduct IS NOT NULL GROUP BY 1, 2),
     u AS (SELECT idStore, idProduct, SUM(unitsSold) AS units FROM src_sales
           WHERE date > (SELECT MAX(date) FROM src_sales) - INTERVAL 28 DAY GROUP BY 1, 2)
SELECT st.idStore, st.idProduct, st.stock, COALESCE(u.units, 0)::DOUBLE / 28.0 AS daily_rate,
       CASE WHEN COALESCE(u.units, 0) > 0 THEN st.stock::DOUBLE / (u.units::DOUBLE / 28.0) END AS days_cover
FROM st LEFT JOIN u ON st.idStore = u.idStore AND st.idProduct = u.idProduct
"""


def sold_but_out_of_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sold_but_out_of_stock(_inventory(spark, folder), read_source(spark, folder, "sales"))


SOLD_BUT_OUT_OF_STOCK_SQL = """
WITH st AS (SELECT idStore, idProduct, COALESCE(SUM(InStock), 0)::BIGINT AS stock FROM src_inventory
            WHERE idStore IS NOT NULL AND idProduct IS NOT NULL GROUP BY 1, 2),
     u AS (SELECT idStore, idProduct, SUM(unitsSold)::BIGINT AS units FROM src_sales
           WHERE date > (SELECT MAX(date) FROM src_sales) - INTERVAL 28 DAY GROUP BY 1, 2)
SELECT st.idStore, st.idProduct, st.stock, u.units AS units_28d
FROM st JOIN u ON st.idStore = u.idStore AND st.idProduct = u.idProduct
WHERE st.stock <= 0 AND u.units > 0
"""


def abc_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class A, B or C of every product by its part in total turnover, to share out shelf space."""
    return reports.abc_product_classes(read_source(spark, folder, "sales"), _products(spark, folder))


ABC_PRODUCT_CLASSES_SQL = f"""
WITH t AS (SELECT p.id AS idProduct, COALESCE(u.units * p.price, 0)::DECIMAL(30,2) AS turnover
           FROM {_PRODUCTS_SQL} p LEFT JOIN (SELECT idProduct, SUM(unitsSold)::BIGINT AS units FROM src_sales GROUP BY 1) u
                ON u.idProduct = p.id),
     r AS (SELECT *, SUM(turnover) OVER (ORDER BY turnover DESC, idProduct ROWS UNBOUNDED PRECEDING) AS upto,
                  SUM(turnover) OVER () AS total
           FROM t WHERE turnover > 0)
SELECT idProduct, turnover::DECIMAL(38,2) AS turnover, upto::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (upto - turnover) * 100 < total * 80 THEN 'A' WHEN (upto - turnover) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS class
FROM r
UNION ALL SELECT idProduct, turnover::DECIMAL(38,2), NULL, 'C' FROM t WHERE turnover <= 0
"""


def stock_turnover_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold over the last 28 days against units on hand per product, to find slow movers."""
    return reports.stock_turnover_by_product(_inventory(spark, folder), _stores(spark, folder), _products(spark, folder),
                                             read_source(spark, folder, "sales"))


STOCK_TURNOVER_BY_PRODUCT_SQL = """
WITH st AS (SELECT i.idProduct, SUM(i.InStock)::BIGINT AS stock
            FROM src_inventory i JOIN src_stores s ON i.idStore = s.id JOIN src_products p ON i.idProduct = p.id GROUP BY 1),
     u AS (SELECT idProduct, SUM(unitsSold) AS units FROM src_sales
           WHERE date > (SELECT MAX(date) FROM src_sales) - INTERVAL 28 DAY GROUP BY 1)
SELECT st.idProduct, st.stock, COALESCE(u.units, 0)::BIGINT AS units_28d,
       CASE WHEN st.stock > 0 THEN COALESCE(u.units, 0)::DOUBLE / st.stock::DOUBLE END AS stock_turnover
FROM st LEFT JOIN u ON st.idProduct = u.idProduct
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share baskets, and how much more often than by chance."""
    return baskets.products_bought_together(read_source(spark, folder, "sales"), read_source(spark, folder, "products"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT lower(rtrim(receipt, ' ')) AS basket, idProduct AS p FROM src_sales
           WHERE trim(receipt, ' ') <> '' AND unitsSold > 0 AND idProduct IN (SELECT id FROM src_products)),
     n AS (SELECT p, COUNT(*)::DOUBLE AS n FROM b GROUP BY 1)
SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS baskets,
       COUNT(*) * (SELECT COUNT(DISTINCT basket) FROM b)::DOUBLE / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.basket = y.basket AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY 1, 2
"""


def sales_totals_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Units, turnover and cost of all years, months, weeks and days, by store and product, with subtotals."""
    return reports.totals_all_periods(_sales(spark, folder), _calendar(spark, folder), _products(spark, folder))


SALES_TOTALS_ALL_PERIODS_SQL = f"""
WITH l AS (SELECT s.idStore, s.idProduct, s.unitsSold, p.price, p.cost, c.*
           FROM {_SALES_SQL} s JOIN src_calendar c ON s.date = c.date LEFT JOIN {_PRODUCTS_SQL} p ON p.id = s.idProduct),
     g AS (SELECT 'year' AS grain, year AS period, * FROM l UNION ALL SELECT 'month', yearMonth, * FROM l
           UNION ALL SELECT 'week', yearWeek, * FROM l UNION ALL SELECT 'day', CAST(date AS VARCHAR), * FROM l)
SELECT grain, period, idStore, idProduct, SUM(unitsSold)::BIGINT AS units,
       COALESCE(SUM(unitsSold * price), 0)::DECIMAL(38,2) AS turnover, COALESCE(SUM(unitsSold * cost), 0)::DECIMAL(38,2) AS cogs
FROM g GROUP BY GROUPING SETS ((grain, period, idStore, idProduct), (grain, period, idStore), (grain, period, idProduct), (grain, period))
"""


def products_under_two_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Products of both extracts that were entered under more than one id, with their main id."""
    later = read_source(spark, folder, "products", later=True)
    return matching.products_under_two_ids(later.union(read_source(spark, folder, "products").join(later, "id", "left_anti")))


def stock_transfer_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product that stores with surplus stock should send to stores about to run out."""
    return transfers.stock_transfers(*(read_source(spark, folder, x) for x in ("inventory", "sales", "stores", "products")))


STOCK_TRANSFER_PROPOSAL_SQL = """
WITH need AS (SELECT idStore, idProduct, GREATEST(SUM(COALESCE(unitsSold, 0)), 0) AS need FROM src_sales
              WHERE date > (SELECT MAX(date) FROM src_sales) - INTERVAL 28 DAY GROUP BY 1, 2),
     stock AS (SELECT idStore, idProduct, SUM(COALESCE(InStock, 0)) AS stock FROM src_inventory
               WHERE idStore IN (SELECT id FROM src_stores) AND idProduct IN (SELECT id FROM src_products) GROUP BY 1, 2),
     spare AS (SELECT idStore, idProduct, stock - COALESCE(need, 0) AS spare FROM stock LEFT JOIN need USING (idStore, idProduct)),
     laid AS (SELECT *, SUM(ABS(spare)) OVER (PARTITION BY idProduct, spare > 0 ORDER BY ABS(spare) DESC, idStore
                                              ROWS UNBOUNDED PRECEDING) AS upto FROM spare WHERE spare <> 0)
SELECT g.idProduct, g.idStore AS from_store, l.idStore AS to_store,
       (LEAST(g.upto, l.upto) - GREATEST(g.upto - g.spare, l.upto + l.spare))::BIGINT AS units
FROM laid g JOIN laid l ON g.idProduct = l.idProduct AND g.spare > 0 AND l.spare < 0
 AND LEAST(g.upto, l.upto) > GREATEST(g.upto - g.spare, l.upto + l.spare)
"""
