"""Named queries for staging, defaults, quality checks and data investigations.

Each function takes ``(spark, folder)`` and reads the source extracts it
needs from ``folder``. Staging queries use batch 1 at 2024-01-01 00:00:00
UTC. Beside each query is its DuckDB SQL over views named like the source
tables, for the tests to compare against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.functions.defaults import PRODUCT_DEFAULTS, SALES_DEFAULTS, fill_defaults
from shelfstar.operators import analysis, quality, staging
from shelfstar.operators.star import products_as_loaded, sales_as_loaded
from shelfstar.sources.files import read_source

FIRST_LOAD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SECOND_LOAD = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

# Warehouse text lengths that staging cuts to.
TEXT_LIMITS = {
    "stores": {"name": 50, "city": 50, "location": 50},
    "products": {"name": 50, "category": 50},
    "sales": {"receipt": 200},
}
# Columns each warehouse table requires.
REQUIRED = {
    "stores": ["name", "city", "location", "id"],
    "products": ["id"],
    "calendar": ["datekey"],
}


def read_sales_source(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sales source under its declared schema."""
    return read_source(spark, folder, "sales")


READ_SALES_SOURCE_SQL = "SELECT id, date, idStore, idProduct, unitsSold, receipt FROM src_sales"


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_sales(read_source(spark, folder, "sales"), 1, FIRST_LOAD)


STAGE_SALES_SQL = """
SELECT CAST(id AS VARCHAR) AS rowKey, date, idStore, idProduct, unitsSold, substr(receipt, 1, 200) AS receipt,
       1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated
FROM src_sales
"""


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_products(read_source(spark, folder, "products"), 1, FIRST_LOAD)


STAGE_PRODUCTS_SQL = """
SELECT CAST(id AS VARCHAR) AS rowKey, substr(name, 1, 50) AS name, substr(category, 1, 50) AS category,
       cost::DECIMAL(19,2) AS cost, price::DECIMAL(19,2) AS price,
       1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated
FROM src_products
"""


def stage_stores(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_stores(read_source(spark, folder, "stores"), 1, FIRST_LOAD)


STAGE_STORES_SQL = """
SELECT CAST(id AS VARCHAR) AS rowKey, substr(name, 1, 50) AS name, substr(city, 1, 50) AS city,
       substr(location, 1, 50) AS location, 1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated
FROM src_stores
"""


def stage_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_inventory(read_source(spark, folder, "inventory"), 1, FIRST_LOAD)


STAGE_INVENTORY_SQL = """
SELECT CAST(id AS VARCHAR) AS rowKey, idStore, idProduct, InStock::INTEGER AS InStock,
       1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated
FROM src_inventory
"""


def fill_product_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return fill_defaults(read_source(spark, folder, "products"), PRODUCT_DEFAULTS)


FILL_PRODUCT_DEFAULTS_SQL = """
SELECT id, name, COALESCE(category, 'n/a') AS category, COALESCE(cost, 0)::DECIMAL(18,2) AS cost,
       COALESCE(price, 0)::DECIMAL(18,2) AS price
FROM src_products
"""


def fill_sales_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return fill_defaults(read_source(spark, folder, "sales"), SALES_DEFAULTS)


FILL_SALES_DEFAULTS_SQL = """
SELECT id, date, COALESCE(idStore, 0) AS idStore, COALESCE(idProduct, 0) AS idProduct,
       COALESCE(unitsSold, 0)::SMALLINT AS unitsSold, COALESCE(receipt, '0') AS receipt
FROM src_sales
"""

_FIRST_ISSUE_SQL = """CASE WHEN idStore IS NULL OR idStore < 0 THEN 'Invalid idStore'
            WHEN idProduct IS NULL OR idProduct < 0 THEN 'Invalid idProduct'
            WHEN receipt IS NULL OR trim(receipt, ' ') = '' THEN 'Invalid receipt'
            WHEN unitsSold IS NULL OR unitsSold < 0 THEN 'Possible return or invalid unitsSold' END"""


def sales_row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines of sales batch 1 with their first failing rule."""
    staged = staging.stage_sales(read_source(spark, folder, "sales"), 1, FIRST_LOAD)
    return quality.quality_row_issues(staged, 1)


SALES_ROW_ISSUES_SQL = f"""
SELECT 1 AS BatchId, CAST(id AS VARCHAR) AS RowKey, {_FIRST_ISSUE_SQL} AS Issue
FROM src_sales WHERE {_FIRST_ISSUE_SQL} IS NOT NULL
"""


def quality_issue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Logged issues per batch (1: first extract, 2: later extract) and issue."""
    batches = [
        staging.stage_sales(read_source(spark, folder, "sales"), 1, FIRST_LOAD),
        staging.stage_sales(read_source(spark, folder, "sales", later=True), 2, SECOND_LOAD),
    ]
    both = batches[0].unionByName(batches[1])
    counts = (both.groupBy(F.col("rowBatchKey").alias("BatchId"), quality.first_issue().alias("Issue"))
              .agg(F.count(F.lit(1)).alias("lines")))
    total = F.sum("lines").over(Window.partitionBy("BatchId"))  # a few issues a batch
    return counts.withColumn("share", F.col("lines") / total).where(F.col("Issue").isNotNull())


QUALITY_ISSUE_SUMMARY_SQL = f"""
WITH b AS (SELECT 1 AS BatchId, * FROM src_sales UNION ALL SELECT 2 AS BatchId, * FROM src_sales_update),
     n AS (SELECT BatchId, COUNT(*) AS rows FROM b GROUP BY 1),
     i AS (SELECT BatchId, {_FIRST_ISSUE_SQL} AS Issue FROM b)
SELECT i.BatchId, i.Issue, COUNT(*)::BIGINT AS lines, COUNT(*)::DOUBLE / MAX(n.rows) AS share
FROM i JOIN n USING (BatchId) WHERE i.Issue IS NOT NULL GROUP BY 1, 2
"""


def sales_batch_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Strict gate rows for the later sales extract staged as batch 2."""
    staged = staging.stage_sales(read_source(spark, folder, "sales", later=True), 2, SECOND_LOAD)
    return quality.sales_batch_gates(staged, 2)


SALES_BATCH_GATES_SQL = """
WITH g AS (SELECT COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE receipt IS NULL OR trim(receipt, ' ') = '' OR unitsSold IS NULL
                                   OR unitsSold = 0 OR idStore IS NULL OR idStore = 0 OR idProduct IS NULL
                                   OR idProduct = 0) AS bad
           FROM src_sales_update)
SELECT 2 AS BatchID, 'Records Existence' AS CheckType, CASE WHEN n > 0 THEN 'Pass' ELSE 'Fail' END AS CheckResult,
       CASE WHEN n = 0 THEN 'No records found for the provided BatchId in the staging table.' END AS ErrorMessage
FROM g
UNION ALL
SELECT 2, 'Field Emptiness Check', CASE WHEN bad = 0 THEN 'Pass' ELSE 'Fail' END,
       CASE WHEN bad > 0 THEN 'One or more records have empty receipt, unitsSold, idStore, or idProduct fields.' END
FROM g WHERE n > 0
"""


def invalid_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_sales_lines(read_source(spark, folder, "sales"))


INVALID_SALES_LINES_SQL = """
SELECT id, receipt_empty, units_empty, store_empty, product_empty FROM (
  SELECT id, (receipt IS NULL OR trim(receipt, ' ') = '') AS receipt_empty,
         (unitsSold IS NULL OR unitsSold = 0) AS units_empty,
         (idStore IS NULL OR idStore = 0) AS store_empty,
         (idProduct IS NULL OR idProduct = 0) AS product_empty
  FROM src_sales) t
WHERE receipt_empty OR units_empty OR store_empty OR product_empty
"""


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_pairs(read_source(spark, folder, "inventory"))


DUPLICATE_KEY_CHECK_SQL = """
SELECT idStore, idProduct, COUNT(*)::BIGINT AS copies, list_sort(list(id)) AS ids,
       MIN(InStock)::INTEGER AS min_stock, MAX(InStock)::INTEGER AS max_stock
FROM src_inventory WHERE idStore IS NOT NULL AND idProduct IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1
"""


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    tables = {e: read_source(spark, folder, e) for e in REQUIRED}
    return quality.required_field_counts(tables, REQUIRED)


REQUIRED_FIELD_CHECK_SQL = """
SELECT entity, column_name, null_rows::BIGINT AS null_rows, null_rows = 0 AS passed FROM (
  SELECT 'stores' AS entity, 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS null_rows FROM src_stores
  UNION ALL SELECT 'stores', 'city', COUNT(*) FILTER (WHERE city IS NULL) FROM src_stores
  UNION ALL SELECT 'stores', 'location', COUNT(*) FILTER (WHERE location IS NULL) FROM src_stores
  UNION ALL SELECT 'stores', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM src_stores
  UNION ALL SELECT 'products', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM src_products
  UNION ALL SELECT 'calendar', 'datekey', COUNT(*) FILTER (WHERE datekey IS NULL) FROM src_calendar) t
"""


def overlong_text_values(spark: SparkSession, folder: str) -> DataFrame:
    tables = {e: read_source(spark, folder, e) for e in TEXT_LIMITS}
    return quality.overlong_text_values(tables, TEXT_LIMITS)


OVERLONG_TEXT_VALUES_SQL = """
SELECT 'stores' AS entity, 'name' AS column_name, id AS source_id, length(name)::INTEGER AS length,
       substr(name, 1, 50) AS kept FROM src_stores WHERE length(name) > 50
UNION ALL SELECT 'stores', 'city', id, length(city), substr(city, 1, 50) FROM src_stores WHERE length(city) > 50
UNION ALL SELECT 'stores', 'location', id, length(location), substr(location, 1, 50) FROM src_stores
  WHERE length(location) > 50
UNION ALL SELECT 'products', 'name', id, length(name), substr(name, 1, 50) FROM src_products WHERE length(name) > 50
UNION ALL SELECT 'products', 'category', id, length(category), substr(category, 1, 50) FROM src_products
  WHERE length(category) > 50
UNION ALL SELECT 'sales', 'receipt', id, length(receipt), substr(receipt, 1, 200) FROM src_sales
  WHERE length(receipt) > 200
"""


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.repeated_sale_lines(read_source(spark, folder, "sales"))


REPEATED_SALE_LINES_SQL = """
SELECT MIN(id) AS first_id, COUNT(*)::BIGINT AS copies, list_sort(list(id)) AS ids
FROM src_sales GROUP BY date, idStore, idProduct, unitsSold, receipt HAVING COUNT(*) > 1
"""


def receipts_spanning_stores_or_days(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.receipts_spanning_stores_or_days(sales_as_loaded(read_source(spark, folder, "sales")))


RECEIPTS_SPANNING_STORES_OR_DAYS_SQL = """
SELECT receipt, lines, stores, dates FROM (
  SELECT lower(rtrim(COALESCE(receipt, '0'))) AS receipt, COUNT(*)::BIGINT AS lines,
         COUNT(DISTINCT COALESCE(idStore, 0))::BIGINT AS stores, COUNT(DISTINCT date)::BIGINT AS dates
  FROM src_sales GROUP BY 1) t
WHERE stores > 1 OR dates > 1
"""


def late_arriving_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.late_arriving_sales(read_source(spark, folder, "sales"),
                                        read_source(spark, folder, "sales", later=True))


LATE_ARRIVING_SALES_SQL = """
SELECT u.id, u.date, strftime(u.date, '%Y-%m') AS yyyy_mm,
       ((SELECT MAX(date) FROM src_sales) - u.date)::INTEGER AS days_late
FROM src_sales_update u
WHERE u.id NOT IN (SELECT id FROM src_sales) AND u.date IS NOT NULL
  AND u.date < (SELECT MAX(date) FROM src_sales)
"""


def sales_changes_second_batch(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_changes(read_source(spark, folder, "sales"),
                                  read_source(spark, folder, "sales", later=True))


SALES_CHANGES_SECOND_BATCH_SQL = """
SELECT u.id,
       CASE WHEN s.id IS NULL THEN 'new'
            WHEN u.date IS NOT DISTINCT FROM s.date AND u.idStore IS NOT DISTINCT FROM s.idStore
             AND u.idProduct IS NOT DISTINCT FROM s.idProduct AND u.unitsSold IS NOT DISTINCT FROM s.unitsSold
             AND u.receipt IS NOT DISTINCT FROM s.receipt THEN 'unchanged'
            ELSE 'corrected' END AS kind,
       CASE WHEN s.id IS NULL THEN []::VARCHAR[] ELSE list_filter([
            CASE WHEN u.date IS DISTINCT FROM s.date THEN 'date' END,
            CASE WHEN u.idStore IS DISTINCT FROM s.idStore THEN 'idStore' END,
            CASE WHEN u.idProduct IS DISTINCT FROM s.idProduct THEN 'idProduct' END,
            CASE WHEN u.unitsSold IS DISTINCT FROM s.unitsSold THEN 'unitsSold' END,
            CASE WHEN u.receipt IS DISTINCT FROM s.receipt THEN 'receipt' END], lambda x: x IS NOT NULL) END AS changed
FROM src_sales_update u LEFT JOIN src_sales s ON u.id = s.id
"""


def product_changes_second_batch(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.product_changes(products_as_loaded(read_source(spark, folder, "products")),
                                    products_as_loaded(read_source(spark, folder, "products", later=True)))


PRODUCT_CHANGES_SECOND_BATCH_SQL = """
WITH o AS (SELECT id, name, COALESCE(category, 'n/a') AS category, COALESCE(cost, 0) AS cost,
                  COALESCE(price, 0)::DECIMAL(18,2) AS price FROM src_products),
     n AS (SELECT id, name, COALESCE(category, 'n/a') AS category, COALESCE(cost, 0) AS cost,
                  COALESCE(price, 0)::DECIMAL(18,2) AS price FROM src_products_update)
SELECT n.id, n.name IS DISTINCT FROM o.name AS name_changed,
       n.category IS DISTINCT FROM o.category AS category_changed,
       n.cost IS DISTINCT FROM o.cost AS cost_changed, n.price IS DISTINCT FROM o.price AS price_changed,
       NOT (n.name IS DISTINCT FROM o.name OR n.category IS DISTINCT FROM o.category
            OR n.cost IS DISTINCT FROM o.cost OR n.price IS DISTINCT FROM o.price) AS unchanged,
       o.price AS old_price, n.price AS new_price
FROM n JOIN o ON n.id = o.id
"""


def orphan_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.orphan_sales_lines(sales_as_loaded(read_source(spark, folder, "sales")),
                                       read_source(spark, folder, "stores"),
                                       read_source(spark, folder, "products"),
                                       read_source(spark, folder, "calendar"))


ORPHAN_SALES_LINES_SQL = """
SELECT id, no_store, no_product, no_date FROM (
  SELECT s.id, COALESCE(s.idStore, 0) NOT IN (SELECT id FROM src_stores) AS no_store,
         COALESCE(s.idProduct, 0) NOT IN (SELECT id FROM src_products) AS no_product,
         (s.date IS NULL OR s.date NOT IN (SELECT date FROM src_calendar)) AS no_date
  FROM src_sales s) t
WHERE no_store OR no_product OR no_date
"""


def calendar_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.calendar_coverage_gaps(read_source(spark, folder, "sales"),
                                           read_source(spark, folder, "calendar"))


CALENDAR_COVERAGE_GAPS_SQL = """
SELECT date, COUNT(*)::BIGINT AS lines, SUM(unitsSold)::BIGINT AS units FROM src_sales
WHERE date IS NULL OR date NOT IN (SELECT date FROM src_calendar) GROUP BY 1
"""


def price_change_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.price_change_restatement(
        sales_as_loaded(read_source(spark, folder, "sales")), read_source(spark, folder, "calendar"),
        products_as_loaded(read_source(spark, folder, "products")),
        products_as_loaded(read_source(spark, folder, "products", later=True)))


PRICE_CHANGE_RESTATEMENT_SQL = """
WITH b AS (SELECT id, COALESCE(price, 0) AS price FROM src_products),
     u AS (SELECT id, COALESCE(price, 0) AS price FROM src_products_update),
     p AS (SELECT COALESCE(b.id, u.id) AS id, b.price AS price_before, COALESCE(u.price, b.price) AS price_after
           FROM b FULL OUTER JOIN u ON b.id = u.id),
     s AS (SELECT date, idProduct, COALESCE(unitsSold, 0) AS unitsSold FROM src_sales)
SELECT c.yearMonth AS yyyy_mm,
       SUM(COALESCE(s.unitsSold * p.price_before, 0))::DECIMAL(38,2) AS turnover_before,
       SUM(s.unitsSold * p.price_after)::DECIMAL(38,2) AS turnover_after,
       (SUM(s.unitsSold * p.price_after) - SUM(COALESCE(s.unitsSold * p.price_before, 0)))::DECIMAL(38,2) AS delta
FROM s JOIN src_calendar c ON s.date = c.date JOIN p ON s.idProduct = p.id
GROUP BY 1
"""


def sales_with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_with_calendar(read_source(spark, folder, "sales"),
                                        read_source(spark, folder, "calendar"))


SALES_WITH_CALENDAR_SQL = """
SELECT s.id, s.date, s.idStore, s.idProduct, s.unitsSold, c.datekey, c.year, c.monthName,
       c.yearMonth AS yyyy_mm, c.yearWeek AS yyyy_ww
FROM src_sales s JOIN src_calendar c ON s.date = c.date
"""


def sales_with_product(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_with_product(sales_as_loaded(read_source(spark, folder, "sales")),
                                       products_as_loaded(read_source(spark, folder, "products")))


SALES_WITH_PRODUCT_SQL = """
SELECT s.id, s.idProduct, COALESCE(s.unitsSold, 0)::SMALLINT AS unitsSold,
       COALESCE(p.price, 0)::DECIMAL(18,2) AS price, COALESCE(p.cost, 0)::DECIMAL(18,2) AS cost,
       (COALESCE(s.unitsSold, 0) * COALESCE(p.price, 0))::DECIMAL(25,2) AS line_turnover,
       (COALESCE(s.unitsSold, 0) * COALESCE(p.cost, 0))::DECIMAL(25,2) AS line_cost
FROM src_sales s JOIN src_products p ON s.idProduct = p.id
"""
