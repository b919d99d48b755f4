"""Named load scenarios: first loads, second-batch upserts, audit and staging.

Each function takes ``(spark, folder)``, creates a new warehouse below the
session's shared folder (``spark.checkpoint.dir``), runs real loads from the
extracts in ``folder`` and returns the table, log or audit rows the scenario
asks for. Batch 1 loads at 2024-01-01 00:00:00 UTC, batch 2 at 2024-01-02.

The SQL beside each scenario states its result over the source views. New
surrogate ids count up in the numeric order of the source id, from one above
the largest id already in the table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators import merge, quality, reports
from shelfstar.operators.analysis import sales_star_wide as wide_rows
from shelfstar.operators.star import (calendar_from_dimension, dimension_by_source_id, join_price_history,
                                      join_sales_calendar, price_history, products_as_loaded, sales_as_loaded)
from shelfstar.operators.reconciliation import reconcile
from shelfstar.plans import loads, monthly_totals, retention
from shelfstar.schemas import SOURCE_TABLES, UPDATE_TABLES
from shelfstar.session import fresh_folder
from shelfstar.sources.files import read_source
from shelfstar.sources.warehouse import Warehouse

FIRST_LOAD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SECOND_LOAD = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a fresh folder below the shared folder."""
    return Warehouse(spark, fresh_folder(spark, name))


def _first_load(spark: SparkSession, folder: str, entity: str, name: str) -> DataFrame:
    wh = new_warehouse(spark, name)
    loads.load(wh, entity, read_source(spark, folder, entity), 1, FIRST_LOAD)
    return wh.read_table(entity)


def load_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Source stores as batch 1 into an empty store dimension."""
    return _first_load(spark, folder, "stores", "load_stores")


LOAD_STORES_SQL = """
SELECT row_number() OVER (ORDER BY id)::BIGINT AS id, CAST(id AS VARCHAR) AS rowKey,
       substr(name, 1, 50) AS name, substr(city, 1, 50) AS city, substr(location, 1, 50) AS location,
       1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated,
       TIMESTAMP '2024-01-01 00:00:00' AS rowModified
FROM src_stores
"""


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Source products as batch 1, defaults filled, into an empty product dimension."""
    return _first_load(spark, folder, "products", "load_products")


_PRODUCTS_STAGED_SQL = """SELECT id, CAST(id AS VARCHAR) AS rowKey, substr(name, 1, 50) AS name,
       COALESCE(substr(category, 1, 50), 'n/a') AS category,
       COALESCE(cost, 0)::DECIMAL(19,2) AS cost, COALESCE(price, 0)::DECIMAL(19,2) AS price"""

LOAD_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY id)::BIGINT AS id, rowKey, name, category, cost, price,
       1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated,
       TIMESTAMP '2024-01-01 00:00:00' AS rowModified
FROM ({_PRODUCTS_STAGED_SQL} FROM src_products) p
"""


def load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The stock snapshot as batch 1 into an empty inventory fact."""
    return _first_load(spark, folder, "inventory", "load_inventory")


LOAD_INVENTORY_SQL = """
SELECT row_number() OVER (ORDER BY id)::BIGINT AS id, CAST(id AS VARCHAR) AS rowKey, idStore, idProduct,
       InStock::INTEGER AS InStock, 1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated,
       TIMESTAMP '2024-01-01 00:00:00' AS rowModified
FROM src_inventory
"""


def load_sales_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """All source sales as batch 1 under the lenient policy."""
    return _first_load(spark, folder, "sales", "load_sales_lenient")


def _sales_loaded_sql(table: str) -> str:
    return f"""SELECT id AS source_id, CAST(id AS VARCHAR) AS rowKey, date, COALESCE(idStore, 0) AS idStore,
       COALESCE(idProduct, 0) AS idProduct, COALESCE(unitsSold, 0)::SMALLINT AS unitsSold,
       substr(COALESCE(receipt, '0'), 1, 200) AS receipt FROM {table}"""


LOAD_SALES_LENIENT_SQL = f"""
SELECT row_number() OVER (ORDER BY source_id)::BIGINT AS id, rowKey, date, idStore, idProduct, unitsSold,
       receipt, 1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated,
       TIMESTAMP '2024-01-01 00:00:00' AS rowModified
FROM ({_sales_loaded_sql('src_sales')}) s
"""


def load_sales_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Source sales as batch 1 under the strict policy; returns this run's check-log rows.

    A failed gate raises inside the load after its check-log row is written;
    the scenario reports the log instead of the exception.
    """
    wh = new_warehouse(spark, "load_sales_strict")
    try:
        loads.load(wh, "sales", read_source(spark, folder, "sales"), 1, FIRST_LOAD, policy="strict")
    except loads.BatchRejected:
        pass
    gate_order = F.when(F.col("CheckType") == "Records Existence", 1).otherwise(2)
    return (wh.read_check_log().where(F.col("RunId") == wh.run_id).orderBy(gate_order)
            .select("BatchID", "CheckType", "CheckResult", "ErrorMessage"))


LOAD_SALES_STRICT_SQL = """
WITH g AS (SELECT COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE receipt IS NULL OR trim(receipt, ' ') = '' OR unitsSold IS NULL
                                   OR unitsSold = 0 OR idStore IS NULL OR idStore = 0 OR idProduct IS NULL
                                   OR idProduct = 0) AS bad
           FROM src_sales)
SELECT 1 AS BatchID, 'Records Existence' AS CheckType, CASE WHEN n > 0 THEN 'Pass' ELSE 'Fail' END AS CheckResult,
       CASE WHEN n = 0 THEN 'No records found for the provided BatchId in the staging table.' END AS ErrorMessage
FROM g
UNION ALL
SELECT 1, 'Field Emptiness Check', CASE WHEN bad = 0 THEN 'Pass' ELSE 'Fail' END,
       CASE WHEN bad > 0 THEN 'One or more records have empty receipt, unitsSold, idStore, or idProduct fields.' END
FROM g WHERE n > 0
"""


def two_batch_sales(spark: SparkSession, folder: str, name: str, second_policy: str = "lenient"
                    ) -> tuple[Warehouse, loads.LoadOutcome, loads.LoadOutcome]:
    """Sales batch 1 (first extract, lenient) then batch 2 (later extract) in a new warehouse."""
    wh = new_warehouse(spark, name)
    first = loads.load(wh, "sales", read_source(spark, folder, "sales"), 1, FIRST_LOAD)
    second = loads.load(wh, "sales", read_source(spark, folder, "sales", later=True), 2, SECOND_LOAD,
                        policy=second_policy)
    return wh, first, second


def upsert_sales_second_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The later sales extract upserted as batch 2 over batch 1, lenient."""
    wh, _, _ = two_batch_sales(spark, folder, "upsert_sales_second_batch")
    return wh.read_table("sales")


def _two_batch_sales_sql(restamp: bool) -> str:
    later = ("SELECT id AS source_id, CAST(id AS VARCHAR) AS rowKey, date, idStore, idProduct, unitsSold, "
             "substr(receipt, 1, 200) AS receipt FROM src_sales_update") if restamp else \
        _sales_loaded_sql("src_sales_update")
    matched_batch = "2" if restamp else "1"
    matched_modified = "TIMESTAMP '2024-01-02 00:00:00'" if restamp else "TIMESTAMP '2024-01-01 00:00:00'"
    return f"""
WITH a AS (SELECT row_number() OVER (ORDER BY source_id) AS sid, * FROM ({_sales_loaded_sql('src_sales')}) x),
     b AS ({later}),
     n AS (SELECT (SELECT COUNT(*) FROM src_sales) + row_number() OVER (ORDER BY source_id) AS sid, *
           FROM b WHERE source_id NOT IN (SELECT id FROM src_sales))
SELECT a.sid::BIGINT AS id, a.rowKey,
       CASE WHEN b.rowKey IS NULL THEN a.date ELSE b.date END AS date,
       CASE WHEN b.rowKey IS NULL THEN a.idStore ELSE b.idStore END AS idStore,
       CASE WHEN b.rowKey IS NULL THEN a.idProduct ELSE b.idProduct END AS idProduct,
       CASE WHEN b.rowKey IS NULL THEN a.unitsSold ELSE b.unitsSold END AS unitsSold,
       CASE WHEN b.rowKey IS NULL THEN a.receipt ELSE b.receipt END AS receipt,
       CASE WHEN b.rowKey IS NULL THEN 1 ELSE {matched_batch} END AS rowBatchKey,
       TIMESTAMP '2024-01-01 00:00:00' AS rowCreated,
       CASE WHEN b.rowKey IS NULL THEN TIMESTAMP '2024-01-01 00:00:00' ELSE {matched_modified} END AS rowModified
FROM a LEFT JOIN b ON a.rowKey = b.rowKey
UNION ALL
SELECT sid::BIGINT, rowKey, date, idStore, idProduct, unitsSold, receipt, 2,
       TIMESTAMP '2024-01-02 00:00:00', TIMESTAMP '2024-01-02 00:00:00'
FROM n
"""


UPSERT_SALES_SECOND_BATCH_SQL = _two_batch_sales_sql(restamp=False)


def upsert_sales_restamp(spark: SparkSession, folder: str) -> DataFrame:
    """The later sales extract upserted as batch 2 without checks or defaults, restamping matches."""
    wh, _, _ = two_batch_sales(spark, folder, "upsert_sales_restamp", second_policy="restamp")
    return wh.read_table("sales")


UPSERT_SALES_RESTAMP_SQL = _two_batch_sales_sql(restamp=True)


def merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Status and rows affected of the batch-2 sales upsert."""
    _, _, second = two_batch_sales(spark, folder, "merge_summary")
    return merge.merge_summary(spark, second.counts)


MERGE_SUMMARY_SQL = """
SELECT 'Procedure succeeded' AS Status, COUNT(*)::BIGINT AS RowsAffected,
       COUNT(*) FILTER (WHERE id NOT IN (SELECT id FROM src_sales))::BIGINT AS inserted,
       COUNT(*) FILTER (WHERE id IN (SELECT id FROM src_sales))::BIGINT AS updated
FROM src_sales_update
"""


def batch_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the two-batch sales scenario, read back from the audit table."""
    wh, _, _ = two_batch_sales(spark, folder, "batch_audit_log")
    return loads.batch_audit(wh, ["sales"])


BATCH_AUDIT_LOG_SQL = """
SELECT 1 AS batch_id, 'sales' AS job, 'Succeeded' AS status, COUNT(*)::BIGINT AS rows_staged,
       COUNT(*)::BIGINT AS rows_inserted, 0::BIGINT AS rows_updated, 0::BIGINT AS rows_untouched
FROM src_sales
UNION ALL
SELECT 2, 'sales', 'Succeeded', (SELECT COUNT(*) FROM src_sales_update),
       (SELECT COUNT(*) FROM src_sales_update WHERE id NOT IN (SELECT id FROM src_sales)),
       (SELECT COUNT(*) FROM src_sales_update WHERE id IN (SELECT id FROM src_sales)),
       (SELECT COUNT(*) FROM src_sales WHERE id NOT IN (SELECT id FROM src_sales_update))
"""


def staging_clear_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Sales staging holding batches 1 and 2, after clearing batch 1."""
    wh = new_warehouse(spark, "staging_clear_batch")
    loads.stage_batch(wh, "sales", read_source(spark, folder, "sales"), 1, FIRST_LOAD)
    loads.stage_batch(wh, "sales", read_source(spark, folder, "sales", later=True), 2, SECOND_LOAD)
    wh.clear_staging("sales", 1)
    return wh.read_staging("sales").select("rowKey", "date", "idStore", "idProduct", "unitsSold",
                                           "receipt", "rowBatchKey")


STAGING_CLEAR_BATCH_SQL = """
SELECT CAST(id AS VARCHAR) AS rowKey, date, idStore, idProduct, unitsSold, substr(receipt, 1, 200) AS receipt,
       2 AS rowBatchKey
FROM src_sales_update
"""


def two_batch_products(spark: SparkSession, folder: str, name: str
                       ) -> tuple[Warehouse, loads.LoadOutcome, loads.LoadOutcome]:
    wh = new_warehouse(spark, name)
    first = loads.load(wh, "products", read_source(spark, folder, "products"), 1, FIRST_LOAD)
    second = loads.load(wh, "products", read_source(spark, folder, "products", later=True), 2,
                        SECOND_LOAD)
    return wh, first, second


def upsert_products_second_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The later product extract upserted as batch 2 over batch 1."""
    wh, _, _ = two_batch_products(spark, folder, "upsert_products_second_batch")
    return wh.read_table("products")


UPSERT_PRODUCTS_SECOND_BATCH_SQL = f"""
WITH a AS (SELECT row_number() OVER (ORDER BY id) AS sid, * FROM ({_PRODUCTS_STAGED_SQL} FROM src_products) x),
     b AS ({_PRODUCTS_STAGED_SQL} FROM src_products_update),
     n AS (SELECT (SELECT COUNT(*) FROM src_products) + row_number() OVER (ORDER BY id) AS sid, *
           FROM b WHERE id NOT IN (SELECT id FROM src_products))
SELECT a.sid::BIGINT AS id, a.rowKey,
       CASE WHEN b.rowKey IS NULL THEN a.name ELSE b.name END AS name,
       CASE WHEN b.rowKey IS NULL THEN a.category ELSE b.category END AS category,
       CASE WHEN b.rowKey IS NULL THEN a.cost ELSE b.cost END AS cost,
       CASE WHEN b.rowKey IS NULL THEN a.price ELSE b.price END AS price,
       1 AS rowBatchKey, TIMESTAMP '2024-01-01 00:00:00' AS rowCreated,
       CASE WHEN b.rowKey IS NULL THEN TIMESTAMP '2024-01-01 00:00:00'
            ELSE TIMESTAMP '2024-01-02 00:00:00' END AS rowModified
FROM a LEFT JOIN b ON a.rowKey = b.rowKey
UNION ALL
SELECT sid::BIGINT, rowKey, name, category, cost, price, 2, TIMESTAMP '2024-01-02 00:00:00',
       TIMESTAMP '2024-01-02 00:00:00'
FROM n
"""


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product surrogate ids after batch 1 and after batch 2, per source product."""
    wh, first, _ = two_batch_products(spark, folder, "assign_surrogate_keys")
    after_first = wh.read_state("products", first.target_path)
    after = wh.read_table("products")
    return (after.select("rowKey", F.col("id").alias("id_after"))
            .join(after_first.select("rowKey", F.col("id").alias("id_batch1")), "rowKey", "left")
            .select("rowKey", "id_batch1", "id_after"))


ASSIGN_SURROGATE_KEYS_SQL = """
WITH a AS (SELECT CAST(id AS VARCHAR) AS rowKey, row_number() OVER (ORDER BY id) AS sid FROM src_products),
     n AS (SELECT CAST(id AS VARCHAR) AS rowKey,
                  (SELECT COUNT(*) FROM src_products) + row_number() OVER (ORDER BY id) AS sid
           FROM src_products_update WHERE id NOT IN (SELECT id FROM src_products))
SELECT rowKey, sid::BIGINT AS id_batch1, sid::BIGINT AS id_after FROM a
UNION ALL SELECT rowKey, NULL::BIGINT, sid::BIGINT FROM n
"""


def rebuild_sales_from_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact rebuilt from empty by replaying staged batches 1 and 2 in order."""
    wh = new_warehouse(spark, "rebuild_sales_from_batches")
    loads.stage_batch(wh, "sales", read_source(spark, folder, "sales"), 1, FIRST_LOAD)
    loads.stage_batch(wh, "sales", read_source(spark, folder, "sales", later=True), 2, SECOND_LOAD)
    outcomes = loads.rebuild_from_staging(wh, "sales")
    return wh.read_state("sales", outcomes[-1].target_path)


REBUILD_SALES_FROM_BATCHES_SQL = UPSERT_SALES_SECOND_BATCH_SQL


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """All five entities loaded as batches 1 to 5 into an empty warehouse; one audit row each."""
    wh = new_warehouse(spark, "warehouse_full_load")
    sources = {e: read_source(spark, folder, e)
               for e in ("calendar", "stores", "products", "inventory", "sales")}
    loads.load_all(wh, sources, FIRST_LOAD)
    return loads.batch_audit(wh).select("batch_id", "job", "status", "rows_staged", "rows_inserted",
                                        "rows_updated")


WAREHOUSE_FULL_LOAD_SQL = """
SELECT 1 AS batch_id, 'calendar' AS job, 'Succeeded' AS status, COUNT(*)::BIGINT AS rows_staged,
       COUNT(*)::BIGINT AS rows_inserted, 0::BIGINT AS rows_updated FROM src_calendar
UNION ALL SELECT 2, 'stores', 'Succeeded', COUNT(*), COUNT(*), 0 FROM src_stores
UNION ALL SELECT 3, 'products', 'Succeeded', COUNT(*), COUNT(*), 0 FROM src_products
UNION ALL SELECT 4, 'inventory', 'Succeeded', COUNT(*), COUNT(*), 0 FROM src_inventory
UNION ALL SELECT 5, 'sales', 'Succeeded', COUNT(*), COUNT(*), 0 FROM src_sales
"""


def sales_star_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table, written partitioned by month below the shared folder and read back."""
    rows = wide_rows(sales_as_loaded(read_source(spark, folder, "sales")),
                     read_source(spark, folder, "calendar"),
                     products_as_loaded(read_source(spark, folder, "products")),
                     read_source(spark, folder, "stores"))
    path = f"{fresh_folder(spark, 'sales_star_wide')}/sales_wide"
    # rebalancing gathers a month's rows but lets adaptive execution split a large month
    rows.hint("rebalance", "yyyy_mm").write.partitionBy("yyyy_mm").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


SALES_STAR_WIDE_SQL = """
SELECT s.id, s.date, c.yearMonth AS yyyy_mm, st.name AS store_name, st.city, p.name AS product_name,
       COALESCE(p.category, 'n/a') AS category, COALESCE(s.unitsSold, 0)::SMALLINT AS unitsSold,
       COALESCE(s.receipt, '0') AS receipt,
       (COALESCE(s.unitsSold, 0) * COALESCE(p.price, 0))::DECIMAL(25,2) AS turnover,
       (COALESCE(s.unitsSold, 0) * COALESCE(p.cost, 0))::DECIMAL(25,2) AS cost
FROM src_sales s JOIN src_calendar c ON s.date = c.date JOIN src_products p ON s.idProduct = p.id
JOIN src_stores st ON s.idStore = st.id
"""


def warehouse_turnover_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units, turnover and cost per store from warehouse tables that took both extracts of products and sales."""
    wh, _, _ = two_batch_sales(spark, folder, "warehouse_turnover_after_updates")
    loads.load(wh, "calendar", read_source(spark, folder, "calendar"), 1, FIRST_LOAD)
    loads.load(wh, "products", read_source(spark, folder, "products"), 1, FIRST_LOAD)
    loads.load(wh, "products", read_source(spark, folder, "products", later=True), 2, SECOND_LOAD)
    return reports.turnover_and_cost_by_month_store(
        wh.read_table("sales"), calendar_from_dimension(wh.read_table("calendar")),
        dimension_by_source_id(wh.read_table("products")))


WAREHOUSE_TURNOVER_AFTER_UPDATES_SQL = """
WITH s AS (SELECT * FROM src_sales_update
           UNION ALL SELECT * FROM src_sales WHERE id NOT IN (SELECT id FROM src_sales_update)),
     p AS (SELECT id, price, cost FROM src_products_update
           UNION ALL SELECT id, price, cost FROM src_products WHERE id NOT IN (SELECT id FROM src_products_update))
SELECT c.yearMonth AS yyyy_mm, COALESCE(s.idStore, 0) AS idStore, SUM(COALESCE(s.unitsSold, 0))::BIGINT AS units,
       SUM(COALESCE(s.unitsSold, 0) * COALESCE(p.price, 0))::DECIMAL(38,2) AS turnover,
       SUM(COALESCE(s.unitsSold, 0) * COALESCE(p.cost, 0))::DECIMAL(38,2) AS cogs
FROM s JOIN src_calendar c ON s.date = c.date JOIN p ON COALESCE(s.idProduct, 0) = p.id
GROUP BY 1, 2
"""


def logged_issue_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Bad sale lines that each of two batches logged, and how many of them the later one repaired."""
    wh, _, _ = two_batch_sales(spark, folder, "logged_issue_follow_up")
    sent = [read_source(spark, folder, "sales", later=later).select(
        F.lit(batch).alias("BatchId"), F.col("id").cast("string").alias("RowKey")) for batch, later in ((1, False), (2, True))]
    return quality.issue_follow_up(wh.read_row_issues(), sent[0].union(sent[1]))


_FIRST_ISSUE_SQL = """CASE WHEN idStore IS NULL OR idStore < 0 THEN 'Invalid idStore'
            WHEN idProduct IS NULL OR idProduct < 0 THEN 'Invalid idProduct'
            WHEN receipt IS NULL OR trim(receipt, ' ') = '' THEN 'Invalid receipt'
            WHEN unitsSold IS NULL OR unitsSold < 0 THEN 'Possible return or invalid unitsSold' END"""

LOGGED_ISSUE_FOLLOW_UP_SQL = f"""
WITH a AS (SELECT id, {_FIRST_ISSUE_SQL} AS Issue FROM src_sales),
     b AS (SELECT id, {_FIRST_ISSUE_SQL} AS Issue FROM src_sales_update)
SELECT 1 AS BatchId, a.Issue, COUNT(*)::BIGINT AS logged, COUNT(b.id)::BIGINT AS resent,
       COUNT(*) FILTER (WHERE b.id IS NOT NULL AND b.Issue IS NULL)::BIGINT AS repaired,
       (COUNT(*) - COUNT(*) FILTER (WHERE b.id IS NOT NULL AND b.Issue IS NULL))::BIGINT AS still_open
FROM a LEFT JOIN b ON a.id = b.id WHERE a.Issue IS NOT NULL GROUP BY 2
UNION ALL SELECT 2, Issue, COUNT(*), 0, 0, COUNT(*) FROM b WHERE Issue IS NOT NULL GROUP BY 2
"""


def turnover_with_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units, turnover and cost per product, each sale at the price and cost in force on its date.

    The later product extract takes effect on the day of the second load. The
    price history is written as a table of its own and read back.
    """
    path = fresh_folder(spark, "price-history")
    price_history([(read_source(spark, folder, "products"), FIRST_LOAD.date()),
                   (read_source(spark, folder, "products", later=True), SECOND_LOAD.date())]).write.parquet(path)
    sales = sales_as_loaded(read_source(spark, folder, "sales"))
    days = join_sales_calendar(sales, read_source(spark, folder, "calendar"), ["date", "yearMonth"]).groupBy(
        "date", "yearMonth", "idProduct").agg(F.sum("unitsSold").alias("_units"))
    return join_price_history(days, spark.read.parquet(path)).groupBy(F.col("yearMonth").alias("yyyy_mm"), "idProduct").agg(
        F.sum("_units").cast("long").alias("units"), reports.money_sum(reports.group_turnover()).alias("turnover"),
        reports.money_sum(reports.group_cost()).alias("cogs"))


TURNOVER_WITH_PRICE_HISTORY_SQL = """
WITH h AS (SELECT p.id, COALESCE(p.price, 0) AS price, COALESCE(p.cost, 0) AS cost,
                  COALESCE(u.price, 0) AS new_price, COALESCE(u.cost, 0) AS new_cost, u.id IS NOT NULL AS renewed
           FROM src_products p LEFT JOIN src_products_update u ON p.id = u.id
           UNION ALL SELECT id, COALESCE(price, 0), COALESCE(cost, 0), 0, 0, FALSE FROM src_products_update
           WHERE id NOT IN (SELECT id FROM src_products))
SELECT c.yearMonth AS yyyy_mm, h.id AS idProduct, SUM(COALESCE(s.unitsSold, 0))::BIGINT AS units,
       SUM(COALESCE(s.unitsSold, 0) * CASE WHEN renewed AND s.date >= DATE '2024-01-02' THEN new_price ELSE price END
          )::DECIMAL(38,2) AS turnover,
       SUM(COALESCE(s.unitsSold, 0) * CASE WHEN renewed AND s.date >= DATE '2024-01-02' THEN new_cost ELSE cost END
          )::DECIMAL(38,2) AS cogs
FROM src_sales s JOIN src_calendar c ON s.date = c.date JOIN h ON s.idProduct = h.id
GROUP BY 1, 2
"""


def withdraw_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after an old extract, loaded again by mistake as batch 3, was withdrawn."""
    wh = new_warehouse(spark, "withdraw_sales_batch")
    for batch_id, later in ((1, False), (2, True), (3, False)):
        now = FIRST_LOAD + dt.timedelta(days=batch_id - 1)
        loads.load(wh, "sales", read_source(spark, folder, "sales", later=later), batch_id, now, keep_staged=True)
    loads.withdraw_batch(wh, "sales", 3, FIRST_LOAD + dt.timedelta(days=3))
    return wh.read_table("sales")


WITHDRAW_SALES_BATCH_SQL = UPSERT_SALES_SECOND_BATCH_SQL


def load_sales_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines and lines held back after both sales extracts, each with the batch that delivered it."""
    wh = new_warehouse(spark, "load_sales_with_quarantine")
    loads.load(wh, "sales", read_source(spark, folder, "sales"), 1, FIRST_LOAD, policy="quarantine")
    loads.load(wh, "sales", read_source(spark, folder, "sales", later=True), 2, SECOND_LOAD, policy="quarantine")
    values = ["date", "idStore", "idProduct", "unitsSold", "receipt"]
    fact = wh.read_table("sales").select(
        "rowKey", F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("Issue"),
        F.col("rowBatchKey").alias("BatchId"), *values)
    return fact.union(wh.read_quarantine().select("rowKey", F.lit(True), "Issue", "BatchId", *values))


_DELIVERED_SQL = """SELECT CAST(id AS VARCHAR) AS rowKey, {batch} AS BatchId, date, idStore, idProduct, unitsSold,
       substr(receipt, 1, 200) AS receipt,
       CASE WHEN idStore IS NULL OR idStore < 0 THEN 'Invalid idStore'
            WHEN idProduct IS NULL OR idProduct < 0 THEN 'Invalid idProduct'
            WHEN receipt IS NULL OR trim(receipt, ' ') = '' THEN 'Invalid receipt'
            WHEN unitsSold IS NULL OR unitsSold < 0 THEN 'Possible return or invalid unitsSold' END AS Issue
FROM {table}"""

LOAD_SALES_WITH_QUARANTINE_SQL = f"""
WITH d AS ({_DELIVERED_SQL.format(batch=1, table='src_sales')} UNION ALL
           {_DELIVERED_SQL.format(batch=2, table='src_sales_update')}),
     latest AS (SELECT *, max(BatchId) OVER (PARTITION BY rowKey) AS last,
                       max(BatchId) OVER (PARTITION BY rowKey, Issue IS NULL) AS last_such FROM d)
SELECT rowKey, Issue IS NOT NULL AS quarantined, Issue, BatchId::INTEGER AS BatchId, date, idStore, idProduct, unitsSold, receipt
FROM latest WHERE BatchId = CASE WHEN Issue IS NULL THEN last_such ELSE last END
"""


def monthly_totals_kept_current(spark: SparkSession, folder: str) -> DataFrame:
    """Stored monthly totals per store and product, updated from what the later extracts of products and sales changed."""
    wh = new_warehouse(spark, "monthly_totals_kept_current")
    loads.load(wh, "calendar", read_source(spark, folder, "calendar"), 1, FIRST_LOAD)
    for batch_id, now, later in ((1, FIRST_LOAD, False), (2, SECOND_LOAD, True)):
        for entity in ("products", "sales"):
            loads.load(wh, entity, read_source(spark, folder, entity, later=later), batch_id, now)
        totals = monthly_totals.update_monthly_totals(wh)
    return monthly_totals.valued_totals(totals, wh.read_table("products"))


MONTHLY_TOTALS_KEPT_CURRENT_SQL = """
WITH s AS (SELECT * FROM src_sales_update
           UNION ALL SELECT * FROM src_sales WHERE id NOT IN (SELECT id FROM src_sales_update)),
     p AS (SELECT id, price, cost FROM src_products_update
           UNION ALL SELECT id, price, cost FROM src_products WHERE id NOT IN (SELECT id FROM src_products_update)),
     t AS (SELECT c.yearMonth AS yyyy_mm, COALESCE(s.idStore, 0) AS idStore, COALESCE(s.idProduct, 0) AS idProduct,
                  COUNT(*) AS lines, SUM(COALESCE(s.unitsSold, 0))::BIGINT AS units
           FROM s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2, 3)
SELECT t.*, CASE WHEN p.id IS NOT NULL THEN (units * COALESCE(price, 0))::DECIMAL(38,2) END AS turnover,
       CASE WHEN p.id IS NOT NULL THEN (units * COALESCE(cost, 0))::DECIMAL(38,2) END AS cogs
FROM t LEFT JOIN p ON t.idProduct = p.id
"""


def warehouse_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For each source column: rows that all loads together lost, and values that they filled, shortened or altered."""
    wh, found = new_warehouse(spark, "warehouse_source_reconciliation"), []
    for entity in SOURCE_TABLES:
        extracts = [read_source(spark, folder, entity, later=later) for later in ([False, True] if entity in UPDATE_TABLES else [False])]
        for batch_id, (extract, now) in enumerate(zip(extracts, (FIRST_LOAD, SECOND_LOAD)), 1):
            try:
                loads.load(wh, entity, extract, batch_id, now)
            except loads.LoadFailed as failure:
                if failure.__cause__ is not None:  # broken, not refused; a refused batch shows in the counts
                    raise
        found.append(reconcile(entity, extracts, wh.read_table(entity, blocks=True)))
    return reduce(DataFrame.union, found)


def _reconciled_sql(entity: str, rows: str, fields: str, filled: str = "", limit: int = 0, shortened: str = "", refused: str = "FALSE") -> str:
    """Counts for the space-separated ``fields``; those in ``filled`` have a default, those in ``shortened`` a length limit."""
    return " UNION ALL ".join(f"""
SELECT '{entity}' AS entity, '{name}' AS field, COUNT(*)::BIGINT AS delivered,
       CASE WHEN bool_or({refused}) THEN COUNT(*) ELSE 0 END::BIGINT AS missing, 0::BIGINT AS unexpected,
       {f"COUNT(*) FILTER (WHERE {name} IS NULL)" if name in filled.split() else "0"}::BIGINT AS filled,
       {f"CASE WHEN bool_or({refused}) THEN 0 ELSE COUNT(*) FILTER (WHERE length({name}) > {limit}) END" if name in shortened.split() else "0"}::BIGINT AS shortened,
       0::BIGINT AS different
FROM ({rows})""" for name in fields.split())


_WITH_LATER_SQL = "SELECT * FROM {0}_update UNION ALL SELECT * FROM {0} WHERE id NOT IN (SELECT id FROM {0}_update)"

WAREHOUSE_SOURCE_RECONCILIATION_SQL = " UNION ALL ".join([
    _reconciled_sql("calendar", "SELECT * FROM src_calendar", "date year monthNo monthName yearMonth week yearWeek"),
    _reconciled_sql("stores", "SELECT * FROM src_stores", "name city location", limit=50, shortened="name city location",
                    refused="name IS NULL OR city IS NULL OR location IS NULL"),
    _reconciled_sql("products", _WITH_LATER_SQL.format("src_products"), "name category cost price", "category cost price", 50, "name category"),
    _reconciled_sql("inventory", "SELECT * FROM src_inventory", "idStore idProduct InStock"),
    _reconciled_sql("sales", _WITH_LATER_SQL.format("src_sales"), "date idStore idProduct unitsSold receipt",
                    "idStore idProduct unitsSold receipt", 200, "receipt"),
])


def expired_table_states(spark: SparkSession, folder: str) -> DataFrame:
    """States of the sales fact that nobody needs after four loads, with whether each was deleted.

    The later extract arrives three times; no reader is running.
    """
    wh = new_warehouse(spark, "expired_table_states")
    for batch_id in range(1, 5):
        now = FIRST_LOAD + dt.timedelta(days=batch_id - 1)
        loads.load(wh, "sales", read_source(spark, folder, "sales", later=batch_id > 1), batch_id, now)
    expired = retention.expired_states(wh, "sales", dt.datetime.now(dt.timezone.utc))
    deleted = retention.remove_states(wh, expired)
    rows = [(x.table, x.state, x.batch_id, x.replaced_at, x in deleted) for x in expired]
    return spark.createDataFrame(rows, "table string, state long, batch_id int, replaced_at timestamp, deleted boolean")
