"""Declared schemas of the sources, staging tables, warehouse tables and logs.

Sources are read under these schemas, never inferred. Text columns of staging
and warehouse tables carry their declared length in the field metadata
(``max_length``); staging cuts longer values to that many characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_SOURCE = T.DecimalType(18, 2)
MONEY = T.DecimalType(19, 2)


def text(name: str, length: int | None = None, nullable: bool = True) -> T.StructField:
    """A string field, with its declared length kept in the metadata."""
    meta = {"max_length": length} if length else {}
    return T.StructField(name, T.StringType(), nullable, meta)


def field(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


# Source extracts. Integer keys are 64-bit; money is decimal(18,2).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "calendar": T.StructType([
        field("datekey", T.IntegerType()),
        field("date", T.DateType()),
        text("year"),
        text("monthNo"),
        text("monthName"),
        text("yearMonth"),
        text("week"),
        text("yearWeek"),
    ]),
    "stores": T.StructType([
        field("id", T.LongType()),
        text("name"),
        text("city"),
        text("location"),
    ]),
    "products": T.StructType([
        field("id", T.LongType()),
        text("name"),
        text("category"),
        field("cost", MONEY_SOURCE),
        field("price", MONEY_SOURCE),
    ]),
    "sales": T.StructType([
        field("id", T.LongType()),
        field("date", T.DateType()),
        field("idStore", T.LongType()),
        field("idProduct", T.LongType()),
        field("unitsSold", T.ShortType()),
        text("receipt"),
    ]),
    "inventory": T.StructType([
        field("id", T.LongType()),
        field("idStore", T.LongType()),
        field("idProduct", T.LongType()),
        field("InStock", T.ShortType()),
    ]),
}

# The source table that feeds each entity, and the later extracts.
SOURCE_TABLES = {
    "calendar": "src_calendar",
    "stores": "src_stores",
    "products": "src_products",
    "sales": "src_sales",
    "inventory": "src_inventory",
}
UPDATE_TABLES = {
    "products": "src_products_update",
    "sales": "src_sales_update",
}

_BATCH = [field("rowBatchKey", T.IntegerType(), False), field("rowCreated", T.TimestampType(), False)]

# Staging: typed landing area, one partition per batch.
STAGING_SCHEMAS: dict[str, T.StructType] = {
    "calendar": T.StructType([
        field("datekey", T.IntegerType(), False),
        field("date", T.DateType()),
        field("year", T.ShortType()),
        field("monthNo", T.ShortType()),
        text("monthName", 10),
        text("yyyy-mm", 7),
        field("week", T.ShortType()),
        text("yyyy-ww", 7),
        *_BATCH,
    ]),
    "stores": T.StructType([
        text("rowKey", 200, False),
        text("name", 50),
        text("city", 50),
        text("location", 50),
        *_BATCH,
    ]),
    "products": T.StructType([
        text("rowKey", 200, False),
        text("name", 50),
        text("category", 50),
        field("cost", MONEY),
        field("price", MONEY),
        *_BATCH,
    ]),
    "sales": T.StructType([
        text("rowKey", 200, False),
        field("date", T.DateType()),
        field("idStore", T.LongType()),
        field("idProduct", T.LongType()),
        field("unitsSold", T.ShortType()),
        text("receipt", 200),
        *_BATCH,
    ]),
    "inventory": T.StructType([
        text("rowKey", 200, False),
        field("idStore", T.LongType()),
        field("idProduct", T.LongType()),
        field("InStock", T.IntegerType()),
        *_BATCH,
    ]),
}

# The upsert key and the business columns of each entity.
KEYS = {
    "calendar": "datekey",
    "stores": "rowKey",
    "products": "rowKey",
    "sales": "rowKey",
    "inventory": "rowKey",
}
BUSINESS_COLUMNS = {
    "calendar": ["date", "year", "monthNo", "monthName", "yyyy-mm", "week", "yyyy-ww"],
    "stores": ["name", "city", "location"],
    "products": ["name", "category", "cost", "price"],
    "sales": ["date", "idStore", "idProduct", "unitsSold", "receipt"],
    "inventory": ["idStore", "idProduct", "InStock"],
}
# Warehouse table names.
TARGET_TABLES = {
    "calendar": "dimCalendar",
    "stores": "dimStores",
    "products": "dimProduct",
    "sales": "factSales",
    "inventory": "factInventory",
}


def _target_schema(entity: str) -> T.StructType:
    stg = STAGING_SCHEMAS[entity]
    fields = [f for f in stg.fields if f.name not in ("rowBatchKey", "rowCreated")]
    lead = [] if entity == "calendar" else [field("id", T.LongType(), False)]
    return T.StructType(lead + fields + [
        field("rowBatchKey", T.IntegerType(), False),
        field("rowCreated", T.TimestampType(), False),
        field("rowModified", T.TimestampType(), False),
    ])


TARGET_SCHEMAS: dict[str, T.StructType] = {e: _target_schema(e) for e in STAGING_SCHEMAS}

# One row per bad staged sale line, naming its first failing rule.
# Sale lines held back by a load, as they were delivered, with the rule that each one fails.
QUARANTINE_SCHEMA = T.StructType([
    field("rowKey", T.StringType()),
    field("Issue", T.StringType()),
    field("BatchId", T.IntegerType()),
    field("date", T.DateType()),
    field("idStore", T.LongType()),
    field("idProduct", T.LongType()),
    field("unitsSold", T.ShortType()),
    field("receipt", T.StringType()),
])

ROW_ISSUE_LOG_SCHEMA = T.StructType([
    field("BatchId", T.IntegerType(), False),
    text("RowKey", 255),
    text("Issue", 255),
    field("LoggedAt", T.TimestampType()),
])

# One row per batch gate evaluated by the strict sales load.
CHECK_LOG_SCHEMA = T.StructType([
    field("BatchID", T.IntegerType(), False),
    text("CheckType", 255),
    text("CheckResult", 50),
    text("ErrorMessage"),
    field("LogDateTime", T.TimestampType()),
    text("RunId"),
])

# One row per load attempt.
AUDIT_SCHEMA = T.StructType([
    field("batch_id", T.IntegerType(), False),
    text("job"),
    text("status"),
    field("rows_staged", T.LongType()),
    field("rows_inserted", T.LongType()),
    field("rows_updated", T.LongType()),
    field("rows_untouched", T.LongType()),
    text("target_table"),
    text("target_path"),
    text("message"),
    field("now", T.TimestampType()),
    field("logged_at", T.TimestampType()),
    text("run_id"),
])


def max_lengths(schema: T.StructType) -> dict[str, int]:
    """Declared text lengths of a schema, by column name."""
    return {f.name: f.metadata["max_length"] for f in schema.fields if "max_length" in f.metadata}
