"""A small hand-made retail sample with answers worked out by hand.

All names, receipts and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfstar.schemas import SOURCE_SCHEMAS

D = Decimal

STORES = [(1, "Shop North", "Alpha", "Downtown"), (2, "Shop South", "Beta", "Airport")]
PRODUCTS = [(1, "Robot", "Toys", D("4.00"), D("10.00")), (2, "Puzzle", None, D("2.50"), D("6.00")),
            (3, "Kite", "Outdoor", None, None)]
CALENDAR = [
    (20210401, dt.date(2021, 4, 1), "2021", "4", "April", "2021-04", "13", "2021-13"),
    (20210503, dt.date(2021, 5, 3), "2021", "5", "May", "2021-05", "18", "2021-18"),
]
SALES = [(1, dt.date(2021, 4, 1), 1, 1, 2, "R1"), (2, dt.date(2021, 4, 1), 1, 2, 1, "R1"),
         (3, dt.date(2021, 5, 3), 2, 1, 3, "R2"), (4, dt.date(2021, 5, 3), 2, 3, 1, "R3")]
INVENTORY = [(1, 1, 1, 7), (2, 1, 2, 0), (3, 2, 1, 5)]

ROWS = {"stores": STORES, "products": PRODUCTS, "calendar": CALENDAR, "sales": SALES,
        "inventory": INVENTORY}


def frames(spark, **overrides):
    """Source DataFrames of the sample; keyword arguments replace an entity's rows."""
    rows = {**ROWS, **overrides}
    return {e: spark.createDataFrame(r, SOURCE_SCHEMAS[e]) for e, r in rows.items()}


def write_sources(spark, folder: str, **overrides) -> None:
    """Write the sample as a folder of source extracts (src_<entity>.parquet)."""
    names = {"stores": "src_stores", "products": "src_products", "calendar": "src_calendar",
             "sales": "src_sales", "inventory": "src_inventory"}
    for entity, df in frames(spark, **overrides).items():
        df.coalesce(1).write.parquet(f"{folder}/{names[entity]}.parquet")
