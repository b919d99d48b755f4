"""Publish variants as pure DataFrame steps, the gate checks, table reset and staging clear-all.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import frames
from shelfstar.operators import publish, quality, staging
from shelfstar.operators.reports import filter_equals
from shelfstar.plans import loads
from shelfstar.schemas import SOURCE_SCHEMAS, TARGET_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse

NOW1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NOW2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
DAY = dt.date(2021, 4, 1)


def empty(spark, entity):
    return spark.createDataFrame([], TARGET_SCHEMAS[entity])


def test_publish_products_fills_defaults_and_counts(spark):
    stg = staging.stage_products(frames(spark)["products"], 1, NOW1)
    out = publish.publish_products(empty(spark, "products"), stg, 1, NOW1)
    rows = {r["rowKey"]: r for r in out.collect()}
    assert {r["_action"] for r in rows.values()} == {"inserted"}
    assert rows["2"]["category"] == "n/a" and rows["3"]["price"] == Decimal("0.00")
    assert sorted(r["id"] for r in rows.values()) == [1, 2, 3]


def test_publish_sales_variants_stamp_matches_differently(spark):
    first = staging.stage_sales(frames(spark)["sales"], 1, NOW1)
    target = publish.publish_sales_lenient(empty(spark, "sales"), first, 1, NOW1).drop("_action")
    again = staging.stage_sales(frames(spark)["sales"].where(F.col("id") == 1), 2, NOW2)
    lenient = publish.publish_sales_lenient(target, again, 2, NOW2).where(F.col("rowKey") == "1").first()
    strict = publish.publish_sales_strict(target, again, 2, NOW2).where(F.col("rowKey") == "1").first()
    restamp = publish.publish_sales_restamp(target, again, 2, NOW2).where(F.col("rowKey") == "1").first()
    assert (lenient["rowBatchKey"], lenient["rowModified"].date()) == (1, NOW1.date())
    assert (strict["rowBatchKey"], strict["rowModified"].date()) == (1, NOW2.date())
    assert (restamp["rowBatchKey"], restamp["rowModified"].date()) == (2, NOW2.date())
    assert lenient["_action"] == strict["_action"] == restamp["_action"] == "updated"


def test_publish_strict_raises_with_log(spark):
    bad = spark.createDataFrame([(1, DAY, 0, 1, 1, "R1")], SOURCE_SCHEMAS["sales"])
    stg = staging.stage_sales(bad, 1, NOW1)
    with pytest.raises(publish.GateFailed) as info:
        publish.publish_sales_strict(empty(spark, "sales"), stg, 1, NOW1)
    assert [r[2] for r in info.value.log] == ["Pass", "Fail"]


def test_gate_checks(spark):
    good = staging.stage_sales(spark.createDataFrame([(1, DAY, 1, 1, -1, "R1")], SOURCE_SCHEMAS["sales"]), 1, NOW1)
    zero = staging.stage_sales(spark.createDataFrame([(1, DAY, 1, 1, 0, "R1")], SOURCE_SCHEMAS["sales"]), 1, NOW1)
    assert quality.quality_batch_not_empty(good) and not quality.quality_batch_not_empty(good.limit(0))
    assert quality.quality_fields_not_empty(good) and not quality.quality_fields_not_empty(zero)


def test_publish_calendar_and_inventory(spark):
    f = frames(spark)
    cal = publish.publish_calendar(empty(spark, "calendar"), staging.stage_calendar(f["calendar"], 1, NOW1), 1, NOW1)
    assert cal.count() == 2 and cal.where(F.col("year") == 2021).count() == 2
    inv = publish.publish_inventory(empty(spark, "inventory"), staging.stage_inventory(f["inventory"], 1, NOW1), 1, NOW1)
    later = staging.stage_inventory(spark.createDataFrame([(1, 1, 1, 3)], SOURCE_SCHEMAS["inventory"]), 2, NOW2)
    inv2 = publish.publish_inventory(inv.drop("_action"), later, 2, NOW2)
    assert inv2.where(F.col("rowKey") == "1").first()["InStock"] == 3


def test_publish_stores(spark):
    out = publish.publish_stores(empty(spark, "stores"), staging.stage_stores(frames(spark)["stores"], 1, NOW1), 1, NOW1)
    assert sorted(r["name"] for r in out.collect()) == ["Shop North", "Shop South"]


def test_filter_equals(spark):
    stores = frames(spark)["stores"]
    assert filter_equals(stores, name="shop north ", id=1).count() == 1
    assert filter_equals(stores, name=" shop north").count() == 0


def test_reset_and_clear_all(spark):
    wh = Warehouse(spark, fresh_folder(spark, "reset"))
    loads.load(wh, "sales", frames(spark)["sales"], 1, NOW1)
    assert wh.read_table("sales").count() == 4
    wh.reset_table("sales", NOW2)
    assert wh.read_table("sales").count() == 0
    loads.stage_batch(wh, "sales", frames(spark)["sales"], 2, NOW2)
    loads.stage_batch(wh, "sales", frames(spark)["sales"], 3, NOW2)
    assert wh.clear_staging("sales") is True
    assert wh.read_staging("sales").count() == 0
