"""Quality rules on edge rows, and load behaviour on edge cases.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import frames
from shelfstar.operators import quality, staging
from shelfstar.plans import loads
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse

NOW1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NOW2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
DAY = dt.date(2021, 4, 1)

# (idStore, idProduct, unitsSold, receipt) -> (first issue, strict gate passes, stored values)
EDGE_ROWS = [
    ((1, 1, 1, "R9"), None, True, (1, 1, 1, "R9")),
    ((None, -1, None, None), "Invalid idStore", False, (0, -1, 0, "0")),
    ((-1, 1, 1, "R9"), "Invalid idStore", True, (-1, 1, 1, "R9")),
    ((0, 1, 1, "R9"), None, False, (0, 1, 1, "R9")),
    ((1, None, 1, "R9"), "Invalid idProduct", False, (1, 0, 1, "R9")),
    ((1, 1, -2, "  "), "Invalid receipt", False, (1, 1, -2, "  ")),
    ((1, 1, 1, "\t"), None, True, (1, 1, 1, "\t")),
    ((1, 1, -2, "R9"), "Possible return or invalid unitsSold", True, (1, 1, -2, "R9")),
    ((1, 1, 0, "R9"), None, False, (1, 1, 0, "R9")),
]


def sales_rows(spark, rows):
    return spark.createDataFrame([(i + 1, DAY, *r) for i, r in enumerate(rows)], SOURCE_SCHEMAS["sales"])


@pytest.mark.parametrize("row,issue,passes,stored", EDGE_ROWS)
def test_edge_row(spark, row, issue, passes, stored):
    src = sales_rows(spark, [row])
    staged = staging.stage_sales(src, 1, NOW1)
    issues = [r["Issue"] for r in quality.quality_row_issues(staged, 1).collect()]
    assert issues == ([issue] if issue else [])
    assert quality.evaluate_gates(staged).passed is passes
    wh = Warehouse(spark, fresh_folder(spark, "edge"))
    loads.load(wh, "sales", src, 1, NOW1)
    r = wh.read_table("sales").first()
    assert (r["idStore"], r["idProduct"], r["unitsSold"], r["receipt"]) == stored


def test_empty_batch_strict_logs_one_fail_and_leaves_target(spark):
    wh = Warehouse(spark, fresh_folder(spark, "empty-strict"))
    with pytest.raises(loads.BatchRejected):
        loads.load(wh, "sales", sales_rows(spark, []), 1, NOW1, policy="strict")
    log = [(r["CheckType"], r["CheckResult"]) for r in wh.read_check_log().collect()]
    assert log == [("Records Existence", "Fail")]
    assert wh.read_table("sales").count() == 0
    assert wh.current_state("factSales") is None


def test_empty_batch_lenient_succeeds(spark):
    wh = Warehouse(spark, fresh_folder(spark, "empty-lenient"))
    out = loads.load(wh, "sales", sales_rows(spark, []), 1, NOW1)
    assert out.status == "Succeeded" and out.counts.affected == 0


def test_strict_failure_keeps_staging_and_target(spark):
    wh = Warehouse(spark, fresh_folder(spark, "strict-fail"))
    loads.load(wh, "sales", sales_rows(spark, [(1, 1, 1, "R1")]), 1, NOW1, policy="strict")
    bad = spark.createDataFrame([(2, DAY, 1, 1, 0, "R2")], SOURCE_SCHEMAS["sales"])
    with pytest.raises(loads.BatchRejected):
        loads.load(wh, "sales", bad, 2, NOW2, policy="strict")
    assert wh.read_table("sales").count() == 1
    assert wh.read_staging("sales", 2).count() == 1
    statuses = [r["CheckResult"] for r in wh.read_check_log().where(F.col("BatchID") == 2).collect()]
    assert sorted(statuses) == ["Fail", "Pass"]


def test_strict_pass_sets_row_modified_on_update(spark):
    wh = Warehouse(spark, fresh_folder(spark, "strict-pass"))
    loads.load(wh, "sales", sales_rows(spark, [(1, 1, 1, "R1")]), 1, NOW1, policy="strict")
    loads.load(wh, "sales", sales_rows(spark, [(1, 1, 5, "R1")]), 2, NOW2, policy="strict")
    r = wh.read_table("sales").first()
    assert r["unitsSold"] == 5 and r["rowBatchKey"] == 1
    assert r["rowModified"].date() == NOW2.date() and r["rowCreated"].date() == NOW1.date()


def test_repeated_key_in_batch_fails_and_writes_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "dup"))
    src = spark.createDataFrame([(7, DAY, 1, 1, 1, "R1"), (7, DAY, 1, 1, 2, "R1")], SOURCE_SCHEMAS["sales"])
    with pytest.raises(loads.LoadFailed):
        loads.load(wh, "sales", src, 1, NOW1)
    assert wh.current_state("factSales") is None
    assert [r["status"] for r in wh.read_audit().orderBy("logged_at").collect()] == ["Started", "Failed"]


def test_same_key_in_two_staged_batches_publishes_only_requested(spark):
    wh = Warehouse(spark, fresh_folder(spark, "two-staged"))
    loads.stage_batch(wh, "sales", sales_rows(spark, [(1, 1, 1, "A")]), 1, NOW1)
    loads.load(wh, "sales", sales_rows(spark, [(1, 1, 9, "B")]), 2, NOW2)
    rows = wh.read_table("sales").collect()
    assert len(rows) == 1 and rows[0]["receipt"] == "B" and rows[0]["rowBatchKey"] == 2
    assert wh.read_staging("sales", 1).count() == 1
    assert wh.read_staging("sales", 2).count() == 0


def test_matched_null_date_overwrites(spark):
    wh = Warehouse(spark, fresh_folder(spark, "null-date"))
    loads.load(wh, "sales", sales_rows(spark, [(1, 1, 1, "R1")]), 1, NOW1)
    undated = spark.createDataFrame([(1, None, 1, 1, 1, "R1")], SOURCE_SCHEMAS["sales"])
    out = loads.load(wh, "sales", undated, 2, NOW2)
    assert (out.rows_updated, out.rows_inserted) == (1, 0)
    r = wh.read_table("sales").first()
    assert r["date"] is None and r["rowBatchKey"] == 1 and r["rowModified"].date() == NOW1.date()


def test_product_update_keeps_id_and_stamps(spark):
    wh = Warehouse(spark, fresh_folder(spark, "product-update"))
    f = frames(spark)
    loads.load(wh, "products", f["products"], 1, NOW1)
    before = {r["rowKey"]: r for r in wh.read_table("products").collect()}
    changed = frames(spark, products=[(2, "Puzzle", "Games", Decimal("2.50"), Decimal("7.00"))])["products"]
    loads.load(wh, "products", changed, 2, NOW2)
    after = {r["rowKey"]: r for r in wh.read_table("products").collect()}
    assert after["2"]["id"] == before["2"]["id"]
    assert after["2"]["rowBatchKey"] == 1 and after["2"]["rowCreated"] == before["2"]["rowCreated"]
    assert after["2"]["rowModified"].date() == NOW2.date() and after["2"]["price"] == Decimal("7.00")
    assert after["1"] == before["1"]


def test_calendar_update_restamps_batch(spark):
    wh = Warehouse(spark, fresh_folder(spark, "calendar"))
    f = frames(spark)
    loads.load(wh, "calendar", f["calendar"], 1, NOW1)
    loads.load(wh, "calendar", f["calendar"].limit(1), 2, NOW2)
    batches = sorted(r["rowBatchKey"] for r in wh.read_table("calendar").collect())
    assert batches == [1, 2]


def test_store_with_null_city_fails(spark):
    wh = Warehouse(spark, fresh_folder(spark, "null-city"))
    f = frames(spark, stores=[(1, "Shop", None, "Downtown")])
    with pytest.raises(loads.LoadFailed):
        loads.load(wh, "stores", f["stores"], 1, NOW1)
    assert wh.current_state("dimStores") is None


def test_malformed_calendar_year_fails(spark):
    wh = Warehouse(spark, fresh_folder(spark, "bad-year"))
    f = frames(spark, calendar=[(20210401, DAY, "20x1", "4", "April", "2021-04", "13", "2021-13")])
    with pytest.raises(loads.LoadFailed):
        loads.load(wh, "calendar", f["calendar"], 1, NOW1)


def test_surrogate_ids_follow_numeric_source_order(spark):
    wh = Warehouse(spark, fresh_folder(spark, "ids"))
    rows = [(30, "C", "x", Decimal("1.00"), Decimal("2.00")), (10, "A", "x", Decimal("1.00"), Decimal("2.00")),
            (20, "B", "x", Decimal("1.00"), Decimal("2.00")), (100, "D", "x", Decimal("1.00"), Decimal("2.00"))]
    loads.load(wh, "products", frames(spark, products=rows)["products"], 1, NOW1)
    got = {r["rowKey"]: r["id"] for r in wh.read_table("products").collect()}
    assert got == {"10": 1, "20": 2, "30": 3, "100": 4}


def test_overlong_text_is_cut_but_keys_are_not(spark):
    long_name = "Ü" * 60
    f = frames(spark, stores=[(123456789012345, long_name, "City", "Loc")])
    staged = staging.stage_stores(f["stores"], 1, NOW1).first()
    assert staged["name"] == "Ü" * 50 and staged["rowKey"] == "123456789012345"
    with pytest.raises(Exception):
        staging.stage_stores(f["stores"], 1, NOW1, cut_text=False).collect()


def test_clearing_an_absent_batch_changes_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "clear"))
    loads.stage_batch(wh, "sales", sales_rows(spark, [(1, 1, 1, "R1")]), 1, NOW1)
    assert wh.clear_staging("sales", 5) is False
    assert wh.read_staging("sales").count() == 1
    assert wh.clear_staging("sales", 1) is True
    assert wh.read_staging("sales").count() == 0
