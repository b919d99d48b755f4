"""Reruns, second streams and refused batches on a warehouse that already holds data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstar.plans import loads
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse, state_buckets
from shelfstar.streaming import sales_stream

FIRST = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SECOND = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 5)


def sales(spark, *rows):
    """Made-up sale lines from (id, store, units)."""
    full = [{"id": i, "idStore": store, "unitsSold": units, "date": DAY, "idProduct": 1, "receipt": "r"} for i, store, units in rows]
    names = [f.name for f in SOURCE_SCHEMAS["sales"].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], SOURCE_SCHEMAS["sales"])


def units(wh):
    return {r["rowKey"]: r["unitsSold"] for r in wh.read_table("sales").collect()}


def test_rerun_of_an_old_batch_keeps_later_corrections(spark):
    wh = Warehouse(spark, fresh_folder(spark, "rerun"), buckets=2)
    loads.load(wh, "sales", sales(spark, (1, 1, 5), (2, 0, 1)), 1, FIRST)
    loads.load(wh, "sales", sales(spark, (1, 1, 7)), 2, SECOND)
    before = units(wh)
    wider = Warehouse(spark, wh.root, buckets=4)
    assert loads.load(wider, "sales", sales(spark, (1, 1, 5), (2, 0, 1)), 1, FIRST).rows_inserted == 2
    assert units(wider) == before and 7 in before.values()
    loads.load(wider, "sales", sales(spark, (3, 1, 1)), 3, SECOND)
    assert state_buckets(wider.current_state("factSales")) == 4
    assert len(units(wider)) == 3


def test_refused_batch_records_its_rows(spark):
    wh = Warehouse(spark, fresh_folder(spark, "refused"))
    with pytest.raises(loads.LoadFailed):
        loads.load(wh, "sales", sales(spark, (1, 1, 5), (1, 1, 6)), 1, FIRST)
    assert [r["rows_staged"] for r in wh.read_audit().where("status = 'Failed'").collect()] == [2]


def test_streams_on_a_loaded_warehouse_lose_nothing(spark):
    root = fresh_folder(spark, "streams")
    wh = Warehouse(spark, f"{root}/warehouse")
    loads.load(wh, "sales", sales(spark, (1, 1, 5)), 1, FIRST)
    inbox = f"{root}/inbox"
    sales(spark, (2, 1, 100)).write.parquet(f"{inbox}/a")
    sales_stream.stream_sales_upsert(spark, inbox, wh.root, f"{root}/one")
    totals = sales_stream.stream_units_by_day_store(spark, inbox, f"{root}/totals", f"{root}/t1")
    assert len(units(wh)) == 2
    sales(spark, (3, 1, 6)).write.parquet(f"{inbox}/b")
    sales_stream.stream_units_by_day_store(spark, inbox, f"{root}/totals", f"{root}/t1")
    sales_stream.stream_sales_upsert(spark, inbox, wh.root, f"{root}/two")
    assert len(units(wh)) == 3
    sales_stream.stream_units_by_day_store(spark, inbox, f"{root}/totals", f"{root}/t2")
    assert [r["units"] for r in totals.read().collect()] == [106]


def test_clearing_a_batch_of_another_run(spark):
    wh = Warehouse(spark, fresh_folder(spark, "clearing"))
    for batch_id in (1, 2):
        loads.stage_batch(wh, "sales", sales(spark, (batch_id, 1, 5)), batch_id, FIRST)
    other = Warehouse(spark, wh.root)
    assert other.clear_staging("sales", 7) is False
    assert other.clear_staging("sales", 1) is True and other.clear_staging("sales", 1) is False
    assert wh.staged_batches("sales") == [2]
    assert [r["rowKey"] for r in wh.read_staging("sales").collect()] == ["2"]
    loads.stage_batch(other, "sales", sales(spark, (3, 1, 5)), 1, SECOND)
    assert wh.staged_batches("sales") == [1, 2]
    assert [r["rowKey"] for r in wh.read_staging("sales", 1).collect()] == ["3"]


def test_current_state_does_not_depend_on_clocks(spark):
    wh = Warehouse(spark, fresh_folder(spark, "clocks"), buckets=2)
    loads.load(wh, "sales", sales(spark, (1, 1, 5)), 1, FIRST)
    loads.load(wh, "sales", sales(spark, (1, 1, 7)), 2, SECOND)
    # The second load's machine, made up for this test, has a clock that runs a day late.
    late = F.when(F.col("batch_id") == 2, F.col("logged_at") - F.expr("INTERVAL 1 DAY")).otherwise(F.col("logged_at"))
    audit = wh.read_audit().withColumn("logged_at", late)
    wh.read_audit = lambda: audit
    assert list(units(wh).values()) == [7]
