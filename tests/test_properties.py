"""Laws of surrogate keys and upserts, over generated batches."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstar.operators import merge
from shelfstar.plans import loads
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse

NOW1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NOW2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

keys = st.sets(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=40)


@SLOW
@given(ids=keys, split=st.integers(min_value=1, max_value=7), start=st.integers(0, 1000))
def test_surrogate_ids_do_not_depend_on_partitioning(spark, ids, split, start):
    df = spark.createDataFrame([(str(i),) for i in ids], "rowKey string").repartition(split)
    got = merge.assign_surrogate_keys(df, merge.numeric_key_order("rowKey"), start=start,
                                      partitions=split + 1)
    numbered = {r["rowKey"]: r["id"] for r in got.collect()}
    expected = {str(k): start + n + 1 for n, k in enumerate(sorted(ids))}
    assert numbered == expected


def sales(spark, ids, units):
    day = dt.date(2021, 4, 1)
    return spark.createDataFrame([(i, day, 1, 1, units, f"R{i}") for i in sorted(ids)],
                                 SOURCE_SCHEMAS["sales"])


@SLOW
@given(first=keys, second=keys)
def test_upsert_keeps_union_of_keys_and_stable_ids(spark, first, second):
    wh = Warehouse(spark, fresh_folder(spark, "prop-upsert"))
    loads.load(wh, "sales", sales(spark, first, 1), 1, NOW1)
    before = {r["rowKey"]: r["id"] for r in wh.read_table("sales").collect()}
    out = loads.load(wh, "sales", sales(spark, second, 2), 2, NOW2)
    after = {r["rowKey"]: r for r in wh.read_table("sales").collect()}
    assert set(after) == {str(k) for k in first | second}
    assert all(after[k]["id"] == v for k, v in before.items())
    ids = [r["id"] for r in after.values()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1
    assert out.rows_inserted == len(second - first) and out.rows_updated == len(second & first)
    assert out.rows_untouched == len(first - second)
    new_ids = [after[str(k)]["id"] for k in second - first]
    assert all(i > max(before.values()) for i in new_ids)


@SLOW
@given(first=keys)
def test_replaying_a_batch_with_the_same_now_changes_nothing(spark, first):
    wh = Warehouse(spark, fresh_folder(spark, "prop-replay"))
    loads.load(wh, "sales", sales(spark, first, 1), 1, NOW1)
    once = wh.read_table("sales")
    loads.load(wh, "sales", sales(spark, first, 1), 1, NOW1)
    twice = wh.read_table("sales")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_incoming_null_overwrites_in_restamp_upsert(spark):
    wh = Warehouse(spark, fresh_folder(spark, "restamp-null"))
    loads.load(wh, "sales", sales(spark, {1, 2}, 1), 1, NOW1)
    nulls = spark.createDataFrame([(1, None, None, None, None, None)], SOURCE_SCHEMAS["sales"])
    loads.load(wh, "sales", nulls, 2, NOW2, policy="restamp")
    r = wh.read_table("sales").where(F.col("rowKey") == "1").first()
    assert (r["date"], r["idStore"], r["unitsSold"], r["receipt"]) == (None, None, None, None)
    assert r["rowBatchKey"] == 2 and r["rowModified"].date() == NOW2.date()
