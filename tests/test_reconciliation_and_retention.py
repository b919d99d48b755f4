"""Tables held against their sources, and old table states found and removed.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfstar.operators.reconciliation import reconcile
from shelfstar.plans import loads, retention
from shelfstar.plans.load_queries import expired_table_states
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse

DAYS = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
D = Decimal


def counts(df):
    return {r.field: tuple(r)[2:] for r in df.collect()}


def test_every_change_of_a_load_is_counted(spark):
    products = lambda *rows: spark.createDataFrame(rows, SOURCE_SCHEMAS["products"])
    first = products((1, "Kite", None, None, D(3)), (2, "x" * 60, "Toys", D(1), D(2)), (3, "Top", "Toys", D(1), None))
    later = products((3, "Top", "n/a", D(1), D(2)), (4, None, None, D(0), D(0)))
    wh = Warehouse(spark, fresh_folder(spark, "reconciliation"), buckets=2)
    loads.load(wh, "products", first, 1, DAYS[1])
    loads.load(wh, "products", later, 2, DAYS[2])
    table = wh.read_table("products")
    # delivered, missing, unexpected, filled, shortened, different
    assert counts(reconcile("products", [first, later], table)) == {
        "name": (4, 0, 0, 0, 1, 0), "category": (4, 0, 0, 2, 0, 0), "cost": (4, 0, 0, 1, 0, 0), "price": (4, 0, 0, 0, 0, 0)}
    # against other extracts: 1 is unexpected, 9 missing, the name of 2 NULL and its price different
    other = products((2, None, "Toys", D(1), D(5)), (3, "Top", "n/a", D(1), D(2)), (4, None, None, None, None), (9, "New", None, None, None), (None, "?", None, None, None))
    assert counts(reconcile("products", [other], table)) == {
        "name": (4, 1, 1, 0, 0, 1), "category": (4, 1, 1, 1, 0, 0), "cost": (4, 1, 1, 1, 0, 0), "price": (4, 1, 1, 1, 0, 1)}
    assert set(counts(reconcile("products", [first.limit(0)], table.limit(0))).values()) == {(0,) * 6}


def test_numbers_equal_their_text(spark):
    day = (20240105, dt.date(2024, 1, 5), "2024", "01", "January", "2024-01", "1", "2024-01")
    source = spark.createDataFrame([day], SOURCE_SCHEMAS["calendar"])
    wh = Warehouse(spark, fresh_folder(spark, "reconciliation"), buckets=2)
    loads.load(wh, "calendar", source, 1, DAYS[1])
    assert set(counts(reconcile("calendar", [source], wh.read_table("calendar"))).values()) == {(1, 0, 0, 0, 0, 0)}


def load_sales(spark, wh, batch_id, keep_staged=False):
    line = {"id": batch_id, "date": dt.date(2024, 1, 5), "idStore": 1, "idProduct": 1, "unitsSold": 1, "receipt": "r"}
    source = spark.createDataFrame([tuple(line[f.name] for f in SOURCE_SCHEMAS["sales"].fields)], SOURCE_SCHEMAS["sales"])
    loads.load(wh, "sales", source, batch_id, DAYS[batch_id], keep_staged=keep_staged)


def expired(wh, oldest_reader=None):
    return retention.expired_states(wh, "sales", oldest_reader or dt.datetime.now(dt.timezone.utc))


def test_only_unneeded_states_expire(spark, monkeypatch):
    wh = Warehouse(spark, fresh_folder(spark, "retention"), buckets=2)
    assert expired(wh) == []
    load_sales(spark, wh, 1)
    load_sales(spark, wh, 2)
    assert expired(wh) == []  # the first state is the way back from batch 2
    reader = dt.datetime.now(dt.timezone.utc)
    load_sales(spark, wh, 3)

    def stop(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as broken:  # leaves a state that no audit row names
        broken.setattr(Warehouse, "write_quarantine", stop)
        with pytest.raises(loads.LoadFailed):
            loads.load(wh, "sales", spark.createDataFrame([], SOURCE_SCHEMAS["sales"]), 4, DAYS[4], policy="quarantine")
    assert [(x.state, x.batch_id) for x in expired(wh)] == [(1, 1)]  # the stopped load might still be writing
    load_sales(spark, wh, 5)
    assert [(x.state, x.batch_id) for x in expired(wh)] == [(1, 1), (2, 2), (4, None)]
    assert [x.state for x in expired(wh, reader)] == [1, 4]  # state 2 was current when the reader began
    before = sorted(r.rowKey for r in wh.read_table("sales").collect())
    assert retention.remove_states(Warehouse(spark, wh.root, buckets=2), expired(wh)) == []  # written by another run
    assert [x.state for x in retention.remove_states(wh, expired(wh))] == [1, 2, 4]
    assert expired(wh) == [] and sorted(r.rowKey for r in wh.read_table("sales").collect()) == before == ["1", "2", "3", "5"]
    loads.withdraw_batch(wh, "sales", 5, DAYS[6])
    assert sorted(r.rowKey for r in wh.read_table("sales").collect()) == ["1", "2", "3"]


def test_states_stay_while_their_batches_can_be_withdrawn(spark):
    wh = Warehouse(spark, fresh_folder(spark, "retention"), buckets=2)
    for batch_id in range(1, 6):
        load_sales(spark, wh, batch_id, keep_staged=batch_id > 3)
    assert [x.state for x in expired(wh)] == [1]  # batches 3, 4 and 5 can be withdrawn
    retention.remove_states(wh, expired(wh))
    loads.withdraw_batch(wh, "sales", 3, DAYS[6])
    assert sorted(r.rowKey for r in wh.read_table("sales").collect()) == ["1", "2", "4", "5"]


def test_query_deletes_what_it_lists(spark, small_dir):
    assert [(r.state, r.batch_id, r.deleted) for r in expired_table_states(spark, small_dir).collect()] == [(1, 1, True), (2, 2, True)]
