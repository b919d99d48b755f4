"""Batches taken out of a table again, and sale lines held back until they are repaired.

All sale lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shelfstar.operators import quality
from shelfstar.plans import loads
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse

DAYS = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def sales(spark, *rows):
    """Made-up sale lines from (id, store, units)."""
    full = [{"id": i, "idStore": store, "unitsSold": units, "date": dt.date(2024, 1, 5), "idProduct": 1, "receipt": "r"} for i, store, units in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in SOURCE_SCHEMAS["sales"].fields) for r in full], SOURCE_SCHEMAS["sales"])


def table(wh):
    return sorted(tuple(r) for r in wh.read_table("sales").collect())


BATCHES = {1: [(1, 1, 5), (2, 1, 1)], 2: [(1, 1, 7), (3, 1, 1)], 3: [(1, 1, 5), (4, 1, 2)]}


def loaded(spark, *batches):
    wh = Warehouse(spark, fresh_folder(spark, "withdrawal"), buckets=2)
    for b in batches:
        loads.load(wh, "sales", sales(spark, *BATCHES[b]), b, DAYS[b], keep_staged=True)
    return wh


def test_any_batch_can_be_withdrawn_and_loaded_again(spark):
    wh = loaded(spark, 1, 2, 3)
    everything = table(wh)
    loads.withdraw_batch(wh, "sales", 3, DAYS[4])
    assert table(wh) == table(loaded(spark, 1, 2))
    state = wh.current_state("factSales")
    assert loads.withdraw_batch(wh, "sales", 3, DAYS[5]).target_path == state == wh.current_state("factSales")
    loads.withdraw_batch(wh, "sales", 1, DAYS[5])
    assert table(wh) == table(loaded(spark, 2))
    loads.load(wh, "sales", sales(spark, *BATCHES[1]), 1, DAYS[1], keep_staged=True)
    loads.withdraw_batch(wh, "sales", 2, DAYS[6])
    assert table(wh) == table(loaded(spark, 1)) != everything


def test_batches_that_were_not_kept_stop_a_withdrawal(spark):
    wh = loaded(spark, 1, 2)
    loads.load(wh, "sales", sales(spark, (9, 1, 1)), 4, DAYS[4])
    before = table(wh)
    for batch in (1, 7):
        with pytest.raises(loads.LoadFailed):
            loads.withdraw_batch(wh, "sales", batch, DAYS[5])
    assert table(wh) == before


def held(wh):
    return {(r.rowKey, r.BatchId, r.Issue) for r in wh.read_quarantine().collect()}


def test_bad_lines_wait_for_their_repair(spark, monkeypatch):
    wh = Warehouse(spark, fresh_folder(spark, "quarantine"), buckets=2)
    first = sales(spark, (1, 1, 5), (2, -1, 1), (3, None, 1), (4, 0, 0), (5, 1, -2))
    loads.load(wh, "sales", first, 1, DAYS[1], policy="quarantine")
    assert {r[1] for r in table(wh)} == {"1", "4"}
    waiting = {("2", 1, "Invalid idStore"), ("3", 1, "Invalid idStore"), ("5", 1, "Possible return or invalid unitsSold")}
    assert held(wh) == waiting
    before, second = table(wh), sales(spark, (1, -1, 6), (2, 1, 1), (5, 1, None))

    def stop(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:  # stops between the two tables
        broken.setattr(Warehouse, "write_quarantine", stop)
        with pytest.raises(loads.LoadFailed):
            loads.load(wh, "sales", second, 2, DAYS[2], policy="quarantine")
    assert (table(wh), held(wh)) == (before, waiting)
    loads.load(wh, "sales", second, 2, DAYS[2], policy="quarantine")
    assert {(r["rowKey"], r["unitsSold"], r["rowBatchKey"]) for r in wh.read_table("sales").collect()} == {("1", 5, 1), ("2", 1, 2), ("4", 0, 1)}
    assert held(wh) == {("1", 2, "Invalid idStore"), ("3", 1, "Invalid idStore"), ("5", 2, "Possible return or invalid unitsSold")}
    wh.reset_table("sales", DAYS[3])
    assert held(wh) == set() and table(wh) == []


def test_filter_invalid_and_check_unique(spark):
    rows = [(1, 1, 1, "r", 1), (2, None, 1, "r", 1), (3, 0, 0, "r", 0), (4, 1, -1, "r", 1), (5, 1, 1, "  ", 1), (6, 1, 1, None, 1), (7, 1, 1, "\t", None), (8, 1, 1, "r", -3), (8, 1, 1, "\t", 1)]
    lines = spark.createDataFrame(rows, "id int, idStore long, idProduct long, receipt string, unitsSold int")
    assert sorted(r.id for r in quality.filter_invalid(lines).collect()) == [2, 4, 5, 6, 7, 8]
    assert [tuple(r) for r in quality.check_unique(lines, ["id"]).collect()] == [(8, 2)]
    assert {tuple(r) for r in quality.check_unique(lines, ["idStore", "receipt"]).collect()} == {(1, "r", 3), (1, "\t", 2)}
