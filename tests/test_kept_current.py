"""Monthly totals kept current from changed lines, silent stores in a stream, and stock sent between stores.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfstar.operators.transfers import stock_transfers
from shelfstar.plans import loads, monthly_totals
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse
from shelfstar.streaming.silent_stores import silent_stores, stream_silent_stores

DAYS = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def rows(spark, entity, *values):
    """Rows of a source with the given columns, and NULL in all others."""
    names = [f.name for f in SOURCE_SCHEMAS[entity].fields]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SOURCE_SCHEMAS[entity])


def calendar(spark, first=dt.date(2024, 1, 1), days=60):
    every = [first + dt.timedelta(days=d) for d in range(days)]
    return rows(spark, "calendar", *[
        {"datekey": int(f"{d:%Y%m%d}"), "date": d, "year": f"{d:%Y}", "monthNo": str(d.month), "monthName": f"{d:%B}",
         "yearMonth": f"{d:%Y-%m}", "week": str(d.isocalendar()[1]), "yearWeek": f"{d:%G-%V}"} for d in every])


def line(i, day, store=1, product=1, units=1):
    return {"id": i, "date": day, "idStore": store, "idProduct": product, "unitsSold": units}


JAN, FEB, OUTSIDE = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2030, 1, 1)


def test_totals_follow_what_loads_change(spark):
    wh = Warehouse(spark, fresh_folder(spark, "totals"), buckets=2)
    assert monthly_totals.update_monthly_totals(wh).isEmpty()
    loads.load(wh, "calendar", calendar(spark), 1, DAYS[1])
    loads.load(wh, "products", rows(spark, "products", {"id": 1, "price": Decimal(2), "cost": Decimal(1)}), 1, DAYS[1])
    first = [line(1, JAN, units=5), line(2, JAN, units=-1), line(3, JAN, store=2), line(4, OUTSIDE), line(5, None), line(6, JAN, None, None, None)]
    loads.load(wh, "sales", rows(spark, "sales", *first), 1, DAYS[1])
    valued = lambda: {tuple(r) for r in monthly_totals.valued_totals(monthly_totals.update_monthly_totals(wh), wh.read_table("products")).collect()}
    assert valued() == {("2024-01", 1, 1, 2, 4, 8, 4), ("2024-01", 2, 1, 1, 1, 2, 1), ("2024-01", 0, 0, 1, 0, None, None)}
    # one line moves to another month, the only line of store 2 to another store, one comes into the calendar
    second = rows(spark, "sales", line(1, FEB, units=6), line(3, JAN, store=3), line(4, FEB, units=1), line(7, JAN, product=9))
    loads.load(wh, "sales", second, 2, DAYS[2])
    loads.load(wh, "products", rows(spark, "products", {"id": 1, "price": Decimal(3), "cost": Decimal(1)}), 2, DAYS[2])
    expected = {("2024-01", 1, 1, 1, -1, -3, -1), ("2024-02", 1, 1, 2, 7, 21, 7), ("2024-01", 3, 1, 1, 1, 3, 1),
                ("2024-01", 0, 0, 1, 0, None, None), ("2024-01", 1, 9, 1, 1, None, None)}
    assert valued() == expected
    changes = spark.read.parquet(f"{wh.root}/changes/*/*/*")
    assert {r["rowKey"]: (r["old"] and r["old"]["date"], r["new"]["date"]) for r in changes.collect()} == {
        "1": (JAN, FEB), "3": (JAN, JAN), "4": (OUTSIDE, FEB), "7": (None, JAN)}
    loads.load(wh, "sales", second, 2, DAYS[2])  # the same delivery again
    assert valued() == expected
    loads.load(wh, "calendar", calendar(spark, OUTSIDE, 1), 2, DAYS[3])
    loads.load(wh, "sales", rows(spark, "sales", line(8, OUTSIDE)), 3, DAYS[3])
    assert valued() == expected | {("2030-01", 1, 1, 1, 1, 3, 1)}


def test_late_lines_correct_reported_silences(spark):
    root = fresh_folder(spark, "silent")
    stores = rows(spark, "stores", {"id": 1}, {"id": 2}, {"id": 3})
    day = lambda d: dt.date(2024, 1, d)

    def deliver(name, *lines):
        rows(spark, "sales", *[line(i, d, s) for i, (s, d) in enumerate(lines)]).write.parquet(f"{root}/inbox/{name}")
        table = stream_silent_stores(spark, f"{root}/inbox", f"{root}/out", f"{root}/checkpoint", stores, calendar(spark))
        return {(r[0], r[1].day, r[2].day, r[3], r[4]) for r in silent_stores(table.read()).collect()}

    found = deliver("a", (1, day(1)), (1, day(1)), (1, day(8)), (2, day(6)), (2, day(8)), (9, day(20)), (2, OUTSIDE), (1, None), (None, day(9)))
    assert found == {(1, 2, 7, 6, True)}
    assert deliver("b", (2, day(12))) == {(1, 2, 7, 6, True), (1, 9, 12, 4, False), (2, 9, 11, 3, True)}
    assert deliver("c", (1, day(4)), (1, day(11))) == {(1, 2, 3, 2, True), (1, 5, 7, 3, True), (1, 9, 10, 2, True), (2, 9, 11, 3, True)}


def test_stores_with_most_to_give_serve_those_that_lack_most(spark):
    stock = {(1, 1): 10, (2, 1): 4, (3, 1): 0, (4, 1): -2, (5, 1): 3, (9, 1): 50, (1, 2): 5, (2, 2): 0}
    sold = {(3, 1): 7, (4, 1): 3, (5, 1): 3, (2, 2): 5, (1, 2): -4}
    inventory = rows(spark, "inventory", *[{"id": i, "idStore": s, "idProduct": p, "InStock": n} for i, ((s, p), n) in enumerate(stock.items())])
    sales = rows(spark, "sales", *[line(i, JAN, s, p, n) for i, ((s, p), n) in enumerate(sold.items())], line(99, dt.date(2023, 12, 8), 1, 1, 9))
    stores = rows(spark, "stores", *[{"id": i} for i in range(1, 6)])
    found = stock_transfers(inventory, sales, stores, rows(spark, "products", {"id": 1}, {"id": 2}))
    # product 1: store 1 has 10 and store 2 has 4; store 3 lacks 7 and store 4 lacks 5
    assert {tuple(r) for r in found.collect()} == {(1, 1, 3, 7), (1, 1, 4, 3), (1, 2, 4, 2), (2, 1, 2, 5)}
