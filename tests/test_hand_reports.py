"""Reports on the hand-made sample, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import frames
from shelfstar.operators import reports
from shelfstar.operators.quality import issue_follow_up
from shelfstar.operators.star import join_price_history, price_history, products_as_loaded, sales_as_loaded


@pytest.fixture(scope="module")
def src(spark):
    f = frames(spark)
    f["sales"] = sales_as_loaded(f["sales"])
    f["products_raw"] = f["products"]
    f["products"] = products_as_loaded(f["products"])
    return f


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_product_defaults(src):
    rows = {r["id"]: r for r in src["products"].collect()}
    assert rows[2]["category"] == "n/a"
    assert rows[3]["cost"] == Decimal("0.00") and rows[3]["price"] == Decimal("0.00")
    assert rows[1]["category"] == "Toys"


def test_units_in_month(src):
    assert one(reports.units_sold_in_month(src["sales"], src["calendar"], 2021, "april", 1)) == 3
    assert one(reports.units_sold_in_month(src["sales"], src["calendar"], 2021, "APRIL ", 1)) == 3


def test_units_in_store_and_missing_store(src):
    assert one(reports.units_sold_in_store(src["sales"], 2)) == 4
    assert one(reports.units_sold_in_store(src["sales"], 5)) is None


def test_cost_in_month_ignores_units(src):
    cost = one(reports.cost_in_month(src["sales"], src["calendar"], src["products"], 2021, "may", 2))
    assert cost == Decimal("4.00")
    cogs = reports.cost_by_period(src["sales"], src["calendar"], src["products"], "month", ("idStore",))
    got = {(r["yyyy_mm"], r["idStore"]): r["cogs"] for r in cogs.collect()}
    assert got[("2021-05", 2)] == Decimal("12.00")


def test_receipt_turnover_and_average(src):
    got = {r["receipt"]: r["turnover"] for r in reports.receipt_turnover(src["sales"], src["products"]).collect()}
    assert got == {"r1": Decimal("26.00"), "r2": Decimal("30.00"), "r3": Decimal("0.00")}
    assert one(reports.average_turnover(src["sales"], src["products"])) == pytest.approx(18.6667)


def test_items_per_basket(src):
    assert one(reports.average_items_per_basket(src["sales"])) == pytest.approx(2.3333)


def test_stock_lookup_ignores_case_and_trailing_spaces(src):
    got = reports.stock_lookup(src["inventory"], src["stores"], src["products_raw"], "shop north ", "ROBOT")
    assert [r[0] for r in got.collect()] == [7]


def test_every_grain_sums_to_the_dated_total(src):
    dated = 7
    for grain in ("year", "month", "week", "day"):
        df = reports.units_by_period(src["sales"], src["calendar"], grain, ("idStore", "idProduct"))
        assert sum(r["units"] for r in df.collect()) == dated


def test_baskets_merge_case_and_trailing_spaces(spark):
    sales = [(1, dt.date(2021, 4, 1), 1, 1, 1, "R1"), (2, dt.date(2021, 4, 1), 1, 1, 1, "r1 "),
             (3, dt.date(2021, 4, 1), 1, 1, 1, None), (4, dt.date(2021, 4, 1), 1, 1, 1, "  ")]
    f = frames(spark, sales=sales)
    got = {r["receipt"]: r["turnover"] for r in reports.receipt_turnover(
        sales_as_loaded(f["sales"]), products_as_loaded(f["products"])).collect()}
    assert got == {"r1": Decimal("20.00"), "0": Decimal("10.00"), "": Decimal("10.00")}


def test_abc_classes_with_ties_and_unsold_products(spark):
    day = dt.date(2021, 4, 1)
    products = [(i, f"P{i}", None, None, Decimal("1.00")) for i in range(1, 8)] + [(8, "Free", None, None, None)]
    units = {1: 40, 2: 40, 3: 10, 4: 5, 5: 5, 6: -3, 8: 9}
    f = frames(spark, products=products, sales=[(i, day, 1, i, n, "r") for i, n in units.items()])
    got = {r["idProduct"]: (r["class"], r["cumulative_share"]) for r in reports.abc_product_classes(
        f["sales"], products_as_loaded(f["products"])).collect()}
    assert got == {1: ("A", 0.4), 2: ("A", 0.8), 3: ("B", 0.9), 4: ("B", 0.95), 5: ("C", 1.0),
                   6: ("C", None), 7: ("C", None), 8: ("C", None)}


def test_weekday_units_count_unknown_products(spark):
    thursday = dt.date(2021, 4, 1)
    f = frames(spark, sales=[(1, thursday, 1, 1, 2, "r"), (2, thursday, 1, 99, 5, "r"), (3, thursday, 2, 99, 1, "r")])
    rows = reports.units_by_weekday_store(f["sales"], f["calendar"], products_as_loaded(f["products"])).collect()
    assert {tuple(r) for r in rows} == {(4, 1, 7, Decimal("20.00")), (4, 2, 1, Decimal("0.00"))}


def test_price_history_and_the_price_on_each_day(spark):
    first = [(1, "Robot", None, Decimal("4.00"), Decimal("10.00")), (2, "Puzzle", None, None, Decimal("6.00"))]
    later = [(1, "Robot", None, Decimal("4.00"), Decimal("12.00")), (2, "Puzzle II", None, None, Decimal("6.00")),
             (3, "Kite", None, None, Decimal("5.00"))]
    start, change = dt.date(2021, 1, 1), dt.date(2021, 5, 1)
    history = price_history([(frames(spark, products=first)["products"], start), (frames(spark, products=later)["products"], change)])
    assert {(r["idProduct"], r["valid_from"], r["valid_to"], int(r["price"])) for r in history.collect()} == {
        (1, None, change, 10), (1, change, None, 12), (2, None, None, 6), (3, None, None, 5)}
    days = [dt.date(2020, 1, 1), change - dt.timedelta(1), change]
    sales = frames(spark, sales=[(i, day, 1, 1, 1, "r") for i, day in enumerate(days)])["sales"]
    assert {r["id"]: int(r["price"]) for r in join_price_history(sales, history).collect()} == {0: 10, 1: 10, 2: 12}


def test_follow_up_of_logged_issues(spark):
    log = spark.createDataFrame([(1, "a", "X"), (1, "b", "X"), (1, "c", "X"), (2, "b", "Y")], "BatchId int, RowKey string, Issue string")
    sent = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (1, "d"), (2, "a"), (2, "b")], "BatchId int, RowKey string")
    assert {tuple(r) for r in issue_follow_up(log, sent).collect()} == {(1, "X", 3, 2, 1, 2), (2, "Y", 1, 0, 0, 1)}
