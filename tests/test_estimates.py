"""Approximate reports within their stated error, and the forecast against plain pandas."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest

from oracle import duckdb_rows
from shelfstar.operators import estimates
from shelfstar.plans import estimate_queries

BASKETS_SQL = """
SELECT c.yearMonth AS yyyy_mm, COALESCE(s.idStore, 0) AS idStore,
       COUNT(DISTINCT lower(rtrim(COALESCE(s.receipt, '0')))) AS baskets
FROM src_sales s JOIN src_calendar c ON s.date = c.date GROUP BY 1, 2
"""

BASKET_VALUES_SQL = """
SELECT CAST(c.year AS INTEGER) AS year, lower(rtrim(COALESCE(s.receipt, '0'))) AS b,
       SUM(COALESCE(s.unitsSold, 0) * COALESCE(p.price, 0))::DOUBLE AS value
FROM src_sales s JOIN src_calendar c ON s.date = c.date JOIN src_products p ON s.idProduct = p.id
GROUP BY 1, 2
"""

UNITS_SQL = """
SELECT idProduct, SUM(unitsSold)::BIGINT AS units FROM src_sales
WHERE idProduct IS NOT NULL AND unitsSold IS NOT NULL GROUP BY 1
"""


def test_distinct_baskets_within_five_percent(spark, mid_dir):
    _, exact = duckdb_rows(mid_dir, BASKETS_SQL)
    exact = {(m, s): n for m, s, n in exact}
    got = {(r[0], r[1]): r[2] for r in
           estimate_queries.approx_distinct_baskets_by_store_month(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_basket_quantiles_are_basket_values_of_the_right_rank(spark, mid_dir):
    _, rows = duckdb_rows(mid_dir, BASKET_VALUES_SQL)
    values = pd.DataFrame(rows, columns=["year", "b", "value"])
    got = estimate_queries.approx_basket_value_quantiles(spark, mid_dir).collect()
    assert {r["year"] for r in got} == set(values["year"])
    for r in got:
        v = values[values["year"] == r["year"]]["value"].sort_values().reset_index(drop=True)
        n = len(v)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = r[name]
            assert (v - est).abs().min() < 1e-6
            ranks = v.index[(v - est).abs() < 1e-6]
            target = q * n
            assert min(abs(k + 1 - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_top_products_are_the_twenty_largest(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, rows = duckdb_rows(folder, UNITS_SQL)
    exact = dict(rows)
    total = sum(exact.values())
    got = {r["idProduct"]: r["units"] for r in
           estimate_queries.approx_top_products_by_units(spark, folder).collect()}
    assert len(got) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(exact[p] >= twentieth for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.01 * total for p in got)
    heavy = {p for p, u in exact.items() if u > 0.01 * total}
    if len(heavy) <= 20:
        assert heavy <= set(got)


def made_up_lines(spark, rows):
    """Invented sale lines from (date, store, product, units)."""
    return spark.createDataFrame(rows, "date date, idStore long, idProduct long, unitsSold short")


def test_forecast_of_steady_sales_is_their_rate(spark):
    start = dt.date(2021, 1, 4)
    rows = [(start + dt.timedelta(i), 1, 1, 2) for i in range(70)] + [(start, 2, 9, 7), (start, 3, 9, -4), (None, 4, 9, 1)]
    lines = made_up_lines(spark, rows)
    end = start + dt.timedelta(55)
    daily = {start + dt.timedelta(i): 1.0 for i in range(70)}
    got = {(r.idStore, r.idProduct): r for r in estimates.expected_units(lines, daily, end, 7).collect()}
    assert got[1, 1].forecast_units == pytest.approx(14.0, abs=1e-5)
    assert (got[1, 1].last_units, got[1, 1].actual_units) == (14, 14)
    assert 7 * 7 / 56 * 0.9 < got[2, 9].forecast_units < 7 * 7 / 56  # an old sale still counts, a little less
    assert got[3, 9].forecast_units == 0.0
    assert set(got) == {(1, 1), (2, 9), (3, 9)}


def test_season_finds_last_years_peak():
    start = dt.date(2018, 1, 1)
    days = [start + dt.timedelta(i) for i in range(1100)]
    daily = {d: 3.0 if d.month == 12 else 1.0 for d in days}
    assert estimates.season(daily, dt.date(2020, 12, 3), 7) > 2
    assert estimates.season(daily, dt.date(2020, 6, 3), 7) < 1
    assert estimates.season({}, start, 7) == 1.0


def test_forecast_covers_every_pair_and_beats_repeating(spark, mid_dir):
    sold = duckdb.sql(f"""SELECT DISTINCT COALESCE(idStore, 0), COALESCE(idProduct, 0) FROM read_parquet('{mid_dir}/src_sales.parquet')
        WHERE date IN (SELECT date FROM read_parquet('{mid_dir}/src_calendar.parquet'))""").fetchall()
    got = estimate_queries.weekly_units_forecast(spark, mid_dir).collect()
    assert len(got) >= 0.99 * len(sold) and {(r.idStore, r.idProduct) for r in got} <= set(sold)
    error = estimate_queries.weekly_units_forecast_accuracy(spark, mid_dir).first()
    assert error["wape"] < error["repeat_wape"]


def test_reorder_by_hand(spark):
    start = dt.date(2021, 1, 4)
    sales = made_up_lines(spark, [(start + dt.timedelta(i), 1, 1, 2) for i in range(100)])
    inventory = spark.createDataFrame(
        [(1, 1, 1, 10), (2, 1, 1, None), (3, 1, 2, -3), (4, 1, 99, 5), (5, 2, 1, 5)], "id long, idStore long, idProduct long, InStock int")
    stores, products = spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([(1,), (2,)], "id long")
    got = {(r.idStore, r.idProduct): (r.stock, round(r.forecast_units, 3), r.order_units)
           for r in estimates.reorder_proposal(inventory, sales, stores, products).collect()}
    assert got[1, 2] == (-3, 0.0, 3)
    assert got[1, 1][:2] == (10, 56.0) and got[1, 1][2] in (46, 47)
    assert len(got) == 2
    empty = estimates.reorder_proposal(inventory, sales.where("false"), stores, products).collect()
    assert {r.order_units for r in empty} == {0, 3}
