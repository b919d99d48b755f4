"""Products bought together, products entered twice, and baskets estimated from summaries.

Names and receipts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from decimal import Decimal

import pytest

from oracle import duckdb_rows
from shelfstar.operators.baskets import products_bought_together
from shelfstar.operators.matching import products_under_two_ids
from shelfstar.plans import estimate_queries

LINES = "receipt string, idProduct long, unitsSold int"


def test_lift_by_hand(spark):
    rows = [("R1", 1, 1), ("r1 ", 2, 1), ("R1", 2, 5), ("R2", 1, 1), ("R2", 2, 1), ("R2", 3, -1), ("R3", 3, 1), ("R4", 1, 1), ("R4", 9, 1), (None, 1, 1), (" ", 2, 1), ("R5", 3, None)]
    products = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    got = products_bought_together(spark.createDataFrame(rows, LINES), products).collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, 2 * 4 / (3 * 2))]  # four baskets; product 1 is in three, 2 in two


def test_large_baskets_are_dealt_into_parts(spark):
    rows = [("big", p, 1) for p in range(60)] + [("small", p, 1) for p in (3, 5, 7)]
    products = spark.createDataFrame([(p,) for p in range(60)], "id long")
    got = {(r[0], r[1]): r[2] for r in products_bought_together(spark.createDataFrame(rows, LINES), products, most=7).collect()}
    small = {(3, 5), (3, 7), (5, 7)}
    assert got == {pair: 1 + (pair in small) for pair in itertools.combinations(range(60), 2)}


def test_more_lines_are_dealt_to_more_tasks(spark):
    rows = [(f"R{n // 2}", n % 2, 1) for n in range(40)]
    pairs = products_bought_together(spark.createDataFrame(rows, LINES), spark.createDataFrame([(0,), (1,)], "id long"), lines_per_task=2)
    dealt = re.findall(r"hashpartitioning\(basket#\d+, (\d+)\)", pairs._jdf.queryExecution().executedPlan().toString())
    assert set(dealt) == {"20"}  # the session has 8
    assert [tuple(r) for r in pairs.collect()] == [(0, 1, 20, 1.0)]


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a and not b[i].isdigit() for i in range(len(b)))
    if len(a) != len(b):
        return False
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    if any(a[i].isdigit() or b[i].isdigit() for i in differ):
        return False
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


@pytest.mark.parametrize("seed", [1, 2])
def test_same_groups_as_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    names = ["".join(rng.choices("abé1 ", k=rng.randint(0, 7))) for _ in range(70)] + [None, "100 pcs", "500 pcs", "Robot  Car ", "robot car", "Robto car", "Robotcar"]
    rows = [(i * 3, n, Decimal("1.50")) for i, n in enumerate(rng.sample(names, len(names)))]
    clean = {i: " ".join(x for x in n.lower().split(" ") if x) for i, n, _ in rows if n and n.strip(" ")}
    main = {i: i for i in clean}
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(clean, 2):
            if main[i] != main[j] and (clean[i] == clean[j] or one_error_apart(clean[i], clean[j])):
                main[i] = main[j] = min(main[i], main[j])
                changed = True
    groups = list(main.values())
    want = {(i, m) for i, m in main.items() if groups.count(m) > 1}
    got = products_under_two_ids(spark.createDataFrame(rows, "id long, name string, price decimal(18,2)")).collect()
    assert {(r.idProduct, r.main_id) for r in got} == want and len(got) == len(want)


def test_baskets_from_summaries(spark, mid_dir):
    parts = ", ".join(f"('{g}', {c})" for g, c in (("year", "c.year"), ("month", "c.yearMonth"), ("week", "c.yearWeek")))
    sql = f"""WITH l AS (SELECT g.grain, g.period, COALESCE(s.idStore, 0) AS idStore, lower(rtrim(COALESCE(s.receipt, '0'), ' ')) AS b
                         FROM src_sales s JOIN src_calendar c ON s.date = c.date, LATERAL (VALUES {parts}) g(grain, period))
              SELECT grain, period, idStore, COUNT(DISTINCT b) FROM l GROUP BY GROUPING SETS ((grain, period, idStore), (grain, period))"""
    exact = {r[:3]: r[3] for r in duckdb_rows(mid_dir, sql)[1]}
    got = {tuple(r)[:3]: r.baskets for r in estimate_queries.baskets_for_any_period(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    assert sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.95 * len(exact)
