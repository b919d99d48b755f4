"""Every query with DuckDB SQL beside it gives the same rows as that SQL in DuckDB.

The small sample runs every query; the sample with odd rows (NULLs, repeated
rows and keys) runs the reports and checks, which read it in full.
"""

from __future__ import annotations

import inspect

import pytest

from oracle import assert_same_rows
from shelfstar.plans import check_queries, load_queries, report_queries

MODULES = [report_queries, check_queries, load_queries]


def pairs(modules):
    out = []
    for mod in modules:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("query,sql", pairs(MODULES))
def test_small_sample(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", pairs([report_queries, check_queries]))
def test_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", [p for p in pairs([load_queries]) if p.id in (
    "upsert_sales_second_batch", "upsert_products_second_batch", "load_stores", "load_inventory")])
def test_odd_rows_loads(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
