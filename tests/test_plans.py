"""Physical plans: no Python in the hot path, no cartesian products, pruned and pushed scans."""

from __future__ import annotations

import pytest

from shelfstar.plans import check_queries, report_queries

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    report_queries.average_turnover, report_queries.turnover_by_month_store_product,
    report_queries.top_products_by_month_turnover, report_queries.turnover_month_over_month,
    report_queries.stock_by_store_product, report_queries.units_year_to_date_by_store,
    check_queries.orphan_sales_lines, check_queries.receipts_spanning_stores_or_days,
    check_queries.sales_changes_second_batch, check_queries.price_change_restatement,
])
def test_no_python_or_cartesian(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    for word in BANNED:
        assert word not in plan, word


def test_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(report_queries.units_sold_in_store(spark, small_dir))
    assert "PushedFilters: [IsNotNull(idStore), EqualTo(idStore,5)]" in plan
    assert "ReadSchema: struct<idStore:bigint,unitsSold:smallint>" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(report_queries.total_units_sold(spark, small_dir))
    assert "ReadSchema: struct<unitsSold:smallint>" in plan


def test_calendar_is_broadcast(spark, small_dir):
    plan = plan_of(report_queries.units_by_year_store(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(report_queries.top_products_by_month_turnover(spark, small_dir))
    assert "WindowGroupLimit" in plan
