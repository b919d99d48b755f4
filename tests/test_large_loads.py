"""What keeps loads and reports of large tables within their room: fewer shuffles, small tasks, tight files."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq

from shelfstar.operators import analysis, merge, quality, reports
from shelfstar.operators.partitions import kept_in_blocks
from shelfstar.plans import monthly_totals
from shelfstar.session import fresh_folder
from shelfstar.sources.warehouse import Warehouse

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_load_joins_no_table(spark):
    batch = spark.createDataFrame([("10", 1), ("9", 2), ("x", 3)], "rowKey string, InStock int")
    state = merge.upsert(None, batch, "rowKey", ["InStock"], 1, NOW, merge.DIMENSION_POLICY, partition_to=3)
    assert plan_of(state).count("SortMergeJoin") + plan_of(state).count("HashJoin") == 2  # ids and their offsets
    assert {(r.id, r.rowKey, r.InStock, r._action) for r in state.collect()} == {
        (1, "9", 2, "inserted"), (2, "10", 1, "inserted"), (3, "x", 3, "inserted")}


def test_new_rows_are_numbered_where_they_are_dealt(spark):
    keys = [-300, -1, 0, 5, 255, 256, 70_000, 2**62]
    batch = spark.createDataFrame([(str(k), 1) for k in reversed(keys)], "rowKey string, InStock int")
    state = merge.upsert(None, batch, "rowKey", ["InStock"], 1, NOW, merge.DIMENSION_POLICY, partition_to=3)
    assert plan_of(state).count("REPARTITION_BY_NUM") == 1  # the batch alone, and no second time to bring the ids back
    assert {r.rowKey: r.id for r in state.collect()} == {str(k): n for n, k in enumerate(keys, 1)}


def test_updates_and_inserts_share_the_shuffle_of_a_later_batch(spark):
    wh = Warehouse(spark, fresh_folder(spark, "shared"), buckets=3)
    columns = "id long, rowKey string, idStore long, idProduct long, InStock int, rowBatchKey int, rowCreated timestamp, rowModified timestamp"
    path = wh.write_state("inventory", spark.createDataFrame([(k, str(k * 200), 1, 1, 1, 1, NOW, NOW) for k in range(1, 9)], columns), 1)
    batch = spark.createDataFrame([("600", 1, 1, 5), ("700", 1, 1, 6), ("50", 1, 1, 7)], "rowKey string, idStore long, idProduct long, InStock int")
    with kept_in_blocks(spark):
        state = merge.upsert(wh.read_state("inventory", path, blocks=True), batch, "rowKey", ["idStore", "idProduct", "InStock"], 2, NOW, merge.DIMENSION_POLICY, partition_to=3)
        changed = {(r.id, r.rowKey, r.InStock, r._action) for r in state.collect() if r._action != "untouched"}
        assert changed == {(3, "600", 5, "updated"), (9, "50", 7, "inserted"), (10, "700", 6, "inserted")}
        assert "ReusedExchange" in plan_of(state)


def test_states_are_compared_in_their_buckets(spark):
    wh = Warehouse(spark, fresh_folder(spark, "buckets"), buckets=3)
    columns = "id long, rowKey string, date date, idStore long, idProduct long, unitsSold short, receipt string, rowBatchKey int, rowCreated timestamp, rowModified timestamp"
    day = dt.date(2024, 1, 1)
    states = [wh.write_state("sales", spark.createDataFrame([(k, str(k * 200), day, 1, 1, units if k == 3 else 1, "r", 1, NOW, NOW) for k in range(1, 9)], columns), 1) for units in (1, 2)]
    before, after = (wh.read_state("sales", x, blocks=True) for x in states)
    with kept_in_blocks(spark):
        changes = monthly_totals.changed_lines(before, after)
        assert "Exchange" not in plan_of(changes)
        assert [(r.rowKey, r.old.unitsSold, r.new.unitsSold) for r in changes.collect()] == [("600", 1, 2)]


def test_first_lines_held_back_are_joined_with_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "held"), buckets=2)
    batch = spark.createDataFrame([("1", None, None, 1, 1, "r"), ("2", None, 1, 1, 1, "r")], "rowKey string, date date, idStore long, idProduct long, unitsSold short, receipt string")
    held = quality.next_quarantine(wh.read_quarantine(), batch, 1)
    assert "Join" not in plan_of(held)
    assert [(r.rowKey, r.Issue) for r in held.collect()] == [("1", "Invalid idStore")]


def test_states_and_batches_are_packed_tightly(spark):
    wh = Warehouse(spark, fresh_folder(spark, "packed"), buckets=2)
    rows = spark.createDataFrame([("1", 1, 1, 1, 1, NOW)], "rowKey string, idStore long, idProduct long, InStock int, rowBatchKey int, rowCreated timestamp")
    wh.stage("inventory", rows, 1)
    state = wh.write_state("inventory", rows, 1)
    files = [*glob.glob(f"{wh.batch_path('inventory', 1)}/*.parquet"), *glob.glob(f"{state}/*.parquet")]
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_row_groups}
    assert codecs == {"ZSTD"}


def test_keys_are_dealt_before_they_are_grouped(spark):
    lines = spark.createDataFrame([("a", 1, None), ("A ", 2, None), ("b", 1, None), (None, 1, None)], "receipt string, idStore long, date date")
    odd = analysis.receipts_spanning_stores_or_days(lines)
    assert plan_of(odd).count("Exchange") == 2 and "Expand" not in plan_of(odd)
    assert [tuple(r) for r in odd.collect()] == [("a", 2, 2, 0)]
    keys = spark.createDataFrame([("1",), ("1",), (None,), ("2",)], "rowKey string")
    assert quality.profile_key(keys, "rowKey") == quality.KeyProfile(4, 1, 1)


def test_only_deliveries_of_logged_lines_are_grouped(spark):
    log = spark.createDataFrame([(1, "1", "x"), (1, "2", "x"), (2, "2", "x"), (1, None, "x")], "BatchId int, RowKey string, Issue string")
    sent = spark.createDataFrame([(b, k) for b in (1, 2) for k in ("1", "2", "3", None)], "BatchId int, RowKey string")
    found = quality.issue_follow_up(log, sent)
    assert "LeftSemi" in plan_of(found)
    assert {tuple(r) for r in found.collect()} == {(1, "x", 3, 2, 1, 2), (2, "x", 1, 0, 0, 1)}


def test_period_totals_do_not_multiply_the_lines(spark):
    sales = spark.createDataFrame([(dt.date(2024, 1, d), s, p, 2) for d in (1, 2) for s in (1, 2) for p in (1, 9)], "date date, idStore long, idProduct long, unitsSold short")
    calendar = spark.createDataFrame([(dt.date(2024, 1, d), "2024", "2024-01", "2024-01") for d in (1, 2)], "date date, year string, yearMonth string, yearWeek string")
    products = spark.createDataFrame([(1, "3.00", "1.00")], "id long, price string, cost string").selectExpr("id", "cast(price as decimal(10,2)) price", "cast(cost as decimal(10,2)) cost")
    totals = reports.totals_all_periods(sales, calendar, products)
    assert "Expand" not in plan_of(totals)
    got = {(r.grain, r.period, r.idStore, r.idProduct): (r.units, int(r.turnover), int(r.cogs)) for r in totals.collect()}
    assert len(got) == totals.count() == 5 * 9
    assert got["year", "2024", None, None] == (16, 24, 8) and got["day", "2024-01-02", 2, None] == (4, 6, 2)
    assert got["week", "2024-01", None, 9] == (8, 0, 0) and got["month", "2024-01", 1, 1] == (4, 12, 4)
