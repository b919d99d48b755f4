"""Sources are read under their declared schema; a file that does not fit fails."""

from __future__ import annotations

import pytest

from shelfstar.session import fresh_folder
from shelfstar.sources.files import SchemaMismatch, read_source
from shelfstar.streaming.sales_stream import stream_units_by_day_store


def test_declared_schema_and_all_rows(spark, small_dir):
    df = read_source(spark, small_dir, "sales")
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "date", "bigint", "bigint", "smallint", "string"]
    import duckdb
    n = duckdb.sql(f"SELECT COUNT(*) FROM read_parquet('{small_dir}/src_sales.parquet')").fetchall()[0][0]
    assert df.count() == n


def test_wrong_type_fails(spark):
    folder = fresh_folder(spark, "bad-source")
    # A made-up extract whose unitsSold arrives as text.
    spark.createDataFrame([(1, None, 1, 1, "three", "R1")],
                          "id bigint, date date, idStore bigint, idProduct bigint, unitsSold string, "
                          "receipt string").write.parquet(f"{folder}/src_sales.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "sales")


def test_missing_column_fails(spark):
    folder = fresh_folder(spark, "short-source")
    spark.createDataFrame([(1, 1, 1)], "id bigint, idStore bigint, idProduct bigint").write.parquet(
        f"{folder}/src_inventory.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "inventory")


@pytest.mark.parametrize("entity", ["sales", "products", "calendar"])
def test_any_file_without_a_column_fails(spark, small_dir, entity):
    rows = read_source(spark, small_dir, entity).limit(50)
    for column in rows.columns:
        folder = fresh_folder(spark, "sources")
        path = f"{folder}/src_{entity}.parquet"
        rows.repartition(3).write.parquet(path)
        assert read_source(spark, folder, entity).count() == 50
        rows.drop(column).coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match=f"missing column {column}"):
            read_source(spark, folder, entity)


def test_a_stream_stops_at_a_file_without_a_column(spark, small_dir):
    root = fresh_folder(spark, "stream_sources")
    rows = read_source(spark, small_dir, "sales").limit(20)
    rows.write.parquet(f"{root}/inbox/a")
    totals = stream_units_by_day_store(spark, f"{root}/inbox", f"{root}/totals", f"{root}/checkpoint")
    before = sorted(totals.read().collect())
    rows.drop("receipt", "idStore").write.parquet(f"{root}/inbox/b")
    with pytest.raises(Exception, match="lacks the column"):
        stream_units_by_day_store(spark, f"{root}/inbox", f"{root}/totals", f"{root}/checkpoint")
    assert sorted(totals.read().collect()) == before
