"""Named approximate reports and the weekly forecast over a folder of source extracts.

Their results are estimates, so they have no DuckDB SQL; the tests check
them against exact answers within the stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.operators import estimates
from shelfstar.operators.star import products_as_loaded, sales_as_loaded
from shelfstar.session import fresh_folder
from shelfstar.sources.files import read_source


def approx_distinct_baskets_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_baskets_by_store_month(
        sales_as_loaded(read_source(spark, folder, "sales")), read_source(spark, folder, "calendar"))


def approx_basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_basket_value_quantiles(
        sales_as_loaded(read_source(spark, folder, "sales")), read_source(spark, folder, "calendar"),
        products_as_loaded(read_source(spark, folder, "products")))


def approx_top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_products_by_units(read_source(spark, folder, "sales"))


def weekly_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.weekly_units_forecast(sales_as_loaded(read_source(spark, folder, "sales")),
                                           read_source(spark, folder, "calendar"))


def weekly_units_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.weekly_units_forecast_accuracy(sales_as_loaded(read_source(spark, folder, "sales")),
                                                    read_source(spark, folder, "calendar"))


def reorder_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that cover the next 28 days of sales at every store."""
    return estimates.reorder_proposal(*(read_source(spark, folder, x) for x in ("inventory", "sales", "stores", "products")))


def baskets_for_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated baskets per year, month and week, by store and in all, from summaries stored per store and day."""
    path = fresh_folder(spark, "basket_sketches")
    estimates.basket_sketches(sales_as_loaded(read_source(spark, folder, "sales"))).write.parquet(path)
    return estimates.baskets_by_period(spark.read.parquet(path), read_source(spark, folder, "calendar"))
