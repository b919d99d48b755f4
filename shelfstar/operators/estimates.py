"""Approximate reports, and forecasts of the units that will be sold.

The approximate reports use Spark's mergeable sketches, which aggregate
partially on every task: HyperLogLog++ for distinct baskets and a quantile
summary for basket values. Neither ships the distinct values or the basket
values themselves through a shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.functions.text import basket_key
from shelfstar.operators.reports import calendar_periods, line_turnover
from shelfstar.operators.star import join_sales_calendar, join_sales_star

log = logging.getLogger(__name__)


def approx_distinct_baskets_by_store_month(sales: DataFrame, calendar: DataFrame,
                                           rsd: float = 0.02) -> DataFrame:
    """Estimated distinct baskets per (month, store); ``rsd`` is the relative standard deviation."""
    lines = join_sales_calendar(sales, calendar, ["date", "yearMonth"])
    return lines.groupBy(F.col("yearMonth").alias("yyyy_mm"), "idStore").agg(
        F.approx_count_distinct(basket_key(), rsd).cast(T.LongType()).alias("baskets"))


def approx_basket_value_quantiles(sales: DataFrame, calendar: DataFrame, products: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of basket value per calendar year.

    Each estimate is an actual basket value whose rank is within
    1/``accuracy`` of the basket count of the target rank.
    """
    lines = join_sales_star(sales, calendar, products, ["date", "year"], ("price",))
    baskets = lines.groupBy(F.col("year").cast(T.IntegerType()).alias("year"),
                            basket_key().alias("b")).agg(F.sum(line_turnover()).alias("value"))
    q = F.percentile_approx(F.col("value").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy)
    return baskets.groupBy("year").agg(q.alias("q")).select(
        "year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products_by_units(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units over all time.

    Per-product totals are exact (partial sums before the shuffle); the top
    ``k`` is taken per task and merged, so only ``k`` rows per task move.
    """
    totals = (sales.where(F.col("idProduct").isNotNull() & F.col("unitsSold").isNotNull())
              .groupBy("idProduct").agg(F.sum("unitsSold").cast(T.LongType()).alias("units")))
    return totals.orderBy(F.col("units").desc(), F.col("idProduct").asc()).limit(k)


def _daily_units(lines: DataFrame) -> dict[dt.date, float]:
    """Units of all stores together, one entry a day."""
    return {r["date"]: float(r["units"] or 0) for r in lines.where(F.col("date").isNotNull())
            .groupBy("date").agg(F.sum("unitsSold").alias("units")).collect()}


def season(daily: dict[dt.date, float], end: dt.date, days: int) -> float:
    """Sales of the ``days`` days after ``end`` in earlier years, relative to the year around them.

    Years are 364 days, so that weekdays match. Without a year of history it is 1.
    """
    def mean(start: dt.date, length: int) -> float:
        return sum(daily.get(start + dt.timedelta(i), 0.0) for i in range(length)) / length

    first = min(daily, default=end)
    then, around = 0.0, 0.0
    start = end + dt.timedelta(1 - 364)
    while start - dt.timedelta(182) >= first:
        then += mean(start, days)
        around += mean(start - dt.timedelta(182), 364)
        start -= dt.timedelta(364)
    return then / around if then > 0 and around > 0 else 1.0


def expected_units(lines: DataFrame, daily: dict[dt.date, float], end: dt.date, days: int,
                   half_life: int = 364) -> DataFrame:
    """Units that each store and product ever sold together will sell in the ``days`` days after ``end``.

    The forecast is the pair's mean daily sales over the whole history, in
    which a day counts half as much as one ``half_life`` days later, times the
    season. ``last_units`` are those of the ``days`` days up to ``end``,
    ``actual_units`` those of the days forecast, where the lines have them.
    Weights are decimals, so that sums don't depend on the order of rows.
    """
    history = (end - min(daily, default=end)).days + 1
    weights = sum(0.5 ** (age / half_life) for age in range(max(history, 1)))
    scale = days * season({d: u for d, u in daily.items() if d <= end}, end, days) / weights
    age = F.datediff(F.lit(end), F.col("date"))
    weight = F.pow(F.lit(0.5), age / F.lit(float(half_life))).cast(T.DecimalType(10, 9))
    units = F.col("unitsSold")
    pairs = lines.where(F.col("date") <= F.lit(end + dt.timedelta(days))).groupBy("idStore", "idProduct").agg(
        F.sum(F.when(age >= 0, weight * units)).cast(T.DoubleType()).alias("_weighted"),
        F.sum(F.when((age >= 0) & (age < days), units)).alias("last"),
        F.sum(F.when(age < 0, units)).alias("actual"))
    return pairs.select(
        "idStore", "idProduct",
        F.greatest(F.coalesce("_weighted", F.lit(0.0)) * F.lit(scale), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("last", F.lit(0)).cast(T.LongType()).alias("last_units"),
        F.coalesce("actual", F.lit(0)).cast(T.LongType()).alias("actual_units"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """How far ``expected_units`` was from the units then sold, over all pairs, in one row.

    ``mae`` is the mean absolute error, ``wape`` the sum of absolute errors
    over the units sold, and ``repeat_wape`` the same for a forecast that
    repeats each pair's last units.
    """
    def missed(column: str) -> Column:
        return F.sum(F.abs(F.col(column) - F.col("actual_units")).cast(T.DoubleType()))

    sold = F.sum("actual_units").cast(T.DoubleType())
    return forecast.agg(
        F.count(F.lit(1)).alias("pairs"), sold.alias("actual_units"), F.sum("forecast_units").alias("forecast_units"),
        F.try_divide(missed("forecast_units"), F.count(F.lit(1))).alias("mae"),
        F.try_divide(missed("forecast_units"), sold).alias("wape"),
        F.try_divide(missed("last_units"), sold).alias("repeat_wape"))


def _last_sunday(daily: dict[dt.date, float]) -> dt.date:
    """End of the last ISO week that the sales reach the end of."""
    latest = max(daily, default=dt.date(2000, 1, 2))
    return latest - dt.timedelta(latest.isoweekday() % 7)


def _week_label(day: dt.date) -> str:
    year, week, _ = day.isocalendar()
    return f"{year}-{week:02d}"


def weekly_units_forecast(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units per store and product in the ISO week after the last complete one, from the whole history.

    Every pair ever sold has a row. Lines without a date in the calendar don't count.
    """
    lines = join_sales_calendar(sales, calendar, ["date"])
    daily = _daily_units(lines)
    end = _last_sunday(daily)
    return expected_units(lines.where(F.col("date") <= F.lit(end)), daily, end, 7).select(
        "idStore", "idProduct", F.lit(_week_label(end + dt.timedelta(1))).alias("forecast_week"), "forecast_units",
        F.col("last_units").alias("last_week_units"))


def weekly_units_forecast_accuracy(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Error of the weekly forecast on the last complete week, held out from its history; one row."""
    lines = join_sales_calendar(sales, calendar, ["date"])
    daily = _daily_units(lines)
    end = _last_sunday(daily) - dt.timedelta(7)
    return forecast_error(expected_units(lines, daily, end, 7)).select(
        F.lit(_week_label(end + dt.timedelta(1))).alias("held_out_week"), "*")


def reorder_proposal(inventory: DataFrame, sales: DataFrame, stores: DataFrame, products: DataFrame,
                     days: int = 28) -> DataFrame:
    """Units of each stocked product that a store should order to cover the next ``days`` days of sales.

    One row per known store and product in the inventory. Before it proposes
    anything, the forecast is tried on the last ``days`` days, and a warning is
    logged if repeating the days before would have come closer.
    """
    daily = _daily_units(sales)
    latest = max(daily, default=dt.date(2000, 1, 2))
    error = forecast_error(expected_units(sales, daily, latest - dt.timedelta(days), days)).first()
    worse = (error["wape"] or 0) > (error["repeat_wape"] or 0)
    log.log(logging.WARNING if worse else logging.INFO, "held-out error %s of the units sold, %s by repeating the %d days before",
            error["wape"], error["repeat_wape"], days)
    known = (inventory.join(stores.select(F.col("id").alias("idStore")).distinct(), "idStore", "left_semi")
             .join(products.select(F.col("id").alias("idProduct")).distinct(), "idProduct", "left_semi"))
    stock = known.groupBy("idStore", "idProduct").agg(
        F.coalesce(F.sum("InStock"), F.lit(0)).cast(T.LongType()).alias("stock"))
    forecast = expected_units(sales, daily, latest, days).select("idStore", "idProduct", "forecast_units")
    both = stock.join(forecast, ["idStore", "idProduct"], "left").select(
        "idStore", "idProduct", "stock", F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"))
    missing = F.ceil(F.col("forecast_units") - F.col("stock"))
    return both.withColumn("order_units", F.greatest(missing, F.lit(0)).cast(T.LongType()))


def basket_sketches(sales: DataFrame, lg_size: int = 12) -> DataFrame:
    """(date, idStore, baskets): a sketch of the distinct baskets of every store and day, of 2**lg_size registers at most."""
    return sales.groupBy("date", "idStore").agg(F.hll_sketch_agg(basket_key(), lg_size).alias("baskets"))


def baskets_by_period(sketches: DataFrame, calendar: DataFrame, grains: tuple[str, ...] = ("year", "month", "week")) -> DataFrame:
    """(grain, period, idStore, baskets) from stored sketches alone; ``idStore`` is NULL for all stores together.

    Sketches merge without counting a basket twice, so one that spans days or
    stores counts once in what covers them.
    """
    dated = join_sales_calendar(sketches, calendar, ["date", "year", "yearMonth", "yearWeek"])
    parts = dated.select("idStore", "baskets", calendar_periods()).where(F.col("grain").isin(*grains))
    merged = F.hll_union_agg("baskets").alias("baskets")
    stores = parts.groupBy("grain", "period", "idStore").agg(merged)
    every = stores.groupBy("grain", "period").agg(merged).select("grain", "period", F.lit(None).cast("long").alias("idStore"), "baskets")
    return stores.union(every).withColumn("baskets", F.hll_sketch_estimate("baskets"))
