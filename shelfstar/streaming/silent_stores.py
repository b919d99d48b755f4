"""Stores that stop delivering sales, found while sales files arrive.

The stream keeps the days on which each store sold something: a few thousand
at most, however many lines arrive. No watermark is set, so a late line for any old day
still counts and corrects silences that were reported before. Each micro-batch
replaces the rows of its stores in an output table, and a restart goes on from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.streaming.sales_stream import TotalsTable, read_sales_stream, stream_id

_SILENCE = T.StructType([T.StructField("silent_from", T.DateType()), T.StructField("silent_to", T.DateType())])
DELIVERIES_SCHEMA = T.StructType([
    T.StructField("idStore", T.LongType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("silences", T.ArrayType(_SILENCE)),
])


def silences_between(days: Column, shortest: int = 2) -> Column:
    """Runs of at least ``shortest`` days that lie between successive ones of ``days``, which ascend."""
    rest = F.size(days) - 1
    gaps = F.zip_with(F.slice(days, F.lit(1), rest), F.slice(days, F.lit(2), rest),
                      lambda a, b: F.struct(F.date_add(a, 1).alias("silent_from"), F.date_sub(b, 1).alias("silent_to")))
    return F.filter(gaps, lambda g: F.datediff(g["silent_to"], g["silent_from"]) >= shortest - 1)


def silent_stores(deliveries: DataFrame, shortest: int = 2) -> DataFrame:
    """One row per store and silence of the output table, with those that last until the latest day of any store."""
    latest = F.col("latest")
    ended = F.transform("silences", lambda s: F.struct(s["silent_from"].alias("silent_from"), s["silent_to"].alias("silent_to"), F.lit(True).alias("resumed")))
    lasting = F.array(F.struct(F.date_add("last_day", 1).alias("silent_from"), latest.alias("silent_to"), F.lit(False).alias("resumed")))
    every = F.concat(ended, F.filter(lasting, lambda s: F.datediff(s["silent_to"], s["silent_from"]) >= shortest - 1))
    days = (F.datediff("silent_to", "silent_from") + 1).alias("days")
    dated = deliveries.withColumn("latest", deliveries.agg(F.max("last_day")).scalar())
    return dated.select("idStore", F.inline(every)).select("idStore", "silent_from", "silent_to", days, "resumed")


def stream_silent_stores(spark: SparkSession, input_folder: str, output_root: str, checkpoint: str, stores: DataFrame,
                         calendar: DataFrame, max_files_per_trigger: int | None = None, available_now: bool = True) -> TotalsTable:
    """Keep the silences of all known stores current from the sales files below ``input_folder``.

    Lines of unknown stores and of days outside the calendar don't count. Read
    the returned table with ``silent_stores``.
    """
    table = TotalsTable(spark, output_root, ["idStore"], DELIVERIES_SCHEMA)
    lines = read_sales_stream(spark, input_folder, max_files_per_trigger).select("idStore", "date")
    known = (lines.join(stores.select(F.col("id").alias("idStore")), "idStore", "left_semi")
             .join(F.broadcast(calendar.select("date")), "date", "left_semi"))
    days = F.sort_array("days")
    found = (known.groupBy("idStore").agg(F.collect_set("date").alias("days"))
             .select("idStore", F.array_max("days").alias("last_day"), silences_between(days).alias("silences")))
    writer = (found.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda changed, epoch: table.apply(changed, stream_id(spark, checkpoint), int(epoch))))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return table
