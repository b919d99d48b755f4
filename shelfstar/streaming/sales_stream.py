"""Streaming sales jobs over extract files arriving in a folder.

``stream_sales_upsert`` reads new sales files as they arrive (declared
schema, oldest file first) and loads each micro-batch as one warehouse batch
with the lenient policy. The audit names each delivery by its stream and
micro-batch, and only a delivery with a success of its own is skipped, so
neither a restart nor other loads lose or repeat one. Within one micro-batch
a line id delivered twice keeps its latest delivery (newest file).

``stream_units_by_day_store`` keeps running totals of units and lines per
(sale date, store) in the streaming state store, with no watermark, so late
rows for old dates still count. Each micro-batch's changed totals replace
their rows in an output table whose states are written once per epoch.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.operators.star import sales_as_loaded
from shelfstar.plans import loads
from shelfstar.schemas import SOURCE_SCHEMAS
from shelfstar.sources.files import is_absent, with_absent_values
from shelfstar.sources.warehouse import Warehouse, _hadoop_path

SALES_FIELDS = [f.name for f in SOURCE_SCHEMAS["sales"].fields]


def read_sales_stream(spark: SparkSession, input_folder: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """New sales files below ``input_folder`` (any depth) under the declared schema, oldest first.

    A file that lacks a declared column stops the stream.
    """
    schema = SOURCE_SCHEMAS["sales"]
    reader = (spark.readStream.schema(with_absent_values(schema)).option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    checked = {f.name: F.when(is_absent(f), F.raise_error(F.lit(f"a sales file lacks the column {f.name}")))
               .otherwise(F.col(f.name)).cast(f.dataType) for f in schema.fields}
    return reader.parquet(input_folder).withColumns(checked)


def latest_delivery(batch: DataFrame) -> DataFrame:
    """One row per line id: the one from the newest file of the micro-batch."""
    order = F.struct(F.col("_mtime"), F.col("_file"))
    return (batch.groupBy("id").agg(F.max_by(F.struct(*[c for c in SALES_FIELDS if c != "id"]), order)
                                    .alias("r"))
            .select("id", "r.*"))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when its checkpoint was made."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def batch_for(wh: Warehouse, note: str, first_batch_id: int) -> int | None:
    """Warehouse batch for the delivery that ``note`` names; None when it is loaded already.

    An attempt that stopped keeps its batch id; a new delivery takes the next free one.
    """
    audit = wh.read_audit()
    known = audit.where(F.col("message") == note).groupBy("batch_id").agg(F.max(F.col("status") == "Succeeded").alias("done")).collect()
    if any(r["done"] for r in known):
        return None
    if known:
        return min(r["batch_id"] for r in known)
    last = audit.agg(F.max("batch_id")).first()[0]
    return first_batch_id if last is None else max(first_batch_id, last + 1)


def stream_sales_upsert(spark: SparkSession, input_folder: str, warehouse_root: str,
                        checkpoint: str, first_batch_id: int = 1,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        job: str = "sales") -> Warehouse:
    """Run the streaming sales upsert until the input available now is processed.

    With ``available_now=False`` the query keeps running; the caller stops it.
    Returns the warehouse whose ``factSales`` the stream maintains.
    """
    wh = Warehouse(spark, warehouse_root)
    stream = read_sales_stream(spark, input_folder, max_files_per_trigger).select(
        *SALES_FIELDS, F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"))

    def load_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        note = f"stream {stream_id(spark, checkpoint)} delivery {int(epoch_id)}"
        batch_id = batch_for(wh, note, first_batch_id)
        if batch_id is None:
            return
        deliveries = latest_delivery(batch)
        if deliveries.isEmpty():
            return
        loads.load(wh, "sales", deliveries, batch_id, dt.datetime.now(dt.timezone.utc), job=job, note=note)

    writer = (stream.writeStream.foreachBatch(load_micro_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return wh


UNITS_STATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("idStore", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("lines", T.LongType()),
])


class TotalsTable:
    """An output table of running totals, one complete state folder per epoch of a stream.

    ``epoch=<turn>-<n>.<stream>.<attempt>`` holds the totals after micro-batch
    ``n`` of the ``turn``-th stream that writes to the folder; a stream with a
    new checkpoint counts from the start and so begins a new turn. A replayed epoch writes a new attempt folder from the state of the epoch
    before, so every attempt of an epoch holds the same rows and nothing is
    overwritten. Readers take the newest complete epoch.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), keys, schema

    def epochs(self) -> list[tuple[int, int, str, str]]:
        """Complete states as (turn, epoch, stream, folder name), oldest first."""
        p, fs = _hadoop_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        done = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("epoch=") and fs.exists(hadoop_path(status.getPath(), "_SUCCESS")):
                place, stream, _ = name[len("epoch="):].split(".")
                turn, epoch = map(int, place.split("-"))
                done.append((turn, epoch, stream, name))
        return sorted(done)

    def read(self) -> DataFrame:
        """The newest totals."""
        return self._state(self.epochs())

    def _state(self, epochs: list[tuple[int, int, str, str]]) -> DataFrame:
        if not epochs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{epochs[-1][3]}")

    def apply(self, changed: DataFrame, stream: str, epoch_id: int) -> None:
        """Replace the changed rows of a stream's totals."""
        changed = changed.persist()  # the stateful aggregate behind it must run once
        try:
            if changed.isEmpty():
                return
            every = self.epochs()
            own = [e for e in every if e[2] == stream]
            turn = own[0][0] if own else (every[-1][0] + 1 if every else 0)
            previous = self._state([e for e in own if e[1] < epoch_id])
            kept = previous.join(changed.select(*self.keys), self.keys, "left_anti")
            state = kept.unionByName(changed.select(*[f.name for f in self.schema.fields]))
            state.write.mode("errorifexists").parquet(
                f"{self.root}/epoch={turn:06d}-{epoch_id:012d}.{stream}.{uuid.uuid4().hex[:12]}")
        finally:
            changed.unpersist()


def stream_units_by_day_store(spark: SparkSession, input_folder: str, output_root: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> TotalsTable:
    """Run the streaming totals of units and lines per (date, store) over the sales files.

    No watermark is set, so a late row for any old date updates its total.
    """
    table = TotalsTable(spark, output_root, ["date", "idStore"], UNITS_STATE_SCHEMA)
    lines = sales_as_loaded(read_sales_stream(spark, input_folder, max_files_per_trigger))
    totals = (lines.where(F.col("date").isNotNull())
              .groupBy("date", "idStore")
              .agg(F.sum("unitsSold").cast(T.LongType()).alias("units"),
                   F.count(F.lit(1)).alias("lines")))

    def upsert_totals(changed: DataFrame, epoch_id: int) -> None:
        table.apply(changed, stream_id(spark, checkpoint), int(epoch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert_totals)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return table
