"""Upsert of a staged batch into a warehouse table, and surrogate keys.

Parquet has no MERGE, so an upsert computes the table's next state:

* target rows joined (left) to the batch on the key: matched rows take the
  batch's business columns, the others stay as they are;
* batch rows whose key the target lacks are inserted with new
  surrogate ids.

A presence marker, not ``coalesce``, decides which side wins, so an incoming
NULL overwrites. Every output row carries an ``_action`` of ``inserted``,
``updated`` or ``untouched``; the counts come from it. Nothing is deleted and
a matched row is updated even when its values are equal.

Surrogate ids are assigned in the numeric order of the key, counting up from
the target's largest id. The numbering does not depend on partitioning: a new
row's id is the largest existing id plus the number of new rows whose key
sorts before it, plus one.

Rows are dealt to tasks by blocks of neighbouring keys. Blocks ascend with the
keys, so new rows are numbered within their block, and only the number of new
rows in each block is put in order over the whole batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.operators.staging import now_literal

ACTION = "_action"
BLOCK = "_block"
_BLOCK_BITS = 8  # a block has up to 256 whole numbers
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


@dataclass(frozen=True)
class UpsertPolicy:
    """How a matched row is stamped.

    ``restamp_batch``: a matched row moves to the new batch id.
    ``touch_modified``: a matched row's ``rowModified`` becomes ``now``.
    """
    restamp_batch: bool = False
    touch_modified: bool = True


# The publish variants of the warehouse.
CALENDAR_POLICY = UpsertPolicy(restamp_batch=True, touch_modified=True)
DIMENSION_POLICY = UpsertPolicy(restamp_batch=False, touch_modified=True)
SALES_LENIENT_POLICY = UpsertPolicy(restamp_batch=False, touch_modified=False)
SALES_STRICT_POLICY = UpsertPolicy(restamp_batch=False, touch_modified=True)
SALES_RESTAMP_POLICY = UpsertPolicy(restamp_batch=True, touch_modified=True)


def numeric_key_order(key: str) -> list[Column]:
    """Sort order of a text key holding decimal ids: numeric first, text to break ties."""
    return [F.expr(f"try_cast(`{key}` AS BIGINT)").asc_nulls_last(), F.col(key).asc_nulls_last()]


def key_block(key: str) -> Column:
    """Number of the block that a key belongs to; blocks ascend in the order of ``numeric_key_order``.

    Keys that are no decimal ids follow all others, in blocks that share their first six bytes.
    """
    number = F.expr(f"try_cast(`{key}` AS BIGINT)")
    begin = F.rpad(F.hex(F.substring(F.encode(F.col(f"`{key}`").cast("string"), "UTF-8"), 1, 6)), 12, "0")
    return F.coalesce(F.shiftright(number, _BLOCK_BITS), F.conv(begin, 16, 10).cast("long") + F.lit(1 << 56))


def rows_before(counts: DataFrame, block: str, partitions: int | None = None) -> DataFrame:
    """(block, _before) from (block, _n): how many rows all lower blocks hold together.

    One row for each range of blocks is summed up in one task, whatever the number of blocks.
    """
    n = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = counts.repartitionByRange(n, block).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = lambda window, value: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = placed.groupBy("_part").agg(F.sum("_n").alias("_all"))
    parts = parts.select("_part", earlier(Window.orderBy("_part"), "_all").alias("_earlier"))
    within = placed.withColumn("_within", earlier(Window.partitionBy("_part").orderBy(block), "_n"))
    return within.join(F.broadcast(parts), "_part").select(block, (F.col("_earlier") + F.col("_within")).alias("_before"))


def assign_surrogate_keys(rows: DataFrame, order_by: list[Column], start: int | Column = 0,
                          id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number ``rows`` start+1, start+2, ... in ``order_by`` order, in parallel.

    The rows (typically keys alone) are range-partitioned and sorted on the
    order, numbered within their partition, and shifted by the row counts of
    all earlier partitions.
    The per-partition counts hold one row per partition, so the small window
    that turns them into offsets and the broadcast of the result have a size
    fixed by ``partitions``, not by the data. The numbered rows are
    checkpointed so that both uses see the same numbering.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (rows.repartitionByRange(n, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = numbered.join(F.broadcast(offsets.select("_part", "_offset")), part == F.col("_part"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (joined.withColumn(id_col, (start_col + F.col("_offset") + local + 1).cast(T.LongType()))
            .drop("_mid", "_part", "_offset"))


def upsert(target: DataFrame | None, batch: DataFrame, key: str, business: list[str], batch_id: int,
           now: dt.datetime, policy: UpsertPolicy, id_col: str | None = "id",
           partition_to: int | None = None) -> DataFrame:
    """Next state of ``target`` after applying ``batch``, with an ``_action`` column.

    ``target`` has the warehouse columns ([id], key, business, rowBatchKey,
    rowCreated, rowModified), or is None for a table that has no state yet, so
    that a first load joins nothing; ``batch`` has the key and business columns and
    unique, non-NULL keys. ``id_col=None`` for tables keyed without a
    surrogate (the calendar). ``partition_to`` hash-partitions the batch
    on the keys' blocks into that many partitions, matching a target that is
    bucketed on them and brings them as ``BLOCK``: updates and inserts share this
    one shuffle, and the next state is written one file per bucket and task.
    """
    now_col = now_literal(now)
    new_key, new_block, new = f"_new_{key}", f"_new{BLOCK}", {c: f"_new_{c}" for c in business}
    incoming = batch.select(key_block(key).alias(new_block), F.col(f"`{key}`").alias(new_key), *[F.col(f"`{c}`").alias(new[c]) for c in business])
    incoming = incoming.where(F.col(new_block).isNotNull() & F.col(f"`{new_key}`").isNotNull())  # the same rows for updates and inserts, so that they share a shuffle
    if partition_to:
        incoming = incoming.repartition(partition_to, new_block)
    same_key = F.lit(True)
    if target is not None:
        target = target if BLOCK in target.columns else target.withColumn(BLOCK, key_block(key))
        same_key = (F.col(BLOCK) == F.col(new_block)) & (F.col(f"`{key}`") == F.col(f"`{new_key}`"))

    def lacking(rows: DataFrame) -> DataFrame:
        """The incoming rows whose key the target lacks."""
        if target is None:
            return rows
        # an anti join would be moved below the batch's shuffle, which updates and inserts could then not share
        return rows.join(target.select(BLOCK, f"`{key}`"), same_key, "left").where(F.col(f"`{key}`").isNull()).select([f"`{c}`" for c in rows.columns])

    inserted = lacking(incoming)
    if id_col:
        start = F.lit(0).cast(T.LongType())
        keys = incoming.select(new_block, f"`{new_key}`")
        if target is not None:
            start = F.coalesce(target.agg(F.max(id_col)).scalar(), start)
        else:  # blocks are counted where the batch is read
            keys = batch.select(key_block(key).alias(new_block))
        before = rows_before(lacking(keys).groupBy(new_block).agg(F.count(F.lit(1)).alias("_n")), new_block, partition_to)
        place = F.row_number().over(Window.partitionBy(new_block).orderBy(*numeric_key_order(new_key)))
        inserted = inserted.withColumn("_place", place).join(before, new_block)
        inserted = inserted.withColumn(id_col, (start + F.col("_before") + F.col("_place")).cast(T.LongType()))
    inserted = inserted.select(
        *([F.col(id_col)] if id_col else []), F.col(f"`{new_key}`").alias(key), *[F.col(f"`{new[c]}`").alias(c) for c in business],
        F.lit(batch_id).cast(T.IntegerType()).alias("rowBatchKey"),
        now_col.alias("rowCreated"), now_col.alias("rowModified"),
        F.lit("inserted").alias(ACTION))
    if target is None:
        return inserted

    matched = F.col(f"`{new_key}`").isNotNull()
    kept = target.join(incoming, same_key, "left")
    kept_cols = []
    if id_col:
        kept_cols.append(F.col(id_col))
    kept_cols.append(F.col(f"`{key}`"))
    kept_cols += [F.when(matched, F.col(f"`{new[c]}`")).otherwise(F.col(f"`{c}`")).alias(c) for c in business]
    kept_cols.append((F.when(matched, F.lit(batch_id)).otherwise(F.col("rowBatchKey"))
                      if policy.restamp_batch else F.col("rowBatchKey")).cast(T.IntegerType())
                     .alias("rowBatchKey"))
    kept_cols.append(F.col("rowCreated"))
    kept_cols.append((F.when(matched, now_col).otherwise(F.col("rowModified"))
                      if policy.touch_modified else F.col("rowModified")).alias("rowModified"))
    kept_cols.append(F.when(matched, F.lit("updated")).otherwise(F.lit("untouched")).alias(ACTION))
    return kept.select(kept_cols).unionByName(inserted)


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    untouched: int

    @property
    def affected(self) -> int:
        return self.inserted + self.updated


def merge_count_columns() -> list[Column]:
    """Aggregates over ``_action`` giving the inserted, updated and untouched counts."""
    return [F.count_if(F.col(ACTION) == "inserted").alias("inserted"),
            F.count_if(F.col(ACTION) == "updated").alias("updated"),
            F.count_if(F.col(ACTION) == "untouched").alias("untouched")]


SUCCESS_STATUS = "Procedure succeeded"
PRODUCT_SUCCESS_STATUS = "Procedure executed successfully"

MERGE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("Status", T.StringType()),
    T.StructField("RowsAffected", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
])


def merge_summary(spark, counts: MergeCounts, status: str = SUCCESS_STATUS) -> DataFrame:
    """One row: status and rows affected (inserted plus updated)."""
    return spark.createDataFrame(
        [(status, counts.affected, counts.inserted, counts.updated)], MERGE_SUMMARY_SCHEMA)
