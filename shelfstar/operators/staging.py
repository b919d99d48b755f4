"""Extract steps: map source columns to staging columns, convert types, stamp the batch.

Each ``stage_*`` function turns one source extract into staging rows for one
batch. They are narrow projections: no shuffle, no row dropped, no default
filled. Casts run in ANSI mode, so a malformed number fails the job. Text is
cut to its declared staging length; keys are never cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.functions.text import cut_to
from shelfstar.schemas import KEYS, STAGING_SCHEMAS, max_lengths


def utc(now: dt.datetime) -> dt.datetime:
    """``now`` as an aware UTC datetime; a naive value is taken as UTC."""
    if now.tzinfo is None:
        return now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def now_literal(now: dt.datetime) -> Column:
    return F.lit(utc(now)).cast(T.TimestampType())


def map_columns(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select and rename by an explicit sink-to-source mapping."""
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(dst)
                      for dst, src in mapping.items()])


def convert_types(df: DataFrame, schema: T.StructType, cut_text: bool = True,
                  keep_whole: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column to its type in ``schema``.

    Text longer than its declared length is cut to it when ``cut_text``;
    otherwise an over-long value fails the job. Columns in ``keep_whole``
    (keys) are never cut.
    """
    lengths = max_lengths(schema)
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        c = F.col(f"`{f.name}`").cast(f.dataType)
        limit = lengths.get(f.name)
        if limit and f.name not in keep_whole:
            if cut_text:
                c = cut_to(c, limit)
            else:
                c = F.when(F.char_length(c) > limit, F.raise_error(
                    F.lit(f"{f.name} is longer than {limit} characters"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def stamp_batch(df: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Add ``rowBatchKey`` and the UTC load time ``rowCreated`` to every row."""
    return df.withColumns({
        "rowBatchKey": F.lit(batch_id).cast(T.IntegerType()),
        "rowCreated": now_literal(now),
    })


def filter_batch(stg: DataFrame, batch_id: int) -> DataFrame:
    """Staged rows of one batch (prunes the batch's partition)."""
    return stg.where(F.col("rowBatchKey") == F.lit(batch_id))


def _stage(entity: str, src: DataFrame, mapping: dict, batch_id: int, now: dt.datetime,
           cut_text: bool) -> DataFrame:
    schema = STAGING_SCHEMAS[entity]
    typed = convert_types(map_columns(src, mapping), schema, cut_text, keep_whole=(KEYS[entity],))
    stamped = stamp_batch(typed, batch_id, now)
    return stamped.select([f"`{f.name}`" for f in schema.fields])


def row_key(id_col: str = "id") -> Column:
    """The source id as decimal text with no padding."""
    return F.col(id_col).cast(T.StringType())


def stage_calendar(src: DataFrame, batch_id: int, now: dt.datetime, cut_text: bool = True) -> DataFrame:
    """Calendar days: year, month number and week become smallint; names keep their text."""
    mapping = {
        "datekey": "datekey", "date": "date", "year": "year", "monthNo": "monthNo",
        "monthName": "monthName", "yyyy-mm": "yearMonth", "week": "week", "yyyy-ww": "yearWeek",
    }
    return _stage("calendar", src, mapping, batch_id, now, cut_text)


def stage_products(src: DataFrame, batch_id: int, now: dt.datetime, cut_text: bool = True) -> DataFrame:
    """Products: id becomes the text rowKey; money widens to decimal(19,2)."""
    mapping = {"rowKey": row_key(), "name": "name", "category": "category",
               "cost": "cost", "price": "price"}
    return _stage("products", src, mapping, batch_id, now, cut_text)


def stage_stores(src: DataFrame, batch_id: int, now: dt.datetime, cut_text: bool = True) -> DataFrame:
    """Stores: id becomes the text rowKey; names keep spaces, case and accents."""
    mapping = {"rowKey": row_key(), "name": "name", "city": "city", "location": "location"}
    return _stage("stores", src, mapping, batch_id, now, cut_text)


def stage_sales(src: DataFrame, batch_id: int, now: dt.datetime, cut_text: bool = True) -> DataFrame:
    """Sale lines: id becomes the text rowKey; the receipt is cut to 200 characters."""
    mapping = {"rowKey": row_key(), "date": "date", "idStore": "idStore", "idProduct": "idProduct",
               "unitsSold": "unitsSold", "receipt": "receipt"}
    return _stage("sales", src, mapping, batch_id, now, cut_text)


def stage_inventory(src: DataFrame, batch_id: int, now: dt.datetime, cut_text: bool = True) -> DataFrame:
    """Stock rows: id becomes the text rowKey; InStock widens to int."""
    mapping = {"rowKey": row_key(), "idStore": "idStore", "idProduct": "idProduct",
               "InStock": "InStock"}
    return _stage("inventory", src, mapping, batch_id, now, cut_text)


STAGERS = {
    "calendar": stage_calendar,
    "stores": stage_stores,
    "products": stage_products,
    "sales": stage_sales,
    "inventory": stage_inventory,
}
