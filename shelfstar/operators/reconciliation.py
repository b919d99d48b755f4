"""Comparison of a warehouse table with the source extracts it was loaded from.

Loads change some values on purpose: they put defaults for NULL and cut long
text. The comparison counts these changes for each source column, and apart
from them every row that was lost and every value that came to differ. One
aggregate covers all columns: each extract is shuffled once, into the table's
buckets, and the table itself is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.defaults import PRODUCT_DEFAULTS, SALES_DEFAULTS
from shelfstar.operators.merge import BLOCK, key_block
from shelfstar.operators.partitions import kept_in_blocks, spread
from shelfstar.schemas import KEYS, SOURCE_SCHEMAS, STAGING_SCHEMAS, max_lengths

#: Values that loads put for NULL, by entity.
DEFAULTS = {"products": PRODUCT_DEFAULTS, "sales": SALES_DEFAULTS}
#: Source columns that have another name in the warehouse.
RENAMED = {"yearMonth": "yyyy-mm", "yearWeek": "yyyy-ww"}


def latest_delivered(entity: str, extracts: list[DataFrame]) -> DataFrame:
    """(block, key, delivered) with the source row of each id, from the last extract that has it.

    Rows without an id don't count. Of rows that repeat an id within one extract the largest stays.
    """
    source_key = SOURCE_SCHEMAS[entity].fields[0].name
    key_type = STAGING_SCHEMAS[entity][KEYS[entity]].dataType
    fields = [f.name for f in SOURCE_SCHEMAS[entity].fields[1:]]
    sent = [x.select(F.col(source_key).cast(key_type).alias("key"), F.struct(F.lit(number).alias("extract"), *fields).alias("row"))
            for number, x in enumerate(extracts)]
    rows = reduce(DataFrame.union, sent).where("key IS NOT NULL").withColumn(BLOCK, key_block("key"))
    return spread(rows, BLOCK).groupBy(BLOCK, "key").agg(F.max("row").alias("delivered"))


def reconcile(entity: str, extracts: list[DataFrame], table: DataFrame) -> DataFrame:
    """One row for each source column: what the extracts delivered and how the table holds it.

    ``delivered`` counts source ids, ``missing`` those that the table lacks and
    ``unexpected`` its rows without a source row. Of the values in matched rows,
    ``filled`` counts NULLs that became the default, ``shortened`` texts cut to
    the column's length, and ``different`` all others that are not the same. A
    number is the same as its text. Empty extracts and tables count as zero.
    """
    lengths, defaults = max_lengths(STAGING_SCHEMAS[entity]), DEFAULTS.get(entity, {})
    names = {f.name: RENAMED.get(f.name, f.name) for f in SOURCE_SCHEMAS[entity].fields[1:]}
    table = table if BLOCK in table.columns else table.withColumn(BLOCK, key_block(KEYS[entity]))
    loaded = table.select(BLOCK, F.col(KEYS[entity]).alias("key"), F.struct(*[F.col(f"`{own}`").alias(name) for name, own in names.items()]).alias("loaded"))
    both = latest_delivered(entity, extracts).join(loaded, [BLOCK, "key"], "full")
    has_source, has_row = F.col("delivered").isNotNull(), F.col("loaded").isNotNull()

    def counts(name: str) -> Column:
        source, own = F.col(f"delivered.{name}"), F.col(f"loaded.{name}")
        kind, limit = table.schema[names[name]].dataType, lengths.get(names[name])
        filled = source.isNull() & own.eqNullSafe(F.lit(defaults.get(name)).cast(kind)) & own.isNotNull()
        shortened = F.lit(False)
        if limit:
            shortened = F.coalesce((F.char_length(source) > limit) & (own == F.substring(source, 1, limit)), F.lit(False))
        same = source.try_cast(kind).eqNullSafe(own) & (source.isNull() == own.isNull())
        matched = has_source & has_row
        return F.struct(
            F.lit(entity).alias("entity"), F.lit(name).alias("field"),
            F.count_if(has_source).alias("delivered"), F.count_if(has_source & ~has_row).alias("missing"),
            F.count_if(has_row & ~has_source).alias("unexpected"), F.count_if(matched & filled).alias("filled"),
            F.count_if(matched & shortened).alias("shortened"), F.count_if(matched & ~same & ~filled & ~shortened).alias("different"))

    with kept_in_blocks(table.sparkSession):  # one row is kept
        found = both.agg(F.array(*[counts(name) for name in names]).alias("rows")).checkpoint()
    return found.select(F.inline("rows"))
