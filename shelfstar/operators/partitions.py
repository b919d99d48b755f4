"""How rows are dealt to tasks before they are grouped."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from shelfstar.session import settings

# Rows dealt by the block of their key are joined on block and key where they are,
# a task that reads one bucket writes one, and one that writes a single bucket doesn't sort by bucket.
_BY_BLOCK = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def kept_in_blocks(spark: SparkSession) -> AbstractContextManager[None]:
    """What runs within it leaves tables that are bucketed on blocks of keys in their buckets."""
    return settings(spark, _BY_BLOCK)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys``, for groups that hold few of the rows in each input split.

    Grouping first within the splits would reduce little and hold all of a split's keys in memory; the fixed number of partitions keeps small rows from being gathered into few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
