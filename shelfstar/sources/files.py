"""Source extracts: whole tables read under their declared schemas.

A source is read with its declared schema, never an inferred one. Before the
read, the schema of every file is held against the declaration, so a missing
column or a column of another type fails the job instead of turning into NULLs.

Spark fills a column that a file lacks with the column's default. The check
reads with defaults that no declared value can take, and looks for them. The
statistics in a file's footer rule them out where the column is there, so
tasks read no more than footers, however many files there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, UPDATE_TABLES


class SchemaMismatch(ValueError):
    """The stored columns do not fit the declared schema."""


# Stored types a declared type accepts without loss.
_WIDENS_TO = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.ShortType: (T.ShortType, T.ByteType),
}


def _fits(declared: T.DataType, stored: T.DataType) -> bool:
    if type(declared) in _WIDENS_TO:
        return isinstance(stored, _WIDENS_TO[type(declared)])
    if isinstance(declared, T.DecimalType):
        return (isinstance(stored, T.DecimalType) and stored.scale == declared.scale
                and stored.precision <= declared.precision)
    return type(stored) is type(declared)


def check_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with a fitting type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not _fits(f.dataType, by_name[f.name]):
            problems.append(f"{f.name} is {by_name[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def _absent(declared: T.DataType) -> tuple[T.DataType, str]:
    """A type that holds every declared value, and a literal of it that stands for a missing column."""
    if isinstance(declared, (T.ShortType, T.IntegerType)):
        return T.LongType(), f"{2**40}L"
    if isinstance(declared, T.DecimalType):
        return T.DecimalType(declared.precision + 1, declared.scale), f"1{'0' * (declared.precision - declared.scale)}.{'0' * declared.scale}BD"
    # ids, texts and dates that no source uses
    return declared, {T.LongType: f"{-2**62}L", T.StringType: "'\x00absent'", T.DateType: "DATE'0001-01-01'"}[type(declared)]


def with_absent_values(schema: T.StructType) -> T.StructType:
    """The schema with a default for each column that shows where a file lacks it."""
    fields = []
    for f in schema.fields:
        wide, literal = _absent(f.dataType)
        fields.append(T.StructField(f.name, wide, True, {"EXISTS_DEFAULT": literal, "CURRENT_DEFAULT": literal}))
    return T.StructType(fields)


def is_absent(f: T.StructField) -> Column:
    """Whether a value read by ``with_absent_values`` stands for a missing column."""
    return F.col(f"`{f.name}`") == F.expr(_absent(f.dataType)[1])


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise SchemaMismatch if any Parquet file at ``path`` lacks a declared column."""
    rows = spark.read.schema(with_absent_values(schema)).parquet(path)
    absent, names = F.lit(False), []
    for f in schema.fields:
        absent = absent | is_absent(f)
        names.append(F.when(is_absent(f), F.lit(f.name)))
    found = rows.where(absent).agg(F.min(F.struct(F.col("_metadata.file_path").alias("file"), F.concat_ws(", ", *names).alias("columns"))).alias("first")).first()
    if found["first"]:
        raise SchemaMismatch(f"missing column {found['first']['columns']} in {found['first']['file']}")


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema`` after checking the stored schema of each file.

    The checks read file footers only. The scan itself uses the declared
    schema, so Parquet column pruning and filter pushdown apply as usual.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema)  # one file's footer
    if len(stored.inputFiles()) > 1:
        check_files(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, entity: str, later: bool = False) -> DataFrame:
    """Read the whole source extract of ``entity`` from ``folder``.

    ``later=True`` reads the later extract (products and sales only).
    """
    table = UPDATE_TABLES[entity] if later else SOURCE_TABLES[entity]
    return read_parquet_declared(spark, source_path(folder, table), SOURCE_SCHEMAS[entity])


def read_jdbc_source(spark: SparkSession, url: str, table: str, entity: str,
                     properties: dict[str, str] | None = None, partition_column: str = "id",
                     lower_bound: int | None = None, upper_bound: int | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Read a source table over JDBC in parallel ranges of ``partition_column``.

    Without bounds the read is a single query. The result is cast to the
    declared schema; a value that does not fit fails the cast.
    """
    reader = spark.read.options(**(properties or {}))
    if lower_bound is not None and upper_bound is not None and num_partitions:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions)
    else:
        df = reader.jdbc(url, table)
    return df.to(SOURCE_SCHEMAS[entity])
