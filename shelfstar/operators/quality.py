"""Data quality checks on staged and source rows.

Two policies exist for sale lines, and they disagree on purpose:

* the lenient load logs each bad line under its first failing rule and still
  loads it (``quality_row_issues``); a negative value is an issue, zero is not;
* the strict load runs two batch gates (``sales_batch_gates``) and rejects the
  whole batch on a failure; zero is empty, a negative value is not.

Both gates come out of one aggregate over the batch, so only a single row
reaches the driver however large the batch is.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstar.functions.text import is_blank
from shelfstar.operators.partitions import spread
from shelfstar.operators.staging import now_literal

# Lenient row rules, in priority order: (condition column, issue text).
INVALID_STORE = "Invalid idStore"
INVALID_PRODUCT = "Invalid idProduct"
INVALID_RECEIPT = "Invalid receipt"
INVALID_UNITS = "Possible return or invalid unitsSold"


def _negative_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


def row_rules() -> list[tuple[Column, str]]:
    """The lenient rules as (failing condition, issue) pairs, first match wins."""
    return [
        (_negative_or_null("idStore"), INVALID_STORE),
        (_negative_or_null("idProduct"), INVALID_PRODUCT),
        (is_blank("receipt"), INVALID_RECEIPT),
        (_negative_or_null("unitsSold"), INVALID_UNITS),
    ]


def first_issue() -> Column:
    """The issue text of the first failing lenient rule, NULL when none fails."""
    rules = row_rules()
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, issue in rules[1:]:
        expr = expr.when(cond, F.lit(issue))
    return expr


def filter_invalid(df: DataFrame) -> DataFrame:
    """Lines failing at least one lenient rule (OR of the rules)."""
    cond = None
    for c, _ in row_rules():
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def quality_row_issues(stg: DataFrame, batch_id: int, now: dt.datetime | None = None) -> DataFrame:
    """One (BatchId, RowKey, Issue) row per bad staged line of a batch.

    Runs on staged values, before defaults are filled. The date is never
    checked; tabs are not blank.
    """
    out = (stg.select("rowKey", first_issue().alias("Issue"))
              .where(F.col("Issue").isNotNull())
              .select(F.lit(batch_id).cast(T.IntegerType()).alias("BatchId"),
                      F.col("rowKey").alias("RowKey"), "Issue"))
    if now is not None:
        out = out.withColumn("LoggedAt", now_literal(now))
    return out


def next_quarantine(held: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """Lines held back after a batch: its bad lines, and earlier ones that it doesn't send again."""
    bad = batch.withColumn("Issue", first_issue()).where(F.col("Issue").isNotNull())
    bad = bad.withColumn("BatchId", F.lit(batch_id)).select(held.columns)
    return held.join(batch.select("rowKey"), "rowKey", "left_anti").select(held.columns).union(bad)


# Strict gates.
RECORDS_EXISTENCE = "Records Existence"
FIELD_EMPTINESS = "Field Emptiness Check"
NO_RECORDS_MESSAGE = "No records found for the provided BatchId in the staging table."
EMPTY_FIELDS_MESSAGE = "One or more records have empty receipt, unitsSold, idStore, or idProduct fields."


def _null_or_zero(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == 0)


def emptiness_flags() -> dict[str, Column]:
    """Which fields the strict gate counts as empty. Negative values are not empty."""
    return {
        "receipt_empty": is_blank("receipt"),
        "units_empty": _null_or_zero("unitsSold"),
        "store_empty": _null_or_zero("idStore"),
        "product_empty": _null_or_zero("idProduct"),
    }


def invalid_sales_lines(sales: DataFrame, id_col: str = "id") -> DataFrame:
    """Lines with at least one empty field, with a flag per field."""
    flags = emptiness_flags()
    any_empty = F.lit(False)
    for c in flags.values():
        any_empty = any_empty | c
    return sales.where(any_empty).select(F.col(id_col), *[c.alias(n) for n, c in flags.items()])


@dataclass(frozen=True)
class GateResult:
    rows: int
    empty_rows: int

    @property
    def passed(self) -> bool:
        return self.rows > 0 and self.empty_rows == 0


def evaluate_gates(batch: DataFrame) -> GateResult:
    """Both gates in one pass: the batch's row count and its rows with an empty field."""
    row = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_empty_field()).alias("empty")).first()
    return GateResult(int(row["rows"]), int(row["empty"] or 0))


def quality_batch_not_empty(batch: DataFrame) -> bool:
    """First strict gate: the batch has at least one row (reads at most one row)."""
    return not batch.isEmpty()


def quality_fields_not_empty(batch: DataFrame) -> bool:
    """Second strict gate: no row has an empty receipt, unitsSold, idStore or idProduct."""
    return batch.where(any_empty_field()).isEmpty()


def gate_log_rows(result: GateResult, batch_id: int) -> list[tuple]:
    """Check-log rows for the gates run, in order, stopping after the first Fail."""
    rows = []
    if result.rows == 0:
        return [(batch_id, RECORDS_EXISTENCE, "Fail", NO_RECORDS_MESSAGE)]
    rows.append((batch_id, RECORDS_EXISTENCE, "Pass", None))
    if result.empty_rows > 0:
        rows.append((batch_id, FIELD_EMPTINESS, "Fail", EMPTY_FIELDS_MESSAGE))
    else:
        rows.append((batch_id, FIELD_EMPTINESS, "Pass", None))
    return rows


GATE_LOG_SCHEMA = T.StructType([
    T.StructField("BatchID", T.IntegerType(), False),
    T.StructField("CheckType", T.StringType()),
    T.StructField("CheckResult", T.StringType()),
    T.StructField("ErrorMessage", T.StringType()),
])


def sales_batch_gates(batch: DataFrame, batch_id: int) -> DataFrame:
    """The check-log rows the strict load writes for one batch."""
    rows = gate_log_rows(evaluate_gates(batch), batch_id)
    return batch.sparkSession.createDataFrame(rows, GATE_LOG_SCHEMA)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


@dataclass(frozen=True)
class KeyProfile:
    rows: int
    null_keys: int
    repeated_keys: int
    empty_rows: int = 0


def any_empty_field() -> Column:
    """True when a line has a field the strict gate counts as empty."""
    cond = F.lit(False)
    for c in emptiness_flags().values():
        cond = cond | c
    return cond


def profile_key(df: DataFrame, key: str, count_empty: bool = False) -> KeyProfile:
    """Row count, NULL keys and repeated keys of a batch in one aggregate job.

    With ``count_empty`` the same job also counts lines with an empty field,
    which is what the strict gates need, so they cost no extra pass.
    """
    rows = df.select(F.col(key), *([any_empty_field().alias("_empty")] if count_empty else []))
    extra = [F.count_if("_empty").alias("e")] if count_empty else []
    per_key = spread(rows, key).groupBy(key).agg(F.count(F.lit(1)).alias("n"), *extra)
    row = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated"),
        *([F.sum("e").alias("empty")] if count_empty else []),
    ).first()
    empty = int(row["empty"] or 0) if count_empty else 0
    return KeyProfile(int(row["rows"] or 0), int(row["null_keys"] or 0), int(row["repeated"] or 0),
                      empty)


def check_not_null(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """NULL counts of the required columns, from one aggregate."""
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c] or 0) for c in columns}


def required_field_counts(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """One (entity, column_name, null_rows, passed) row per required column.

    Each table is scanned once; its per-column NULL counts are unpivoted with
    ``stack``. Blank text is not NULL.
    """
    parts = []
    for entity, columns in required.items():
        counts = tables[entity].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(counts.selectExpr(
            f"'{entity}' AS entity", f"stack({len(columns)}, {stack}) AS (column_name, null_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_rows", F.col("null_rows").cast("bigint")).withColumn(
        "passed", F.col("null_rows") == 0)


def overlong_text_values(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]],
                         id_col: str = "id") -> DataFrame:
    """One row per source row and text column longer than its warehouse length.

    Lengths count characters, not bytes; ``kept`` is what staging keeps.
    """
    parts = []
    for entity, columns in limits.items():
        df = tables[entity]
        for column, limit in columns.items():
            parts.append(df.where(F.char_length(column) > limit).select(
                F.lit(entity).alias("entity"), F.lit(column).alias("column_name"),
                F.col(id_col).alias("source_id"), F.char_length(column).alias("length"),
                F.substring(column, 1, limit).alias("kept")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_pairs(inventory: DataFrame) -> DataFrame:
    """(idStore, idProduct) pairs listed more than once in a stock snapshot."""
    return (inventory.where(F.col("idStore").isNotNull() & F.col("idProduct").isNotNull())
            .groupBy("idStore", "idProduct")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("id")).alias("ids"),
                 F.min("InStock").cast("int").alias("min_stock"),
                 F.max("InStock").cast("int").alias("max_stock"))
            .where(F.col("copies") > 1))


def issue_follow_up(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per batch and issue of the row-issue log: lines logged, sent again later, repaired and still open.

    ``deliveries`` has the (BatchId, RowKey) of every line of every batch. A
    line is repaired if the last batch that sent it, a later one, logged no
    issue for it. Only deliveries of logged lines are grouped.
    """
    sent = deliveries.join(log.select("RowKey"), "RowKey", "left_semi")
    last = sent.groupBy("RowKey").agg(F.max("BatchId").alias("_last"))
    lines = log.withColumn("_last_bad", F.max("BatchId").over(Window.partitionBy("RowKey"))).join(last, "RowKey", "left")
    resent = F.coalesce(F.col("_last") > F.col("BatchId"), F.lit(False))
    counts = lines.groupBy("BatchId", "Issue").agg(
        F.count(F.lit(1)).alias("logged"), F.count_if(resent).alias("resent"),
        F.count_if(resent & (F.col("_last_bad") < F.col("_last"))).alias("repaired"))
    return counts.withColumn("still_open", F.col("logged") - F.col("repaired"))
