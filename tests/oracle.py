"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def canonical(value):
    """A comparable form of one value: floats to 9 significant digits, dates as text."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01"))) if value.as_tuple().exponent >= -2 else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    names, expected = duckdb_rows(folder, sql)
    got_df = df.select(*(columns or names))
    got = [tuple(r) for r in got_df.collect()]
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
