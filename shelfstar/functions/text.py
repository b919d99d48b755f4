"""Text rules of the warehouse.

The warehouse compares names the way its original database did: ignoring
case and trailing spaces (not leading ones). A basket is the receipt with
trailing spaces removed and lower-cased, so 'R1', 'r1' and 'R1 ' are one
basket. Blank means empty or only space characters; tabs are not blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that ignores case and trailing spaces.
LOOSE_COLLATION = "UTF8_LCASE_RTRIM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basket_key(receipt: str | Column = "receipt") -> Column:
    """The basket a receipt belongs to: trailing spaces removed, lower-cased."""
    return F.lower(F.rtrim(_col(receipt)))


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or only-space text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def loose_equals(c: str | Column, value: str) -> Column:
    """Equality that ignores case and trailing spaces but not leading spaces."""
    return F.collate(_col(c), LOOSE_COLLATION) == F.lit(value)


def cut_to(c: str | Column, length: int) -> Column:
    """The first ``length`` characters (code points); NULL stays NULL."""
    return F.substring(_col(c), 1, length)


def equals_all(**values) -> Column:
    """AND of equalities; text values compare ignoring case and trailing spaces."""
    cond = F.lit(True)
    for name, value in values.items():
        if isinstance(value, str):
            cond = cond & loose_equals(name, value)
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return cond
