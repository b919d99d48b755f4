"""Default values that loads put in place of NULL.

Only NULL is replaced; blank text, zeros and negative numbers stay. Each
default is typed like its column, so ``coalesce`` never has to cast text to a
number or the other way round.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lenient sales publish: missing ids and units become 0, a missing receipt the text '0'.
SALES_DEFAULTS = {"idStore": 0, "idProduct": 0, "unitsSold": 0, "receipt": "0"}
# Product publish: missing category becomes 'n/a', missing money 0.00.
PRODUCT_DEFAULTS = {"category": "n/a", "cost": Decimal("0.00"), "price": Decimal("0.00")}


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default, keeping the column type."""
    types = dict(df.dtypes)
    return df.withColumns({
        name: F.coalesce(F.col(name), F.lit(value).cast(types[name]))
        for name, value in defaults.items() if name in types
    })
