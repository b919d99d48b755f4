"""Publish steps: one staged batch applied to a warehouse table, as pure DataFrame functions.

Each takes the table's current state, the staging rows, the batch id and the
load time, and returns the next state with an ``_action`` column
(``inserted``, ``updated`` or ``untouched``). The variants differ only in the
defaults they fill and in how a matched row is stamped:

=================  ====================  ===================  ==================
variant            defaults              rowBatchKey on match rowModified on match
=================  ====================  ===================  ==================
calendar           none                  new batch            now
products           category, money       kept                 now
stores, inventory  none                  kept                 now
sales lenient      ids, units, receipt   kept                 kept
sales strict       ids, units, receipt   kept                 now
sales restamp      none                  new batch            now
=================  ====================  ===================  ==================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from shelfstar.functions.defaults import PRODUCT_DEFAULTS, SALES_DEFAULTS, fill_defaults
from shelfstar.operators import merge, quality
from shelfstar.operators.staging import filter_batch
from shelfstar.schemas import BUSINESS_COLUMNS, KEYS


class GateFailed(ValueError):
    """A strict batch gate failed; ``log`` holds the check-log rows of the run."""

    def __init__(self, message: str, log: list[tuple]):
        super().__init__(message)
        self.log = log


# Each variant: the entity it writes, the defaults it fills, how it stamps a match.
VARIANTS: dict[str, tuple[str, dict | None, merge.UpsertPolicy]] = {
    "calendar": ("calendar", None, merge.CALENDAR_POLICY),
    "products": ("products", PRODUCT_DEFAULTS, merge.DIMENSION_POLICY),
    "stores": ("stores", None, merge.DIMENSION_POLICY),
    "inventory": ("inventory", None, merge.DIMENSION_POLICY),
    "sales_lenient": ("sales", SALES_DEFAULTS, merge.SALES_LENIENT_POLICY),
    "sales_strict": ("sales", SALES_DEFAULTS, merge.SALES_STRICT_POLICY),
    "sales_restamp": ("sales", None, merge.SALES_RESTAMP_POLICY),
}


def variant_of(entity: str, policy: str = "lenient") -> str:
    """The publish variant of an entity; ``policy`` chooses among the sales variants."""
    return f"sales_{policy}" if entity == "sales" else entity


def apply_variant(variant: str, target: DataFrame | None, batch: DataFrame, batch_id: int, now: dt.datetime,
                  partition_to: int | None = None) -> DataFrame:
    """Fill the variant's defaults in one batch's rows and upsert them into ``target`` (None: a table without a state)."""
    entity, defaults, policy = VARIANTS[variant]
    if defaults:
        batch = fill_defaults(batch, defaults)
    return merge.upsert(target, batch, KEYS[entity], BUSINESS_COLUMNS[entity], batch_id, now, policy,
                        id_col=None if entity == "calendar" else "id", partition_to=partition_to)


def publish_calendar(target: DataFrame, stg: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Upsert calendar days on datekey; a matched day moves to the new batch."""
    return apply_variant("calendar", target, filter_batch(stg, batch_id), batch_id, now)


def publish_products(target: DataFrame, stg: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Fill product defaults, then upsert on rowKey (a NULL name stays NULL)."""
    return apply_variant("products", target, filter_batch(stg, batch_id), batch_id, now)


def publish_stores(target: DataFrame, stg: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Upsert name, city and location on rowKey."""
    return apply_variant("stores", target, filter_batch(stg, batch_id), batch_id, now)


def publish_inventory(target: DataFrame, stg: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Upsert stock rows on rowKey; a matched InStock is replaced, not added to."""
    return apply_variant("inventory", target, filter_batch(stg, batch_id), batch_id, now)


def publish_sales_lenient(target: DataFrame, stg: DataFrame, batch_id: int,
                          now: dt.datetime) -> DataFrame:
    """Fill sales defaults and upsert every line, bad ones included.

    The row-issue log of the batch comes from ``quality.quality_row_issues``
    on the staged rows, before this step fills the defaults.
    """
    return apply_variant("sales_lenient", target, filter_batch(stg, batch_id), batch_id, now)


def publish_sales_strict(target: DataFrame, stg: DataFrame, batch_id: int,
                         now: dt.datetime) -> DataFrame:
    """Run both batch gates; raise GateFailed on a Fail, else upsert with rowModified set."""
    batch = filter_batch(stg, batch_id)
    gates = quality.evaluate_gates(batch)
    if not gates.passed:
        log = quality.gate_log_rows(gates, batch_id)
        raise GateFailed(log[-1][3], log)
    return apply_variant("sales_strict", target, batch, batch_id, now)


def publish_sales_restamp(target: DataFrame, stg: DataFrame, batch_id: int,
                          now: dt.datetime) -> DataFrame:
    """Upsert without checks or defaults; matched lines move to the new batch."""
    return apply_variant("sales_restamp", target, filter_batch(stg, batch_id), batch_id, now)
