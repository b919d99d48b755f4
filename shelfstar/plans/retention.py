"""Old table states: which ones nobody needs any more, and their removal.

Every load writes a complete new state of its table, so states pile up. One is
still needed while

* it is the current state, or a newer one that a load is writing,
* a batch can be withdrawn by going back to it, or
* a running reader may have opened it: readers take the state that is current
  when they begin, so one that was replaced before the oldest running reader
  began has no reader left.

All others are expired, and so are states older than the current one that no
audit row names: stopped loads and replays leave them behind.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import functions as F

from shelfstar.plans.loads import applied_batches, way_back
from shelfstar.schemas import TARGET_TABLES
from shelfstar.sources.warehouse import Warehouse, state_number, state_number_of


@dataclass(frozen=True)
class ExpiredState:
    table: str
    state: int
    path: str
    batch_id: int | None  # None: no audit row names the state
    replaced_at: dt.datetime | None


def states_to_go_back_to(wh: Warehouse, entity: str) -> set[str]:
    """States from which the table would be built again if one of its batches were withdrawn now."""
    history, staged = wh.state_history(TARGET_TABLES[entity]), set(wh.staged_batches(entity))
    first, order, withdrawn = applied_batches(history, entity)
    needed = set()
    for batch_id in sorted(first, key=first.get, reverse=True):
        if batch_id in withdrawn:
            continue
        base, replay = way_back(history, first, order, withdrawn | {batch_id})
        lost = set(replay) - staged
        if not lost and base:
            needed.add(base)
        if len(lost) > 1:  # every older batch would need one of these again
            break
    return needed


def expired_states(wh: Warehouse, entity: str, oldest_reader: dt.datetime) -> list[ExpiredState]:
    """Expired states of the entity's table that are still stored, oldest first.

    ``oldest_reader`` is when the oldest job that still reads the table began
    (now, if there is none).
    """
    table = TARGET_TABLES[entity]
    audit = wh.read_audit().where((F.col("target_table") == table) & (F.col("status") == "Succeeded") & F.col("target_path").isNotNull())
    named = audit.select(state_number().alias("state"), "batch_id", "target_path", F.unix_micros("logged_at").alias("at")).orderBy("state").collect()
    if not named:
        return []
    replaced = {old["state"]: (old["batch_id"], dt.datetime.fromtimestamp(new["at"] / 1e6, dt.timezone.utc)) for old, new in zip(named, named[1:])}
    needed = {state_number_of(path) for path in states_to_go_back_to(wh, entity)}
    out = []
    for path in wh.stored_states(table):
        state = state_number_of(path)
        batch_id, at = replaced.get(state, (None, None))
        if state < named[-1]["state"] and state not in needed and (at is None or at < oldest_reader):
            out.append(ExpiredState(table, state, path, batch_id, at))
    return out


def remove_states(wh: Warehouse, expired: list[ExpiredState]) -> list[ExpiredState]:
    """Delete those of the states that ``wh`` itself wrote, and return them.

    Folders written by other runs stay for their owner to delete.
    """
    return [x for x in expired if wh.delete_state(x.path)]
