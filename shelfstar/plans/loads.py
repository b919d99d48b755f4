"""Load jobs: source extract to warehouse table, one batch at a time.

Every load follows the same steps::

    stage (rename, cast, stamp) -> staging partition of the batch
    -> checks (unique non-NULL key, required columns, sales policy)
    -> upsert into the table's current state -> write the new state
    -> audit row 'Succeeded' naming the state -> clear the staged batch

Each attempt first records a 'Started' audit row, after a 'Failed' row for
every earlier attempt of the same batch that stopped without an outcome. A
failure records a 'Failed' row, keeps the staged batch and raises.
The previous state stays current because only a successful audit row moves
the table forward, so a rerun of a stopped load with the same batch id and
``now`` gives the same table as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from shelfstar.operators import merge, quality
from shelfstar.operators.partitions import kept_in_blocks
from shelfstar.operators.publish import apply_variant, variant_of
from shelfstar.operators.staging import STAGERS
from shelfstar.schemas import KEYS, TARGET_SCHEMAS, TARGET_TABLES
from shelfstar.sources.warehouse import Warehouse, path_exists


class LoadFailed(RuntimeError):
    """A load was refused or broke; nothing was published."""


class BatchRejected(LoadFailed):
    """A strict batch gate failed."""


# Columns that must not be NULL, per entity, besides the key.
REQUIRED_COLUMNS = {
    "stores": ["name", "city", "location"],
    "calendar": ["datekey"],
}

@dataclass
class LoadOutcome:
    batch_id: int
    job: str
    status: str
    rows_staged: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_untouched: int = 0
    target_path: str | None = None
    message: str | None = None
    check_log: list[tuple] = field(default_factory=list)

    @property
    def counts(self) -> merge.MergeCounts:
        return merge.MergeCounts(self.rows_inserted, self.rows_updated, self.rows_untouched)


def stage_batch(wh: Warehouse, entity: str, source: DataFrame, batch_id: int,
                now: dt.datetime) -> DataFrame:
    """Stage a source extract as one batch and return the staged rows, read back."""
    wh.stage(entity, STAGERS[entity](source, batch_id, now), batch_id)
    return wh.read_staging(entity, batch_id)


def check_batch(entity: str, batch: DataFrame, count_empty: bool = False) -> quality.KeyProfile:
    """Refuse a batch with NULL or repeated keys or missing required values; return its profile.

    ``count_empty`` also counts the lines the strict gates call empty, in the
    same aggregate.
    """
    key = KEYS[entity]
    profile = quality.profile_key(batch, key, count_empty)
    problems = []
    if profile.null_keys:
        problems.append(f"{profile.null_keys} rows with a NULL {key}")
    if profile.repeated_keys:
        problems.append(f"{profile.repeated_keys} {key} values repeated")
    required = [c for c in REQUIRED_COLUMNS.get(entity, []) if c != key]
    if required:
        nulls = quality.check_not_null(batch, required)
        problems += [f"{n} rows with a NULL {c}" for c, n in nulls.items() if n]
    if problems:
        refused = LoadFailed(f"{entity} batch refused: " + "; ".join(problems))
        refused.rows_staged = profile.rows
        raise refused
    return profile


def publish(wh: Warehouse, entity: str, batch: DataFrame, batch_id: int, now: dt.datetime,
            policy: str = "lenient") -> tuple[str, merge.MergeCounts]:
    """Upsert one staged batch into the current state and write the next state.

    The inserted, updated and untouched counts are observed while the state
    is written, so counting costs no extra pass over the table.
    """
    current = wh.current_state(TARGET_TABLES[entity])
    target = wh.read_state(entity, current, blocks=True) if current else None
    buckets = wh.buckets_for(entity)
    with kept_in_blocks(wh.spark):
        merged = apply_variant(variant_of(entity, policy), target, batch, batch_id, now,
                               partition_to=buckets)
        observation = Observation(f"merge_{entity}_{batch_id}")
        observed = merged.observe(observation, *merge.merge_count_columns())
        columns = [f"`{f.name}`" for f in TARGET_SCHEMAS[entity].fields]
        path = wh.write_state(entity, observed.select(columns), batch_id, buckets)
    got = observation.get
    return path, merge.MergeCounts(int(got["inserted"]), int(got["updated"]), int(got["untouched"]))


def load(wh: Warehouse, entity: str, source: DataFrame, batch_id: int, now: dt.datetime,
         policy: str = "lenient", job: str | None = None, note: str | None = None,
         keep_staged: bool = False) -> LoadOutcome:
    """Load one source extract as batch ``batch_id`` into the entity's table.

    ``policy`` matters for sales only: 'lenient' logs bad lines and loads
    them with defaults, 'strict' rejects the batch when a gate fails,
    'restamp' upserts without checks or defaults and moves matched rows to
    the new batch, 'quarantine' does the same with the good lines and holds
    back the bad ones until a later batch repairs them. Raises LoadFailed (BatchRejected for a gate) after
    recording the failure.

    A batch that already succeeded with the same ``now`` since the table was
    last reset is not applied again, so rerunning it never undoes later
    batches; the recorded outcome comes back. ``note`` is kept in the audit.
    ``keep_staged`` keeps the batch in staging, so that it can be replayed when
    another one is withdrawn.
    """
    job = job or entity
    done = wh.recorded_success(job, batch_id, now, TARGET_TABLES[entity])
    if done is not None:
        counts = {c: done[c] for c in ("rows_staged", "rows_inserted", "rows_updated", "rows_untouched")}
        wh.append_audit(batch_id, job, "Succeeded", now, message=note or "already loaded", **counts)
        return LoadOutcome(batch_id, job, "Succeeded", target_path=done["target_path"], **counts)
    outcome = LoadOutcome(batch_id, job, "Failed")
    for stopped in wh.unfinished_attempts(job, batch_id):
        wh.append_audit(batch_id, job, "Failed", now, target_table=TARGET_TABLES[entity],
                        message="stopped before recording an outcome", run_id=stopped)
    wh.append_audit(batch_id, job, "Started", now, target_table=TARGET_TABLES[entity], message=note)
    try:
        batch = stage_batch(wh, entity, source, batch_id, now)
        strict = entity == "sales" and policy == "strict"
        profile = check_batch(entity, batch, count_empty=strict)
        outcome.rows_staged = profile.rows
        if entity == "sales" and policy in ("lenient", "quarantine"):
            wh.write_row_issues(quality.quality_row_issues(batch, batch_id, now), batch_id)
        if strict:
            gates = quality.GateResult(profile.rows, profile.empty_rows)
            outcome.check_log = quality.gate_log_rows(gates, batch_id)
            wh.append_check_log(outcome.check_log, now)
            if not gates.passed:
                raise BatchRejected(outcome.check_log[-1][3])
        if entity == "sales" and policy == "quarantine":
            good = batch.where(quality.first_issue().isNull())
            path, counts = publish(wh, entity, good, batch_id, now, "restamp")
            # neither table changes for readers before the audit row names their common state
            wh.write_quarantine(quality.next_quarantine(wh.read_quarantine(), batch, batch_id), path)
        else:
            path, counts = publish(wh, entity, batch, batch_id, now, policy)
    except Exception as exc:
        outcome.message = str(exc) or type(exc).__name__
        outcome.rows_staged = getattr(exc, "rows_staged", outcome.rows_staged)
        wh.append_audit(batch_id, job, "Failed", now, rows_staged=outcome.rows_staged,
                        rows_inserted=0, rows_updated=0, target_table=TARGET_TABLES[entity],
                        message=outcome.message)
        if isinstance(exc, LoadFailed):
            raise
        raise LoadFailed(outcome.message) from exc
    outcome.status = "Succeeded"
    outcome.target_path = path
    outcome.rows_inserted, outcome.rows_updated, outcome.rows_untouched = (
        counts.inserted, counts.updated, counts.untouched)
    wh.append_audit(batch_id, job, "Succeeded", now, rows_staged=outcome.rows_staged,
                    rows_inserted=counts.inserted, rows_updated=counts.updated,
                    rows_untouched=counts.untouched, target_table=TARGET_TABLES[entity],
                    target_path=path, message=note)
    if not keep_staged:
        wh.clear_staging(entity, batch_id)
    return outcome


AUDIT_COLUMNS = ["batch_id", "job", "status", "rows_staged", "rows_inserted", "rows_updated",
                 "rows_untouched"]


def batch_audit(wh: Warehouse, jobs: list[str] | None = None) -> DataFrame:
    """Latest audit row per (job, batch): outcome and counts of each load."""
    audit = wh.read_audit()
    if jobs is not None:
        audit = audit.where(F.col("job").isin(jobs))
    latest = audit.groupBy("job", "batch_id").agg(F.max_by(F.struct(*AUDIT_COLUMNS), "logged_at")
                                                   .alias("r"))
    return latest.select("r.*")


def load_all(wh: Warehouse, sources: dict[str, DataFrame], now: dt.datetime,
             order: tuple[str, ...] = ("calendar", "stores", "products", "inventory", "sales"),
             first_batch_id: int = 1) -> list[LoadOutcome]:
    """Load every entity as its own batch; a failed load does not stop the others."""
    outcomes = []
    for i, entity in enumerate(order):
        batch_id = first_batch_id + i
        try:
            outcomes.append(load(wh, entity, sources[entity], batch_id, now))
        except LoadFailed as exc:
            outcomes.append(LoadOutcome(batch_id, entity, "Failed", message=str(exc)))
    return outcomes


def _replay(wh: Warehouse, entity: str, batch_ids: list[int], state: str | None,
            policy: str) -> tuple[list[LoadOutcome], str | None]:
    """Publish staged batches in order on top of ``state`` (None: an empty table).

    Each batch is published with the ``now`` it was staged at (its
    ``rowCreated``), and each replayed state is written before the next batch
    applies to it, so lineage never grows with the number of batches.
    """
    outcomes = []
    for batch_id in batch_ids:
        batch = wh.read_staging(entity, batch_id)
        micros = batch.agg(F.unix_micros(F.max("rowCreated"))).first()[0]
        if micros is None:  # an empty batch changes nothing
            outcomes.append(LoadOutcome(batch_id, entity, "Succeeded", target_path=state))
            continue
        now = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        check_batch(entity, batch)
        current = wh.read_state(entity, state, blocks=True) if state else None
        buckets = wh.buckets_for(entity)
        with kept_in_blocks(wh.spark):
            merged = apply_variant(variant_of(entity, policy), current, batch, batch_id, now,
                                   partition_to=buckets)
            columns = [f"`{f.name}`" for f in TARGET_SCHEMAS[entity].fields]
            state = wh.write_state(entity, merged.select(columns), batch_id, buckets)
        outcomes.append(LoadOutcome(batch_id, entity, "Succeeded", target_path=state))
    return outcomes, state


def rebuild_from_staging(wh: Warehouse, entity: str, policy: str = "lenient",
                         batch_ids: list[int] | None = None) -> list[LoadOutcome]:
    """Rebuild a table from an empty state by replaying staged batches in batch order."""
    batch_ids = batch_ids if batch_ids is not None else wh.staged_batches(entity)
    outcomes, target_path = _replay(wh, entity, batch_ids, None, policy)
    if target_path:
        last = batch_ids[-1]
        wh.append_audit(last, f"{entity}_rebuild", "Succeeded", dt.datetime.now(dt.timezone.utc),
                        target_table=TARGET_TABLES[entity], target_path=target_path,
                        message=f"rebuilt from batches {batch_ids}")
    return outcomes


def applied_batches(history: list[Row], entity: str) -> tuple[dict[int, int], list[int], set[int]]:
    """From a table's state history: the first state that holds each batch, the order they were applied in, and those withdrawn."""
    first: dict[int, int] = {}
    order: list[int] = []
    withdrawn: set[int] = set()
    for row in history:
        batch = row["batch_id"]
        if row["job"] == f"{entity}_withdrawal":
            withdrawn.add(batch)
        elif not row["job"].endswith(("_reset", "_rebuild")):
            first.setdefault(batch, row["state"])
            order = [b for b in order if b != batch] + [batch]
            withdrawn.discard(batch)
    return first, order, withdrawn


def way_back(history: list[Row], first: dict[int, int], order: list[int], withdrawn: set[int]) -> tuple[str | None, list[int]]:
    """The last state that holds none of the withdrawn batches (None: the empty table), and the batches to apply to it again."""
    begin = min(first[b] for b in withdrawn)
    since = {r["batch_id"] for r in history if r["state"] >= begin}
    before = [r["target_path"] for r in history if r["state"] < begin]
    return before[-1] if before else None, [b for b in order if b in since and b not in withdrawn]


def withdraw_batch(wh: Warehouse, entity: str, batch_id: int, now: dt.datetime,
                   policy: str = "lenient") -> LoadOutcome:
    """Take a loaded batch out of the entity's table, as if it had never arrived.

    The table goes back to its last state before the batch, and the batches
    loaded since are applied to it again in their order, so only these must
    have been kept in staging (``keep_staged``). The new state becomes current
    with one audit row. Withdrawing a batch twice changes nothing; a withdrawn
    batch can be loaded again. ``policy`` is the one that the batches were
    loaded under.
    """
    job, table = f"{entity}_withdrawal", TARGET_TABLES[entity]
    history = wh.state_history(table)
    first, order, withdrawn = applied_batches(history, entity)
    if batch_id not in first:
        raise LoadFailed(f"{entity} batch {batch_id} is not in the table")
    if batch_id in withdrawn:
        return LoadOutcome(batch_id, job, "Succeeded", target_path=history[-1]["target_path"], message="already withdrawn")
    base, replay = way_back(history, first, order, withdrawn | {batch_id})
    lost = sorted(set(replay) - set(wh.staged_batches(entity)))
    if lost:
        raise LoadFailed(f"{entity} batches {lost} were not kept in staging and can't be applied again")
    if base and not path_exists(wh.spark, base):
        raise LoadFailed(f"the state before {entity} batch {batch_id} was removed")
    _, path = _replay(wh, entity, replay, base, policy)
    if path == base:
        rows = wh.read_state(entity, path, blocks=True) if path else wh.spark.createDataFrame([], TARGET_SCHEMAS[entity])
        path = wh.write_state(entity, rows, batch_id)
    message = f"withdrawn; applied again: {replay}"
    wh.append_audit(batch_id, job, "Succeeded", now, target_table=table, target_path=path, message=message)
    return LoadOutcome(batch_id, job, "Succeeded", target_path=path, message=message)
