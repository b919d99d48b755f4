"""A Parquet warehouse under one root folder.

Layout below the root:

* ``staging/<entity>/rowBatchKey=<n>/`` staged batches. Staging a batch
  overwrites only its own partition folder, so a rerun of the same batch
  replaces it instead of doubling it.
* ``tables/<table>/<state>/`` each published state of a table, written once
  to a fresh folder and never changed. Folder names begin with a number that
  counts up, so which state is newer doesn't depend on any machine's clock. A reader always sees a complete state.
  Tables keyed by ``rowKey`` are bucketed on blocks of neighbouring keys (the folder name records the
  bucket count), so an upsert shuffles only the incoming batch and lines that resemble each other are packed together.
* ``audit/`` one row per load attempt. The current state of a table is the
  highest numbered folder of a successful audit row, so a load that stops
  before recording success leaves the previous state in place.
* ``logs/row_issues/BatchId=<n>/`` the lenient sales row-issue log, one
  partition per batch, replaced when the batch is rerun so each bad line is
  logged once.
* ``logs/check_log/`` the strict sales check log, appended per gate run.

* ``quarantine/<state>/`` sale lines held back, in a folder named like the
  state of the sales fact they belong to. The audit row that names the fact's
  state makes both current at once.
* ``staging_cleared/`` batches of other runs that were cleared from staging.

Clearing a batch from staging deletes its partition folder only if this
warehouse object staged it during the current run; table states are deleted in the same way. The files of another run's
batch stay; the batch is recorded as cleared and readers skip it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.merge import BLOCK, key_block
from shelfstar.operators.partitions import kept_in_blocks
from shelfstar.schemas import (AUDIT_SCHEMA, CHECK_LOG_SCHEMA, KEYS, QUARANTINE_SCHEMA, ROW_ISSUE_LOG_SCHEMA,
                               STAGING_SCHEMAS, TARGET_SCHEMAS, TARGET_TABLES)

_CLEARED = "entity string, batch_id int, number long, cleared boolean"

# Batches and table states are large and written whole, so they are packed tighter than by Spark's default.
CODEC = "zstd"

# Entities whose tables are bucketed on blocks of their keys.
BUCKETED = frozenset({"stores", "products", "sales", "inventory"})


def state_buckets(path: str) -> int | None:
    """Bucket count recorded in a state folder's name, or None for an unbucketed state."""
    found = re.search(r"-blocks(\d+)$", path.rstrip("/"))
    return int(found.group(1)) if found else None


def state_number() -> Column:
    """Number of the state that an audit row names."""
    return F.regexp_extract("target_path", r"/state(\d+)-[^/]*$", 1).try_cast("long")


def state_number_of(path: str) -> int:
    """Number of the state in a folder; 0 for a folder without one."""
    found = re.search(r"/state(\d+)-[^/]*$", path.rstrip("/"))
    return int(found.group(1)) if found else 0


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet file, at any depth."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


class Warehouse:
    """Staging, table states, logs and audit of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.run_id = uuid.uuid4().hex
        self._staged_here: set[tuple[str, int]] = set()
        self._states_written_here: set[str] = set()

    # staging ------------------------------------------------------------
    def staging_path(self, entity: str) -> str:
        return f"{self.root}/staging/{entity}"

    def stage(self, entity: str, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the staged batch ``batch_id``, replacing an earlier copy of it.

        The batch goes straight into its partition folder: no shuffle and no
        sort on the partition column, one file per input split.
        """
        (rows.where(F.col("rowBatchKey") == batch_id).drop("rowBatchKey")
             .write.mode("overwrite").option("compression", CODEC).parquet(self.batch_path(entity, batch_id)))
        self._staged_here.add((entity, batch_id))
        if batch_id in self._cleared(entity):
            self._record_cleared(entity, batch_id, False)

    @property
    def cleared_path(self) -> str:
        return f"{self.root}/staging_cleared"

    def _cleared(self, entity: str) -> dict[int, int]:
        """Batches recorded as cleared and not staged again, with the number of records about each."""
        if not has_data_files(self.spark, self.cleared_path):
            return {}
        rows = (self.spark.read.schema(_CLEARED).parquet(self.cleared_path).where(F.col("entity") == entity)
                .groupBy("batch_id").agg(F.max("number").alias("n"), F.max_by("cleared", "number").alias("cleared")))
        return {r["batch_id"]: r["n"] for r in rows.where("cleared").collect()}

    def _record_cleared(self, entity: str, batch_id: int, cleared: bool) -> None:
        number = 1
        if has_data_files(self.spark, self.cleared_path):
            number += self.spark.read.schema(_CLEARED).parquet(self.cleared_path).count()
        (self.spark.createDataFrame([(entity, batch_id, number, cleared)], _CLEARED).coalesce(1)
             .write.mode("append").parquet(self.cleared_path))

    def batch_path(self, entity: str, batch_id: int) -> str:
        return f"{self.staging_path(entity)}/rowBatchKey={batch_id}"

    def read_staging(self, entity: str, batch_id: int | None = None) -> DataFrame:
        """Staged rows of an entity, or of one batch (read from its partition only)."""
        schema = STAGING_SCHEMAS[entity]
        path = self.staging_path(entity)
        if has_data_files(self.spark, path):
            df = self.spark.read.schema(schema).parquet(path)
        else:
            df = self.spark.createDataFrame([], schema)
        cleared = list(self._cleared(entity))
        if cleared:
            df = df.where(~F.col("rowBatchKey").isin(cleared))
        if batch_id is not None:
            df = df.where(F.col("rowBatchKey") == batch_id)
        return df

    def staged_batches(self, entity: str) -> list[int]:
        """Batch ids present in staging, ascending (read from the folder names)."""
        p, fs = _hadoop_path(self.spark, self.staging_path(entity))
        if not fs.exists(p):
            return []
        ids = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("rowBatchKey="):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(set(ids) - set(self._cleared(entity)))

    def clear_staging(self, entity: str, batch_id: int | None = None) -> bool:
        """Remove one staged batch or, with no batch id, every batch from staging.

        Returns True when there was something to remove. Files are deleted
        only if this object staged them; other batches are skipped from now on.
        """
        if batch_id is None:
            return any([self.clear_staging(entity, b) for b in self.staged_batches(entity)])
        if (entity, batch_id) not in self._staged_here:
            if batch_id not in self.staged_batches(entity):
                return False
            self._record_cleared(entity, batch_id, True)
            return True
        p, fs = _hadoop_path(self.spark, self.batch_path(entity, batch_id))
        removed = bool(fs.exists(p)) and bool(fs.delete(p, True))
        self._staged_here.discard((entity, batch_id))
        return removed

    # table states -------------------------------------------------------
    def new_state_path(self, table: str, batch_id: int, buckets: int | None = None) -> str:
        suffix = f"-blocks{buckets}" if buckets else ""
        p, fs = _hadoop_path(self.spark, f"{self.root}/tables/{table}")
        names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
        number = 1 + max((int(x.group(1)) for x in map(re.compile(r"state(\d+)-").match, names) if x), default=0)
        return f"{self.root}/tables/{table}/state{number:06d}-batch{batch_id}-{uuid.uuid4().hex[:12]}{suffix}"

    def buckets_for(self, entity: str) -> int | None:
        """Bucket count of the entity's next state: the warehouse's own, so that a table
        that has grown is bucketed anew by its next write.

        Tables keyed by ``rowKey`` are bucketed on its blocks, so an upsert joins the
        batch to the table without shuffling the table. The calendar, a few
        thousand days, is not bucketed.
        """
        return self.buckets if entity in BUCKETED else None

    def write_state(self, entity: str, df: DataFrame, batch_id: int,
                    buckets: int | None = None) -> str:
        """Write ``df`` as a new, complete state of the entity's table and return its folder.

        A bucketed state is written through a catalog entry that is dropped
        right after the write; the files stay, and the folder name records
        the bucket count so any later session can read the state bucketed.
        """
        buckets = buckets if buckets is not None else self.buckets_for(entity)
        path = self.new_state_path(TARGET_TABLES[entity], batch_id, buckets)
        self._states_written_here.add(path)
        if not buckets:
            df.write.mode("errorifexists").option("compression", CODEC).parquet(path)
            return path
        name = f"shelfstar_write_{uuid.uuid4().hex[:16]}"
        with kept_in_blocks(df.sparkSession):
            (df.withColumn(BLOCK, key_block(KEYS[entity])).write.mode("errorifexists").bucketBy(buckets, BLOCK)
               .option("path", path).option("compression", CODEC).format("parquet").saveAsTable(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return path

    def read_state(self, entity: str, path: str, blocks: bool = False) -> DataFrame:
        """One state of the entity's table; with ``blocks`` also the block of each key, and bucketed on it when it was written so."""
        schema = TARGET_SCHEMAS[entity]
        buckets = state_buckets(path)
        if not blocks or not buckets:
            rows = self.spark.read.schema(schema).parquet(path)
            return rows.withColumn(BLOCK, key_block(KEYS[entity])) if blocks else rows
        # The catalog entry only carries the bucket spec into the resolved
        # plan; it is dropped at once (an external table: files stay), so no
        # entry is left behind in a shared metastore.
        name = f"shelfstar_state_{uuid.uuid4().hex[:16]}"
        columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields), f"`{BLOCK}` bigint"])
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                       f"CLUSTERED BY (`{BLOCK}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def stored_states(self, table: str) -> list[str]:
        """Folders of all states of the table that are stored, oldest first."""
        p, fs = _hadoop_path(self.spark, f"{self.root}/tables/{table}")
        names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
        return sorted((f"{self.root}/tables/{table}/{x}" for x in names if x.startswith("state")), key=state_number_of)

    def delete_state(self, path: str) -> bool:
        """Delete a state's folder if this object wrote it; returns whether it did."""
        if path not in self._states_written_here:
            return False
        self._states_written_here.discard(path)
        p, fs = _hadoop_path(self.spark, path)
        return bool(fs.exists(p)) and bool(fs.delete(p, True))

    def reset_table(self, entity: str, now: dt.datetime, batch_id: int = 0) -> str:
        """Make the entity's table empty and typed again.

        An empty state with the declared schema becomes current; earlier
        states stay on disk, untouched.
        """
        empty = self.spark.createDataFrame([], TARGET_SCHEMAS[entity])
        path = self.write_state(entity, empty, batch_id)
        if entity == "sales":
            self.write_quarantine(self.spark.createDataFrame([], QUARANTINE_SCHEMA), path)
        self.append_audit(batch_id, f"{entity}_reset", "Succeeded", now,
                          target_table=TARGET_TABLES[entity], target_path=path, rows_inserted=0,
                          rows_updated=0)
        return path

    def current_state(self, table: str) -> str | None:
        """Folder of the table's latest successful state, or None for an empty table."""
        audit = self.read_audit()
        row = (audit.where((F.col("target_table") == table) & (F.col("status") == "Succeeded")
                           & F.col("target_path").isNotNull())
               .orderBy(state_number().desc_nulls_last(), F.col("logged_at").desc()).select("target_path").first())
        return row["target_path"] if row else None

    def read_table(self, entity: str, blocks: bool = False) -> DataFrame:
        """Current state of an entity's warehouse table (empty before its first load), read like ``read_state``."""
        path = self.current_state(TARGET_TABLES[entity])
        if path is None:
            empty = self.spark.createDataFrame([], TARGET_SCHEMAS[entity])
            return empty.withColumn(BLOCK, key_block(KEYS[entity])) if blocks else empty
        return self.read_state(entity, path, blocks)

    def state_history(self, table: str) -> list[Row]:
        """(state, job, batch_id, target_path) of every state that was current since the table's last reset, oldest first."""
        states = (self.read_audit().where((F.col("target_table") == table) & (F.col("status") == "Succeeded") & F.col("target_path").isNotNull())
                  .select(state_number().alias("state"), "job", "batch_id", "target_path").orderBy("state").collect())
        resets = [i for i, r in enumerate(states) if r["job"].endswith("_reset")]
        return states[resets[-1]:] if resets else states

    # lines held back -----------------------------------------------------
    def quarantine_path(self, state: str) -> str:
        return f"{self.root}/quarantine/{state.rstrip('/').rsplit('/', 1)[-1]}"

    def write_quarantine(self, lines: DataFrame, state: str) -> None:
        """Write all sale lines held back beside the fact state ``state``."""
        columns = [F.col(f.name).cast(f.dataType) for f in QUARANTINE_SCHEMA.fields]
        lines.select(columns).write.mode("errorifexists").parquet(self.quarantine_path(state))

    def read_quarantine(self) -> DataFrame:
        """Sale lines held back now. Loads that hold nothing back leave them as they are."""
        for row in reversed(self.state_history(TARGET_TABLES["sales"])):
            path = self.quarantine_path(row["target_path"])
            if path_exists(self.spark, path):
                return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], QUARANTINE_SCHEMA).limit(0)  # known to be empty, so no batch is shuffled to be joined with it

    # logs and audit -----------------------------------------------------
    def recorded_success(self, job: str, batch_id: int, now: dt.datetime, table: str) -> Row | None:
        """Audit row of this load's success with the same ``now``, unless its table was reset or the batch withdrawn since."""
        audit = self.read_audit().where((F.col("status") == "Succeeded") & F.col("target_path").isNotNull())
        audit = audit.withColumn("state", F.coalesce(state_number(), F.lit(0)))
        found = (audit.where((F.col("job") == job) & (F.col("batch_id") == batch_id) & (F.col("now") == F.lit(now)))
                 .orderBy(F.col("state").desc(), F.col("logged_at").desc()).first())
        if found is None:
            return None
        renewed = F.col("job").endswith("_reset") | F.col("job").endswith("_rebuild")
        withdrawn = F.col("job").endswith("_withdrawal") & (F.col("batch_id") == batch_id)
        later = audit.where((F.col("target_table") == table) & (renewed | withdrawn) & (F.col("state") > found["state"]))
        return found if later.isEmpty() else None

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    def read_audit(self) -> DataFrame:
        if has_data_files(self.spark, self.audit_path):
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        return self.spark.createDataFrame([], AUDIT_SCHEMA)

    def append_audit(self, batch_id: int, job: str, status: str, now: dt.datetime, *,
                     rows_staged: int | None = None, rows_inserted: int | None = None,
                     rows_updated: int | None = None, rows_untouched: int | None = None,
                     target_table: str | None = None, target_path: str | None = None,
                     message: str | None = None, run_id: str | None = None) -> None:
        """Append one audit row; ``run_id`` defaults to this object's run."""
        row = (batch_id, job, status, rows_staged, rows_inserted, rows_updated, rows_untouched,
               target_table, target_path, message, now,
               dt.datetime.now(dt.timezone.utc), run_id or self.run_id)
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.audit_path)

    def unfinished_attempts(self, job: str, batch_id: int) -> list[str]:
        """Run ids of earlier attempts of a load that started but recorded no outcome."""
        rows = (self.read_audit().where((F.col("job") == job) & (F.col("batch_id") == batch_id))
                .groupBy("run_id").agg(F.count_if(F.col("status") != "Started").alias("ended"))
                .where(F.col("ended") == 0).select("run_id").collect())
        return sorted(r["run_id"] for r in rows if r["run_id"] != self.run_id)

    def write_row_issues(self, issues: DataFrame, batch_id: int) -> None:
        """Replace the row-issue log partition of one batch, also by no rows."""
        (issues.select([F.col(f.name).cast(f.dataType) for f in ROW_ISSUE_LOG_SCHEMA.fields])
               .where(F.col("BatchId") == batch_id).drop("BatchId")
               .write.mode("overwrite").parquet(f"{self.root}/logs/row_issues/BatchId={batch_id}"))

    def read_row_issues(self) -> DataFrame:
        path = f"{self.root}/logs/row_issues"
        if has_data_files(self.spark, path):
            return self.spark.read.schema(ROW_ISSUE_LOG_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], ROW_ISSUE_LOG_SCHEMA)

    def append_check_log(self, rows: list[tuple], now: dt.datetime) -> None:
        """Append strict-gate rows (BatchID, CheckType, CheckResult, ErrorMessage)."""
        full = [(*r, now, self.run_id) for r in rows]
        (self.spark.createDataFrame(full, CHECK_LOG_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/logs/check_log"))

    def read_check_log(self) -> DataFrame:
        path = f"{self.root}/logs/check_log"
        if has_data_files(self.spark, path):
            return self.spark.read.schema(CHECK_LOG_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], CHECK_LOG_SCHEMA)
