"""Parquet tables with a commit log, and the hub's set of them.

Every row carries the id of the write it came with, and becomes visible only when
a row naming that write is appended to the table's commit log.  So

* a job that dies mid-write leaves rows no reader sees, and is simply rerun;
* rewriting a batch appends a new commit for the same ``batch`` and readers
  take only the latest commit per batch -- the batch is replaced, never doubled;
* a purge of stored readings is itself a committed row (date and arrival
  cutoff) that readers apply as an anti join, until :meth:`HubStore.reclaim`
  takes the purged rows out of the files.

Stored rows change in place where a job has to correct or remove them.  Then Spark
replaces whole partitions, only those that hold such rows, when all of the new
files are written.  No other job may write to the same partitions meanwhile.

The commit log holds one small row per write; readers join it after measuring it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from telemetra import schemas
from telemetra.operators.joins import sized

#: Most rows of one output file; a partition value with more has several.
ROWS_PER_FILE_KEY = "telemetra.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 2_000_000

COMMIT_LOG = StructType(
    [
        StructField("commit", StringType(), False),
        StructField("batch", StringType(), True),
        StructField("at", TimestampType(), False),
    ]
)


class KeyConflict(RuntimeError):
    """A rollup write found keys that are already stored."""


class CommittedTable:
    """One table under ``root/name`` with schema ``schema``, and ``kept`` columns that only its own jobs read."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
        kept: tuple[StructField, ...] = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.stored_schema = StructType(schema.fields + list(kept))
        self.partition_by = tuple(partition_by)
        self.data_path = f"{root}/{name}/data"
        self.log_path = f"{root}/{name}/commits"

    # Commit log -------------------------------------------------------------
    def _files(self, schema: StructType, path: str) -> DataFrame | None:
        """The rows under ``path``, or None before anything was written there."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def live_commits(self, exclude_batch: str | None = None) -> DataFrame | None:
        """Commits readers see: all unbatched ones and the latest per batch, ``since`` its first one."""
        log = self._files(COMMIT_LOG, self.log_path)
        if log is None:
            return None
        if exclude_batch is not None:
            log = log.filter(F.col("batch").isNull() | (F.col("batch") != F.lit(exclude_batch)))
        batch = Window.partitionBy("batch")
        latest = batch.orderBy(F.col("at").desc(), F.col("commit").desc())
        single = F.col("batch").isNull()
        ranked = log.withColumns(
            {
                "_rank": F.when(single, 1).otherwise(F.row_number().over(latest)),
                "since": F.when(single, F.col("at")).otherwise(F.min("at").over(batch)),
            }
        )
        return ranked.filter(F.col("_rank") == 1).select("commit", "since")

    # Writes -----------------------------------------------------------------
    def _clustered(self, df: DataFrame, expected_rows: int | None) -> DataFrame:
        """Rows grouped by partition value so each value is written by few tasks.

        Without this every task writes one file per partition value it holds.
        Spark measures the shuffled rows of each value and splits what is too large
        for a task, so only a busy date has several writers and the number of files
        follows the rows of each date, not those of the whole write.
        """
        if not self.partition_by:
            return df
        if expected_rows is None:
            return df.hint("rebalance", *self.partition_by)
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return df.hint("rebalance", max(tasks, -(-expected_rows // self._rows_per_file())), *self.partition_by)

    def _rows_per_file(self) -> int:
        return int(self.spark.conf.get(ROWS_PER_FILE_KEY, str(DEFAULT_ROWS_PER_FILE)))

    def write(self, df: DataFrame, batch: str | None = None, expected_rows: int | None = None) -> str:
        """Append ``df`` as one commit (replacing ``batch``'s earlier commit, if any)."""
        commit = uuid.uuid4().hex
        rows = self._clustered(self._full(df), expected_rows).withColumn("commit", F.lit(commit))
        writer = rows.write.mode("append").option("maxRecordsPerFile", self._rows_per_file())
        writer.partitionBy(*self.partition_by).parquet(self.data_path)
        self._log_commit(commit, batch)
        return commit

    def _full(self, df: DataFrame) -> DataFrame:
        """``df`` with all stored columns; kept ones that it lacks are null."""
        given = set(df.columns)
        return df.select(*[F.col(f.name) if f.name in given or f in self.schema.fields else F.lit(None).cast(f.dataType).alias(f.name) for f in self.stored_schema.fields])

    def _log_commit(self, commit: str, batch: str | None = None) -> None:
        record = self.spark.createDataFrame(
            [(commit, batch, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))], COMMIT_LOG
        )
        record.coalesce(1).write.mode("append").parquet(self.log_path)

    # Changes in place -------------------------------------------------------
    def in_partitions(self, partitions: DataFrame) -> Column:
        """Condition that a row lies in one of ``partitions`` (one small row each), so that only those are read."""
        *outer, inner = self.partition_by
        rows = partitions.groupBy(*outer).agg(F.collect_set(inner).alias("within")).collect()
        return reduce(or_, [reduce(and_, [F.col(c) == row[c] for c in outer], F.col(inner).isin(row["within"])) for row in rows], F.lit(False))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Put ``rows`` (stored columns and ``commit``) in place of all that their partitions hold."""
        columns = [f.name for f in self.stored_schema.fields]
        clustered = self._clustered(rows.select(*columns, "commit"), None)
        writer = clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.data_path)

    def empty_partitions(self, partitions: list[dict]) -> None:
        """Leave no row in ``partitions`` (a value for each partition column).

        An overwrite by rows never reaches a partition that gets none, so these are
        overwritten one by one, several at a time.
        """
        fields = [f for f in self.stored_schema.fields if f.name not in self.partition_by]
        nothing = self.spark.createDataFrame([], StructType([*fields, StructField("commit", StringType())])).coalesce(1)

        def overwrite(values: dict) -> None:
            folder = "/".join(f"{c}={values[c]}" for c in self.partition_by)
            nothing.write.mode("overwrite").parquet(f"{self.data_path}/{folder}")

        with ThreadPoolExecutor(16) as pool:
            list(pool.map(overwrite, partitions))

    def update(self, rows: DataFrame, keys: list[str]) -> None:
        """Store ``rows`` in place of those with the same ``keys``; add the ones that are new.

        ``rows`` must not depend on this table any more, so write them down first.
        """
        if rows.isEmpty():
            return
        commit, stored = uuid.uuid4().hex, self.rows()
        # Logged first: a commit without rows hides nothing, while rows without a commit would be lost.
        self._log_commit(commit)
        fresh = self._full(rows).withColumn("commit", F.lit(commit))
        if stored is not None:
            touched = stored.filter(self.in_partitions(rows)).drop("since")
            fresh = fresh.unionByName(touched.join(rows.select(*keys), keys, "left_anti"))
        self.replace_partitions(fresh)

    # Reads ------------------------------------------------------------------
    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def rows(self, exclude_batch: str | None = None) -> DataFrame | None:
        """Rows of every live commit with all stored columns, ``commit`` and ``since``; None before the first commit."""
        live = self.live_commits(exclude_batch)
        data = self._files(StructType(self.stored_schema.fields + [StructField("commit", StringType(), True)]), self.data_path)
        # The commit log holds one short row per write; Spark sizes this join itself.
        return None if live is None or data is None else data.join(live, "commit")

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """Rows of every live commit (optionally leaving one batch out)."""
        rows = self.rows(exclude_batch)
        return self.empty() if rows is None else rows.select(*[f.name for f in self.schema.fields])


class HubStore:
    """The hub's stored tables under one root folder.

    ``base_connections`` is the connection archive the store starts from; new
    connections are appended to the store and read together with it.
    """

    def __init__(self, spark: SparkSession, root: str, base_connections: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_connections = base_connections
        self.new_connections = CommittedTable(spark, self.root, "connections", schemas.CONNECTIONS)
        self.payloads = CommittedTable(
            spark, self.root, "payloads", StructType(schemas.PAYLOADS.fields + [StructField("arrival_date", schemas.DateType())]), ("arrival_date",)
        )
        self.readings_table = CommittedTable(
            spark, self.root, "readings", StructType(schemas.READINGS.fields + [StructField("read_date", schemas.DateType())]), ("read_date",)
        )
        self.rejects = CommittedTable(
            spark, self.root, "rejects", StructType(schemas.REJECTS.fields + [StructField("arrival_date", schemas.DateType())])
        )
        self.misfits = CommittedTable(spark, self.root, "misfits", schemas.MESSAGES)
        self.daily = CommittedTable(spark, self.root, "daily", schemas.DAILY, ("year", "month"), schemas.DAILY_PARTS)
        self.monthly = CommittedTable(spark, self.root, "monthly", schemas.MONTHLY, ("year",))
        self.yearly = CommittedTable(spark, self.root, "yearly", schemas.YEARLY, ("year",))
        self.job_log = CommittedTable(spark, self.root, "job_log", schemas.JOB_LOG)
        self.purges = CommittedTable(spark, self.root, "purges", schemas.PURGES)
        self.reclaims = CommittedTable(spark, self.root, "reclaims", schemas.RECLAIMS)
        self.findings = CommittedTable(spark, self.root, "findings", schemas.FINDINGS)
        self.checked = CommittedTable(spark, self.root, "checked", schemas.CHECKED)

    # Connections ------------------------------------------------------------
    def connections(self, exclude_batch: str | None = None) -> DataFrame:
        stored = self.new_connections.read(exclude_batch)
        if self.base_connections is None:
            return stored
        return self.base_connections.select(*stored.columns).unionByName(stored)

    # Readings and purges ----------------------------------------------------
    def _purged(self, rows: DataFrame) -> DataFrame:
        """``rows`` of the readings table with ``purged_at``: when the last purge that covers a row ran, else NULL.

        A purge covers what was stored by then, so readings loaded later stay, however old.
        """
        purges = self.purges.read().groupBy("read_date").agg(F.collect_set(F.struct("dt", "cutoff")).alias("_purges"))
        covers = F.filter("_purges", lambda p: (F.col("since") <= p["dt"]) & (p["cutoff"].isNull() | (F.col("dt") < p["cutoff"])))
        joined = rows.join(sized(purges), "read_date", "left")
        return joined.withColumn("purged_at", F.array_max(F.transform(covers, lambda p: p["dt"]))).drop("_purges")

    def rows(self, table: CommittedTable) -> DataFrame | None:
        """Rows of ``table`` with their ``commit``, less purged readings; None before the first commit."""
        rows = table.rows()
        return rows if rows is None or table is not self.readings_table else self._purged(rows).filter("purged_at IS NULL")

    def readings(self) -> DataFrame:
        """Stored readings, less those that a purge has removed."""
        rows, table = self.rows(self.readings_table), self.readings_table
        return table.empty() if rows is None else rows.select(*[f.name for f in table.schema.fields])

    def purge(self, days: DataFrame) -> None:
        """Delete stored readings of ``days`` (``read_date`` and ``cutoff``; a NULL cutoff removes all that is stored by now)."""
        self.purges.write(days.select("read_date", "cutoff", F.current_timestamp().alias("dt")))

    def reclaim(self) -> DataFrame:
        """Take purged readings out of the files; ``read_date, n_readings, n_deleted, n_left`` for every date ever stored.

        Only the dates that hold purged readings are rewritten.  What goes is
        counted in a ledger before any file changes, once for each date and
        purge, so a run that was stopped can be repeated.
        """
        table = self.readings_table
        rows = table.rows()
        if rows is not None:
            counts = self._purged(rows).groupBy("read_date").agg(
                F.count("purged_at").alias("n_deleted"), F.count_if(F.col("purged_at").isNull()).alias("n_left"), F.max("purged_at").alias("purged_at")
            )
            due = counts.filter("n_deleted > 0").collect()  # one row a date
            if due:
                listed = self.spark.createDataFrame(due, counts.schema)
                known = self.reclaims.read().select("read_date", "purged_at")
                self.reclaims.write(listed.join(known, ["read_date", "purged_at"], "left_anti"))
                left = self._purged(rows.filter(table.in_partitions(listed))).filter("purged_at IS NULL")
                table.replace_partitions(left)
                table.empty_partitions([{"read_date": row["read_date"]} for row in due if not row["n_left"]])
        deleted = self.reclaims.read().groupBy("read_date").agg(F.sum("n_deleted").alias("n_deleted"))
        left = self.readings().groupBy("read_date").agg(F.count(F.lit(1)).alias("n_left"))
        n_deleted, n_left = (F.coalesce(c, F.lit(0)) for c in ("n_deleted", "n_left"))
        return left.join(deleted, "read_date", "full").select("read_date", (n_deleted + n_left).alias("n_readings"), n_deleted.alias("n_deleted"), n_left.alias("n_left"))

    def noted(self, rows: DataFrame) -> DataFrame:
        """``rows`` written down in the store, so that they outlast changes to the tables they came from."""
        path = f"{self.root}/notes/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    # Rollups ----------------------------------------------------------------
    def store_rollup(
        self, table: CommittedTable, rows: DataFrame, keys: list[str], on_conflict: str = "error", period=None
    ) -> DataFrame:
        """Store rollup ``rows`` once per key.

        ``on_conflict='error'`` fails, writing nothing, when any key is already
        stored -- or, with ``period`` (a condition on the stored rows), when any
        row of that period is; ``'skip'`` stores only the missing keys.
        Returns what was written.
        """
        stored_rows = table.read()
        existing = stored_rows.select(*keys)
        if on_conflict == "error":
            if period is not None:
                taken = stored_rows.filter(period).limit(1).count() > 0
            else:
                taken = rows.join(existing, keys, "left_semi").limit(1).count() > 0
            if taken:
                raise KeyConflict(f"{table.name}: the period or some keys are already stored")
            fresh = rows
        elif on_conflict == "skip":
            fresh = rows.join(existing, keys, "left_anti")
        else:
            raise ValueError("on_conflict must be 'error' or 'skip'")
        table.write(fresh)
        return fresh

    def log(self, commands: DataFrame) -> None:
        """Append job log rows (``command``), stamped with the current time."""
        self.job_log.write(commands.select(F.current_timestamp().alias("dt"), "command"))
