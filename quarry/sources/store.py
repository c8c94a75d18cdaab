"""Snapshot-versioned tables and append-only logs on shared storage.

Parquet has no MERGE or transactions, so a keyed table is a series of immutable
snapshot folders plus an append-only commit log. A writer first writes a new
snapshot folder, then appends one commit row naming it; readers take the newest
commit, so they see the old or the new snapshot, never a mix. One writer per
table is assumed.

The store lives under the session's checkpoint directory
(``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which on a cluster
names shared storage every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import literal_rows


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir or SparkContext.setCheckpointDir to shared storage"
        )
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run's tables, below the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/quarry/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the session's shared folder and read it back.

    Later steps start from the written rows, so a lost executor costs neither
    the work before this point nor different random or order-dependent values.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing was written to its path yet.

    Any other fault is raised: a table that can't be read just now isn't empty.
    """
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class SnapshotTable:
    """A table published as whole snapshots named by an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.log_path = f"{self.path}/_commits"

    def _commits(self) -> DataFrame | None:
        return read_if_there(self.spark.read.schema(_COMMIT_SCHEMA), self.log_path)

    def latest(self) -> dict | None:
        """The newest commit as a dict, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.desc("version")).limit(1).collect()
        return row[0].asDict() if row else None

    def committed_batches(self) -> DataFrame | None:
        commits = self._commits()
        return None if commits is None else commits.select("batch_id").where(F.col("batch_id").isNotNull())

    def read(self, baseline: DataFrame | None = None) -> DataFrame | None:
        """The current snapshot, or ``baseline`` when nothing was committed yet."""
        head = self.latest()
        if head is None:
            return baseline
        return self.spark.read.parquet(head["path"])

    def before(self, batch_id: int, baseline: DataFrame | None = None) -> DataFrame | None:
        """The snapshot that a batch started from; the current one if the batch has committed nothing."""
        commits = self._commits()
        if commits is None:
            return baseline
        own = commits.where(F.col("batch_id") == batch_id).agg(F.min("version")).first()[0]
        if own is None:
            return self.read(baseline)
        head = commits.where(F.col("version") < own).orderBy(F.desc("version")).first()
        return baseline if head is None else self.spark.read.parquet(head.path)

    def commit(self, df: DataFrame, batch_id: int | None = None) -> str:
        """Write ``df`` as the next snapshot, then publish it with one commit row.

        A commit for a ``batch_id`` that is already logged is skipped, so a
        replayed micro-batch is applied at most once.
        """
        head = self.latest()
        if batch_id is not None and head is not None:
            done = self.committed_batches().where(F.col("batch_id") == batch_id).limit(1).count()
            if done:
                return head["path"]
        version = 1 if head is None else int(head["version"]) + 1
        snap = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(snap)
        commit = literal_rows(
            self.spark,
            [(version, snap, batch_id, _dt.datetime.now(_dt.timezone.utc))], _COMMIT_SCHEMA
        )
        commit.coalesce(1).write.mode("append").parquet(self.log_path)
        return snap


class AppendTable:
    """An append-only table; rows whose key is already stored are not appended again."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: list[str], partition_by: list[str] | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.key = key
        self.partition_by = partition_by or []

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return read_if_there(reader, self.path)

    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows of ``df`` not yet stored by key; returns the new rows.

        The new rows are materialised once so that the anti join against the
        stored rows and the write see the same data.
        """
        existing = self.read(df.schema)
        if existing is None:
            fresh = df
        else:
            # Keys compare null-safely, so an entry keyed by (file, no line) is found again.
            stored = existing.select(*[F.col(k).alias(f"_k_{k}") for k in self.key])
            cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in self.key]
            fresh = df.join(stored, cond, "left_anti")
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        fresh.write.mode("errorifexists").parquet(staged)
        fresh = self.spark.read.schema(df.schema).parquet(staged)
        writer = fresh.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)
        return fresh
