"""The guarded ingest as a daily schedule that goes on from where it stopped.

Every landed file is first assigned to a numbered run, one run per landing day. All
runs that are due go through the guarded ingest in one pass, which gives what they would
give one after another, so a long backlog costs no more than its rows. Their counts are
then entered in a ledger. Runs without an entry were broken off: they are repeated
with the same files. All writes are keyed, and the account table remembers the last
run that it holds, so the repeat adds what is missing and nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.load import DEFAULT_LOAD_TIME
from quarry.plans.guarded import GuardedRun, run_guarded_ingest
from quarry.sources.store import AppendTable, SnapshotTable, new_run_root
from quarry.sources.tables import read_table

ASSIGNED = "run_number long, run_date date, file_id long"
COUNTS = ["files_tried", "files_archived", "files_quarantined", "rows_loaded", "rows_rejected",
          "accounts_added", "accounts_updated", "accounts_total"]
LEDGER = "run_number long, run_date date, " + ", ".join(f"{c} long" for c in COUNTS)


def _stored(table: AppendTable, schema: str) -> DataFrame:
    """The rows of a table, none before its first write."""
    rows = table.read()
    return table.spark.range(0).selectExpr(*[f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in schema.split(", ")]) if rows is None else rows


def assign_runs(spark: SparkSession, base: str, assigned: AppendTable) -> DataFrame:
    """Give every landed file that is neither processed nor assigned to a run of its UTC landing day."""
    known = _stored(assigned, ASSIGNED)
    last = known.agg(F.coalesce(F.max("run_number"), F.lit(0))).first()[0]
    done = read_table(spark, base, "file_manifest").select("file_id").unionByName(known.select("file_id"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    files = read_table(spark, base, "inbox_files").join(done, "file_id", "left_anti").select("file_id", day.alias("run_date"))
    # One row per day, so one task can number them.
    days = files.select(F.col("run_date").alias("day")).distinct().withColumn("number", F.lit(last) + F.row_number().over(Window.orderBy("day")))
    numbered = files.join(days, F.col("run_date").eqNullSafe(F.col("day"))).select(
        F.col("number").cast("long").alias("run_number"), "run_date", "file_id")
    assigned.append(numbered)
    return _stored(assigned, ASSIGNED)


def _counts(run: GuardedRun, before: DataFrame) -> DataFrame:
    """Per run: its files and rows, its keys that the table lacked and held, and the table's size after it.

    ``before`` is the account table that the first of the runs started from.
    """
    archived = F.col("outcome") == "archived"
    files = run.files.groupBy("run_number", "run_date").agg(
        F.count(F.lit(1)).alias("files_tried"), F.count_if(archived).alias("files_archived"), F.count_if(~archived).alias("files_quarantined"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_loaded"), F.coalesce(F.sum("rows_rejected"), F.lit(0)).alias("rows_rejected"),
    )
    held = before.select("user_id").distinct().withColumn("held", F.lit(True))
    # A key has at most one row per run here. The first run that loads a new key adds it.
    keys = run.accepted.select("run_number", "user_id").distinct().join(held, "user_id", "left")
    added = F.col("held").isNull() & (F.col("run_number") == F.col("first_run"))
    keys = keys.withColumn("first_run", F.min("run_number").over(Window.partitionBy("user_id"))).groupBy("run_number").agg(
        F.count_if(added).alias("accounts_added"), F.count_if(~added).alias("accounts_updated"))
    runs = files.join(keys, "run_number", "left").fillna(0, ["accounts_added", "accounts_updated"])
    # One row per run, so one task can add them up.
    total = F.lit(before.count()) + F.sum("accounts_added").over(Window.orderBy("run_number"))
    return runs.withColumn("accounts_total", total)


def scheduled_ingest(spark: SparkSession, base: str, store_root: str | None = None, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """One row per daily run of the guarded ingest: its files, rows, and accounts added and updated.

    Given the same ``store_root`` again, finished runs are left alone, runs that broke off are
    repeated, and files landed since get runs of their own.
    """
    root = store_root or new_run_root(spark, "scheduled")
    assigned = assign_runs(spark, base, AppendTable(spark, root, "assigned_files", ["file_id"]))
    ledger = AppendTable(spark, root, "finished_runs", ["run_number"])
    accounts, given = SnapshotTable(spark, root, "user_accounts"), read_table(spark, base, "user_accounts")
    open_runs = assigned.join(_stored(ledger, LEDGER), "run_number", "left_anti")
    committed = accounts.committed_batches()
    loaded = (committed is not None and committed.agg(F.max("batch_id")).first()[0]) or 0
    # Runs whose rows are in the account table already are repeated by themselves, as they were loaded.
    for runs in (open_runs.where(F.col("run_number") <= loaded), open_runs.where(F.col("run_number") > loaded)):
        last = runs.agg(F.max("run_number")).first()[0]
        if last is None:
            continue
        run = run_guarded_ingest(spark, base, root, load_time, runs=runs, batch_id=last)
        ledger.append(_counts(run, accounts.before(last, given)).select("run_number", "run_date", *COUNTS))
    return _stored(ledger, LEDGER).select("run_date", *COUNTS)
