"""The file-to-table load: extract user files, clean, check constraints, upsert, publish.

``load_user_files`` is the shared core; the job functions below wrap it for the
flagship report and the per-stage run summary. Every job writes its tables
below a fresh run folder on shared storage, so concurrent or repeated runs never
overwrite each other's snapshots.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.load import DEFAULT_LOAD_TIME, clean_users, table_contract, upsert_accounts, verify_load
from quarry.sources.inbox import Inbox
from quarry.sources.store import SnapshotTable, new_run_root
from quarry.sources.tables import literal_rows, read_table

AS_OF = _dt.date(2024, 3, 31)


def contract_rows(registry: DataFrame, table: str = "users", version: int | None = None) -> list[dict]:
    """The columns of one registered contract version (the latest when not given).

    A contract is a handful of rows of metadata, so it is collected to plan
    the constraint expressions.
    """
    rows = registry.where(F.col("table_name") == table)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    picked = rows.where(F.col("version") == version).dropDuplicates(["column_name"]).collect()
    if not picked:
        raise ValueError(f"no contract version {version} for table {table}")
    return [r.asDict() for r in picked]


class LoadResult:
    """The frames of one load: cleaned rows, constraint verdicts, accepted rows and the new table."""

    def __init__(self, cleaned: DataFrame, checked: DataFrame, accepted: DataFrame, table: DataFrame,
                 snapshot: str | None):
        self.cleaned = cleaned
        self.checked = checked
        self.accepted = accepted
        self.table = table
        self.snapshot = snapshot


def load_user_files(spark: SparkSession, base: str, records: DataFrame | None = None,
                    load_time=DEFAULT_LOAD_TIME, store_root: str | None = None,
                    inbox: Inbox | None = None) -> LoadResult:
    """Clean user records, split them by the users contract (version 1), upsert and publish.

    ``records`` defaults to every user CSV file of the inbox. The new account
    table is written as a snapshot of the ``user_accounts`` table under
    ``store_root`` (a fresh run folder when not given) and read back from there.
    """
    inbox = inbox or Inbox.load(spark, base)
    if records is None:
        records = inbox.user_records
    registry = read_table(spark, base, "schema_registry")
    cleaned = clean_users(records)
    checked = table_contract(cleaned, contract_rows(registry, "users", 1))
    accepted = checked.where("accepted")
    store = SnapshotTable(spark, store_root or new_run_root(spark, "load"), "user_accounts")
    current = store.read(read_table(spark, base, "user_accounts"))
    merged = upsert_accounts(current, accepted, load_time)
    snap = store.commit(merged)
    return LoadResult(cleaned, checked, accepted, spark.read.parquet(snap), snap)


def clean_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Every user CSV record cleaned into key, whole-number age, date and flag."""
    return clean_users(Inbox.load(spark, base).user_records).select(
        "file_id", "line_no", "user_id", "age", "sign_up_date", "is_active"
    )


def table_contract_job(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned user rows split into accepted and rejected by the users contract."""
    registry = read_table(spark, base, "schema_registry")
    cleaned = clean_users(Inbox.load(spark, base).user_records)
    return table_contract(cleaned, contract_rows(registry, "users", 1)).select(
        "file_id", "line_no", "user_id", "accepted", "reason"
    )


def upsert_accounts_job(spark: SparkSession, base: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The account table after upserting every accepted user record of the inbox."""
    return load_user_files(spark, base, load_time=load_time).table


def verify_load_job(spark: SparkSession, base: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Reconciliation of the loaded table with the accepted incoming rows."""
    res = load_user_files(spark, base, load_time=load_time)
    return verify_load(res.accepted, res.table)


def active_recent_users(spark: SparkSession, base: str, as_of=AS_OF, min_age: int = 30, days: int = 7) -> DataFrame:
    """Flagship: load every landed user file, then list active users over ``min_age``
    who signed up in the ``days`` days up to ``as_of`` (both ends inclusive)."""
    table = load_user_files(spark, base).table
    d = F.col("sign_up_date")
    return table.where(
        F.col("is_active") & (F.col("age") > min_age)
        & (d >= F.date_sub(F.lit(as_of), days)) & (d <= F.lit(as_of))
    ).select("user_id", "age", "sign_up_date", "is_active")


def basic_file_load(spark: SparkSession, base: str, load_time=DEFAULT_LOAD_TIME, store_root: str | None = None) -> DataFrame:
    """Extract, transform and load every user CSV file; one row of counts per stage.

    The run itself is appended to the ``runs`` log with its duration and the
    stage that failed, if any.
    """
    from quarry.operators.runs import record_run

    root = store_root or new_run_root(spark, "basic-load")
    started = _dt.datetime.now(_dt.timezone.utc)
    t0 = time.monotonic()
    stages: list[tuple] = []
    failed = None
    inbox = Inbox.load(spark, base)
    try:
        extracted = inbox.user_records
        n_extract = extracted.count()
        stages.append(("extract", 0, n_extract, 0, "success"))
        res = load_user_files(spark, base, load_time=load_time, store_root=root, inbox=inbox)
        n_clean = res.cleaned.count()
        stages.append(("transform", n_extract, n_clean, 0, "success"))
        n_ok = res.accepted.count()
        stages.append(("load", n_clean, n_ok, n_clean - n_ok, "success"))
    except Exception as exc:
        failed = ["extract", "transform", "load"][len(stages)]
        stages.append((failed, None, None, 0, "failed"))
        record_run(spark, root, "basic_file_load", started, time.monotonic() - t0, "failed", failed,
                   0, [str(exc)])
    if failed is None:
        record_run(spark, root, "basic_file_load", started, time.monotonic() - t0, "success", "completed",
                   stages[-1][2], [])
    schema = "stage string, rows_in bigint, rows_out bigint, rows_rejected bigint, status string"
    return literal_rows(spark, stages, schema)


def assessed_file_load(spark: SparkSession, base: str, load_time=DEFAULT_LOAD_TIME,
                       store_root: str | None = None) -> DataFrame:
    """Score and drift-check the raw rows of each user file, then load them all.

    Scores and drift never block the load; the per-file quality report is stored
    next to the new account snapshot, and a new contract version is registered
    when the files add columns.
    """
    from quarry.operators.rules import FileRules, quality_scores
    from quarry.operators.schema import current_contract, drift_findings, file_columns, registry, schema_versions
    from quarry.sources.store import AppendTable

    root = store_root or new_run_root(spark, "assessed-load")
    inbox = Inbox.load(spark, base)
    scores = quality_scores(FileRules(spark, base, inbox=inbox).assess())
    AppendTable(spark, root, "quality_reports", ["file_id"]).append(scores)
    _, contract = current_contract(registry(spark, base))
    drift = drift_findings(file_columns(spark, base, inbox), contract).groupBy("file_id").agg(
        F.count_if(F.col("severity").isin("high", "medium")).alias("drift_issues"),
        F.count_if(F.col("kind").isin("column_added", "column_removed")).alias("drift_changes"),
    )
    res = load_user_files(spark, base, load_time=load_time, store_root=root, inbox=inbox)
    loaded = res.checked.groupBy("file_id").agg(F.count_if("accepted").alias("rows_loaded"))
    schema_versions(spark, base, store_root=root, columns=file_columns(spark, base, inbox))
    out = inbox.user_files.select("file_id").join(scores, "file_id", "left").join(drift, "file_id", "left").join(
        loaded, "file_id", "left")
    return out.select(
        "file_id", "quality_score",
        F.coalesce(F.col("drift_issues"), F.lit(0)).cast("long").alias("drift_issues"),
        F.coalesce(F.col("drift_changes"), F.lit(0)).cast("long").alias("drift_changes"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
    )
