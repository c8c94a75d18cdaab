"""The guarded ingest: every pending landed file through preflight, extraction, gate,
schema check, cleaning and keyed upsert, with archive and quarantine outcomes.

Per-file verdicts are one DataFrame built from per-file aggregates, not a loop
over files: each file's first failing stage is a ``CASE`` over its preflight,
inventory and header facts. Records of archived files go through the same
clean, constraint and upsert plan as the basic load, and every side effect is
an append keyed so that a rerun over the same inbox changes nothing:

* the account table is published as a new snapshot (only when rows were loaded),
* archived files get manifest rows, so the next run skips them,
* failed files and rejected rows land in the dead-letter table,
* each file gets a run record, and failed or slow runs raise alerts.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import field_at
from quarry.operators.load import DEFAULT_LOAD_TIME, LOAD_ORDER, clean_users, table_contract, upsert_accounts
from quarry.operators.runs import RUN_COLUMNS, alerts_for
from quarry.operators.schema import file_columns, register_runs, schema_versions
from quarry.plans.ingest import contract_rows
from quarry.sources.inbox import USER_COLUMNS, Inbox
from quarry.sources.jobs import preflight
from quarry.sources.store import AppendTable, SnapshotTable, new_run_root
from quarry.sources.tables import join_small, read_table
from quarry.operators.util import round_half_up

PIPELINE_VERSION = "2.0.0"
PIPELINE_NAME = "guarded_file_ingest"

DEAD_LETTER_COLUMNS = [
    "file_id", "line_no", "original_file", "file_size", "error_stage", "error_type", "error_message",
    "retry_count", "raw_line", "quarantined_at",
]
MANIFEST_COLUMNS = ["file_id", "processed_at", "rows_processed", "execution_time", "pipeline_version"]


class GuardedRun:
    """The frames and tables of one guarded ingest run."""

    def __init__(self, files: DataFrame, accepted: DataFrame, dead_letters: DataFrame, manifest: DataFrame,
                 table: DataFrame, runs: DataFrame, alerts: DataFrame, root: str):
        self.files = files
        self.accepted = accepted
        self.dead_letters = dead_letters
        self.manifest = manifest
        self.table = table
        self.runs = runs
        self.alerts = alerts
        self.root = root


def _records(inbox: Inbox) -> DataFrame:
    """Wide records of every readable CSV and JSON file, with each file's column names.

    CSV records carry their text, JSON records the line they start on.
    """
    csv = inbox.csv_records.select(
        "file_id", "line_no", "header", "landed_at", "raw_line", F.lit(None).cast("int").alias("first_line"),
        *[field_at(F.col("fields"), F.col("header"), c).alias(c) for c in USER_COLUMNS],
    )
    landed = inbox.dispatch.select("file_id", "landed_at")
    js = join_small(inbox.json_user_records, landed, "file_id", rows_bound=inbox.file_count)
    return csv.unionByName(js.drop("record_index"), allowMissingColumns=True)


def _with_text(rejected: DataFrame, inbox: Inbox) -> DataFrame:
    """Rejected rows with their line's text; for JSON records it is read only now."""
    is_json = F.col("first_line").isNotNull()
    texts = inbox.raw_lines.select("file_id", F.col("line_no").alias("first_line"), F.col("line").alias("raw_line"))
    js = rejected.where(is_json).drop("raw_line").join(texts, ["file_id", "first_line"], "left")
    return rejected.where(~is_json).unionByName(js)


class Examined:
    """Landed files with the stage each fails at, their checked records and their columns.

    None of this depends on the account table.
    """

    def __init__(self, inbox: Inbox, files: DataFrame, checked: DataFrame, columns: DataFrame):
        self.inbox = inbox
        self.files = files
        self.checked = checked
        self.columns = columns


def pending_files(spark: SparkSession, base: str, manifest: AppendTable) -> DataFrame:
    """The landed files that neither the given manifest nor ``manifest`` lists."""
    done = read_table(spark, base, "file_manifest").select("file_id")
    stored = manifest.read()
    if stored is not None:
        done = done.unionByName(stored.select("file_id"))
    return read_table(spark, base, "inbox_files").select("file_id").join(done, "file_id", "left_anti")


def examine(spark: SparkSession, base: str, wanted: DataFrame) -> Examined:
    """Take the files in ``wanted`` (file_id) through every stage before the load."""
    inbox = Inbox.load(spark, base).only(wanted)
    inv = inventory_headers(inbox)
    pre = preflight(inbox).select("file_id", "is_valid", F.try_element_at(F.col("issues"), F.lit(1)).alias("first_issue"))
    recs = _records(inbox)
    counts = recs.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    f = inbox.dispatch.join(pre, "file_id", "left").join(inv, "file_id", "left").join(counts, "file_id", "left")
    h = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    n = F.coalesce(F.col("records"), F.lit(0))
    stage = (
        F.when(~F.col("is_valid"), "preflight")
        .when(F.col("verdict") != "ok", "extract")
        .when(n == 0, "validate")
        .when(~F.array_contains(h, "user_id") | ~F.array_contains(h, "age"), "evolve")
        .when(~F.array_contains(h, "is_active")
              | (~F.array_contains(h, "signup_date") & ~F.array_contains(h, "sign_up_date")), "transform")
    )
    error_type = (
        F.when(stage == "preflight", F.col("first_issue"))
        .when(stage == "extract", F.col("verdict"))
        .when(stage == "validate", F.lit("no_data"))
        .when(stage == "evolve", F.lit("wrong_table"))
        .when(stage == "transform", F.lit("missing_columns"))
    )
    f = f.select("file_id", "path", "size_bytes", "landed_at", stage.alias("failed_stage"), error_type.alias("error_type"),
                 F.when(~F.col("is_valid") | (F.col("verdict") != "ok"), F.lit(None).cast("long")).otherwise(n).cast("long").alias("rows_read"))

    archived = f.where(F.col("failed_stage").isNull()).select("file_id")
    arch_recs = join_small(recs, archived, "file_id", "left_semi", rows_bound=inbox.file_count)
    cleaned = clean_users(arch_recs.select("file_id", "line_no", "landed_at", "header", "raw_line", "first_line", *USER_COLUMNS))
    checked = table_contract(cleaned, contract_rows(read_table(spark, base, "schema_registry"), "users", 1))
    checked = inbox.keep(checked)

    per_file = checked.groupBy("file_id").agg(
        F.count_if("accepted").alias("rows_loaded"), F.count_if(~F.col("accepted")).alias("rows_rejected")
    )
    files = f.join(per_file, "file_id", "left").select(
        "file_id", F.when(F.col("failed_stage").isNull(), "archived").otherwise("quarantined").alias("outcome"),
        "failed_stage", "rows_read",
        F.when(F.col("failed_stage").isNull(), F.coalesce(F.col("rows_loaded"), F.lit(0))).otherwise(0).cast("long").alias("rows_loaded"),
        F.when(F.col("failed_stage").isNull(), F.coalesce(F.col("rows_rejected"), F.lit(0))).otherwise(0).cast("long").alias("rows_rejected"),
        "path", "size_bytes", "landed_at", "error_type",
    )
    return Examined(inbox, inbox.keep(files), checked, inbox.keep(file_columns(spark, base, inbox)))


def run_guarded_ingest(spark: SparkSession, base: str, store_root: str | None = None, load_time=DEFAULT_LOAD_TIME, run_time=None,
                       runs: DataFrame | None = None, batch_id: int | None = None) -> GuardedRun:
    """Run the guarded ingest once over every landed file not yet processed, or over the files in ``runs``.

    ``runs`` (file_id, run_number) stands for several ingests, one after another by their numbers:
    a later run's record wins over an earlier run's, and each run that adds columns gets a contract
    version. They share one pass over the files and one write of each table. With a
    ``batch_id``, a repeated call doesn't load its rows into the account table again.
    """
    root = store_root or new_run_root(spark, "guarded")
    started = time.monotonic()
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    manifest_table = AppendTable(spark, root, "file_manifest", ["file_id"])
    examined = examine(spark, base, pending_files(spark, base, manifest_table) if runs is None else runs)
    inbox, files, checked = examined.inbox, examined.files, examined.checked

    accounts = SnapshotTable(spark, root, "user_accounts")
    accepted, columns, order = checked.where("accepted"), examined.columns, LOAD_ORDER
    if runs is not None:
        numbered = lambda df: join_small(df, runs, "file_id", rows_bound=inbox.file_count)
        files, accepted, columns, order = numbered(files), numbered(accepted), numbered(columns), ["run_number", *LOAD_ORDER]
    if accepted.limit(1).count():
        current = accounts.read(read_table(spark, base, "user_accounts"))
        accounts.commit(upsert_accounts(current, accepted, load_time, order), batch_id)
    table = accounts.read(read_table(spark, base, "user_accounts"))
    seconds = time.monotonic() - started
    stamp = F.lit(run_time).cast("timestamp")
    # Files are loaded together; each accounts for the run's time by its share of the bytes.
    total_bytes = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
    duration = F.coalesce(F.try_divide(F.col("size_bytes") * float(seconds), F.lit(total_bytes)), F.lit(0.0))

    dead_files = files.where(F.col("outcome") == "quarantined").select(
        "file_id", F.lit(None).cast("int").alias("line_no"), F.col("path").alias("original_file"),
        F.col("size_bytes").alias("file_size"), F.col("failed_stage").alias("error_stage"), "error_type",
        F.concat(F.lit("file failed at "), F.col("failed_stage"), F.lit(": "), F.col("error_type")).alias("error_message"),
        F.lit(0).alias("retry_count"), F.lit(None).cast("string").alias("raw_line"), stamp.alias("quarantined_at"),
    )
    info = files.select("file_id", "path", "size_bytes")
    dead_rows = _with_text(checked.where(~F.col("accepted")), inbox).join(info, "file_id").select(
        "file_id", F.col("line_no").cast("int"), F.col("path").alias("original_file"), F.col("size_bytes").alias("file_size"),
        F.lit("load").alias("error_stage"), F.col("reason").alias("error_type"),
        F.concat(F.lit("row rejected: "), F.col("reason")).alias("error_message"),
        F.lit(0).alias("retry_count"), "raw_line", stamp.alias("quarantined_at"),
    )
    dead = AppendTable(spark, root, "dead_letters", ["file_id", "line_no"])
    new_dead = dead.append(dead_files.unionByName(dead_rows).select(*DEAD_LETTER_COLUMNS))

    manifest_rows = files.where(F.col("outcome") == "archived").select(
        "file_id", stamp.alias("processed_at"), F.col("rows_loaded").alias("rows_processed"),
        duration.alias("execution_time"), F.lit(PIPELINE_VERSION).alias("pipeline_version"),
    )
    new_manifest = manifest_table.append(manifest_rows)

    ok = F.col("outcome") == "archived"
    run_records = files.select(
        F.xxhash64(F.lit(PIPELINE_NAME), "file_id").alias("run_id"), F.lit(PIPELINE_NAME).alias("pipeline"),
        F.concat(F.lit(PIPELINE_NAME + "_"), F.col("file_id").cast("string")).alias("pipeline_id"),
        stamp.alias("start_time"), (stamp + F.make_interval(secs=duration)).alias("end_time"),
        F.when(ok, "success").otherwise("failed").alias("status"),
        F.coalesce(F.col("failed_stage"), F.lit("completed")).alias("stage"), F.lit("batch").alias("processing_mode"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).alias("rows_processed"), duration.alias("duration_seconds"),
        F.try_divide(F.col("rows_loaded"), duration).alias("throughput"),
        F.lit(None).cast("double").alias("data_quality_score"),
        F.when(ok, 0).otherwise(1).cast("int").alias("error_count"), F.to_date(stamp).alias("run_date"),
    ).select(*RUN_COLUMNS)
    run_table = AppendTable(spark, root, "runs", ["run_id"], ["run_date"])
    new_runs = run_table.append(run_records)
    alert_table = AppendTable(spark, root, "alerts", ["run_id", "alert_type"])
    new_alerts = alert_table.append(alerts_for(new_runs))
    # Files that add columns to the users contract register the next version
    # (after the account table is widened and committed).
    if runs is None:
        schema_versions(spark, base, store_root=root, columns=columns)
    else:
        register_runs(spark, base, root, columns.withColumnRenamed("run_number", "seq"))
    return GuardedRun(files, accepted, new_dead, new_manifest, table, new_runs, new_alerts, root)


def inventory_headers(inbox: Inbox) -> DataFrame:
    """Per file: inventory verdict and the column names its records carry."""
    inv = inbox.inventory.select("file_id", "verdict")
    csv_names = inbox.csv_files.select("file_id", F.col("header").alias("csv_names"))
    json_names = inbox.json_user_records.groupBy("file_id").agg(F.first("header").alias("json_names"))
    return inv.join(csv_names, "file_id", "left").join(json_names, "file_id", "left").select(
        "file_id", "verdict", F.coalesce("csv_names", "json_names").alias("names")
    )


def guarded_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Outcome per pending file: archived, or quarantined at its first failing stage."""
    return run_guarded_ingest(spark, base).files.select(
        "file_id", "outcome", "failed_stage", "rows_read", "rows_loaded", "rows_rejected"
    )


def dead_letter_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter entries of one guarded ingest: failed files and rejected rows."""
    return run_guarded_ingest(spark, base).dead_letters.select(*DEAD_LETTER_COLUMNS)


def dead_letter_report(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter entries counted by stage and error type."""
    d = run_guarded_ingest(spark, base).dead_letters
    whole = F.col("line_no").isNull()
    return d.groupBy("error_stage", "error_type").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("file_id").alias("files"),
        F.count_if(~whole).alias("rows"),
        F.coalesce(F.sum(F.when(whole, F.col("file_size"))), F.lit(0)).cast("long").alias("total_bytes"),
    )


def processed_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Manifest rows appended for the files one guarded ingest archived."""
    return run_guarded_ingest(spark, base).manifest.select(*MANIFEST_COLUMNS)


def batch_directory_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row of a guarded ingest over the whole inbox."""
    files = run_guarded_ingest(spark, base).files
    a = files.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(F.col("outcome") == "archived").alias("successful_files"),
        F.count_if(F.col("outcome") == "quarantined").alias("failed_files"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("total_rows_loaded"),
    )
    return a.select(
        "total_files", "successful_files", "failed_files",
        F.when(F.col("total_files") > 0, round_half_up(F.lit(100.0) * F.col("successful_files") / F.col("total_files"), 2)).alias("success_rate"),
        "total_rows_loaded", ((F.col("failed_files") == 0) & (F.col("total_files") > 0)).alias("success"),
    )
