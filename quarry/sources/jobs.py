"""Jobs over the landed files: inventory, scans, the wide user table, preflight and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_csv
from quarry.operators.ranking import first_k
from quarry.sources.inbox import Inbox
from quarry.sources.store import AppendTable, new_run_root
from quarry.sources.tables import join_small, read_table

MAX_MB = 100
MAX_ROWS = 1_000_000
MAX_PENDING = 100
PREFLIGHT_LINES = 5


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """The reader chosen for every landed file and whether it can be read."""
    return Inbox.load(spark, base).file_inventory()


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every readable CSV record parsed by its file's header into one text value per column."""
    return Inbox.load(spark, base).csv_scan()


def json_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every readable JSON record, in either layout, as one typed text value per key."""
    return Inbox.load(spark, base).json_scan()


def ingest_outcomes(inbox: Inbox) -> DataFrame:
    """One outcome per CSV file that looks like a user export: ok when it was read, failed otherwise.

    A file is a candidate when its suffix is csv and its first line names both
    user_id and age; candidates that fail the inventory are failed, the rest ok.
    """
    first = inbox.lines.where((F.col("format") == "csv") & (F.col("line_no") == 1)).select(
        "file_id", F.col("fields").alias("names"))
    cand = first.where(F.array_contains("names", "user_id") & F.array_contains("names", "age")).select("file_id")
    inv = inbox.csv_inventory.select("file_id", "verdict")
    return cand.join(inv, "file_id").select(
        "file_id", F.when(F.col("verdict") == "ok", "ok").otherwise("failed").alias("outcome"),
        F.when(F.col("verdict") != "ok", F.col("verdict")).alias("reason"),
    )


def multi_file_ingest(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """All user CSV files as one wide text table, columns matched by header name.

    Each candidate file succeeds or fails on its own; the outcomes are appended
    to the ``ingest_outcomes`` table, and a folder with no user file at all is
    an error.
    """
    inbox = Inbox.load(spark, base)
    outcomes = AppendTable(spark, store_root or new_run_root(spark, "multi-ingest"), "ingest_outcomes", ["file_id"])
    stored = outcomes.append(ingest_outcomes(inbox))
    if stored.where(F.col("outcome") == "ok").limit(1).count() == 0:
        raise FileNotFoundError(f"no readable user CSV file under {base}")
    return inbox.multi_file_ingest()


def preflight(inbox: Inbox, max_mb: int = MAX_MB, max_rows: int = MAX_ROWS) -> DataFrame:
    """Per landed file: fatal issues, warnings and the estimated row count.

    CSV checks apply to any case of the ``csv`` suffix; only the first five data
    lines are inspected for malformed rows, via a per-file limit that Spark
    applies before the shuffle.
    """
    files = inbox.dispatch.select("file_id", "size_bytes", F.lower("suffix").alias("lsuffix"))
    ln = inbox.lines.where(F.col("lsuffix") == "csv")
    stats = ln.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("blank")).alias("nonblank"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
        F.max(F.when(F.col("line_no") == 1, F.size("fields"))).alias("header_fields"),
    )
    first = first_k(ln.where((F.col("line_no") > 1) & ~F.col("blank")).select("file_id", "line_no", "fields", "quotes"),
                    ["file_id"], [F.col("line_no")], PREFLIGHT_LINES)
    first = join_small(first, stats.select("file_id", "header_fields"), "file_id", rows_bound=inbox.file_count)
    bad = first.groupBy("file_id").agg(
        F.max((F.size("fields") > F.col("header_fields")) | (F.col("quotes") % 2 == 1)).alias("malformed")
    )
    df = files.join(stats, "file_id", "left").join(bad, "file_id", "left")
    is_csv = F.col("lsuffix") == "csv"
    empty = is_csv & (F.coalesce(F.col("nonblank"), F.lit(0)) == 0)
    names = F.transform(split_csv(F.coalesce(F.col("header_line"), F.lit(""))), lambda x: F.regexp_replace(x, "_", ""))
    est = F.when(is_csv, F.coalesce(F.col("n_lines"), F.lit(0)) - 1).cast("long")
    issues = F.array_compact(F.array(
        F.when(F.col("size_bytes") > F.lit(max_mb * 1_048_576), F.lit("too_large")),
        F.when(empty, F.lit("empty")),
        F.when(is_csv & ~empty & F.coalesce(F.col("malformed"), F.lit(False)), F.lit("malformed")),
    ))
    checked = is_csv & ~empty
    warnings = F.array_compact(F.array(
        F.when(checked & ~F.array_contains(names, "userid"), F.lit("missing_user_id")),
        F.when(checked & ~F.array_contains(names, "age"), F.lit("missing_age")),
        F.when(checked & (est > max_rows), F.lit("too_many_rows")),
    ))
    return df.select(
        "file_id", (F.size(issues) == 0).alias("is_valid"), issues.alias("issues"), warnings.alias("warnings"),
        est.alias("estimated_rows"),
    )


def file_preflight(spark: SparkSession, base: str, max_mb: int = MAX_MB, max_rows: int = MAX_ROWS) -> DataFrame:
    """Per landed file: size, emptiness and malformed-row checks, missing recommended columns and long files."""
    return preflight(Inbox.load(spark, base), max_mb, max_rows)


def input_backlog(spark: SparkSession, base: str, max_pending: int = MAX_PENDING,
                  manifest: DataFrame | None = None) -> DataFrame:
    """Landed CSV and JSON files no run has processed yet, with a warning when many are waiting."""
    inbox = Inbox.load(spark, base)
    done = manifest if manifest is not None else read_table(spark, base, "file_manifest")
    pending = inbox.dispatch.where(F.col("format").isNotNull()).join(done.select("file_id"), "file_id", "left_anti")
    return pending.agg(
        F.count(F.lit(1)).alias("pending_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("pending_bytes"),
        F.min("landed_at").alias("oldest_landed_at"),
    ).withColumn("warning", F.col("pending_files") > max_pending)
