"""The SQL console: read-only queries over the registered tables, capped and logged.

``spark.sql`` runs commands eagerly, so statements are gated before they run:
Spark's own parser reads the text, and no step of the parsed query, its common
table expressions or its subqueries may write or change the session.
Parameters are bound by Spark (``:name`` markers), never pasted into the text.
Each run appends one entry to the console's query log.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
import warnings

from py4j.java_gateway import is_instance_of
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.store import AppendTable, new_run_root
from quarry.sources.tables import literal_rows, register_tables

MAX_ROWS = 10_000

# What Spark's parser makes of statements that write, or change schemas or the session.
ACTING_CLASSES = [
    "org.apache.spark.sql.catalyst.plans.logical.Command",
    "org.apache.spark.sql.catalyst.plans.logical.ParsedStatement",
]
# Steps of other classes that run a text as a statement, or a program.
ACTING_STEPS = ["UnresolvedExecuteImmediate", "ExecuteImmediateQuery", "ScriptTransformation"]

# A query over the landing zone that the console's overview runs.
DEFAULT_SQL = """
SELECT f.source_system, COUNT(*) AS files, SUM(f.size_bytes) AS bytes,
       COUNT(m.file_id) AS processed_files
FROM inbox_files f LEFT JOIN (SELECT DISTINCT file_id FROM file_manifest) m ON f.file_id = m.file_id
GROUP BY f.source_system
ORDER BY files DESC
"""


class ReadOnlyViolation(ValueError):
    """Raised for console text that could write or change the session."""


def check_read_only(spark: SparkSession, sql: str) -> None:
    """Raise ``ReadOnlyViolation`` unless Spark parses the text as one query that only reads."""
    try:
        steps = [spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)]
    except ParseException as error:
        raise ReadOnlyViolation(f"not one valid query: {error}") from error
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind in ACTING_STEPS or any(is_instance_of(spark.sparkContext._gateway, step, c) for c in ACTING_CLASSES):
            raise ReadOnlyViolation(f"only queries that read are allowed, not {kind}")
        for inner in (step.children(), step.innerChildren()):
            steps += [inner.apply(i) for i in range(inner.size())]


def log_query(spark: SparkSession, root: str, sql: str, started: _dt.datetime, seconds: float, rows: int, columns: int,
              error: str | None = None, query_id: int | None = None) -> None:
    """Append one run to the console's query log."""
    entry = literal_rows(
        spark, [(query_id or uuid.uuid4().int >> 65, sql, started, seconds, rows, columns, False, error)],
        "query_id long, sql_query string, executed_at timestamp, execution_time_seconds double, "
        "row_count long, column_count int, cached boolean, error_message string",
    )
    AppendTable(spark, root, "query_log", ["query_id"]).append(entry)


def run_sql(spark: SparkSession, base: str, sql: str = DEFAULT_SQL, args: dict | None = None,
            max_rows: int = MAX_ROWS, store_root: str | None = None) -> DataFrame:
    """Run read-only SQL over the landing zone's tables; at most ``max_rows`` rows; logged.

    A warning says when the result had more rows.

    The result is written once to the run folder, so the logged row count and
    the returned rows come from the same execution.
    """
    root = store_root or new_run_root(spark, "console")
    started = _dt.datetime.now(_dt.timezone.utc)
    t0 = time.monotonic()
    query_id = uuid.uuid4().int >> 65
    error = None
    result = None
    try:
        check_read_only(spark, sql)
        register_tables(spark, base)
        df = spark.sql(sql, args=args).limit(max_rows + 1)
        path = f"{root}/results/{query_id}"
        df.write.parquet(path)
        result = spark.read.parquet(path)
        rows, cols = result.count(), len(result.columns)
        if rows > max_rows:
            warnings.warn(f"the result was cut at {max_rows} rows", stacklevel=2)
            result, rows = result.limit(max_rows), max_rows
    except Exception as exc:
        error, rows, cols = f"{type(exc).__name__}: {exc}", 0, 0
    log_query(spark, root, sql, started, time.monotonic() - t0, rows, cols, error, query_id)
    if error is not None:
        raise ReadOnlyViolation(error) if error.startswith("ReadOnlyViolation") else RuntimeError(error)
    return result
