"""Console query-log analytics: classification, lint findings, complexity, fingerprints, workload.

The console records every SQL text it ran. These operators read that log as a
table and derive everything with JVM regular expressions over a whitespace-
collapsed copy of each text, so they scale with the log and need no SQL parser.
Keywords match case-insensitively and as whole words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import collapse_ws
from quarry.sources.tables import read_table

# Lint findings: (name, severity, pattern on the collapsed text). The two
# "without where" findings also require that no WHERE follows the statement head.
LINT_PATTERNS = [
    ("drop_table", "high", r"(?i)\bDROP TABLE\b"),
    ("alter_table", "high", r"(?i)\bALTER TABLE\b"),
    ("create_table", "high", r"(?i)\bCREATE TABLE\b"),
    ("truncate", "high", r"(?i)\bTRUNCATE\b"),
    ("select_star", "medium", r"(?i)\bSELECT \* ?FROM\b"),
    ("wildcard_like", "medium", r"(?i)\bLIKE ?'%[^']*%'"),
    ("not_in", "medium", r"(?i)\bNOT IN ?\("),
]
# The last such statement of a text: one without WHERE after it is the last or is followed by one.
DELETE_HEAD = r"(?i)^.*\bDELETE FROM [A-Za-z_][A-Za-z0-9_.]*(.*)$"
UPDATE_HEAD = r"(?i)^.*\bUPDATE [A-Za-z_][A-Za-z0-9_.]* SET\b(.*)$"
WHERE_WORD = r"(?i)\bWHERE\b"
OR_WORD = r"(?i)\bOR\b"
OR_CHAIN_MIN = 3

# Complexity features and their weights; each present feature counts once.
COMPLEXITY_FEATURES = [
    ("join", 2, r"(?i)\bJOIN\b"),
    ("subquery", 3, r"(?i)\( ?SELECT\b"),
    ("group_by", 1, r"(?i)\bGROUP BY\b"),
    ("order_by", 1, r"(?i)\bORDER BY\b"),
    ("having", 2, r"(?i)\bHAVING\b"),
    ("window", 3, r"(?i)(\bOVER ?\(|\bWINDOW\b)"),
    ("with", 2, r"(?i)\bWITH\b"),
    ("union", 2, r"(?i)\bUNION\b"),
]
SIMPLE_MAX, MODERATE_MAX = 2, 5
TABLE_REF = r"(?i)\b(FROM|JOIN) [A-Za-z0-9_]+"

# Leading keyword to query type.
TYPE_KEYWORDS = [
    ("select", ["SELECT", "WITH"]),
    ("insert", ["INSERT"]),
    ("update", ["UPDATE"]),
    ("delete", ["DELETE"]),
    ("ddl", ["CREATE", "ALTER", "DROP", "TRUNCATE"]),
]


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "query_log")


def collapsed(sql):
    """The query text with white space runs collapsed to one space and trimmed."""
    return collapse_ws(sql)


def query_type_of(sql) -> F.Column:
    """select, insert, update, delete, ddl or unknown by the first word after leading comments."""
    body = F.regexp_replace(sql, r"^(\s*--[^\n]*(\n|$))+", "")
    word = F.upper(F.regexp_extract(collapse_ws(body), r"^([A-Za-z]+)", 1))
    out = F.lit("unknown")
    for name, words in reversed(TYPE_KEYWORDS):
        out = F.when(word.isin(words), F.lit(name)).otherwise(out)
    return out


def query_classify(spark: SparkSession, base: str) -> DataFrame:
    """The type of every logged query by its leading keyword."""
    return _log(spark, base).select("query_id", query_type_of(F.col("sql_query")).alias("query_type"))


def lint_findings(log: DataFrame) -> DataFrame:
    """One row per query and lint finding that applies."""
    t = collapsed(F.col("sql_query"))
    found = [F.when(t.rlike(p), F.struct(F.lit(n).alias("finding"), F.lit(s).alias("severity"))) for n, s, p in LINT_PATTERNS]
    def no_where(head):
        return t.rlike(head) & ~F.regexp_extract(t, head, 1).rlike(WHERE_WORD)

    found += [
        F.when(no_where(DELETE_HEAD), F.struct(F.lit("delete_without_where").alias("finding"), F.lit("high").alias("severity"))),
        F.when(no_where(UPDATE_HEAD), F.struct(F.lit("update_without_where").alias("finding"), F.lit("high").alias("severity"))),
        F.when(F.regexp_count(t, F.lit(OR_WORD)) >= OR_CHAIN_MIN,
               F.struct(F.lit("or_chain").alias("finding"), F.lit("medium").alias("severity"))),
    ]
    return log.select("query_id", F.inline(F.array_compact(F.array(*found))))


def query_lint(spark: SparkSession, base: str) -> DataFrame:
    """Dangerous statements and performance anti-patterns, one row per query and finding."""
    return lint_findings(_log(spark, base))


def complexity_of(log: DataFrame) -> DataFrame:
    """Weighted feature score, complexity class, table references and length of each query."""
    t = collapsed(F.col("sql_query"))
    score = sum(F.when(t.rlike(p), F.lit(w)).otherwise(F.lit(0)) for _, w, p in COMPLEXITY_FEATURES)
    return log.select(
        "query_id", "sql_query", score.cast("int").alias("score"),
        F.regexp_count(t, F.lit(TABLE_REF)).cast("int").alias("table_count"),
        F.length("sql_query").cast("int").alias("query_length"),
    ).withColumn(
        "complexity",
        F.when(F.col("score") <= SIMPLE_MAX, "simple").when(F.col("score") <= MODERATE_MAX, "moderate").otherwise("complex"),
    )


def query_complexity(spark: SparkSession, base: str) -> DataFrame:
    """Complexity score and class, table count and length of every logged query."""
    return complexity_of(_log(spark, base)).select("query_id", "score", "complexity", "table_count", "query_length")


def query_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Optimisation suggestions per query from its type, lint findings and complexity."""
    log = _log(spark, base)
    medium = lint_findings(log).where(F.col("severity") == "medium").select("query_id").distinct().withColumn("_warn", F.lit(True))
    c = complexity_of(log).withColumn("query_type", query_type_of(F.col("sql_query")))
    c = c.join(medium, "query_id", "left")
    t = collapsed(F.col("sql_query"))
    is_select = F.col("query_type") == "select"
    tips = F.array_compact(F.array(
        F.when(is_select & t.rlike(r"(?i)\bSELECT \*"), F.lit("specify_columns")),
        F.when(is_select & (F.col("table_count") > 3), F.lit("check_joins")),
        F.when(is_select & t.rlike(r"(?i)\bORDER BY\b") & ~t.rlike(r"(?i)\bLIMIT\b"), F.lit("add_limit")),
        F.when(F.col("complexity") == "complex", F.lit("split_query")),
        F.when(F.col("_warn"), F.lit("review_warnings")),
    ))
    return c.select("query_id", F.explode(tips).alias("suggestion"))


def fingerprint_of(sql) -> F.Column:
    """MD5 of the trimmed, lower-cased, whitespace-collapsed text."""
    return F.md5(F.lower(collapse_ws(sql)))


def query_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Logged queries grouped by normalised-text fingerprint, with their executions and costs."""
    log = _log(spark, base)
    return log.groupBy(fingerprint_of(F.col("sql_query")).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("sql_query").alias("distinct_texts"),
        F.min("executed_at").alias("first_executed_at"),
        F.max("executed_at").alias("last_executed_at"),
        F.sum("execution_time_seconds").alias("total_seconds"),
        F.count_if(F.col("error_message").isNotNull()).alias("failures"),
        F.count_if(F.col("cached")).alias("cached_hits"),
    )


def query_workload_stats(spark: SparkSession, base: str) -> DataFrame:
    """Counts and success percent, and time and row figures over successes, per type and for all."""
    log = _log(spark, base).withColumn("query_type", query_type_of(F.col("sql_query")))
    ok = F.col("error_message").isNull()
    agg = log.rollup("query_type").agg(
        F.grouping("query_type").alias("_g"),
        F.count(F.lit(1)).alias("total_queries"),
        F.count_if(ok).alias("successful"),
        F.avg(F.when(ok, F.col("execution_time_seconds"))).alias("avg_seconds"),
        F.min(F.when(ok, F.col("execution_time_seconds"))).alias("min_seconds"),
        F.max(F.when(ok, F.col("execution_time_seconds"))).alias("max_seconds"),
        F.sum(F.when(ok, F.col("row_count"))).alias("total_rows"),
        F.avg(F.when(ok, F.col("row_count"))).alias("avg_rows"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("query_type")).alias("query_type"),
        "total_queries", "successful",
        (F.lit(100.0) * F.col("successful") / F.col("total_queries")).alias("success_rate"),
        "avg_seconds", "min_seconds", "max_seconds", F.col("total_rows").cast("long"), "avg_rows",
    )


def query_history(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """The latest logged queries, newest first (ties by higher id); ``limit`` 0 means all."""
    log = _log(spark, base).select(
        "query_id", "executed_at", "sql_query", "execution_time_seconds", "row_count", "cached", "error_message"
    )
    ordered = log.orderBy(F.desc("executed_at"), F.desc("query_id"))
    return ordered.limit(limit) if limit else ordered
