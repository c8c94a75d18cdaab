"""Quality of any landed dataset, by its table's stored rules and by rules the caller adds.

A file belongs to the first table whose columns its header has. Columns are named
``table.column`` here, so one pass over the cells of all files tests every rule on the
columns of its own table only. Checks of whole files (nulls, repeated records,
types, repeated keys, outliers) take the files of the rule's tables.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import null_if_token
from quarry.operators.profile import value_stats
from quarry.operators.rules import (
    AS_OF, FILE_RULE_TYPES, KNOWN_RULE_TYPES, RESULT_COLUMNS, column_types, duplicate_rows, outliers, quality_rules,
    quality_scores, row_rule_results, worst_null_column,
)
from quarry.operators.util import pct
from quarry.sources.inbox import Inbox
from quarry.sources.store import AppendTable, new_run_root
from quarry.sources.tables import join_small, literal_rows

# Tables in the order in which they are tried, with the columns that tell them.
TABLES = {"transactions": ["transaction_id"], "products": ["product_id"], "users": ["user_id", "age"]}
# Stored rules that apply to every table.
COMMON_RULES = ["null_check", "duplicate_check", "data_type_check"]
CALLER_RULES = [
    {"table_name": "transactions", "rule_name": "large_amount", "column_name": "amount", "rule_type": "value_range", "max_value": 1000.0, "severity": "warning"},
    {"table_name": "products", "rule_name": "product_name_filled", "column_name": "name", "rule_type": "completeness", "max_percentage": 95.0, "severity": "info"},
]
RULE_SCHEMA = ("rule_id long, table_name string, rule_name string, column_name string, rule_type string, severity string, min_value double, "
               "max_value double, min_inclusive boolean, max_percentage double, pattern string, allowed_values array<string>")
DEFAULT_PERCENTAGE = {"null_percentage": 10.0, "duplicate_percentage": 5.0}


def rules_by_table(stored: DataFrame, added: list[dict], tables: dict[str, list[str]]) -> DataFrame:
    """Enabled stored rules and the caller's, one row per rule and table it applies to.

    The caller's rules get negative ids, which follow from what they say. An unknown type is an error.
    """
    names = [c.strip().split()[0] for c in RULE_SCHEMA.split(",")]
    own = [tuple({**rule, "rule_id": -1 - crc32(repr(sorted(rule.items())).encode())}.get(c) for c in names) for rule in added]
    common = F.col("rule_name").isin(COMMON_RULES)
    applies = F.when(common, F.array(*map(F.lit, tables))).otherwise(F.array("table_name"))
    known = stored.where("enabled").select(*[F.explode(applies).alias(c) if c == "table_name" else c for c in names])
    rules = known.unionByName(literal_rows(stored.sparkSession, own, RULE_SCHEMA)).where(F.col("table_name").isin(*tables))
    rules = rules.dropDuplicates(["rule_id", "table_name"])
    unknown = sorted(str(r.rule_type) for r in rules.select("rule_type").distinct().collect() if r.rule_type not in KNOWN_RULE_TYPES)
    if unknown:
        raise ValueError(f"unknown rule types: {unknown}")
    return rules


def _qualified(table: str, column: str | Column) -> Column:
    return F.concat(F.col(table), F.lit("."), F.col(column) if isinstance(column, str) else column)


class Datasets:
    """The readable CSV files that have records and belong to a table, with their records and cells."""

    def __init__(self, inbox: Inbox, tables: dict[str, list[str]] = TABLES):
        name = F.coalesce(*[
            F.when(F.forall(F.array(*map(F.lit, columns)), lambda c: F.array_contains("header", c)), table) for table, columns in tables.items()
        ])
        files = inbox.csv_files.select("file_id", name.alias("table_name")).where("table_name IS NOT NULL")
        values = F.transform("header", lambda _, k: null_if_token(F.try_element_at(F.col("fields"), k + 1)))
        # Users' files write their sign-up date under one of two names; rules know one.
        alias = lambda c: F.when((F.col("table_name") == "users") & (c == "signup_date") & ~F.array_contains("header", "sign_up_date"), "sign_up_date").otherwise(c)
        records = join_small(inbox.csv_records, files, "file_id", rows_bound=inbox.file_count)
        self.records = inbox.keep(records.select(
            "file_id", "table_name", "line_no", "header", F.transform("header", alias).alias("names"), values.alias("values")))
        self.files = inbox.keep(self.records.groupBy("file_id", "table_name", "header", "names").agg(F.count(F.lit(1)).alias("rows")))
        cell = F.posexplode(F.arrays_zip("header", "names", "values"))
        self.cells = self.records.select("file_id", "table_name", "line_no", cell.alias("position", "cell")).select(
            "file_id", "table_name", "line_no", "position", F.col("cell.header").alias("column_name"),
            _qualified("table_name", F.col("cell.names")).alias("match_name"), F.col("cell.values").alias("value"))
        # Names join the few statistics, not every text that is counted for them.
        stats = join_small(value_stats(self.cells, ["file_id", "position"]), self.files.select("file_id", "table_name", "header"), "file_id", rows_bound=inbox.file_count)
        self.stats = inbox.keep(stats.withColumn("column_name", F.get("header", F.col("position"))).drop("header"))


def assess(data: Datasets, rules: DataFrame, as_of=AS_OF) -> DataFrame:
    """One result per file and rule of its table; rules on a column that the file lacks give none.

    The exception are limits on a column's nulls, which a file without the column fails.
    """
    qualified = rules.withColumn("column_name", F.when(F.col("column_name") == "*", "*").otherwise(_qualified("table_name", "column_name")))
    parts = [row_rule_results(data.cells, qualified, as_of)]
    none = F.array().cast("array<string>")

    on_nulls = rules.where((F.col("rule_type") == "null_percentage") & (F.col("column_name") != "*"))
    lacking = data.files.join(on_nulls, "table_name").where(~F.array_contains("names", F.col("column_name")))
    parts.append(lacking.select(
        "file_id", "rule_id", "rule_name", "column_name", "rule_type", F.lit(False).alias("passed"), F.lit("error").alias("severity"),
        F.col("rows").alias("failed_count"), F.col("rows").alias("total_count"), F.lit(100.0).alias("failed_percentage"),
        none.alias("sample_failed_values")))

    # The rule table is configuration: each check of whole files is planned on its own.
    whole: dict[int, tuple[dict, list[str]]] = {}
    for r in rules.where(F.col("rule_type").isin(*FILE_RULE_TYPES, "outliers") | ((F.col("rule_type") == "null_percentage") & (F.col("column_name") == "*"))).collect():
        whole.setdefault(r.rule_id, (r.asDict(), []))[1].append(r.table_name)
    for rule, tables in whole.values():
        of = lambda frame: frame.where(F.col("table_name").isin(tables))
        kind, limit = rule["rule_type"], rule["max_percentage"]
        limit = DEFAULT_PERCENTAGE.get(kind) if limit is None else limit
        if kind == "null_percentage":
            found = worst_null_column(of(data.stats), limit)
        elif kind == "duplicate_percentage":
            found = duplicate_rows(of(data.records), limit)
        elif kind == "data_type":
            found = column_types(of(data.stats)).withColumnRenamed("failed_columns", "sample_failed_values").drop("severity")
        else:
            cells = of(data.cells).where(F.col("match_name") == _qualified("table_name", F.lit(rule["column_name"])))
            if kind == "unique":
                per_value = cells.where("value IS NOT NULL").groupBy("file_id", "value").agg(F.count(F.lit(1)).alias("n"))
                failed = per_value.groupBy("file_id").agg((F.sum("n") - F.count(F.lit(1))).alias("failed_count"))
            else:
                failed = outliers(cells).groupBy("file_id").agg(F.count(F.lit(1)).alias("failed_count"))
            having = of(data.files).where(F.array_contains("names", F.lit(rule["column_name"])))
            found = having.join(failed, "file_id", "left").select("file_id", F.coalesce("failed_count", F.lit(0)).alias("failed_count"), F.col("rows").alias("total_count"))
            found = found.withColumn("passed", F.col("failed_count") == 0)
        if "sample_failed_values" not in found.columns:
            found = found.withColumn("sample_failed_values", none)
        parts.append(found.select(
            "file_id", *[F.lit(rule[c]).alias(c) for c in ("rule_id", "rule_name", "column_name", "rule_type")], "passed",
            F.lit(rule["severity"]).alias("severity"), "failed_count", "total_count",
            pct(F.col("failed_count"), F.col("total_count")).alias("failed_percentage"), "sample_failed_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*RESULT_COLUMNS)


def dataset_assessment(spark: SparkSession, base: str, added: list[dict] = CALLER_RULES, tables: dict[str, list[str]] = TABLES,
                       store_root: str | None = None) -> DataFrame:
    """Per file of a known table: rules run and failed, and its score with and without the caller's rules.

    ``added`` lists rules as dicts with the columns of the rule table; ``tables`` maps each table to
    the columns that tell its files. The results per file and rule are stored as ``validation_results``.
    """
    data = Datasets(Inbox.load(spark, base), tables)
    results = AppendTable(spark, store_root or new_run_root(spark, "assessment"), "validation_results", ["file_id", "rule_id"])
    rules = rules_by_table(quality_rules(spark, base), added, tables)
    results.append(assess(data, rules))
    # A file's results from earlier calls with other rules don't count.
    asked = rules.select("rule_id").distinct()
    found = results.read().join(asked, "rule_id", "left_semi")
    stored = quality_scores(found.where("rule_id >= 0")).select("file_id", F.col("quality_score").alias("stored_score"))
    scores = data.files.join(quality_scores(found), "file_id", "left").join(stored, "file_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    score = lambda c: F.coalesce(c, F.lit(100.0)).alias(c)
    return scores.select("file_id", "table_name", F.col("rows").alias("total_rows"), count("rules_run"), count("rules_failed"),
                         score("stored_score"), score("quality_score"))
