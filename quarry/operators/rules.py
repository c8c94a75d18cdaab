"""Declarative quality rules evaluated per landed file, and the scores built on them.

Rules are rows of ``quality_rules``. Row-level rules (regex, value range,
accepted values, not-future dates, completeness, per-column nulls) are checked
in one pass: the long cell table is joined to the broadcast rule table on the
column name and each cell is tested by its rule's type, then counts are
aggregated per (file, rule). The first five failing values per (file, rule)
come from a per-group limit that Spark applies before the shuffle. File-level
rules (worst null column, duplicate records, column types, uniqueness) are
aggregations of their own. No rule runs Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.clean import parse_date
from quarry.functions.text import DECIMAL_RE, strip_ws
from quarry.operators.profile import column_stats
from quarry.operators.quantiles import quantiles
from quarry.operators.ranking import first_k_values
from quarry.operators.util import pct, round_half_up, side_by_side
from quarry.sources.inbox import Inbox
from quarry.sources.tables import join_small, literal_rows, read_table

AS_OF = _dt.date(2024, 3, 31)
SAMPLE_SIZE = 5

# Severity weights of the quality score.
SEVERITY_WEIGHTS = {"info": 0.1, "warning": 0.3, "error": 0.7, "critical": 1.0}

# Values a completeness rule treats as missing after trimming, in any case.
PLACEHOLDERS = ["N/A", "NULL"]

# Expected inferred types by lower-cased column name.
TYPE_EXPECTATIONS = {
    "id": ["integer", "float", "string"],
    "user_id": ["integer", "float", "string"],
    "age": ["integer", "float"],
    "date": ["date", "datetime"],
    "created_at": ["date", "datetime"],
    "updated_at": ["date", "datetime"],
}

ROW_RULE_TYPES = ["regex", "value_range", "accepted_values", "not_future", "completeness", "null_percentage"]
FILE_RULE_TYPES = ["duplicate_percentage", "data_type", "unique"]
KNOWN_RULE_TYPES = ROW_RULE_TYPES + FILE_RULE_TYPES + ["outliers"]

RESULT_COLUMNS = [
    "file_id", "rule_id", "rule_name", "column_name", "rule_type", "passed", "severity",
    "failed_count", "total_count", "failed_percentage", "sample_failed_values",
]

def _empty_samples() -> F.Column:
    return F.array().cast("array<string>")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """The declarative rule table."""
    return read_table(spark, base, "quality_rules")


RULE_PARAMETERS = ["min_value", "max_value", "min_inclusive", "max_percentage", "pattern", "allowed_values"]


def _failing(rule_type, value, as_of, params: dict | None = None) -> F.Column:
    """Whether a cell fails its rule; nulls pass every rule but completeness and null checks.

    Rule parameters come from the rule table's columns, or from ``params``
    (name to ``Column``) when a rule is bound as literals.
    """
    p = {k: F.col(k) for k in RULE_PARAMETERS}
    p.update(params or {})
    v = F.col(value)
    t = strip_ws(v)
    num = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    below = F.when(F.coalesce(p["min_inclusive"], F.lit(True)), num < p["min_value"]).otherwise(
        num <= p["min_value"]
    )
    out_of_range = num.isNull() | F.coalesce(below, F.lit(False)) | F.coalesce(num > p["max_value"], F.lit(False))
    anchored = F.concat(F.lit("^(?:"), p["pattern"], F.lit(")$"))
    incomplete = v.isNull() | (t == "") | F.upper(t).isin(PLACEHOLDERS)
    return (
        F.when(rule_type == "regex", v.isNotNull() & ~F.regexp_like(v, anchored))
        .when(rule_type == "value_range", v.isNotNull() & out_of_range)
        .when(rule_type == "accepted_values", v.isNotNull() & ~F.array_contains(p["allowed_values"], v))
        .when(rule_type == "not_future", F.coalesce(parse_date(v) > F.lit(as_of).cast("date"), F.lit(False)))
        .when(rule_type == "completeness", incomplete)
        .when(rule_type == "null_percentage", v.isNull())
        .otherwise(F.lit(False))
    )


def _passed(rule_type, failed, total) -> F.Column:
    share = pct(failed, total)
    return (
        F.when(rule_type == "completeness", pct(total - failed, total) >= F.col("max_percentage"))
        .when(rule_type.isin("null_percentage", "duplicate_percentage"), share <= F.col("max_percentage"))
        .otherwise(failed == 0)
    )


def row_rule_results(cells: DataFrame, rules: DataFrame, as_of=AS_OF) -> DataFrame:
    """Results of the row-level rules for every file that has the rule's column.

    ``cells`` holds (file_id, line_no, match_name, value): one row per record
    and header column, ``match_name`` being the column name rules refer to.
    """
    r = rules.where(F.col("rule_type").isin(ROW_RULE_TYPES) & (F.col("column_name") != "*")).select(
        "rule_id", "rule_name", F.col("column_name").alias("match_name"), "rule_type", "severity",
        "min_value", "max_value", "min_inclusive", "max_percentage", "pattern", "allowed_values",
    )
    tagged = cells.join(F.broadcast(r), "match_name").withColumn(
        "_fail", _failing(F.col("rule_type"), "value", as_of)
    )
    counts = tagged.groupBy("file_id", "rule_id").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if("_fail").alias("failed_count")
    )
    sampled = tagged.where(F.col("_fail") & F.col("value").isNotNull() & F.col("rule_type").isin(
        "regex", "value_range", "accepted_values", "not_future"
    ))
    samples = first_k_values(sampled, ["file_id", "rule_id"], "line_no", "value", SAMPLE_SIZE, "sample_failed_values")
    out = counts.join(F.broadcast(r), "rule_id").join(samples, ["file_id", "rule_id"], "left")
    return out.select(
        "file_id", "rule_id", "rule_name", F.col("match_name").alias("column_name"), "rule_type",
        _passed(F.col("rule_type"), F.col("failed_count"), F.col("total_count")).alias("passed"),
        "severity", "failed_count", "total_count",
        pct(F.col("failed_count"), F.col("total_count")).alias("failed_percentage"),
        F.coalesce(F.col("sample_failed_values"), _empty_samples()).alias("sample_failed_values"),
    )


def missing_column_results(sizes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per-column null rules against files without that column: a 100% failure of severity error."""
    r = rules.where((F.col("rule_type") == "null_percentage") & (F.col("column_name") != "*"))
    parts = []
    for rule in r.select("rule_id", "rule_name", "column_name", "rule_type").collect():
        lacking = sizes.where(~F.array_contains(F.col("header"), rule.column_name))
        parts.append(lacking.select(
            "file_id", F.lit(rule.rule_id).cast("long").alias("rule_id"), F.lit(rule.rule_name).alias("rule_name"),
            F.lit(rule.column_name).alias("column_name"), F.lit(rule.rule_type).alias("rule_type"),
            F.lit(False).alias("passed"), F.lit("error").alias("severity"),
            F.col("rows").cast("long").alias("failed_count"), F.col("rows").cast("long").alias("total_count"),
            F.lit(100.0).alias("failed_percentage"), _empty_samples().alias("sample_failed_values"),
        ))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def worst_null_column(stats: DataFrame, max_percentage: float = 10.0) -> DataFrame:
    """Per file: the first column in header order with the highest null share."""
    s = stats.withColumn("_p", pct(F.col("null_count"), F.col("rows")))
    best = F.max_by(F.struct("_p", "column_name"), F.struct(F.col("_p"), -F.col("position")))
    w = s.groupBy("file_id").agg(best.alias("_w"), F.max("_p").alias("max_null_percentage"))
    passed = F.col("max_null_percentage") <= max_percentage
    return w.select(
        "file_id",
        F.when(F.col("max_null_percentage") > 0, F.col("_w.column_name")).alias("worst_column"),
        "max_null_percentage", passed.alias("passed"),
        F.when(passed, F.lit(0)).otherwise(F.floor("max_null_percentage")).cast("long").alias("failed_count"),
        F.lit(100).cast("long").alias("total_count"),
        F.when(passed, _empty_samples()).otherwise(F.array(F.col("_w.column_name"))).alias("sample_failed_values"),
    )


def duplicate_rows(records: DataFrame, max_percentage: float = 5.0) -> DataFrame:
    """Per file: records equal in every column to an earlier record (nulls equal)."""
    groups = records.groupBy("file_id", "values").agg(F.count(F.lit(1)).alias("_n"))
    per_file = groups.groupBy("file_id").agg(
        F.sum("_n").alias("total_count"), (F.sum("_n") - F.count(F.lit(1))).alias("failed_count")
    )
    share = pct(F.col("failed_count"), F.col("total_count"))
    return per_file.select(
        "file_id", (share <= max_percentage).alias("passed"), F.col("failed_count").cast("long"),
        F.col("total_count").cast("long"), share.alias("failed_percentage"),
    )


def column_types(stats: DataFrame) -> DataFrame:
    """Per file: well-known columns whose inferred type is implausible, in header order."""
    expected = F.create_map(*[x for k, v in TYPE_EXPECTATIONS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    allowed = F.element_at(expected, F.lower(F.col("column_name")))
    bad = allowed.isNotNull() & ~F.array_contains(allowed, F.col("data_type"))
    per_file = stats.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.when(bad, F.struct("position", "column_name")))),
                    lambda x: x["column_name"]).alias("failed_columns"),
        F.count(F.lit(1)).alias("total_count"),
    )
    n = F.size("failed_columns")
    return per_file.select(
        "file_id", "failed_columns", n.cast("long").alias("failed_count"), F.col("total_count").cast("long"),
        pct(n, F.col("total_count")).alias("failed_percentage"), (n == 0).alias("passed"),
        F.lit("error").alias("severity"),
    )


def unique_counts(records: DataFrame, column: str, group: list[str]) -> DataFrame:
    """Non-null values that repeat an earlier one in each group."""
    per_value = records.where(F.col(column).isNotNull()).groupBy(*group, column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*group).agg((F.sum("_n") - F.count(F.lit(1))).cast("long").alias("failed_count"))


class FileRules:
    """Rule evaluation over one inbox's user files (or all CSV files for coded columns)."""

    def __init__(self, spark: SparkSession, base: str, as_of=AS_OF, inbox: Inbox | None = None):
        self.spark = spark
        self.inbox = inbox or Inbox.load(spark, base)
        self.rules = quality_rules(spark, base)
        self.as_of = as_of

    def user_rules(self) -> DataFrame:
        """Enabled rules of the users table; an unknown rule type is an error."""
        r = self.rules.where((F.col("table_name") == "users") & F.col("enabled"))
        unknown = [row.rule_type for row in r.select("rule_type").distinct().collect() if row.rule_type not in KNOWN_RULE_TYPES]
        if unknown:
            raise ValueError(f"unknown rule types: {sorted(unknown)}")
        return r

    def user_cells(self) -> DataFrame:
        """User cells keyed by the name rules use: signup_date stands in for sign_up_date."""
        cells = self.inbox.user_cells
        files = self.inbox.user_files.select("file_id", "header")
        cells = join_small(cells, files, "file_id", rows_bound=self.inbox.file_count)
        alias = F.when((F.col("column_name") == "signup_date") & ~F.array_contains("header", "sign_up_date"),
                       F.lit("sign_up_date")).otherwise(F.col("column_name"))
        return cells.select("file_id", "line_no", "column_name", alias.alias("match_name"), "value")

    def csv_cells(self) -> DataFrame:
        return self.inbox.csv_scan().select("file_id", "line_no", "column_name", F.col("column_name").alias("match_name"), "value")

    def stats(self) -> DataFrame:
        return column_stats(self.inbox)

    def sizes(self) -> DataFrame:
        return self.inbox.user_file_sizes

    def assess(self) -> DataFrame:
        """One validation result per user file (with records) and enabled users rule.

        The results are built once per inbox and kept, since scores, summaries
        and dimensions all read them.
        """
        return self.inbox.shared(f"assess-{self.as_of}", self._assess)

    def _assess(self) -> DataFrame:
        rules = self.user_rules()
        meta = {r.rule_id: r.asDict() for r in rules.collect()}
        parts = [row_rule_results(self.user_cells(), rules, self.as_of)]
        missing = missing_column_results(self.sizes(), rules)
        if missing is not None:
            parts.append(missing)
        stats = self.stats()
        for rid, r in meta.items():
            base_cols = [F.lit(rid).cast("long").alias("rule_id"), F.lit(r["rule_name"]).alias("rule_name"),
                         F.lit(r["column_name"]).alias("column_name"), F.lit(r["rule_type"]).alias("rule_type")]
            if r["rule_type"] == "null_percentage" and r["column_name"] == "*":
                w = worst_null_column(stats, r["max_percentage"] if r["max_percentage"] is not None else 10.0)
                parts.append(w.select(
                    "file_id", *base_cols, "passed", F.lit(r["severity"]).alias("severity"), "failed_count",
                    "total_count", pct(F.col("failed_count"), F.col("total_count")).alias("failed_percentage"),
                    "sample_failed_values",
                ))
            elif r["rule_type"] == "duplicate_percentage":
                d = duplicate_rows(self.inbox.user_records, r["max_percentage"] if r["max_percentage"] is not None else 5.0)
                parts.append(d.select(
                    "file_id", *base_cols, "passed", F.lit(r["severity"]).alias("severity"), "failed_count",
                    "total_count", "failed_percentage", _empty_samples().alias("sample_failed_values"),
                ))
            elif r["rule_type"] == "data_type":
                c = column_types(stats)
                parts.append(c.select(
                    "file_id", *base_cols, "passed", F.lit(r["severity"]).alias("severity"), "failed_count",
                    "total_count", "failed_percentage", F.col("failed_columns").alias("sample_failed_values"),
                ))
            elif r["rule_type"] == "unique":
                parts.append(self._unique_part(r, base_cols))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*RESULT_COLUMNS)

    def _unique_part(self, r: dict, base_cols) -> DataFrame:
        col = r["column_name"]
        sizes = self.sizes().where(F.array_contains("header", col))
        recs = self.inbox.user_records
        counts = unique_counts(recs, col, ["file_id"])
        j = sizes.join(counts, "file_id", "left").withColumn("failed_count", F.coalesce(F.col("failed_count"), F.lit(0)).cast("long"))
        return j.select(
            "file_id", *base_cols, (F.col("failed_count") == 0).alias("passed"), F.lit(r["severity"]).alias("severity"),
            "failed_count", F.col("rows").cast("long").alias("total_count"),
            pct(F.col("failed_count"), F.col("rows")).alias("failed_percentage"), _empty_samples().alias("sample_failed_values"),
        )


def quality_scores(results: DataFrame) -> DataFrame:
    """Per file: 100 minus the severity-weighted failed percentages over the total weight."""
    weight = F.create_map(*[x for k, v in SEVERITY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    w = F.coalesce(F.element_at(weight, F.col("severity")), F.lit(0.0))
    agg = results.groupBy("file_id").agg(
        F.sum(w).alias("_w"),
        F.sum(F.when(~F.col("passed"), w * F.coalesce(F.col("failed_percentage"), F.lit(0.0))).otherwise(0.0)).alias("_s"),
        F.count(F.lit(1)).cast("int").alias("rules_run"),
        F.count_if(~F.col("passed")).cast("int").alias("rules_failed"),
    )
    score = F.when(F.col("_w") > 0, F.greatest(F.lit(0.0), F.lit(100.0) - F.col("_s") / F.col("_w"))).otherwise(100.0)
    return agg.select("file_id", round_half_up(score, 2).alias("quality_score"), "rules_run", "rules_failed")


# ---------------------------------------------------------------- jobs


def _pick(spark, base, name):
    fr = FileRules(spark, base)
    return fr, fr.rules.where(F.col("rule_name") == name)


def rule_null_percentage(spark: SparkSession, base: str, column: str = "email", max_percentage: float = 10.0,
                         severity: str = "warning") -> DataFrame:
    """Per user file: whether one column's null share is within the limit (a missing column fails)."""
    fr = FileRules(spark, base)
    sizes = fr.sizes()
    stats = fr.stats().where(F.col("column_name") == column).select("file_id", "null_count")
    j = sizes.join(stats, "file_id", "left")
    has = F.array_contains("header", column)
    failed = F.when(has, F.col("null_count")).otherwise(F.col("rows")).cast("long")
    share = F.when(has, pct(failed, F.col("rows"))).otherwise(F.lit(100.0))
    return j.select(
        "file_id", F.lit(column).alias("column_name"),
        (has & (share <= max_percentage)).alias("passed"),
        F.when(has, F.lit(severity)).otherwise(F.lit("error")).alias("severity"),
        failed.alias("failed_count"), F.col("rows").cast("long").alias("total_count"), share.alias("failed_percentage"),
    )


def rule_worst_null_column(spark: SparkSession, base: str, max_percentage: float = 10.0) -> DataFrame:
    """Per user file: the column with the highest null share, failing the file above the threshold."""
    return worst_null_column(FileRules(spark, base).stats(), max_percentage)


def rule_duplicate_rows(spark: SparkSession, base: str, max_percentage: float = 5.0) -> DataFrame:
    """Per user file: whole-record repeats, failing the file above five percent."""
    return duplicate_rows(Inbox.load(spark, base).user_records, max_percentage)


def rule_column_types(spark: SparkSession, base: str) -> DataFrame:
    """Per user file: well-known columns whose inferred type is implausible (counts columns, not rows)."""
    c = column_types(FileRules(spark, base).stats())
    return c.select("file_id", "passed", "severity", "failed_count", "total_count", "failed_percentage", "failed_columns")


def _row_rule(fr: FileRules, rules: DataFrame, cells: DataFrame) -> DataFrame:
    return row_rule_results(cells, rules, fr.as_of)


def rule_range(spark: SparkSession, base: str, rule_name: str = "age_range") -> DataFrame:
    """Per user file: ages that are unreadable or outside the rule's bounds, with the first five offenders."""
    fr, r = _pick(spark, base, rule_name)
    return _row_rule(fr, r, fr.user_cells()).select(
        "file_id", "passed", "failed_count", "total_count", "failed_percentage", "sample_failed_values")


def rule_email(spark: SparkSession, base: str, rule_name: str = "valid_email_format") -> DataFrame:
    """Per user file: email values not of the form local@domain.tld, with the first five offenders."""
    fr, r = _pick(spark, base, rule_name)
    return _row_rule(fr, r, fr.user_cells()).select(
        "file_id", "passed", "failed_count", "total_count", "failed_percentage", "sample_failed_values")


def rule_regex(spark: SparkSession, base: str) -> DataFrame:
    """Per user file and enabled regex rule: non-null values that do not wholly match the pattern."""
    fr = FileRules(spark, base)
    r = fr.rules.where((F.col("table_name") == "users") & F.col("enabled") & (F.col("rule_type") == "regex"))
    return _row_rule(fr, r, fr.user_cells()).select(
        "file_id", "rule_name", "column_name", "passed", "severity", "failed_count", "total_count",
        "failed_percentage", "sample_failed_values")


def rule_completeness(spark: SparkSession, base: str, rule_name: str = "name_completeness") -> DataFrame:
    """Per user file: the share of names that are real values (not null, blank or a placeholder)."""
    fr, r = _pick(spark, base, rule_name)
    res = _row_rule(fr, r, fr.user_cells())
    return res.select(
        "file_id", "passed", "failed_count", "total_count",
        pct(F.col("total_count") - F.col("failed_count"), F.col("total_count")).alias("complete_percentage"))


def rule_not_future(spark: SparkSession, base: str, as_of=AS_OF, severity: str = "warning") -> DataFrame:
    """Per user file: sign-up dates (either spelling of the column) later than ``as_of``."""
    fr = FileRules(spark, base, as_of)
    rule = literal_rows(spark, 
        [(0, "users", "not_future", "sign_up_date", "not_future", severity)],
        "rule_id long, table_name string, rule_name string, column_name string, rule_type string, severity string",
    )
    for c, typ in (("min_value", "double"), ("max_value", "double"), ("min_inclusive", "boolean"),
                   ("max_percentage", "double"), ("pattern", "string"), ("allowed_values", "array<string>")):
        rule = rule.withColumn(c, F.lit(None).cast(typ))
    return _row_rule(fr, rule, fr.user_cells()).select(
        "file_id", "passed", "failed_count", "total_count", "failed_percentage", "sample_failed_values")


def rule_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Per CSV file and enabled accepted-values rule: values outside the approved list."""
    fr = FileRules(spark, base)
    r = fr.rules.where(F.col("enabled") & (F.col("rule_type") == "accepted_values"))
    return _row_rule(fr, r, fr.csv_cells()).select(
        "file_id", "rule_name", "passed", "severity", "failed_count", "total_count", "failed_percentage",
        "sample_failed_values")


def rule_sign(spark: SparkSession, base: str) -> DataFrame:
    """Per product or transaction file: prices and amounts positive, stock not negative."""
    fr = FileRules(spark, base)
    r = fr.rules.where(F.col("enabled") & (F.col("rule_type") == "value_range") & F.col("table_name").isin("products", "transactions"))
    return _row_rule(fr, r, fr.csv_cells()).select(
        "file_id", "rule_name", "passed", "severity", "failed_count", "total_count", "failed_percentage",
        "sample_failed_values")


def rule_unique(spark: SparkSession, base: str, column: str = "user_id") -> DataFrame:
    """Repeated non-null values of the key, per user file and over all user files together."""
    inbox = Inbox.load(spark, base)
    sizes = inbox.user_file_sizes.where(F.array_contains("header", column))
    recs = inbox.user_records.join(F.broadcast(sizes.select("file_id")), "file_id", "left_semi")
    per_file = sizes.join(unique_counts(recs, column, ["file_id"]), "file_id", "left").select(
        F.lit("file").alias("scope"), "file_id",
        F.coalesce(F.col("failed_count"), F.lit(0)).cast("long").alias("failed_count"),
        F.col("rows").cast("long").alias("total_count"),
    )
    all_rows = recs.agg(F.count(F.lit(1)).alias("total_count"))
    all_failed = unique_counts(recs.withColumn("_all", F.lit(1)), column, ["_all"]).drop("_all")
    overall = side_by_side(all_rows, all_failed).select(
        F.lit("all").alias("scope"), F.lit(None).cast("long").alias("file_id"), "failed_count", "total_count"
    )
    return per_file.unionByName(overall).select(
        "scope", "file_id", (F.col("failed_count") == 0).alias("passed"), "failed_count", "total_count",
        pct(F.col("failed_count"), F.col("total_count")).alias("failed_percentage"),
    )


def outliers(cells: DataFrame, k: float = 1.5) -> DataFrame:
    """Records whose number lies beyond ``k`` interquartile ranges from the quartiles of all ``cells`` together.

    ``cells`` holds file_id, line_no and value (text); texts that are no decimal number don't count.
    """
    t = strip_ws(F.col("value"))
    amounts = cells.select("file_id", "line_no", F.when(t.rlike(DECIMAL_RE), t.try_cast("double")).alias("amount")).where(
        F.col("amount").isNotNull()
    ).withColumn("_one", F.lit(1))
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    bounds = quantiles(amounts, ["_one"], "amount", [0.25, 0.75]).select(
        "_one", (low - k * (high - low)).alias("lower_bound"), (high + k * (high - low)).alias("upper_bound"))
    j = join_small(amounts, bounds, "_one", rows_bound=1)
    return j.where((F.col("amount") < F.col("lower_bound")) | (F.col("amount") > F.col("upper_bound"))).select(
        "file_id", "line_no", "amount", "lower_bound", "upper_bound"
    )


def rule_outliers(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Transaction amounts beyond ``k`` interquartile ranges from the exact quartiles of all amounts."""
    inbox = Inbox.load(spark, base)
    files = inbox.csv_files.where(F.array_contains("header", "transaction_id") & F.array_contains("header", "amount"))
    cells = inbox.csv_scan().where(F.col("column_name") == "amount")
    return outliers(join_small(cells, files.select("file_id"), "file_id", "left_semi", rows_bound=inbox.file_count), k)


def assess_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every enabled users rule run over each user file: one validation result per file and rule."""
    return FileRules(spark, base).assess().select(
        "file_id", "rule_id", "rule_name", "passed", "severity", "failed_count", "total_count",
        "failed_percentage", "sample_failed_values",
    )


def quality_score(spark: SparkSession, base: str) -> DataFrame:
    """Per user file: the severity-weighted 0-100 score of its validation results."""
    fr = FileRules(spark, base)
    scores = quality_scores(fr.assess())
    # Files without records have no results, which scores 100.
    return fr.inbox.user_files.select("file_id").join(scores, "file_id", "left").select(
        "file_id", F.coalesce(F.col("quality_score"), F.lit(100.0)).alias("quality_score"),
        F.coalesce(F.col("rules_run"), F.lit(0)).alias("rules_run"),
        F.coalesce(F.col("rules_failed"), F.lit(0)).alias("rules_failed"),
    )


def file_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each user file scored on its own: sizes, duplicate records, rules run and failed, score."""
    fr = FileRules(spark, base)
    scores = quality_scores(fr.assess())
    dups = duplicate_rows(fr.inbox.user_records).select("file_id", F.col("failed_count").alias("duplicate_rows"))
    return fr.sizes().join(dups, "file_id", "left").join(scores, "file_id", "left").select(
        "file_id", F.col("rows").cast("long").alias("total_rows"), F.col("n_columns").cast("int").alias("total_columns"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.col("rules_run"), F.lit(0)).alias("rules_run"),
        F.coalesce(F.col("rules_failed"), F.lit(0)).alias("rules_failed"),
        F.coalesce(F.col("quality_score"), F.lit(100.0)).alias("quality_score"),
    )


def rules_from_schema(spark: SparkSession, base: str, table: str = "users") -> DataFrame:
    """Validation rules derived from the latest contract version of a table."""
    reg = read_table(spark, base, "schema_registry").where(F.col("table_name") == table)
    latest = reg.agg(F.max("version").alias("version"))
    cur = reg.join(latest, "version").dropDuplicates(["column_name"])
    nulls = F.lit(None).cast("double")
    not_null = cur.where("required").select(
        F.concat(F.col("column_name"), F.lit("_not_null")).alias("rule_name"), "column_name",
        F.lit("null_percentage").alias("rule_type"), F.lit("error").alias("severity"),
        nulls.alias("min_value"), nulls.alias("max_value"), F.lit(0.0).alias("max_percentage"),
    )
    ranged = cur.where(F.col("min_value").isNotNull() | F.col("max_value").isNotNull()).select(
        F.concat(F.col("column_name"), F.lit("_range")).alias("rule_name"), "column_name",
        F.lit("value_range").alias("rule_type"), F.lit("warning").alias("severity"),
        "min_value", "max_value", nulls.alias("max_percentage"),
    )
    unique = cur.where("is_key").select(
        F.concat(F.col("column_name"), F.lit("_unique")).alias("rule_name"), "column_name",
        F.lit("unique").alias("rule_type"), F.lit("error").alias("severity"),
        nulls.alias("min_value"), nulls.alias("max_value"), nulls.alias("max_percentage"),
    )
    return not_null.unionByName(ranged).unionByName(unique)


def issue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Failed checks over all user files, per rule: counts, files, share, severity and samples."""
    fr = FileRules(spark, base)
    failed = fr.assess().where(~F.col("passed"))
    agg = failed.groupBy("rule_id").agg(
        F.first("rule_name").alias("rule_name"), F.first("column_name").alias("column_name"),
        F.first("severity").alias("_sev"), F.first("rule_type").alias("rule_type"),
        F.sum("failed_count").alias("failed_count"), F.count(F.lit(1)).alias("files_failed"),
        F.sum("total_count").alias("total_rows"),
    )
    # Up to five distinct samples per rule, picked before anything is collected,
    # so a rule failing in millions of files still gathers five values.
    samples = failed.select("rule_id", F.explode("sample_failed_values").alias("sample")).distinct()
    samples = first_k_values(samples, ["rule_id"], "sample", "sample", SAMPLE_SIZE, "samples")
    agg = agg.join(samples, "rule_id", "left").withColumn(
        "samples", F.coalesce(F.col("samples"), _empty_samples()))
    rules = fr.rules.select("rule_id", F.col("severity").alias("severity"))
    advice = (
        F.when(F.col("rule_type") == "null_percentage", F.lit("Fill or drop the missing values at the source"))
        .when(F.col("rule_type") == "duplicate_percentage", F.lit("Remove repeated records before loading"))
        .when(F.col("rule_type") == "data_type", F.lit("Fix the column types in the export"))
        .when(F.col("rule_type") == "unique", F.lit("Deduplicate the key"))
        .when(F.col("rule_type") == "completeness", F.lit("Replace blanks and placeholders with real values"))
        .otherwise(F.lit("Correct the values that fail the rule"))
    )
    return agg.join(F.broadcast(rules), "rule_id").select(
        "rule_id", "rule_name", "column_name", "severity", F.col("failed_count").cast("long"),
        F.col("files_failed").cast("long"), F.col("total_rows").cast("long"),
        pct(F.col("failed_count"), F.col("total_rows")).alias("percentage"), "samples", advice.alias("advice"),
    )


VALUE_RULE_TYPES = ["regex", "value_range", "not_future", "accepted_values"]
BANDS = [("green", 0.9), ("yellow", 0.7)]


def _band(score) -> F.Column:
    return F.when(score >= BANDS[0][1], BANDS[0][0]).when(score >= BANDS[1][1], BANDS[1][0]).when(
        score.isNotNull(), "red")


def quality_dimensions(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per user file and column, and per file: completeness, uniqueness, validity, consistency, band.

    Validity tests each value against every enabled value rule on its column in
    one expression per column (rules are a handful of metadata rows);
    consistency tests it against the type the latest users contract gives the
    column. Both are one pass over the cells.
    """
    from quarry.functions.clean import parses_as
    from quarry.operators.schema import current_contract, registry

    fr = FileRules(spark, base, as_of)
    rules = fr.user_rules().where(F.col("rule_type").isin(VALUE_RULE_TYPES)).collect()
    _, contract = current_contract(registry(spark, base))
    types = {c["column_name"]: c["logical_type"] for c in contract}
    cells = fr.user_cells()
    fails = F.lit(False)
    for r in rules:
        params = {
            "min_value": F.lit(r["min_value"]).cast("double"), "max_value": F.lit(r["max_value"]).cast("double"),
            "min_inclusive": F.lit(r["min_inclusive"]).cast("boolean"), "pattern": F.lit(r["pattern"]).cast("string"),
            "max_percentage": F.lit(r["max_percentage"]).cast("double"),
            "allowed_values": F.array(*[F.lit(x) for x in (r["allowed_values"] or [])]).cast("array<string>"),
        }
        cond = _failing(F.lit(r["rule_type"]), "value", as_of, params)
        fails = fails | ((F.col("match_name") == r["column_name"]) & F.coalesce(cond, F.lit(False)))
    type_of = F.element_at(F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))]), F.col("match_name"))
    t = strip_ws(F.col("value"))
    consistent = F.when(type_of.isNull(), F.lit(True)).otherwise(parses_as(t, type_of))
    present = F.col("value").isNotNull()
    per_col = cells.groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(present).alias("_nn"),
        F.count_distinct("value").alias("_distinct"),
        F.count_if(present & ~fails).alias("_valid"),
        F.count_if(present & consistent).alias("_consistent"),
    )

    def div(a: str, b: str) -> F.Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b))

    fields = per_col.select(
        "file_id", "column_name", div("_nn", "_rows").alias("completeness"), div("_distinct", "_nn").alias("uniqueness"),
        div("_valid", "_nn").alias("validity"), div("_consistent", "_nn").alias("consistency"),
    )
    dims = ["completeness", "uniqueness", "validity", "consistency"]
    per_file = fields.groupBy("file_id").agg(*[F.avg(d).alias(d) for d in dims]).select(
        "file_id", F.lit(None).cast("string").alias("column_name"), *dims)
    both = fields.unionByName(per_file)
    present_dims = F.array_compact(F.array(*[F.col(d) for d in dims]))
    mean = F.try_divide(F.aggregate(present_dims, F.lit(0.0), lambda acc, x: acc + x), F.size(present_dims))
    return both.select("file_id", "column_name", *dims, _band(mean).alias("band"))
