"""Per-file, per-column profiles of the user exports: inferred types, counts, lengths, numbers.

All statistics come from the long form of the file frames (one row per record
and header column) grouped by (file, column). Counts and bounds are combined
map-side; distinct counts and top values pre-aggregate by (file, column, value)
first, and exact medians are searched by histograms (``quantiles``), so no task
holds all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.clean import TYPE_ORDER, detect_value_type
from quarry.functions.text import DECIMAL_RE, strip_ws
from quarry.operators.quantiles import quantiles
from quarry.operators.ranking import first_k
from quarry.operators.util import pct
from quarry.sources.inbox import USER_COLUMNS, Inbox

NUMERIC_TYPES = ["integer", "float", "boolean"]
TOP_VALUES = 5


def column_stats(inbox: Inbox) -> DataFrame:
    """Per user file with records and header column: counts, inferred type, lengths and bounds."""
    return inbox.shared("column_stats", lambda: _column_stats(inbox))


def _column_stats(inbox: Inbox) -> DataFrame:
    return value_stats(inbox.user_cells, ["file_id", "column_name", "position"])


def value_stats(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, inferred type, lengths and bounds of the texts in ``value``, per group of ``keys``.

    Equal texts of a group are counted first: a task then holds one number per distinct
    text instead of all statistics, and each distinct text is tested once.
    """
    counted = cells.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    v, n = F.col("value"), F.col("_n")
    total = lambda when: F.coalesce(F.sum(F.when(when, n)), F.lit(0))
    t = strip_ws(v)
    present = v.isNotNull()
    tests = detect_value_type(t)
    aggs = [
        F.sum(n).alias("rows"),
        total(~present).alias("null_count"),
        F.count(v).alias("unique_count"),
        F.max(F.length(v)).alias("_max_len"),
        F.min(F.length(v)).alias("_min_len"),
        F.try_divide(F.sum(F.length(v) * n), F.sum(F.when(present, n))).alias("_avg_len"),
        F.min(F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))).alias("_min_num"),
        F.max(F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))).alias("_max_num"),
    ]
    aggs += [total(present & ~tests[k]).alias(f"_not_{k}") for k in TYPE_ORDER]
    stats = counted.groupBy(*keys).agg(*aggs)
    dtype = F.lit("string")
    for k in reversed(TYPE_ORDER):
        dtype = F.when(F.col(f"_not_{k}") == 0, F.lit(k)).otherwise(dtype)
    dtype = F.when(F.col("null_count") == F.col("rows"), F.lit("string")).otherwise(dtype)
    return stats.withColumn("data_type", dtype)


def detect_schema(spark: SparkSession, base: str, inbox: Inbox | None = None) -> DataFrame:
    """Each user file's schema inferred from its text values."""
    s = column_stats(inbox or Inbox.load(spark, base))
    numeric = F.col("data_type").isin("integer", "float")
    return s.select(
        "file_id", "column_name", "data_type", (F.col("null_count") == 0).alias("required"),
        "null_count", "unique_count",
        F.when(F.col("data_type") == "string", F.col("_max_len")).cast("int").alias("max_length"),
        F.when(numeric, F.col("_min_num")).alias("min_value"),
        F.when(numeric, F.col("_max_num")).alias("max_value"),
        "rows",
    )


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per user file and column: inferred type, null and distinct counts and shares."""
    s = column_stats(Inbox.load(spark, base))
    return s.select(
        "file_id", "column_name", "data_type", "null_count",
        pct(F.col("null_count"), F.col("rows")).alias("null_percentage"),
        F.col("unique_count").alias("distinct_count"),
        pct(F.col("unique_count"), F.col("rows")).alias("distinct_percentage"),
    )


def _typed_cells(inbox: Inbox, types: list[str]) -> DataFrame:
    kinds = column_stats(inbox).where(F.col("data_type").isin(types)).select("file_id", "column_name", "data_type")
    return inbox.user_cells.join(kinds, ["file_id", "column_name"])


def profile_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Per user file and numeric column: min, max, mean, exact median and sample standard deviation."""
    inbox = Inbox.load(spark, base)
    cells = _typed_cells(inbox, NUMERIC_TYPES)
    t = strip_ws(F.col("value"))
    num = F.when(F.col("data_type") == "boolean", F.when(F.lower(t) == "true", 1.0).otherwise(0.0)).otherwise(
        t.try_cast("double")
    )
    nums = cells.select("file_id", "column_name", F.when(F.col("value").isNotNull(), num).alias("x"))
    basic = nums.groupBy("file_id", "column_name").agg(
        F.min("x").alias("min_value"), F.max("x").alias("max_value"), F.avg("x").alias("mean_value"),
        F.stddev_samp("x").alias("stddev_value"),
    )
    med = quantiles(nums, ["file_id", "column_name"], "x", [0.5]).select("file_id", "column_name", F.col("quantiles")[0].alias("median_value"))
    return basic.join(med, ["file_id", "column_name"], "left").select(
        "file_id", "column_name", "min_value", "max_value", "mean_value", "median_value", "stddev_value"
    )


def profile_strings(spark: SparkSession, base: str) -> DataFrame:
    """Per user file and text column: mean, shortest and longest value length in code points."""
    s = column_stats(Inbox.load(spark, base)).where(F.col("data_type") == "string")
    return s.select(
        "file_id", "column_name", F.col("_avg_len").alias("avg_length"),
        F.col("_min_len").cast("int").alias("min_length"), F.col("_max_len").cast("int").alias("max_length"),
    )


def profile_top_values(spark: SparkSession, base: str) -> DataFrame:
    """Per user file and text column, the five most frequent values (ties by value)."""
    inbox = Inbox.load(spark, base)
    cells = _typed_cells(inbox, ["string"]).where(F.col("value").isNotNull())
    counts = cells.groupBy("file_id", "column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    top = first_k(counts, ["file_id", "column_name"], [F.desc("value_count"), F.asc("value")], TOP_VALUES)
    return top.select("file_id", "column_name", F.col("_rank").cast("int").alias("rank"), "value", "value_count")


def ingest_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per user file: record count (zero is fatal), missing cells and columns more than half missing."""
    inbox = Inbox.load(spark, base)
    s = column_stats(inbox)
    per_file = s.groupBy("file_id").agg(
        F.sum("null_count").alias("total_missing"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("null_count") * 2 > F.col("rows"),
                                               F.struct("position", "column_name")))),
            lambda x: x["column_name"],
        ).alias("half_missing"),
        F.max("rows").alias("rows"),
    )
    files = inbox.user_files.select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) == 0).alias("fatal"),
        F.coalesce(F.col("total_missing"), F.lit(0)).cast("long").alias("total_missing"),
        F.coalesce(F.col("half_missing"), F.array().cast("array<string>")).alias("half_missing"),
    )


def domain_stats(spark: SparkSession, base: str, low: float = 0, high: float = 150) -> DataFrame:
    """Per user file: bounds and mean of the readable ages and how many fall outside low..high."""
    inbox = Inbox.load(spark, base)
    t = strip_ws(F.col("age"))
    age = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    stats = inbox.user_records.select("file_id", age.alias("a")).groupBy("file_id").agg(
        F.min("a").alias("min_age"), F.max("a").alias("max_age"), F.avg("a").alias("mean_age"),
        F.count_if((F.col("a") < low) | (F.col("a") > high)).alias("out_of_range"),
    )
    return inbox.user_files.select("file_id").join(stats, "file_id", "left").select(
        "file_id", "min_age", "max_age", "mean_age",
        F.coalesce(F.col("out_of_range"), F.lit(0)).cast("long").alias("out_of_range"),
        (F.coalesce(F.col("out_of_range"), F.lit(0)) > 0).alias("warning"),
    )


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per user file: repeats of the user key after its first row (null is one value) and repeated keys."""
    inbox = Inbox.load(spark, base)
    per_key = inbox.user_records.groupBy("file_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.groupBy("file_id").agg(
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_keys"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    )
    return inbox.user_files.select("file_id").join(stats, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("duplicate_keys"), F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("long").alias("repeated_keys"),
    )


def approx_profile(spark: SparkSession, base: str, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """All user records together: exact rows, approximate distinct texts, approximate age quartiles."""
    recs = Inbox.load(spark, base).user_records
    t = strip_ws(F.col("age"))
    age = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.approx_count_distinct(c, rsd).alias(f"d_{c}") for c in USER_COLUMNS]
    aggs.append(F.percentile_approx(age, [0.25, 0.5, 0.75], accuracy).alias("q"))
    one = recs.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col("rows").alias("rows"), F.col(f"d_{c}").cast("long").alias("approx_distinct"),
            *[(F.col("q")[i] if c == "age" else F.lit(None).cast("double")).alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
        )
        for c in USER_COLUMNS
    ]
    return one.select(F.inline(F.array(*rows)))
