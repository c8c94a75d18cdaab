"""Taking in datasets that nobody described: read every file, infer and register each dataset's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.profile import value_stats
from quarry.operators.schema import version_table
from quarry.sources.csvdocs import CsvDocuments
from quarry.sources.inbox import Inbox
from quarry.sources.store import AppendTable, new_run_root
from quarry.sources.tables import join_small, read_table


def partner_onboarding(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """One row per dataset and column: inferred type, bounds, and in how many files and records it is filled.

    A dataset is the folder its files lie in. Records may span lines, in CSV and JSON alike.
    Each dataset's schema is registered as its first version; unreadable files are listed with
    the reason. Columns that only files without records have don't appear.
    """
    root = store_root or new_run_root(spark, "partners")
    files = read_table(spark, base, "partner_files").withColumn("source_system", F.lit(None).cast("string"))
    inbox = Inbox(spark, files, read_table(spark, base, "partner_lines"))
    datasets = inbox.dispatch.select("file_id", "format", "path", "size_bytes", F.try_element_at(F.split("path", "/"), F.lit(-2)).alias("dataset"))

    csv_lines = join_small(inbox.raw_lines, datasets.where("format = 'csv'").select("file_id"), "file_id", "left_semi", rows_bound=inbox.file_count)
    csv = CsvDocuments(csv_lines, inbox.keep)
    bare_nan = (F.col("cell.json_type") == "number") & (F.col("cell.value") == "NaN")
    js = inbox.json_records.select("file_id", F.explode("cells").alias("cell")).select(
        "file_id", F.col("cell.column_name").alias("column_name"), F.when(~bare_nan, F.col("cell.value")).alias("value"))
    cells = csv.cells().select("file_id", "column_name", "value").union(js)

    read = csv.files.select("file_id", "verdict", "n_records", F.col("header").alias("names")).unionByName(
        inbox.json_inventory.select("file_id", "verdict", "n_records").join(inbox.json_records.select("file_id", F.col("keys").alias("names")).distinct(), "file_id", "left"))
    read = inbox.keep(datasets.join(read, "file_id", "left"))
    verdict = F.when(F.col("format").isNull(), "unsupported").otherwise(F.coalesce("verdict", F.lit("empty")))
    unreadable = read.where(verdict != "ok").select("file_id", "path", "dataset", verdict.alias("reason"))
    AppendTable(spark, root, "unreadable_files", ["file_id"]).append(unreadable)

    good = read.where((F.col("verdict") == "ok") & (F.col("n_records") > 0))
    rows = good.groupBy("dataset").agg(F.sum("n_records").alias("all_rows"))
    columns = good.select("dataset", "file_id", F.explode(F.array_distinct("names")).alias("column_name")).groupBy("dataset", "column_name").agg(
        F.count("*").alias("files"))
    filled = join_small(cells.where("value IS NOT NULL"), read.select("file_id", "dataset"), "file_id", rows_bound=inbox.file_count)
    stats = value_stats(filled, ["dataset", "column_name"])
    numeric = F.col("data_type").isin("integer", "float")
    filled_rows = F.coalesce("rows", F.lit(0))
    # Datasets can be null: their files lie in no folder.
    same = [columns[c].eqNullSafe(stats[c]) for c in ("dataset", "column_name")]
    found = columns.join(stats, same, "left").select(columns["dataset"], columns["column_name"], "files", filled_rows.alias("filled"), "data_type",
                                                     "unique_count", "_max_len", "_min_num", "_max_num")
    found = found.join(rows.withColumnRenamed("dataset", "of"), F.col("dataset").eqNullSafe(F.col("of"))).select(
        "dataset", "column_name", F.coalesce("data_type", F.lit("string")).alias("logical_type"), (F.col("all_rows") == F.col("filled")).alias("required"),
        "files", F.col("all_rows").alias("rows"), (F.col("all_rows") - F.col("filled")).alias("null_count"),
        F.coalesce("unique_count", F.lit(0)).alias("distinct_count"),
        F.when(F.col("data_type") == "string", F.col("_max_len")).cast("int").alias("max_length"),
        F.when(numeric, F.col("_min_num")).alias("min_value"), F.when(numeric, F.col("_max_num")).alias("max_value"),
    )
    found = inbox.keep(found)
    position = F.row_number().over(Window.partitionBy("dataset").orderBy("column_name")).cast("int")
    version_table(spark, root).append(found.select(
        F.col("dataset").alias("table_name"), F.lit(1).alias("version"), "column_name", position.alias("position"), "logical_type", "required",
        F.lit(False).alias("is_key"), "max_length", "min_value", "max_value", F.current_timestamp().alias("registered_at")))
    return found
