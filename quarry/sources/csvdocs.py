"""CSV files whose quoted fields hold line breaks, read without assembling a file.

A line starts a record when all lines before it hold an even number of quotes. Running
sums over blocks of lines tell this; only the lines of one record are joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_blank, normalise_line, null_if_token, quote_count, split_csv
from quarry.sources.jsondocs import BLOCK, from_earlier_blocks, sum_before


class CsvDocuments:
    """Verdicts and records of CSV files, given their lines (file_id, line_no, line)."""

    def __init__(self, lines: DataFrame, keep: Callable[[DataFrame], DataFrame]):
        text = normalise_line(F.col("line"), F.col("line_no"))
        lines = lines.select("file_id", "line_no", text.alias("line"), F.lit(0).alias("place"), F.floor(F.col("line_no") / BLOCK).alias("block"))
        own = quote_count(F.col("line"))
        lines = lines.join(from_earlier_blocks(lines, {"earlier": own}), ["file_id", "block"]).withColumn("own_quotes", own)
        starts = (F.col("earlier") + sum_before(own)) % 2 == 0
        lines = lines.withColumn("starts", starts.cast("int"))
        lines = keep(lines.withColumn("here", F.col("starts") + sum_before(F.col("starts"))))
        # A quote that stays open makes its file unreadable, so its rest is never joined into one record.
        open_ = lines.groupBy("file_id").agg((F.sum("own_quotes") % 2 == 1).alias("open"))
        before = from_earlier_blocks(lines.drop("earlier"), {"records": F.col("starts")})
        lines = lines.join(before, ["file_id", "block"]).withColumn("record", F.col("records") + F.col("here"))
        whole = F.array_sort(F.collect_list(F.struct("line_no", "line")))
        records = lines.join(open_.where(~F.col("open")), "file_id", "left_semi").groupBy("file_id", "record").agg(whole.alias("lines"))
        joined = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
        records = records.select("file_id", F.col("lines")[0]["line_no"].alias("line_no"), joined.alias("text"))
        records = records.where(~is_blank(F.col("text")) | (F.col("line_no") == 1))
        records = keep(records.select("file_id", "line_no", is_blank(F.col("text")).alias("blank"), split_csv(F.col("text")).alias("fields")))
        self.data = records.where("line_no > 1")
        headers = records.where("line_no = 1").select("file_id", F.col("fields").alias("header"))
        sizes = records.groupBy("file_id").agg(
            F.count_if(F.col("line_no") > 1).alias("n_records"), F.max(F.when(F.col("line_no") > 1, F.size("fields"))).alias("widest"), F.min("blank").alias("empty"))
        verdict = (
            F.when(F.col("open"), "unparsable").when(F.col("empty"), "empty")
            .when(F.coalesce(F.col("widest") > F.size("header"), F.lit(False)), "unparsable").otherwise("ok")
        )
        files = open_.join(sizes, "file_id", "left").join(headers, "file_id", "left")
        self.files = keep(files.select("file_id", verdict.alias("verdict"), "n_records", "header"))

    def cells(self) -> DataFrame:
        """One row per record and header column of readable files, null tokens as null."""
        files = self.files.where(F.col("verdict") == "ok").select("file_id", "header")
        cells = self.data.join(files, "file_id").select("file_id", "line_no", "fields", F.posexplode("header").alias("place", "column_name"))
        return cells.select("file_id", "line_no", "column_name", null_if_token(F.get("fields", F.col("place"))).alias("value"))
