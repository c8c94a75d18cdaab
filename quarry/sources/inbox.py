"""Landed files: reader dispatch, CSV and JSON parsing, and the user-record frames.

A landed file is stored as its text lines (``inbox_lines``) next to one row of
metadata (``inbox_files``). Parsing runs in the JVM: CSV lines are split on commas
outside quotes by one regular expression, JSON documents are read value by value
(see ``jsondocs``). Per-file verdicts come from aggregations over the lines, so a
file with millions of lines is checked by many tasks with partial aggregation
rather than assembled in one place.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    field_at,
    is_blank,
    normalise_line,
    null_if_token,
    quote_count,
    split_csv,
    suffix_of,
)
from quarry.sources.jsondocs import JsonDocuments, cell_of
from quarry.sources.store import shared_root
from quarry.sources.tables import join_small, literal_rows, read_table

# Columns of the wide user-record table, in output order.
USER_COLUMNS = [
    "user_id", "name", "email", "age", "signup_date", "sign_up_date",
    "is_active", "subscription_tier", "last_login",
]


class Inbox:
    """Derived frames over one landing zone's ``inbox_files`` and ``inbox_lines``.

    Frames are built lazily and shared, so a job that needs several of them
    plans them from the same scans.
    """

    def __init__(self, spark: SparkSession, files: DataFrame, lines: DataFrame, materialize: bool = True):
        self.spark = spark
        self.files = files
        self.raw_lines = lines
        self.materialize = materialize

    def keep(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of a frame that several plans reuse.

        The frame is written once as Parquet below the session's checkpoint
        directory (shared storage on a cluster) and read back, so later plans
        read columns instead of parsing the lines again, and a lost executor
        does not force a re-parse. A plain write computes the frame once, where
        an uncached ``checkpoint()`` computes it twice.
        """
        if not self.materialize:
            return df
        path = f"{shared_root(self.spark)}/quarry-kept/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def shared(self, key: str, build) -> DataFrame:
        """A derived frame built once per inbox and kept for reuse (see ``keep``)."""
        cache = self.__dict__.setdefault("_shared", {})
        if key not in cache:
            cache[key] = self.keep(build())
        return cache[key]

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Inbox":
        return cls(spark, read_table(spark, base, "inbox_files"), read_table(spark, base, "inbox_lines"))

    def only(self, wanted: DataFrame) -> "Inbox":
        """The landing zone with just the files in ``wanted`` (file_id).

        The range of their ids reaches the scan of the lines, so row groups of other files are skipped.
        """
        files = self.keep(self.files.join(wanted.select("file_id").distinct(), "file_id", "left_semi"))
        count, low, high = files.agg(F.count(F.lit(1)), F.min("file_id"), F.max("file_id")).first()
        lines = self.raw_lines.where(F.col("file_id").between(F.lit(low), F.lit(high)))
        lines = join_small(lines, files.select("file_id"), "file_id", "left_semi", rows_bound=count)
        return Inbox(self.spark, files, lines, self.materialize)

    @cached_property
    def file_count(self) -> int:
        """Number of landed files: the size bound of every one-row-per-file table."""
        return self.files.count()

    @cached_property
    def dispatch(self) -> DataFrame:
        """Per file: suffix and the reader chosen for it (csv, json or none)."""
        suffix = suffix_of(F.col("path"))
        return self.files.select(
            "file_id", "path", "size_bytes", "landed_at", "source_system",
            suffix.alias("suffix"),
            F.when(suffix == "csv", "csv").when(suffix == "json", "json").alias("format"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Every line of a CSV file (any case of the suffix), parsed once and kept.

        Byte order mark and carriage return are removed; lines carry their unquoted
        fields and quote count. Verdicts, scans and record frames read the kept result.
        """
        csv = self.dispatch.select("file_id", "format", F.lower(F.col("suffix")).alias("lsuffix")).where(F.col("lsuffix") == "csv")
        base = self.raw_lines.select(
            "file_id", "line_no", normalise_line(F.col("line"), F.col("line_no")).alias("line"), F.col("line").alias("raw_line"),
        )
        # The text itself is kept only where it is read again: in headers.
        return self.keep(join_small(base, csv, "file_id", rows_bound=self.file_count).select(
            "file_id", "line_no", F.when(F.col("line_no") == 1, F.col("line")).alias("line"), "raw_line", "format", "lsuffix",
            is_blank(F.col("line")).alias("blank"), split_csv(F.col("line")).alias("fields"), quote_count(F.col("line")).alias("quotes"),
        ))

    @cached_property
    def json_documents(self) -> JsonDocuments:
        """The values of all JSON files."""
        files = self.dispatch.where(F.col("format") == "json").select("file_id")
        lines = join_small(self.raw_lines, files, "file_id", rows_bound=self.file_count)
        return JsonDocuments(lines.select("file_id", "line_no", normalise_line(F.col("line"), F.col("line_no")).alias("line")), self.keep)

    @cached_property
    def _csv_stats(self) -> DataFrame:
        """Per CSV file: non-blank lines, header, data records, widest data line and quote count."""
        data = (F.col("line_no") > 1) & ~F.col("blank")
        return self.lines.where(F.col("format") == "csv").groupBy("file_id").agg(
            F.count_if(~F.col("blank")).alias("nonblank"),
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
            F.max(F.when(F.col("line_no") == 1, F.size("fields"))).alias("header_fields"),
            F.count_if(data).alias("csv_records"),
            F.max(F.when(data, F.size("fields"))).alias("max_fields"),
            F.sum("quotes").alias("quotes"),
        )

    def _verdicts(self, formats: list[str | None]) -> DataFrame:
        """Verdicts for the files of the given readers (None stands for no reader).

        Verdicts, first that applies: unsupported (no reader for the suffix),
        empty (zero bytes, or a CSV file without a non-blank line), unparsable
        (CSV: a data line with more fields than the header, or an odd number of
        quotes so a quote is open at the end; JSON: not one array of objects or
        one object of objects), else ok. Only the readers asked for are planned,
        so CSV jobs never parse JSON.
        """
        picked = F.col("format").isin([f for f in formats if f]) | (
            F.col("format").isNull() if None in formats else F.lit(False))
        inv = self.dispatch.where(picked)
        empty_csv = literal_rows(self.spark, [], "file_id long, nonblank long, header_line string, "
                                               "header_fields int, csv_records long, max_fields int, quotes long")
        empty_json = literal_rows(self.spark, [], "file_id long, json_layout string, json_records long")
        inv = inv.join(self._csv_stats if "csv" in formats else empty_csv, "file_id", "left")
        inv = inv.join(self.json_documents.layouts() if "json" in formats else empty_json, "file_id", "left")
        fmt = F.col("format")
        csv_bad = (F.col("max_fields") > F.col("header_fields")) | (F.col("quotes") % 2 == 1)
        verdict = (
            F.when(fmt.isNull(), "unsupported")
            .when(
                (F.col("size_bytes") == 0) | ((fmt == "csv") & (F.coalesce(F.col("nonblank"), F.lit(0)) == 0)),
                "empty",
            )
            .when((fmt == "csv") & F.coalesce(csv_bad, F.lit(False)), "unparsable")
            .when((fmt == "json") & F.col("json_layout").isNull(), "unparsable")
            .otherwise("ok")
        )
        n_records = F.when(verdict == "ok", F.when(fmt == "csv", F.col("csv_records")).otherwise(F.col("json_records")))
        return self.keep(inv.select(
            "file_id", "path", "size_bytes", "landed_at", "suffix", "format",
            verdict.alias("verdict"), n_records.cast("long").alias("n_records"),
            F.col("header_line"),
            F.when(fmt == "json", F.col("json_layout")).alias("json_layout"),
        ))

    @cached_property
    def inventory(self) -> DataFrame:
        """One row per landed file: suffix, reader, verdict and record count."""
        return self._verdicts(["csv", "json", None])

    @cached_property
    def csv_inventory(self) -> DataFrame:
        return self._inventory_of("csv")

    @cached_property
    def json_inventory(self) -> DataFrame:
        return self._inventory_of("json")

    def _inventory_of(self, reader: str) -> DataFrame:
        """One reader's verdicts, taken from the whole inventory if that is there already."""
        if "inventory" in self.__dict__:
            return self.inventory.where(F.col("format") == reader)
        return self._verdicts([reader])

    def file_inventory(self) -> DataFrame:
        return self.inventory.select("file_id", "suffix", "format", "verdict", "n_records")

    # ---------------------------------------------------------------- CSV

    @cached_property
    def csv_files(self) -> DataFrame:
        """Readable CSV files with their parsed header (names as written)."""
        return self.csv_inventory.where(F.col("verdict") == "ok").select(
            "file_id", "path", "size_bytes", "landed_at", split_csv(F.col("header_line")).alias("header")
        )

    @cached_property
    def csv_records(self) -> DataFrame:
        """Data records of readable CSV files: the header and the record's fields."""
        rec = self.lines.where((F.col("format") == "csv") & (F.col("line_no") > 1) & ~F.col("blank")).select(
            "file_id", "line_no", "raw_line", "fields"
        )
        return join_small(rec, self.csv_files.select("file_id", "header", "landed_at"), "file_id",
                          rows_bound=self.file_count)

    def csv_scan(self) -> DataFrame:
        """One row per CSV record and header column with the field's text, null tokens as null."""
        rec = self.csv_records.select(
            "file_id", "line_no", "fields", F.posexplode("header").alias("pos", "column_name")
        )
        return rec.select(
            "file_id", "line_no", "column_name",
            (F.col("pos") + 1).cast("int").alias("position"),
            null_if_token(F.try_element_at(F.col("fields"), (F.col("pos") + 1).cast("int"))).alias("value"),
        )

    # ---------------------------------------------------------------- user records

    @cached_property
    def user_files(self) -> DataFrame:
        """CSV files whose header has both user_id and age: the user exports."""
        h = F.col("header")
        return self.csv_files.where(F.array_contains(h, "user_id") & F.array_contains(h, "age"))

    @cached_property
    def user_records(self) -> DataFrame:
        """Wide text table of user records; columns a file lacks are null.

        ``values`` holds the texts of all header columns, known ones or not, in
        header order.

        Values are looked up by header name per record, a narrow projection
        that needs no pivot shuffle, so reordered headers land correctly.
        """
        rec = join_small(self.csv_records, self.user_files.select("file_id"), "file_id", "left_semi",
                         rows_bound=self.file_count)
        cols = [field_at(F.col("fields"), F.col("header"), c).alias(c) for c in USER_COLUMNS]
        values = F.transform("header", lambda _, k: null_if_token(F.try_element_at(F.col("fields"), k + 1)))
        return self.keep(rec.select("file_id", "line_no", *cols, "header", values.alias("values"), "landed_at", "raw_line"))

    def multi_file_ingest(self) -> DataFrame:
        return self.user_records.select("file_id", "line_no", *USER_COLUMNS)

    @cached_property
    def user_cells(self) -> DataFrame:
        """Long form of the user file frames: one row per record and header column."""
        rec = self.user_records.select(
            "file_id", "line_no", "values", F.posexplode("header").alias("pos", "column_name"),
        )
        value = F.get("values", F.col("pos"))
        return rec.select(
            "file_id", "line_no", "column_name", (F.col("pos") + 1).cast("int").alias("position"),
            value.alias("value"),
        )

    @cached_property
    def user_file_sizes(self) -> DataFrame:
        """Per user file with records: row count, header and column count."""
        counts = self.user_records.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        return self.keep(counts.join(self.user_files.select("file_id", "header", "landed_at"), "file_id").select(
            "file_id", "rows", "header", F.size("header").alias("n_columns"), "landed_at"
        ))

    # ---------------------------------------------------------------- JSON

    @cached_property
    def json_records(self) -> DataFrame:
        """Records of readable JSON files with their cells and their file's keys."""
        ok = self.json_inventory.where(F.col("verdict") == "ok").select("file_id", "json_layout")
        records = self.keep(self.json_documents.records(ok))
        keys = records.select("file_id", F.explode("cells.column_name").alias("key")).groupBy("file_id").agg(
            F.array_sort(F.collect_set("key")).alias("keys"))
        return records.join(keys, "file_id", "left")

    def json_scan(self) -> DataFrame:
        """One row per JSON record and per key seen in its file, with type and text."""
        cells = self.json_records.select("file_id", "record_index", "cells", F.explode("keys").alias("column_name"))
        cell = cell_of(F.col("cells"), F.col("column_name"))
        return cells.select("file_id", "record_index", "column_name", F.coalesce(cell["json_type"], F.lit("absent")).alias("json_type"),
                            cell["value"].alias("value"))

    @cached_property
    def json_user_records(self) -> DataFrame:
        """JSON records as the wide user columns, with their file's key set and first line."""
        values = [cell_of(F.col("cells"), F.lit(c))["value"].alias(c) for c in USER_COLUMNS]
        return self.keep(self.json_records.select("file_id", "record_index", "line_no", "first_line", F.col("keys").alias("header"), *values))
