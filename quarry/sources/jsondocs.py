"""JSON documents spread over any number of lines, read value by value.

A document is an array of records or an object ``{column: {row: value}}``. Either way its
values stand two levels deep, between braces and commas. Every line is cut behind its
braces, brackets and commas; running sums over blocks of lines give each piece's
depth and the record and value it belongs to. So neither a document nor a column of
it is ever assembled in one place, and numbers keep the digits they are written with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

BLOCK = 20_000  # lines whose pieces are summed up together

STRING = r'"(?:[^"\\]++|\\.)*+"'
# Text up to and with the next brace, bracket or comma outside strings. A quote that opens no string stands alone.
PIECE = rf'(?:{STRING}|[^"{{}}\[\],]++)*+(?:[{{}}\[\],"]|$)'
ENTRY = rf"(?s)^\s*({STRING})\s*:\s*(.*\S)\s*$"
NAME = rf"(?s)^\s*({STRING})\s*:\s*$"
NUMBER = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"
# A bare non-finite number inside an array or object, and the mark that it is carried with.
NON_FINITE = r"([:\[,]\s*)(-?(?:NaN|Infinity))(?=\s*[,}\]])"
MARK = "\ue000"


def in_order() -> WindowSpec:
    """The pieces of one block of lines, in order."""
    return Window.partitionBy("file_id", "block").orderBy("line_no", "place")


def sum_before(c: Column) -> Column:
    """The sum over the pieces before this one in its block of lines."""
    return F.coalesce(F.sum(c).over(in_order().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def from_earlier_blocks(df: DataFrame, sums: dict[str, Column], last: dict[str, str] | None = None) -> DataFrame:
    """What a block's pieces start from: (file_id, block), sums over all earlier blocks, and the last value before it."""
    last = last or {}
    blocks = df.groupBy("file_id", "block").agg(
        *[F.sum(c).alias(k) for k, c in sums.items()], *[F.max_by(c, F.struct("line_no", "place")).alias(k) for k, c in last.items()]
    )
    earlier = Window.partitionBy("file_id").orderBy("block")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("file_id", "block", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(k) for k in sums],
                         *[F.lag(k).over(earlier).alias(k) for k in last])


def _text_of(string: Column) -> Column:
    """The text of a JSON string; null if its escapes are wrong."""
    plain = F.substring(string, F.lit(2), F.length(string) - 2)
    return F.when(~string.contains("\\"), plain).otherwise(F.try_variant_get(F.try_parse_json(string), "$", "string"))


def _compact(value: Column) -> Column:
    """An array or object without white space between its tokens; null if it isn't valid."""
    marked = F.regexp_replace(value, NON_FINITE, '$1"' + MARK + '$2"')
    text = F.try_variant_get(F.try_parse_json(F.when(value.rlike(NON_FINITE), marked).otherwise(value)), "$", "string")
    return F.regexp_replace(text, f'"{MARK}([^"]*)"', "$1")


class JsonDocuments:
    """The values of many documents, given their lines (file_id, line_no, line)."""

    def __init__(self, lines: DataFrame, keep: Callable[[DataFrame], DataFrame]):
        pieces = lines.select("file_id", "line_no", F.posexplode(F.regexp_extract_all("line", F.lit(PIECE), F.lit(0))).alias("place", "piece"))
        pieces = pieces.where(F.col("piece").rlike(r"\S"))
        last = F.substring("piece", -1, 1)
        cut = last.isin(*"{}[],")
        pieces = pieces.select(
            "file_id", "line_no", "place", F.floor(F.col("line_no") / BLOCK).alias("block"),
            F.when(cut, last).otherwise("x").alias("cut"),  # x: text that goes on in the next line
            F.when(cut, F.expr("substring(piece, 1, length(piece) - 1)")).otherwise(F.col("piece")).alias("text"),
        )
        depth, cut = F.col("depth"), F.col("cut")
        step = F.when(cut.isin("{", "["), 1).when(cut.isin("}", "]"), -1).otherwise(0)
        pieces = pieces.join(from_earlier_blocks(pieces, {"deep": step}, {"ended": "cut"}), ["file_id", "block"])
        pieces = pieces.withColumns({"depth": F.col("deep") + sum_before(step), "previous": F.coalesce(F.lag("cut").over(in_order()), "ended")})
        # Which record, and which value in it: braces one level deep and commas two levels deep, so far.
        steps = {"parts": ((depth == 1) & (cut == "{")).cast("int"), "commas": ((depth == 2) & (cut == ",")).cast("int")}
        pieces = keep(pieces.drop("deep", "ended").withColumns({f"{k}_here": sum_before(c) for k, c in steps.items()}))
        pieces = pieces.join(from_earlier_blocks(pieces, steps), ["file_id", "block"])
        self.pieces = pieces.withColumns({k: F.col(k) + F.col(f"{k}_here") for k in steps}).drop(*[f"{k}_here" for k in steps])
        self.entries = keep(self._entries())

    def _entries(self) -> DataFrame:
        """One row per value: its part (a record, or a column), name, type and text; ``valid`` if it can be read."""
        ends = (F.col("depth") == 2) & F.col("cut").isin(",", "}", "]")
        text = F.when(ends | (F.col("cut") == "x"), F.col("text")).otherwise(F.concat("text", "cut"))
        whole = F.array_sort(F.collect_list(F.struct("line_no", "place", text.alias("text"))))
        entries = self.pieces.where("depth >= 2").groupBy("file_id", "parts", "commas").agg(whole.alias("pieces"))
        entries = entries.select(
            "file_id", F.col("parts").alias("part"), F.col("commas").alias("number"), F.col("pieces")[0]["line_no"].alias("line_no"),
            F.array_join(F.transform("pieces", lambda p: p["text"]), "\n").alias("entry"),
        )
        value = F.regexp_extract("entry", ENTRY, 2)
        entries = entries.withColumns({"name": _text_of(F.regexp_extract("entry", ENTRY, 1)), "raw": value})
        first = F.substring("raw", 1, 1)
        kind = (
            F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
            .when(F.col("raw").isin("true", "false"), "boolean").when(F.col("raw") == "null", "null").when(F.col("raw").rlike(NUMBER), "number")
        )
        entries = entries.withColumn("json_type", kind)
        text = (
            F.when(kind == "string", F.when(F.col("raw").rlike(f"^{STRING}$"), _text_of(F.col("raw"))))
            .when(kind.isin("object", "array"), _compact(F.col("raw")))
            .when(kind.isin("number", "boolean"), F.col("raw"))
        )
        entries = entries.withColumn("value", text)
        empty = ~F.col("entry").rlike(r"\S")
        valid = empty | (F.col("name").isNotNull() & F.col("json_type").isNotNull() & (F.col("value").isNotNull() | (F.col("json_type") == "null")))
        return entries.select("file_id", "part", "number", "line_no", F.when(~empty, F.col("name")).alias("name"), "json_type", "value",
                              F.coalesce(valid, F.lit(False)).alias("valid"))

    def _column_names(self) -> DataFrame:
        """Names before the parts of objects: (file_id, part, part_name); null where no name stands there."""
        heads = self.pieces.where((F.col("depth") == 1) & F.col("cut").isin("{", "x") & F.col("text").rlike(r"\S"))
        whole = F.array_sort(F.collect_list(F.struct("line_no", "place", "text")))
        text = F.array_join(F.transform("whole", lambda p: p["text"]), "\n")
        return heads.groupBy("file_id", "parts").agg(whole.alias("whole")).select(
            "file_id", (F.col("parts") + 1).alias("part"), _text_of(F.regexp_extract(text, NAME, 1)).alias("part_name"),
            text.rlike(NAME).alias("is_name"))

    def layouts(self) -> DataFrame:
        """The layout of each file that holds one document, array or object: (file_id, json_layout, json_records)."""
        depth, cut, before = F.col("depth"), F.col("cut"), F.coalesce("previous", F.lit(""))
        blank = ~F.col("text").rlike(r"\S")
        step = F.when(cut.isin("{", "["), 1).when(cut.isin("}", "]"), -1).otherwise(0)
        # Parts are separated by single commas, and so are the values in them.
        apart = F.when(cut == ",", blank & (before == "}")).when(cut == "{", before.isin("[", "{", ",", "x")).when(
            cut.isin("]", "}"), blank & before.isin("[", "{", "}")).otherwise(cut == "x")
        in_part = F.when(cut == ",", ~blank | before.isin("}", "]", "x")).when(cut == "}", ~blank | (before != ",")).otherwise(cut != "]")
        shape = self.pieces.groupBy("file_id").agg(
            F.max(F.when(depth == 0, F.when(blank, cut).otherwise(""))).alias("opens"),
            F.max(F.when(depth + step == 0, cut)).alias("closes"),
            (F.count_if(depth <= 0) == 1).alias("one"), (F.sum(step) == 0).alias("balanced"),
            F.min(F.when(depth == 1, apart).when(depth == 2, in_part).otherwise(True)).alias("in_order"),
            F.count_if((depth == 1) & (cut == "{")).alias("parts"),
        )
        values = self.entries.groupBy("file_id").agg(F.min("valid").alias("valid"), F.count_distinct("name").alias("keys"))
        names = self._column_names().groupBy("file_id").agg(F.count("*").alias("names"), F.min("is_name").alias("named"))
        shape = shape.join(values, "file_id", "left").join(names, "file_id", "left").fillna(0, ["names", "keys"])
        array = (F.col("opens") == "[") & (F.col("closes") == "]") & (F.col("names") == 0)
        object_ = (F.col("opens") == "{") & (F.col("closes") == "}") & (F.col("names") == F.col("parts")) & F.coalesce("named", F.lit(True))
        good = F.col("one") & F.col("balanced") & F.col("in_order") & F.coalesce("valid", F.lit(True)) & (array | object_)
        return shape.where(good).select(
            "file_id", F.when(array, "array").otherwise("object").alias("json_layout"), F.when(array, F.col("parts")).otherwise(F.col("keys")).alias("json_records"))

    def records(self, files: DataFrame) -> DataFrame:
        """Records of the given files (file_id, json_layout): (file_id, record_index, first_line, line_no, cells).

        ``cells`` holds the record's keys as (number, column_name, json_type, value) in document
        order. A record's number is the line it starts on, or its place if records share a line.
        """
        entries = self.entries.join(files.select("file_id", "json_layout"), "file_id")
        columns = self._column_names().drop("is_name")
        is_array = F.col("json_layout") == "array"
        cells = entries.join(columns, ["file_id", "part"], "left").where(is_array | F.col("name").isNotNull()).select(
            "file_id", F.when(is_array, F.col("part") - 1).otherwise(F.col("name").try_cast("long")).alias("record_index"), "line_no",
            F.struct("number", F.when(is_array, F.col("name")).otherwise(F.col("part_name")).alias("column_name"), "json_type", "value").alias("cell"),
        )
        records = cells.groupBy("file_id", "record_index").agg(
            F.min("line_no").alias("first_value"),
            F.filter(F.array_sort(F.collect_list("cell")), lambda c: c["column_name"].isNotNull()).alias("cells"),
        )
        starts = self.pieces.where((F.col("depth") == 1) & (F.col("cut") == "{")).join(
            files.where(F.col("json_layout") == "array").select("file_id"), "file_id", "left_semi")
        apart = starts.groupBy("file_id").agg((F.count("*") == F.count_distinct("line_no")).alias("apart"))
        starts = starts.select("file_id", F.col("parts").alias("record_index"), F.col("line_no").alias("start"))
        first = F.coalesce("start", "first_value")
        return records.join(starts, ["file_id", "record_index"], "left").join(apart, "file_id", "left").select(
            "file_id", "record_index", first.alias("first_line"),
            F.when(F.col("apart"), first).otherwise(F.col("record_index") + 1).cast("int").alias("line_no"), "cells")


def cell_of(cells: Column, name: Column) -> Column:
    """A record's cell under a name; the last one if the document repeats it."""
    return F.try_element_at(F.filter(cells, lambda c: c["column_name"] == name), F.lit(-1))
