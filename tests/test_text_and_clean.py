from pyspark.sql import functions as F

from quarry.functions.clean import clean_age, clean_flag, clean_key, parse_date, repair_boolean
from quarry.functions.text import null_if_token, split_csv, suffix_of


def test_split_csv_handles_quotes_padding_and_empty_fields(spark):
    df = spark.createDataFrame([('1,"Doe, Jane", padded ,,"say ""hi"""',)], ["line"])
    fields = df.select(split_csv(F.col("line")).alias("f")).first().f
    assert fields == ["1", "Doe, Jane", " padded ", "", 'say "hi"']


def test_null_tokens_are_exact(spark):
    vals = ["NA", "na", " NA", "", "None", "#N/A N/A", "x"]
    df = spark.createDataFrame([(v,) for v in vals], ["v"])
    out = [r.o for r in df.select(null_if_token(F.col("v")).alias("o")).collect()]
    assert out == [None, "na", " NA", None, None, None, "x"]


def test_suffix(spark):
    df = spark.createDataFrame([("/a/b.c/file.CSV",), ("/a/noext",), ("/x/y.json",)], ["p"])
    assert [r.s for r in df.select(suffix_of(F.col("p")).alias("s")).collect()] == ["CSV", None, "json"]


def test_cleaning_rules_and_idempotence(spark):
    rows = [(" 42 ", "28.5", "2024/01/21", " Yes "), ("42.0", "-5", "Jan 5 2024", "active"),
            ("", "unknown", "00/00/0000", None), (None, "NaN", "2024-02-30", "no"),
            ("7", " 1e1 ", "2024-03-31T23:59:59", "TRUE")]
    df = spark.createDataFrame(rows, "k string, a string, d string, f string")
    out = df.select(clean_key(F.col("k")).alias("k"), clean_age(F.col("a")).alias("a"),
                    parse_date(F.col("d")).alias("d"), clean_flag(F.col("f")).alias("f")).collect()
    assert [r.k for r in out] == ["42", "42.0", None, None, "7"]
    assert [r.a for r in out] == [28, -5, 0, 0, 10]
    assert [str(r.d) if r.d else None for r in out] == ["2024-01-21", "2024-01-05", None, None, "2024-03-31"]
    assert [r.f for r in out] == [True, True, False, False, True]
    # Cleaning the cleaned values as text changes nothing.
    again = spark.createDataFrame(out).select(
        clean_key(F.col("k")).alias("k"), clean_age(F.col("a").cast("string")).alias("a"),
        parse_date(F.col("d").cast("string")).alias("d"), clean_flag(F.col("f").cast("string")).alias("f"),
    ).collect()
    assert again == out


def test_repair_boolean_is_case_sensitive(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("0",), ("yes",)], ["v"])
    assert [r.b for r in df.select(repair_boolean(F.col("v")).alias("b")).collect()] == [True, None, False, None]


def test_long_quoted_lines_split_without_blowing_the_stack(spark):
    # A made-up line of 20,000 quoted fields, each holding a comma and a doubled quote.
    line = ",".join(['"a,""b"""'] * 20_000)
    df = spark.createDataFrame([(line,)], ["line"])
    fields = df.select(split_csv(F.col("line")).alias("f")).first().f
    assert len(fields) == 20_000 and set(fields) == {'a,"b"'}
