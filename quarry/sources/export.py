"""CSV export of a table: header row, RFC 4180 quoting, values exactly as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.store import new_run_root
from quarry.sources.tables import read_table

# Writer and reader options: quote only where needed, double inner quotes, keep
# surrounding white space, write null as an empty field and timestamps with
# microseconds and offset so they read back as the same instant.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# What an empty text is read as, since the reader would take it for the null value.
EMPTY_MARK = "\ue000"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header in every part file."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    text = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", EMPTY_MARK).csv(path)
    return text.select(*[F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)).alias(c) for c in columns])


def csv_export(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Export the account table to CSV and read it back as text, one row per account."""
    table = read_table(spark, base, "user_accounts")
    path = f"{store_root or new_run_root(spark, 'export')}/user_accounts_csv"
    export_csv(table, path)
    back = read_csv_text(spark, path, table.columns)
    return back.select(*[F.col(c) for c in table.columns])
