"""Shared frame helpers: the documents, frames kept once written, and columns that can't clash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.store import keep


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def boxed(df: DataFrame, **keys) -> DataFrame:
    """Put all of a row's columns into one struct ``row`` beside the given key columns.

    Whatever the caller's columns are called, they can't clash with the names
    an operator adds; ``row.*`` brings them back.
    """
    return df.select(*[c.alias(name) for name, c in keys.items()], F.struct("*").alias("row"))
