"""From raw documents to training batches: clean, deduplicate, decontaminate, redact, pack.

Each stage takes (spark, docs, tables_dir) and gives the documents for the next
one; the last gives them with their batches. Stages are written in between, so
each starts from the rows its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.frames import documents, keep
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import pack, word_count
from quarry.llm.secrets import redact_secrets
from quarry.llm.toxicity import drop_toxic


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(spark, docs, tables_dir)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def batch(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into batches with little padding."""
    return pack(docs.withColumn("n_tokens", word_count()))


STAGES = [
    ("toxicity", clean),
    ("near-duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", batch),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
