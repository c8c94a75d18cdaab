"""Loading the landing zone's tables and size-checked joins against small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = [
    "inbox_files",
    "inbox_lines",
    "user_accounts",
    "file_manifest",
    "stream_records",
    "pipeline_runs",
    "query_log",
    "schema_registry",
    "quality_rules",
]

# Rows a dimension-like side may hold before a join stops broadcasting it.
BROADCAST_ROW_LIMIT = 2_000_000


# Tables whose rows carry text that every job parses with regular expressions.
PARSED_TABLES = {"inbox_lines", "stream_records", "query_log"}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the landing zone, stored as ``<base>/<name>.parquet``.

    A text table whose scan yields fewer splits than the cluster has cores (a
    small table written as one row group) is spread round-robin over the cores,
    so the parsing that follows runs in parallel. Large tables scan into many
    splits already and are left alone, so no shuffle is added at scale.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    if name in PARSED_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def register_tables(spark: SparkSession, base: str, names: list[str] | None = None) -> list[str]:
    """Register the landing zone's tables as temporary views under their names."""
    names = names or LANDING_TABLES
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return names


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    rows_bound: int | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a side whose size grows with the number of files or keys, not rows.

    ``rows_bound`` is a proven upper bound on the small side's rows (for example
    the number of landed files for a one-row-per-file table); without it the
    side is counted. It is broadcast only under ``limit`` rows, otherwise the
    join is left to a shuffle join where adaptive execution splits skewed keys.
    """
    bound = small.count() if rows_bound is None else rows_bound
    if bound <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def literal_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small DataFrame of driver-side values, built from literals inside the JVM.

    Used for a handful of metadata rows (commit records, log entries, report
    rows); unlike ``createDataFrame`` on Python objects it needs no Python
    worker when the plan runs.
    """
    from pyspark.sql.types import ArrayType, StructType, _parse_datatype_string

    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    fields = st.fields

    def lit(value, field):
        if isinstance(field.dataType, ArrayType):
            if value is None:
                return F.lit(None).cast(field.dataType)
            return F.array(*[F.lit(v) for v in value]).cast(field.dataType)
        return F.lit(value).cast(field.dataType)

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[lit(v, f).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in fields]
    )
