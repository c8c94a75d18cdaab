"""Operational views of the landing zone: how late stream data arrives and how healthy each source is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.inbox import Inbox
from quarry.sources.jobs import preflight
from quarry.sources.tables import read_table

# Lateness thresholds in seconds: a minute, an hour and a day.
LATENESS = [("late_1m", 60), ("late_1h", 3600), ("late_1d", 86400)]


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per source and event day: records and how many first arrived later than each threshold.

    Redeliveries are folded into their record's first arrival (one aggregation
    by record id), so a record delivered three times counts once.
    """
    s = read_table(spark, base, "stream_records")
    first = s.groupBy("record_id").agg(
        F.min("arrived_at").alias("arrived_at"), F.min_by(F.struct("source", "event_time"), "arrived_at").alias("r"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    lag = F.col("arrived_at").cast("double") - F.col("r.event_time").cast("double")
    return first.groupBy(F.col("r.source").alias("source"), F.to_date("r.event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("deliveries").alias("deliveries"),
        *[F.count_if(lag > secs).alias(name) for name, secs in LATENESS],
        F.max(lag).alias("max_lag_seconds"),
    )


def source_health(spark: SparkSession, base: str) -> DataFrame:
    """Per source system: landed files and bytes, unreadable and preflight-failed files, and the backlog."""
    inbox = Inbox.load(spark, base)
    inv = inbox.inventory.select("file_id", "verdict")
    pre = preflight(inbox).select("file_id", "is_valid")
    done = read_table(spark, base, "file_manifest").select("file_id").distinct().withColumn("_done", F.lit(True))
    f = inbox.dispatch.join(inv, "file_id").join(pre, "file_id").join(done, "file_id", "left")
    return f.groupBy(F.coalesce(F.col("source_system"), F.lit("unknown")).alias("source_system")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(F.col("verdict") != "ok").alias("unreadable_files"),
        F.count_if(~F.col("is_valid")).alias("preflight_failures"),
        F.count_if(F.col("_done").isNull()).alias("pending_files"),
    )
