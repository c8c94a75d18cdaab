"""Run-log analytics: the normalised runs table and the reports and alerts over it.

Every report reads ``run_log``'s normalised rows: one row per run id, one status
word for success, duration and throughput. All reports are aggregations, so
Spark combines them map-side; the streak detector uses block-wise running
counts so a pipeline with a third of all runs is not sorted in one task.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.util import round_half_up, side_by_side
from quarry.sources.store import AppendTable, new_run_root
from quarry.sources.tables import literal_rows, read_table

WINDOW_END = _dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Upper bounds of the run histograms' buckets (the last is +infinity).
HISTOGRAM_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]

SLOW_RUN_SECONDS = 300
LOW_QUALITY_SCORE = 80
STREAK_ALERT_LENGTH = 3

RUN_COLUMNS = [
    "run_id", "pipeline", "pipeline_id", "start_time", "end_time", "status", "stage", "processing_mode",
    "rows_processed", "duration_seconds", "throughput", "data_quality_score", "error_count", "run_date",
]


def normalise_runs(raw: DataFrame) -> DataFrame:
    """One row per run id with one status word for success, duration, throughput and run date."""
    runs = raw.dropDuplicates(["run_id"])
    status = F.when(F.col("status").isin("success", "completed"), "success").otherwise(F.col("status"))
    dur = F.col("execution_time_seconds")
    return runs.select(
        "run_id", "pipeline", "pipeline_id", "start_time", "end_time", status.alias("status"), "stage",
        "processing_mode", "batch_size", "file_id", "rows_processed", dur.alias("duration_seconds"),
        F.when(dur != 0, F.col("rows_processed") / dur).alias("throughput"),
        "data_quality_score", "error_messages",
        F.when(F.col("error_messages").isNull(), 0).otherwise(F.size("error_messages")).cast("int").alias("error_count"),
        F.to_date("start_time").alias("run_date"),
    )


def run_log(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Append the normalised runs to the ``runs`` table (partitioned by run date) and read it back.

    Runs already stored under the same run id are not appended again.
    """
    runs = normalise_runs(read_table(spark, base, "pipeline_runs")).select(*RUN_COLUMNS)
    table = AppendTable(spark, store_root or new_run_root(spark, "runs"), "runs", ["run_id"], ["run_date"])
    table.append(runs)
    return table.read().select(*RUN_COLUMNS)


def record_run(spark: SparkSession, root: str, pipeline: str, started, seconds: float, status: str,
               stage: str, rows: int, errors: list[str], file_id: int | None = None,
               score: float | None = None) -> None:
    """Append one job's own run record to the ``runs`` table under ``root``."""
    run_id = uuid.uuid4().int >> 65
    ended = started + _dt.timedelta(seconds=seconds)
    row = [(run_id, pipeline, f"{pipeline}_{started:%Y%m%d_%H%M%S}", started, ended, status, stage, "batch",
            int(rows), float(seconds), (rows / seconds) if seconds else None, score, len(errors), started.date())]
    schema = T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("pipeline", T.StringType()),
        T.StructField("pipeline_id", T.StringType()), T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()), T.StructField("status", T.StringType()),
        T.StructField("stage", T.StringType()), T.StructField("processing_mode", T.StringType()),
        T.StructField("rows_processed", T.LongType()), T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("throughput", T.DoubleType()), T.StructField("data_quality_score", T.DoubleType()),
        T.StructField("error_count", T.IntegerType()), T.StructField("run_date", T.DateType()),
    ])
    AppendTable(spark, root, "runs", ["run_id"], ["run_date"]).append(literal_rows(spark, row, schema))


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return normalise_runs(read_table(spark, base, "pipeline_runs"))


def daily_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC start date: runs, successes, failures, success percent, rows, mean duration, failed run ids."""
    r = _runs(spark, base)
    ok = F.col("status") == "success"
    return r.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(ok).alias("successful_runs"),
        F.sum(F.coalesce(F.col("duration_seconds"), F.lit(0.0))).alias("_dur"),
        F.sum("rows_processed").alias("total_rows"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "failed", F.col("run_id")))).alias("failed_run_ids"),
    ).select(
        "run_date", "total_runs", "successful_runs",
        (F.col("total_runs") - F.col("successful_runs")).alias("failed_runs"),
        (F.lit(100.0) * F.col("successful_runs") / F.col("total_runs")).alias("success_rate"),
        F.col("total_rows").cast("long"),
        round_half_up(F.col("_dur") / F.col("total_runs"), 2).alias("avg_execution_seconds"),
        "failed_run_ids",
    )


def _in_window(as_of, hours: int):
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_interval(hours=F.lit(hours))
    return (F.col("start_time") >= start) & (F.col("start_time") < end)


def run_statistics(spark: SparkSession, base: str, as_of=WINDOW_END, hours: int = 24) -> DataFrame:
    """Statistics of runs started in the trailing window; an empty window gives zeros."""
    r = _runs(spark, base).where(_in_window(as_of, hours))
    has_dur = F.col("duration_seconds").isNotNull()
    agg = r.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "success").alias("successful_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.sum("rows_processed").alias("total_rows"),
        F.sum(F.when(has_dur, F.col("rows_processed"))).alias("_rows_timed"),
        F.sum("duration_seconds").alias("_dur"),
        F.avg("data_quality_score").alias("avg_quality_score"),
    )
    return agg.select(
        "total_runs", "successful_runs", "failed_runs",
        F.coalesce(F.try_divide(F.col("successful_runs").cast("double"), F.col("total_runs")), F.lit(0.0)).alias("success_rate"),
        F.coalesce(F.col("avg_duration"), F.lit(0.0)).alias("avg_duration"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.try_divide(F.col("_rows_timed").cast("double"), F.col("_dur")), F.lit(0.0)).alias("throughput"),
        F.coalesce(F.col("avg_quality_score"), F.lit(0.0)).alias("avg_quality_score"),
    )


def error_summary(spark: SparkSession, base: str, as_of=WINDOW_END, hours: int = 24) -> DataFrame:
    """One row per error message of each failed run started in the trailing window."""
    r = _runs(spark, base).where(_in_window(as_of, hours) & (F.col("status") == "failed"))
    return r.select("run_id", "pipeline", "start_time", "stage", F.posexplode("error_messages").alias("p", "error_message")).select(
        "run_id", "pipeline", "start_time", "stage", (F.col("p") + 1).cast("int").alias("position"), "error_message"
    )


def alerts_for(runs: DataFrame) -> DataFrame:
    """Slow, failed and low-quality alerts, one row per run and alert type."""
    kinds = F.array_compact(F.array(
        F.when(F.col("duration_seconds") > SLOW_RUN_SECONDS, F.lit("SLOW_EXECUTION")),
        F.when(F.col("status") == "failed", F.lit("PIPELINE_FAILURE")),
        F.when(F.col("data_quality_score") < LOW_QUALITY_SCORE, F.lit("DATA_QUALITY_ISSUE")),
    ))
    return runs.select(
        "run_id", F.explode(kinds).alias("alert_type"), "pipeline",
        F.coalesce(F.col("end_time"), F.col("start_time")).alias("alert_time"),
    )


def run_alerts(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Alerts over every logged run, appended to the ``alerts`` table and read back."""
    alerts = alerts_for(_runs(spark, base))
    table = AppendTable(spark, store_root or new_run_root(spark, "alerts"), "alerts", ["run_id", "alert_type"])
    table.append(alerts)
    return table.read()


def _running_by_day(runs: DataFrame) -> DataFrame:
    """Per pipeline, each run's rank in (start_time, run_id) order and the rank of
    the latest non-failed run at or before it, computed by day blocks."""
    r = runs.withColumn("_day", F.to_date("start_time")).withColumn("_ok", F.col("status") != "failed")
    inner = Window.partitionBy("pipeline", "_day").orderBy("start_time", "run_id")
    r = r.withColumn("_local", F.row_number().over(inner))
    r = r.withColumn("_local_ok", F.max(F.when(F.col("_ok"), F.col("_local"))).over(
        inner.rowsBetween(Window.unboundedPreceding, 0)))
    days = r.groupBy("pipeline", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("_ok"), F.col("_local"))).alias("_day_ok")
    )
    before = Window.partitionBy("pipeline").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "pipeline", "_day",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        "_n", "_day_ok",
    )
    days = days.withColumn("_ok_abs", F.col("_off") + F.col("_day_ok"))
    days = days.withColumn("_prev_ok", F.max("_ok_abs").over(before))
    out = r.join(days.select("pipeline", "_day", "_off", "_prev_ok"), ["pipeline", "_day"])
    return out.select(
        "*",
        (F.col("_off") + F.col("_local")).alias("rank"),
        F.coalesce(F.col("_off") + F.col("_local_ok"), F.col("_prev_ok"), F.lit(0)).alias("ok_rank"),
    )


def failure_streaks_of(runs: DataFrame) -> DataFrame:
    """Failed runs that are the third or later consecutive failure of their pipeline."""
    ranked = _running_by_day(runs.select("run_id", "pipeline", "start_time", "status"))
    streak = (F.col("rank") - F.col("ok_rank")).cast("int")
    return ranked.where(F.col("status") == "failed").select(
        "run_id", "pipeline", "start_time", streak.alias("streak_length")
    ).where(F.col("streak_length") >= STREAK_ALERT_LENGTH)


def failure_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Failed runs that are the third or later consecutive failure of their pipeline."""
    return failure_streaks_of(_runs(spark, base))


def run_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Runs per status and cumulative buckets of run duration and of positive quality scores."""
    r = _runs(spark, base)
    by_status = r.groupBy(F.col("status").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("runs_total").alias("metric"), "label", F.lit(None).cast("double").alias("le"), "value"
    )
    parts = []
    for metric, col, keep in (
        ("duration_seconds", F.col("duration_seconds"), F.col("duration_seconds").isNotNull()),
        ("quality_score", F.col("data_quality_score"), F.col("data_quality_score") > 0),
    ):
        obs = F.when(keep, col)
        aggs = [F.count_if(keep & (col <= F.lit(b))).cast("double").alias(f"b{i}") for i, b in enumerate(HISTOGRAM_BOUNDS[:-1])]
        aggs += [F.count(obs).cast("double").alias("n"), F.coalesce(F.sum(obs), F.lit(0.0)).cast("double").alias("s")]
        one = r.agg(*aggs)
        rows = [
            F.struct(F.lit(None).cast("string").alias("label"), F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("value"))
            for i, b in enumerate(HISTOGRAM_BOUNDS[:-1])
        ]
        rows.append(F.struct(F.lit(None).cast("string").alias("label"), F.lit(float("inf")).alias("le"), F.col("n").alias("value")))
        rows.append(F.struct(F.lit("count").alias("label"), F.lit(None).cast("double").alias("le"), F.col("n").alias("value")))
        rows.append(F.struct(F.lit("sum").alias("label"), F.lit(None).cast("double").alias("le"), F.col("s").alias("value")))
        parts.append(one.select(F.lit(metric).alias("metric"), F.inline(F.array(*rows))))
    out = by_status
    for p in parts:
        out = out.unionByName(p)
    return out


def run_status(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline: total and running runs, the latest run and the latest failure time."""
    r = _runs(spark, base)
    last = F.max_by(F.struct("run_id", "status", "start_time"), F.struct("start_time", "run_id"))
    return r.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "running").alias("running_runs"),
        last.alias("_last"),
        F.max(F.when(F.col("status") == "failed", F.col("start_time"))).alias("last_failed_at"),
    ).select(
        "pipeline", "total_runs", "running_runs", F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.status").alias("last_status"), F.col("_last.start_time").alias("last_start_time"),
        "last_failed_at",
    )


def mode_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Batch throughput against the best streaming or micro-batch setting, with a verdict."""
    r = _runs(spark, base).where((F.col("status") == "success") & (F.col("duration_seconds") > 0))
    batch = r.where(F.col("processing_mode") == "batch").agg(
        (F.sum("rows_processed") / F.sum("duration_seconds")).alias("batch_throughput")
    )
    settings = r.where(F.col("processing_mode").isin("micro_batch", "streaming")).groupBy(
        "processing_mode", "batch_size"
    ).agg((F.sum("rows_processed") / F.sum("duration_seconds")).alias("tp"))
    rank = F.struct(F.col("tp"), (F.col("processing_mode") == "streaming").alias("s"), (-F.col("batch_size")).alias("b"))
    best = settings.agg(F.max_by(F.struct("processing_mode", "batch_size", "tp"), rank).alias("best"))
    both = side_by_side(batch, best)
    bt, tp = F.col("batch_throughput"), F.col("best.tp")
    return both.select(
        bt.alias("batch_throughput"), F.col("best.processing_mode").alias("best_mode"),
        F.col("best.batch_size").cast("int").alias("best_batch_size"), tp.alias("best_throughput"),
        ((tp / bt - 1) * 100).alias("throughput_gain_pct"),
        F.when(tp > 1.1 * bt, "streaming").when(bt > 1.1 * tp, "batch").otherwise("comparable").alias("verdict"),
    )
