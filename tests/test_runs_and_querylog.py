import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators import querylog, runs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _raw_runs(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_id long, pipeline_id string, pipeline string, file_id long, start_time timestamp, end_time timestamp, "
        "status string, stage string, processing_mode string, batch_size int, rows_processed long, "
        "execution_time_seconds double, data_quality_score double, error_messages array<string>")


def _brute_streaks(rows):
    out, streak = set(), {}
    for r in sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[2], r[4], r[0])):
        s = streak.get(r[2], 0) + 1 if r[6] == "failed" else 0
        streak[r[2]] = s
        if s >= 3:
            out.add((r[0], s))
    return out


def test_failure_streaks_match_brute_force_across_days(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        t = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 5))
        status = rnd.choice(["failed", "failed", "success", "completed", "running"])
        rows.append((i, f"p{i}", rnd.choice(["a", "b"]), None, t, t, status, "load", "batch", None, 1, 1.0, None, None))
    rows.append(rows[5])  # a run appended twice
    got = {(r.run_id, r.streak_length) for r in runs.failure_streaks_of(runs.normalise_runs(_raw_runs(spark, rows))).collect()}
    assert got == _brute_streaks(rows)


def test_run_log_normalises(spark):
    rows = [(1, "p", "a", None, T0, None, "completed", "completed", "batch", None, 10, 0.0, None, None),
            (1, "p", "a", None, T0, None, "completed", "completed", "batch", None, 10, 0.0, None, None),
            (2, "p", "a", None, T0, None, "failed", "load", "batch", None, 10, 4.0, 50.0, ["x", "y"])]
    out = {r.run_id: r for r in runs.normalise_runs(_raw_runs(spark, rows)).collect()}
    assert len(out) == 2
    assert out[1].status == "success" and out[1].throughput is None and out[1].error_count == 0
    assert out[2].throughput == 2.5 and out[2].error_count == 2
    alerts = {(r.run_id, r.alert_type) for r in runs.alerts_for(runs.normalise_runs(_raw_runs(spark, rows))).collect()}
    assert alerts == {(2, "PIPELINE_FAILURE"), (2, "DATA_QUALITY_ISSUE")}


# Console texts made up for the test.
SQL = [
    (1, "-- dashboard\nSELECT * FROM users WHERE name LIKE '%ann%'"),
    (2, "with t as (select 1) select * from t order by 1"),
    (3, "DELETE FROM users;"),
    (4, "update users set age = 1 where id = 2"),
    (5, "UPDATE users SET age = 1"),
    (6, "DROP TABLE users"),
    (7, "EXPLAIN SELECT 1"),
    (8, "select a from t where a = 1 or b = 2 or c = 3 or d = 4 and e not in (1,2) order by a"),
    (9, "SELECT x FROM a JOIN b ON a.i = b.i JOIN c ON c.i = a.i JOIN d ON d.i = a.i GROUP BY x HAVING count(*) > 1"),
]


def _log(spark):
    rows = [(i, s, T0, 1.0, 1, 1, False, None) for i, s in SQL]
    return spark.createDataFrame(rows, "query_id long, sql_query string, executed_at timestamp, "
                                 "execution_time_seconds double, row_count long, column_count int, cached boolean, error_message string")


def test_classify_lint_complexity(spark):
    log = _log(spark)
    types = {r.query_id: r.t for r in log.select("query_id", querylog.query_type_of(F.col("sql_query")).alias("t")).collect()}
    assert types == {1: "select", 2: "select", 3: "delete", 4: "update", 5: "update", 6: "ddl", 7: "unknown", 8: "select", 9: "select"}
    lint = {(r.query_id, r.finding) for r in querylog.lint_findings(log).collect()}
    assert (1, "select_star") in lint and (1, "wildcard_like") in lint
    assert (3, "delete_without_where") in lint
    assert (4, "update_without_where") not in lint and (5, "update_without_where") in lint
    assert (6, "drop_table") in lint
    assert (8, "or_chain") in lint and (8, "not_in") in lint
    c = {r.query_id: r for r in querylog.complexity_of(log).collect()}
    assert c[9].score == 2 + 1 + 2 and c[9].complexity == "moderate" and c[9].table_count == 4
    assert c[2].score == 2 + 3 + 1 and c[2].complexity == "complex" and c[2].table_count == 1
