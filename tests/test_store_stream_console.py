import datetime as dt

import pytest

from quarry.operators import runs
from quarry.plans.console import ReadOnlyViolation, check_read_only, run_sql
from quarry.sources import export
from quarry.sources.export import csv_export
from quarry.sources.store import AppendTable, SnapshotTable
from quarry.sources.tables import read_table


def test_snapshot_commit_skips_replayed_batch(spark, root):
    t = SnapshotTable(spark, root, "t")
    assert t.read() is None
    t.commit(spark.range(3), batch_id=0)
    t.commit(spark.range(5), batch_id=0)
    assert t.read().count() == 3
    t.commit(spark.range(7), batch_id=1)
    assert t.read().count() == 7 and t.latest()["version"] == 2


def test_append_table_skips_stored_keys(spark, root):
    a = AppendTable(spark, root, "a", ["id"])
    a.append(spark.range(4))
    a.append(spark.range(6))
    assert sorted(r.id for r in a.read().collect()) == list(range(6))


def test_read_only_gate(spark):
    for good in ["-- note\nWITH x AS (SELECT 1) SELECT * FROM x", "select 'drop table users' as s;",
                 "SELECT replace(path, '/', '_') FROM t WHERE a > :a", "VALUES (1)", "TABLE t"]:
        check_read_only(spark, good)
    for bad in ["DELETE FROM t", "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x", "SELECT 1; DROP TABLE t",
                "CREATE TABLE t AS SELECT 1", "SET spark.sql.ansi.enabled=false", "",
                "WITH x AS (SELECT '--' AS c) INSERT INTO t SELECT * FROM x",
                "FROM a INSERT INTO b SELECT * INSERT INTO c SELECT *", "EXECUTE IMMEDIATE 'DROP TABLE t'",
                "BEGIN DROP TABLE t; END", "CACHE TABLE t",
                "SELECT (SELECT max(b) FROM (SELECT TRANSFORM(a) USING 'cat' AS (b) FROM t))",
                "WITH x AS (SELECT TRANSFORM(a) USING 'cat' AS (b) FROM t) SELECT * FROM x"]:
        with pytest.raises(ReadOnlyViolation):
            check_read_only(spark, bad)


def test_run_sql_caps_binds_and_logs(spark, smallest, root):
    out = run_sql(spark, smallest, "SELECT user_id FROM user_accounts WHERE age > :a", args={"a": 30}, max_rows=5,
                  store_root=root)
    assert out.count() == 5
    log = spark.read.parquet(f"{root}/query_log").collect()
    assert len(log) == 1 and log[0].row_count == 5 and log[0].error_message is None


def test_csv_export_round_trip(spark, smallest, root):
    back = {r.user_id: r for r in csv_export(spark, smallest, store_root=root).collect()}
    src = read_table(spark, smallest, "user_accounts").collect()
    assert len(back) == len(src)
    for r in src:
        b = back[r.user_id]
        assert b.name == r.name and b.email == r.email
        assert b.age == str(r.age) and b.is_active == str(r.is_active).lower()
        assert b.sign_up_date == r.sign_up_date.isoformat()
        parsed = dt.datetime.fromisoformat(b.created_at)
        assert parsed == r.created_at.astimezone(dt.timezone.utc) or parsed.replace(tzinfo=None) == r.created_at.replace(tzinfo=None)


def test_csv_keeps_empty_text_and_null_apart(spark, root):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, " a,b ")], "k int, v string")
    export.export_csv(rows, root)
    assert sorted(map(tuple, export.read_csv_text(spark, root, ["k", "v"]).collect())) == [("1", ""), ("2", None), ("3", " a,b ")]
