"""Schema evolution and loads with unlisted columns: every step happens, and values match plain Python."""

from __future__ import annotations

import datetime as dt

from quarry.operators.schema import evolve, migration_table, version_table, written_names
from quarry.plans.evolving import evolving_account_load, last_values
from quarry.plans.guarded import run_guarded_ingest
from quarry.sources.store import SnapshotTable
from quarry.sources.tables import read_table

# Made-up users whose files bring columns that nobody listed, some with awkward names.
FILES = {
    1: ["user_id,age,signup_date,is_active,Name", "a,30,2024-01-01,yes,Ann", "b,31,2024-01-02,no,Bob"],
    2: ["user_id,age,address.city,name", "a,x,Oslo,ann", "c,40,Rome,", ",41,Bonn,nobody"],
    3: ["is_active,full name,user_id,age,signup_date,sign_up_date", "true,A B,a,33,old,2024-01-03", "false,NA,b,34,old,"],
}
LATER = {4: ["user_id,age,signup_date,is_active,AGE,plan", "a,50,2024-02-01,yes,51,gold", "d,20,2024-02-02,yes,21,"]}


def landing(spark, smallest, folder, files: dict[int, list[str]]) -> str:
    rows = [(i, f"/in/{i}.csv", sum(len(x) + 1 for x in text), dt.datetime(2024, 3, i, tzinfo=dt.timezone.utc), "test") for i, text in files.items()]
    spark.createDataFrame(rows, "file_id long, path string, size_bytes long, landed_at timestamp, source_system string").write.parquet(f"{folder}/inbox_files.parquet")
    lines = [(i, n, line) for i, text in files.items() for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{folder}/inbox_lines.parquet")
    read_table(spark, smallest, "schema_registry").write.parquet(f"{folder}/schema_registry.parquet")
    read_table(spark, smallest, "file_manifest").write.parquet(f"{folder}/file_manifest.parquet")
    accounts = read_table(spark, smallest, "user_accounts").limit(1).selectExpr(
        "'a' AS user_id", "'old' AS name", "'a@b.c' AS email", "age", "sign_up_date", "is_active", "'free' AS subscription_tier", "created_at", "updated_at")
    accounts.write.parquet(f"{folder}/user_accounts.parquet")
    return str(folder)


def added(row) -> dict[str, str]:
    assert [c.column_name for c in row.added] == sorted(c.column_name for c in row.added)
    return {c.column_name: c.value for c in row.added}


def test_each_column_keeps_its_last_value(spark, smallest, tmp_path, root):
    found = {r.user_id: r for r in evolving_account_load(spark, landing(spark, smallest, tmp_path / "first", FILES), store_root=root).collect()}
    assert sorted(found) == ["a", "b", "c"]
    a, b, c = found["a"], found["b"], found["c"]
    assert (a.name, a.email, a.age, a.sign_up_date, a.is_active, a.subscription_tier) == ("ann", "a@b.c", 33, dt.date(2024, 1, 3), True, "free")
    assert added(a) == {"Name": "Ann", "address.city": "Oslo", "full name": "A B", "signup_date": "old"}
    # The last record of b has no readable date and is set aside, so the one before it counts.
    assert (b.name, b.age, b.sign_up_date, b.is_active, added(b)) == (None, 31, dt.date(2024, 1, 2), False, {"Name": "Bob"})
    # A file without a flag or date is filled with the defaults.
    assert (c.name, c.age, c.sign_up_date, c.is_active, added(c)) == (None, 40, dt.date(2024, 3, 31), True, {"address.city": "Rome"})
    rejected = spark.read.parquet(f"{root}/rejected_records").collect()
    assert {(r.file_id, r.line_no, r.reason) for r in rejected} == {(2, 4, "null_key"), (3, 3, "null_sign_up_date")}

    versions = version_table(spark, root)
    first = versions.read().agg({"version": "max"}).first()[0]
    later = landing(spark, smallest, tmp_path / "second", LATER)
    found = {r.user_id: r for r in evolving_account_load(spark, later, store_root=root).collect()}
    assert sorted(found) == ["a", "b", "c", "d"]
    assert added(found["a"]) == {"AGE": "51", "Name": "Ann", "address.city": "Oslo", "full name": "A B", "plan": "gold", "signup_date": "old"}
    assert (found["a"].age, found["b"].age, added(found["d"])) == (50, 31, {"AGE": "21"})
    assert versions.read().agg({"version": "max"}).first()[0] == first + 1
    logged = {r.version: r.added_columns for r in migration_table(spark, root).read().collect()}
    assert logged[first + 1] == ["AGE", "plan"]


def test_evolution_acts_once(spark, smallest, tmp_path, root):
    base = landing(spark, smallest, tmp_path / "in", FILES)
    result = evolve(spark, base, store_root=root)
    done = {(r.file_id, r.action, r.column_name, r.detail, r.new_version) for r in result.report.collect()}
    known = read_table(spark, smallest, "schema_registry").where("table_name = 'users'").agg({"version": "max"}).first()[0]
    assert {(r[0], r[2], r[4]) for r in done if r[1] == "add_column"} == {
        (1, "Name", known + 1), (2, "address.city", known + 2), (3, "full name", known + 3), (3, "signup_date", known + 3)}
    assert {(r[0], r[2]) for r in done if r[1] == "backfill"} == {(2, "sign_up_date"), (2, "is_active")}
    records = {(r.file_id, r.line_no): {c.column_name: c.value for c in r.cells} for r in result.records.collect()}
    assert records[2, 2] == {"user_id": "a", "age": "0", "address.city": "Oslo", "name": "ann", "is_active": "true", "sign_up_date": "2024-03-31"}
    table = SnapshotTable(spark, root, "user_accounts").read()
    assert {"Name", "address.city", "full name", "signup_date"} <= set(written_names(table)) and table.count() == 1
    assert {r.version for r in migration_table(spark, root).read().collect()} == {known + 1, known + 2, known + 3}
    again = evolve(spark, base, store_root=root).report
    assert again.where("action = 'add_column' OR new_version IS NOT NULL").count() == 0


def test_any_column_name_passes_two_guarded_ingests(spark, smallest, tmp_path, root):
    for name, files in (("one", {k: FILES[k] for k in (1, 3)}), ("two", LATER)):
        run_guarded_ingest(spark, landing(spark, smallest, tmp_path / name, files), store_root=root)
    table = SnapshotTable(spark, root, "user_accounts").read()
    assert {"Name", "full name", "AGE", "plan"} <= set(written_names(table))
    assert {r.user_id: r.age for r in table.collect()} == {"a": 50, "b": 31, "d": 20}


def test_last_values_read_the_records_once(spark, tmp_path):
    rows = [("a", ["age", "plan"], ["30", "gold"], 1), ("a", ["age"], ["31"], 2), ("a", ["age", "plan"], ["29", "free"], 0)]
    records = spark.createDataFrame(rows, "user_id string, header array<string>, values array<string>, line_no int")
    records.selectExpr("*", "1L AS file_id", "TIMESTAMP '2024-03-01' AS landed_at", "CAST(values[0] AS int) AS age",
                       "DATE '2024-01-01' AS sign_up_date", "true AS is_active").write.parquet(f"{tmp_path}/records")
    accepted = spark.read.parquet(f"{tmp_path}/records")
    last = last_values(accepted)
    assert not set(last.inputFiles()) & set(accepted.inputFiles())  # later steps start from the few last records
    assert [(r.user_id, r.loaded.age, r.texts) for r in last.collect()] == [("a", 31, {"plan": "gold"})]
