import datetime as dt

from pyspark.sql import functions as F

from quarry.plans.guarded import run_guarded_ingest
from quarry.sources.tables import read_table

RUN_TIME = dt.datetime(2024, 4, 1, 1, 0, tzinfo=dt.timezone.utc)


def test_guarded_ingest_outcomes_and_rerun(spark, smallest, root):
    first = run_guarded_ingest(spark, smallest, store_root=root, run_time=RUN_TIME)
    files = {r.file_id: r for r in first.files.collect()}
    manifest = {r.file_id for r in read_table(spark, smallest, "file_manifest").collect()}
    landed = {r.file_id for r in read_table(spark, smallest, "inbox_files").collect()}
    assert set(files) == landed - manifest
    for r in files.values():
        assert (r.outcome == "archived") == (r.failed_stage is None)
        if r.outcome == "quarantined":
            assert r.rows_loaded == 0 and r.rows_rejected == 0
        else:
            assert r.rows_loaded + r.rows_rejected == r.rows_read
    dead = first.dead_letters
    quarantined = {k for k, r in files.items() if r.outcome == "quarantined"}
    assert {r.file_id for r in dead.where(F.col("line_no").isNull()).collect()} == quarantined
    assert dead.where(F.col("line_no").isNotNull()).count() == sum(r.rows_rejected for r in files.values())
    archived = {k for k, r in files.items() if r.outcome == "archived"}
    assert {r.file_id for r in first.manifest.collect()} == archived
    cols = [c for c in first.table.columns if c not in ("created_at", "updated_at")]
    table_before = sorted(first.table.select(*cols).collect())

    # A rerun over the same inbox sees the updated manifest: no file is archived
    # again, no manifest row, dead letter or account change is added.
    second = run_guarded_ingest(spark, smallest, store_root=root, run_time=RUN_TIME)
    assert second.manifest.count() == 0
    assert second.dead_letters.count() == 0
    assert {r.file_id for r in second.files.collect()} == quarantined
    # The first run widened the table with the new contract's columns; values are unchanged.
    assert sorted(second.table.select(*cols).collect()) == table_before
