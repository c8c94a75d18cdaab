import pytest

from quarry.operators.schema import version_table
from quarry.plans import scheduled
from quarry.plans.guarded import run_guarded_ingest
from quarry.sources.store import SnapshotTable

from test_evolving import FILES, LATER, landing


def test_a_broken_off_schedule_ends_like_one_whole_ingest(spark, smallest, root, monkeypatch):
    ran = []

    def breaks_once(*args, **kwargs):
        run = run_guarded_ingest(*args, **kwargs)
        ran.append(run)
        if run.accepted.count() and len(ran) < 100:
            ran.extend([run] * 100)
            raise ConnectionError("broken off after the run's own writes, before its entry in the ledger")
        return run

    monkeypatch.setattr(scheduled, "run_guarded_ingest", breaks_once)
    with pytest.raises(ConnectionError):
        scheduled.scheduled_ingest(spark, smallest, root)
    days = sorted(scheduled.scheduled_ingest(spark, smallest, root).collect())
    finished = len(ran)
    assert sorted(scheduled.scheduled_ingest(spark, smallest, root).collect()) == days and len(ran) == finished

    totals = [r.accounts_total for r in days]
    assert all(r.files_tried == r.files_archived + r.files_quarantined for r in days)
    assert all(b == a + r.accounts_added for a, b, r in zip(totals, totals[1:], days[1:]))
    assert sum(r.accounts_added for r in days) > 0
    whole = run_guarded_ingest(spark, smallest)
    assert sum(r.files_tried for r in days) == whole.files.count()
    assert sum(r.rows_loaded for r in days) == whole.accepted.count()
    last, other = (SnapshotTable(spark, r, "user_accounts").read().drop("created_at", "updated_at") for r in (root, whole.root))
    assert last.columns == other.columns and sorted(last.collect(), key=str) == sorted(other.collect(), key=str)


def test_a_backlog_takes_one_pass_and_counts_each_day(spark, smallest, tmp_path, root, monkeypatch):
    calls = []
    monkeypatch.setattr(scheduled, "run_guarded_ingest", lambda *args, **kwargs: calls.append(1) or run_guarded_ingest(*args, **kwargs))
    days = sorted(scheduled.scheduled_ingest(spark, landing(spark, smallest, tmp_path / "in", FILES | LATER), root).collect())
    assert len(calls) == 1
    assert [(r.run_date.day, *r[1:]) for r in days] == [
        (1, 1, 1, 0, 2, 0, 1, 1, 2), (2, 1, 0, 1, 0, 0, 0, 0, 2), (3, 1, 1, 0, 1, 1, 0, 1, 2), (4, 1, 1, 0, 2, 0, 1, 1, 3)]
    assert {r.user_id: r.age for r in SnapshotTable(spark, root, "user_accounts").read().collect()} == {"a": 50, "b": 31, "d": 20}
    # Each day that brings new columns registers a version, which keeps those of the days before.
    versions = {}
    for r in version_table(spark, root).read().orderBy("position").collect():
        versions.setdefault(r.version, []).append(r.column_name)
    first, added = min(versions), ["Name", "address.city", "full name", "signup_date", "AGE", "plan"]
    assert [versions[v][-n:] for v, n in zip(sorted(versions), (1, 2, 4, 6))] == [added[:n] for n in (1, 2, 4, 6)]
    assert sorted(versions) == [first, first + 1, first + 2, first + 3]
