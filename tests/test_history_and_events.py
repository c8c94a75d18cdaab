"""Account histories and event streams against plain Python, with files in any order and restarts."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from quarry.plans.history import StatesAsOf, account_history
from quarry.plans.ingest import clean_users_job, table_contract_job, upsert_accounts_job
from quarry.sources.tables import read_table

VALUES = ("age", "sign_up_date", "is_active")


def by_replay(spark, base: str) -> dict[str, list[tuple]]:
    """Per user, (values, changed, file_id, line_no, valid_from) of each state, by replaying the files."""
    landed = {r.file_id: r.landed_at for r in read_table(spark, base, "inbox_files").collect()}
    accepted = {(r.file_id, r.line_no) for r in table_contract_job(spark, base).where("accepted").collect()}
    loads = defaultdict(dict)
    for r in sorted(clean_users_job(spark, base).collect(), key=lambda r: r.line_no):
        if (r.file_id, r.line_no) in accepted:
            loads[landed[r.file_id], r.file_id][r.user_id] = (tuple(r[c] for c in VALUES), r.line_no)
    found = {r.user_id: [(tuple(r[c] for c in VALUES), [], None, None, None)] for r in read_table(spark, base, "user_accounts").collect()}
    for (landed_at, file_id), rows in sorted(loads.items()):
        for user, (values, line_no) in rows.items():
            before = found.setdefault(user, [])
            changed = [c for c, old, new in zip(VALUES, before[-1][0], values) if old != new] if before else []
            if changed or not before:
                before.append((values, changed, file_id, line_no, landed_at))
    return found


@pytest.fixture(scope="module")
def replayed(spark, smallest):
    return by_replay(spark, smallest)


def test_history_equals_a_replay(spark, smallest, replayed):
    found = defaultdict(list)
    for r in sorted(account_history(spark, smallest).collect(), key=lambda r: (r.user_id, r.version_no)):
        found[r.user_id].append(r)
    assert {u: [(tuple(r[c] for c in VALUES), r.changed, r.file_id, r.line_no, r.valid_from) for r in rows] for u, rows in found.items()} == replayed
    for rows in found.values():
        assert [r.version_no for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]
    stored = {r.user_id: tuple(r[c] for c in VALUES) for r in upsert_accounts_job(spark, smallest).collect()}
    assert stored == {u: tuple(rows[-1][c] for c in VALUES) for u, rows in found.items()}


def test_states_of_an_account_with_many_versions(spark):
    day = lambda k: dt.datetime(2024, 1, 1) + dt.timedelta(hours=k)
    rows = [("a", k + 1, k, None, True, day(k) if k else None) for k in range(300)] + [("b", 1, 7, None, True, day(5))]
    history = spark.createDataFrame(rows, "user_id string, version_no int, age int, sign_up_date date, is_active boolean, valid_from timestamp")
    events = spark.createDataFrame([("a", k, day(k)) for k in range(-1, 310, 7)] + [("b", 4, day(4)), ("b", 5, day(5)), (None, 1, day(1)), ("c", 1, day(1))],
                                   "user_id string, hour int, at timestamp")
    found = StatesAsOf(history).join(events, "at").collect()
    assert len(found) == events.count()
    for r in found:
        wanted = {"a": min(max(r.hour, 0), 299), "b": 7 if r.hour >= 5 else None}.get(r.user_id)
        assert (r.state.age if r.state else None) == wanted


def drained(spark, smallest: str, folder, job) -> list:
    """The job's result when the stream comes in four files, latest arrivals first, and the job restarts after two."""
    for name in ("inbox_files", "inbox_lines", "user_accounts", "schema_registry", "quality_rules"):
        (folder / f"{name}.parquet").symlink_to(f"{smallest}/{name}.parquet")
    rows = spark.read.parquet(f"{smallest}/stream_records.parquet").orderBy("arrived_at", ascending=False)
    for parts in ((3, 1), (0, 2)):
        for part in parts:
            rows.where(f"pmod(hash(record_id, arrived_at), 4) = {part}").coalesce(1).write.mode("append").parquet(f"{folder}/stream_records.parquet")
        found = job(spark, str(folder), str(folder / "store"), 1)
    return found.collect()


def first_arrivals(spark, base: str) -> dict[str, list]:
    found = defaultdict(list)
    for r in spark.read.parquet(f"{base}/stream_records.parquet").collect():
        found[r.record_id].append(r)
    return {k: sorted(v, key=lambda r: r.arrived_at) for k, v in found.items()}


def payload(text: str) -> dict | None:
    try:
        found = json.loads(text, parse_float=str)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None
