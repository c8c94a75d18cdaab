from pyspark.sql import functions as F

from quarry.sources.inbox import Inbox
from quarry.sources.jobs import preflight

from inbox_fixture import build


def _inbox(spark):
    files, lines = build(spark)
    return Inbox(spark, files, lines, materialize=False)


def test_inventory_verdicts(spark):
    inv = {r.file_id: (r.format, r.verdict, r.n_records) for r in _inbox(spark).file_inventory().collect()}
    assert inv[1] == ("csv", "ok", 5)
    assert inv[2] == ("csv", "ok", 2)
    assert inv[3] == (None, "unsupported", None)
    assert inv[4] == ("csv", "unparsable", None)
    assert inv[5] == ("csv", "empty", None)
    assert inv[6] == ("json", "ok", 2)
    assert inv[7] == ("json", "ok", 2)
    assert inv[9] == ("csv", "ok", 0)
    assert inv[10] == ("csv", "unparsable", None)
    assert inv[11] == ("json", "unparsable", None)


def test_csv_scan_values(spark):
    scan = _inbox(spark).csv_scan().where(F.col("file_id") == 1)
    got = {(r.line_no, r.column_name): r.value for r in scan.collect()}
    assert got[(2, "name")] == "Doe, Jane"
    assert got[(3, "email")] is None and got[(3, "age")] is None
    assert got[(4, "user_id")] == " 3 " and got[(4, "name")] == 'Quote "Q"'
    assert got[(5, "age")] is None and got[(5, "is_active")] is None  # short row
    assert (6, "user_id") not in got  # blank line
    assert got[(7, "user_id")] == "1"


def test_reordered_header_lands_by_name(spark):
    wide = _inbox(spark).multi_file_ingest().where(F.col("file_id") == 2).orderBy("line_no").collect()
    assert [(r.user_id, r.email, r.is_active, r.sign_up_date) for r in wide] == [
        ("5", "x@example.com", "1", "2024-03-30"), ("6", "y@example.com", "f", "2024-03-31T10:00:00")]


def test_json_scan_types_and_absent_keys(spark):
    scan = _inbox(spark).json_scan()
    got = {(r.file_id, r.record_index, r.column_name): (r.json_type, r.value) for r in scan.collect()}
    assert got[(6, 0, "user_id")] == ("number", "10")
    assert got[(6, 1, "user_id")] == ("string", "11")
    assert got[(6, 0, "email")] == ("null", None)
    assert got[(6, 1, "email")] == ("absent", None)
    assert got[(6, 0, "tags")] == ("absent", None)
    assert got[(6, 1, "tags")] == ("array", "[1,2]")
    assert got[(6, 1, "age")] == ("number", "NaN")
    assert got[(7, 1, "age")] == ("string", "41")
    assert got[(7, 1, "sign_up_date")] == ("null", None)


def test_preflight(spark):
    pf = {r.file_id: r for r in preflight(_inbox(spark)).collect()}
    assert pf[4].issues == ["malformed"] and not pf[4].is_valid
    assert pf[5].issues == ["empty"] and pf[5].estimated_rows == -1
    assert pf[3].is_valid and pf[3].estimated_rows == 1
    assert pf[8].warnings == ["missing_user_id", "missing_age"]
    assert pf[10].issues == ["malformed"]
    assert pf[1].is_valid and pf[1].warnings == []
