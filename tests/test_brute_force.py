"""Parsing, profiles and rules checked against plain-Python versions of the same definitions."""

from __future__ import annotations

import collections
import csv
import datetime
import json
import re

import duckdb
import pytest

from quarry.operators import profile, rules
from quarry.sources import jobs

NULLS = set("NA,N/A,n/a,NULL,null,None,NaN,nan,-NaN,-nan,<NA>,#NA,#N/A,#N/A N/A,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(","))
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WS = " \t\r\n\f\v"


def _python_scan(base):
    con = duckdb.connect()
    files = con.execute(f"select file_id, path, size_bytes from '{base}/inbox_files.parquet'").fetchall()
    lines = collections.defaultdict(list)
    for fid, no, line in con.execute(
            f"select file_id, line_no, line from '{base}/inbox_lines.parquet' order by file_id, line_no").fetchall():
        if no == 1 and line.startswith("\ufeff"):
            line = line[1:]
        lines[fid].append((no, line[:-1] if line.endswith("\r") else line))
    inv, scan, headers = {}, {}, {}
    for fid, path, size in files:
        name = path.rsplit("/", 1)[-1]
        suf = name.rsplit(".", 1)[-1] if "." in name else None
        fmt = {"csv": "csv", "json": "json"}.get(suf)
        ls = lines[fid]
        if fmt is None:
            inv[fid] = (suf, fmt, "unsupported", None)
        elif size == 0 or (fmt == "csv" and not any(x.strip() for _, x in ls)):
            inv[fid] = (suf, fmt, "empty", None)
        elif fmt == "csv":
            header = next(csv.reader([ls[0][1]]))
            recs = [(n, next(csv.reader([x]))) for n, x in ls[1:] if x.strip()]
            text = "\n".join(x for _, x in ls)
            if text.count('"') % 2 or any(len(f) > len(header) for _, f in recs):
                inv[fid] = (suf, fmt, "unparsable", None)
                continue
            inv[fid] = (suf, fmt, "ok", len(recs))
            headers[fid] = header
            for n, f in recs:
                for i, c in enumerate(header):
                    v = f[i] if i < len(f) else None
                    scan[(fid, n, c)] = None if v is None or v == "" or v in NULLS else v
        else:
            try:
                d = json.loads("\n".join(x for _, x in ls))
                ok = (isinstance(d, list) and all(isinstance(x, dict) for x in d)) or (
                    isinstance(d, dict) and all(isinstance(x, dict) for x in d.values()))
            except ValueError:
                ok = False
            n = (len(d) if isinstance(d, list) else len({k for v in d.values() for k in v})) if ok else None
            inv[fid] = (suf, fmt, "ok" if ok else "unparsable", n)
    return inv, scan, headers


def _is_date(t):
    try:
        return bool(re.match(r"^\d{4}-\d{2}-\d{2}$", t)) and bool(datetime.date.fromisoformat(t))
    except ValueError:
        return False


def _is_datetime(t):
    try:
        return bool(re.match(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$", t)) and bool(
            datetime.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return False


def _type(values):
    ts = [x.strip(WS) for x in values]
    if not ts:
        return "string"
    for name, test in (("integer", INT.match), ("float", DEC.match), ("boolean", lambda t: t.lower() in ("true", "false")),
                       ("date", _is_date), ("datetime", _is_datetime)):
        if all(test(t) for t in ts):
            return name
    return "string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    base = str(data_dir / request.param)
    return base, _python_scan(base)


def test_inventory_and_scan(spark, case):
    base, (inv, scan, _) = case
    got = {r.file_id: (r.suffix, r.format, r.verdict, r.n_records) for r in jobs.file_inventory(spark, base).collect()}
    assert got == inv
    cells = {(r.file_id, r.line_no, r.column_name): r.value for r in jobs.csv_scan(spark, base).collect()}
    assert cells == scan


def _user_columns(scan, headers):
    cols = collections.defaultdict(list)
    for (fid, n, c), v in sorted(scan.items()):
        if "user_id" in headers[fid] and "age" in headers[fid]:
            cols[(fid, c)].append((n, v))
    return cols


def test_detect_schema_and_rules(spark, case):
    base, (_, scan, headers) = case
    cols = _user_columns(scan, headers)
    want = {}
    for (fid, c), vals in cols.items():
        nn = [v for _, v in vals if v is not None]
        typ = _type(nn)
        want[(fid, c)] = (typ, len(vals) - len(nn), len(set(nn)))
    got = {(r.file_id, r.column_name): (r.data_type, r.null_count, r.unique_count)
           for r in profile.detect_schema(spark, base).collect()}
    assert got == want

    rng = {}
    for (fid, c), vals in cols.items():
        if c != "age":
            continue
        fails = [v for _, v in vals if v is not None and not (DEC.match(v.strip()) and 0 <= float(v.strip()) <= 150)]
        rng[fid] = (len(fails), len(vals), fails[:5])
    got = {r.file_id: (r.failed_count, r.total_count, list(r.sample_failed_values))
           for r in rules.rule_range(spark, base).collect()}
    assert got == rng

    worst = {}
    for fid in {f for f, _ in cols}:
        rows = len(cols[(fid, headers[fid][0])])
        shares = [(100.0 * sum(v is None for _, v in cols[(fid, c)]) / rows, c) for c in headers[fid]]
        top = max(p for p, _ in shares)
        worst[fid] = (next(c for p, c in shares if p == top) if top > 0 else None, round(top, 9))
    got = {r.file_id: (r.worst_column, round(r.max_null_percentage, 9))
           for r in rules.rule_worst_null_column(spark, base).collect()}
    assert got == worst
