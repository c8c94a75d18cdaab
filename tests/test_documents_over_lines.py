"""CSV and JSON files whose records span lines, against Python's own parsers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re

import pytest

from quarry.plans.partners import partner_onboarding
from quarry.sources.inbox import Inbox
from quarry.sources.store import AppendTable

TOKEN = r'"(?:[^"\\]|\\.)*"|[\[\]{}:,]|[^\s\[\]{}:,"]+'


class Number(str):
    """A number as written."""


def inbox_of(spark, texts: dict[str, str]) -> Inbox:
    files = [(i, path, len(text), dt.datetime(2024, 1, 1), "test") for i, (path, text) in enumerate(texts.items())]
    lines = [(i, n, line) for i, text in enumerate(texts.values()) for n, line in enumerate(text.split("\n"), 1)]
    return Inbox(spark, spark.createDataFrame(files, "file_id long, path string, size_bytes long, landed_at timestamp, source_system string"),
                 spark.createDataFrame(lines, "file_id long, line_no int, line string"))


def test_line_breaks_between_tokens_do_not_matter(spark):
    draw = random.Random(4)
    documents = [
        '[{"a": 28.50, "b": "x, NaN, {y", "c": null}, {"a": NaN, "d": {"e": [1, 2.0]}, "b": "q\\"u\\\\"}, {}]',
        '{"a": {"0": 1e3, "1": true}, "b": {"1": "é", "0": []}}', "[]", "{}", '[{"a": -Infinity}]',
    ]
    broken = ['[{"a": 1,}]', '[{"a": 1}{"a": 2}]', '[{"a": 1},]', '[{"a": 01}]', '[1]', '{"a": 1}', '[{"a": 1}] x', '[{"a": 1}', '{"a" {"0": 1}}', '[{"a": "b}]', '[{"a" 1}]', '[{"a": 1]]', '[,{"a": 1}]']
    texts = {}
    for number, text in enumerate(documents + broken):
        tokens = re.findall(TOKEN, text) if text.count('"') % 2 == 0 else [text]
        for layout in range(3):
            gap = lambda: ["", " ", draw.choice(["\n", " ", "\n\n  "])][layout]
            texts[f"/{number}_{layout}.json"] = "".join(t + (gap() or " " * (text in broken)) for t in tokens)
    inbox = inbox_of(spark, texts)
    verdicts = {r.file_id: r.verdict for r in inbox.file_inventory().collect()}
    assert [verdicts[i] for i in range(len(texts))] == ["ok"] * 3 * len(documents) + ["unparsable"] * 3 * len(broken)
    found = {(r.file_id, r.record_index, r.column_name): (r.json_type, r.value) for r in inbox.json_scan().collect()}
    for i in range(3):
        assert found[i, 0, "a"] == ("number", "28.50") and found[i, 0, "b"] == ("string", "x, NaN, {y")
        assert found[i, 1, "a"] == ("number", "NaN") and found[i, 1, "b"] == ("string", 'q"u\\') and found[i, 0, "c"] == ("null", None)
        assert found[i, 1, "d"][0] == "object" and found[i, 2, "a"] == ("absent", None)
        assert found[3 + i, 0, "a"] == ("number", "1e3") and found[3 + i, 1, "b"] == ("string", "é")
    assert len([k for k in found if k[0] < 3]) == 3 * 12


def expected(spark, base: str) -> dict[tuple, dict]:
    """Counts per dataset and column, by Python's csv and json modules."""
    lines = {}
    for r in sorted(spark.read.parquet(f"{base}/partner_lines.parquet").collect(), key=lambda r: r.line_no):
        lines.setdefault(r.file_id, []).append(re.sub("\r$", "", r.line))
    found, rows = {}, {}
    nulls = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
    for f in spark.read.parquet(f"{base}/partner_files.parquet").collect():
        text, dataset = "\n".join(lines.get(f.file_id, [])).lstrip("﻿"), f.path.split("/")[-2]
        if f.path.endswith(".json"):
            try:
                records = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=Number)
            except ValueError:
                continue
            records = [{k: None if isinstance(v, Number) and v == "NaN" else str(v).lower() if isinstance(v, bool) else v for k, v in r.items()} for r in records]
        else:
            header, *data = [r for r in csv.reader(io.StringIO(text)) if r]
            records = [{c: v if v not in nulls else None for c, v in zip(header, r + [""] * len(header))} for r in data]
        rows[dataset] = rows.get(dataset, 0) + len(records)
        for column in {k for r in records for k in r}:
            entry = found.setdefault((dataset, column), {"files": 0, "values": []})
            entry["files"] += 1
            entry["values"] += [r[column] for r in records if r.get(column) is not None]
    return {k: {"files": v["files"], "rows": rows[k[0]], "nulls": rows[k[0]] - len(v["values"]), "distinct": len(set(v["values"]))} for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_partner_datasets(spark, data_dir, root, folder):
    base = str(data_dir / folder)
    found = partner_onboarding(spark, base, root).collect()
    assert {(r.dataset, r.column_name): {"files": r.files, "rows": r.rows, "nulls": r.null_count, "distinct": r.distinct_count} for r in found} == expected(spark, base)
    types = {(r.dataset, r.column_name): r.logical_type for r in found}
    assert types["subscriptions", "monthly_price"] == "float" and types["subscriptions", "started_on"] == "date"
    versions = AppendTable(spark, root, "schema_versions", ["table_name"]).read()
    assert {(r.table_name, r.column_name) for r in versions.collect()} == set(types)
