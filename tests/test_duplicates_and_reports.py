"""Duplicate accounts and template reports on made-up accounts and against the templates themselves."""

from __future__ import annotations

import pytest

from quarry.operators.templates import age_distribution, recent_signups
from quarry.plans.console import run_sql
from quarry.plans.duplicates import linked_accounts
from quarry.plans.reports import run_template, template_report

PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def test_groups_of_accounts(spark):
    # Made-up accounts: spellings of one number, a chain of shared things, and one address of many.
    rows = [("42", None), ("42.0", "a@b.c"), ("042", None), ("42.5", " A@B.C "), ("0042.50", None), ("x42", "x"), ("y", "x"), ("4 2", None),
            ("7", None), ("70", None), ("0", None), ("0.00", None), ("100", None), ("1e2", None), ("1.", None), ("1", None), ("\u0661", None)]
    rows += [(f"many{k}", "all@one.example") for k in range(300)]
    rows += [(f"{k}{'.0' * (j % 2)}", f"link{(k + j) // 2}@chain.example") for k in range(1000, 1060) for j in (0, 1)]
    found = {r.user_id: (r.group_id, r.group_size, r.shares_key, r.shares_email) for r in linked_accounts(spark.createDataFrame(rows, "user_id string, email string"), PATTERN).collect()}
    first = {"42": (True, False), "42.0": (True, True), "042": (True, False), "42.5": (True, True), "0042.50": (True, False)}
    assert {u: found.pop(u) for u in first} == {u: ("0042.50", 5, *shares) for u, shares in first.items()}
    assert (found.pop("0"), found.pop("0.00")) == (("0", 2, True, False),) * 2
    chain = {u: found.pop(u) for u in list(found) if u[0] == "1"}
    assert len(chain) == 120 and {(g, n) for g, n, _, _ in chain.values()} == {("1000", 120)}
    assert found == {f"many{k}": ("many0", 300, False, True) for k in range(300)}


def test_no_duplicates(spark):
    assert linked_accounts(spark.createDataFrame([("a", None), ("b", "b@b.b")], "user_id string, email string"), PATTERN).count() == 0


def test_templates_by_name(spark, smallest, root):
    report = {r.template: r for r in template_report(spark, smallest, store_root=root).collect()}
    assert len(report) == 5 and report["recent_signups"].category == "user_analysis"
    wanted = age_distribution(spark, smallest)
    assert (report["age_distribution"].row_count, report["age_distribution"].columns) == (wanted.count(), wanted.columns)
    assert spark.read.schema("sql_query string").parquet(f"{root}/query_log").count() == 5
    assert run_template(spark, smallest, "recent_signups", days=90).collect() == recent_signups(spark, smallest, days=90).collect()
    assert [r.template for r in template_report(spark, smallest, category="data_quality").collect()] == ["data_quality_check"]
    for wrong in ({"name": "no_such"}, {"name": "age_distribution", "days": 3}, {"category": "x"}):
        with pytest.raises(ValueError):
            template_report(spark, smallest, **wrong)


def test_a_cut_result_says_so(spark, smallest):
    with pytest.warns(UserWarning, match="cut at 3 rows"):
        assert run_sql(spark, smallest, "SELECT user_id FROM user_accounts", max_rows=3).count() == 3
