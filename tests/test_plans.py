"""Batch plans stay in the JVM: no Python evaluation nodes in their physical plans."""

import pytest

from quarry.operators import profile, querylog, rules, runs, schema, templates
from quarry.plans import ingest
from quarry.sources import jobs

BATCH = [
    jobs.file_inventory, jobs.csv_scan, jobs.json_scan, ingest.clean_users_job, ingest.table_contract_job,
    profile.detect_schema, profile.profile_top_values, profile.profile_numeric, rules.assess_quality,
    rules.rule_outliers, schema.schema_drift, schema.repair_types, runs.failure_streaks, runs.run_histograms,
    querylog.query_lint, querylog.query_suggestions, templates.age_distribution,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "Scan ExistingRDD"]


@pytest.mark.parametrize("job", BATCH, ids=lambda j: j.__name__)
def test_no_python_in_batch_plans(spark, smallest, job, capsys):
    capsys.readouterr()
    job(spark, smallest).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert not [n for n in PYTHON_NODES if n in plan]
