import pytest

from quarry.operators.assessment import CALLER_RULES, Datasets, assess, dataset_assessment, rules_by_table
from quarry.operators.profile import value_stats
from quarry.operators.rules import quality_rules, quality_score
from quarry.sources.inbox import Inbox

from inbox_fixture import build


def test_each_table_gets_its_own_and_the_callers_rules(spark, smallest):
    files, lines = build(spark)
    texts = ["transaction_id,user_id,amount,payment_method,transaction_date"]
    texts += [f"t{k},1,{10 + k},paypal,2024-01-01" for k in range(8)] + ["t1,1,5000,cash,2024-01-01"]
    lines = lines.where("file_id = 8").union(spark.createDataFrame([(1, k + 1, text) for k, text in enumerate(texts)], lines.schema))
    data = Datasets(Inbox(spark, files.where("file_id IN (1, 8)"), lines, materialize=False))
    rules = rules_by_table(quality_rules(spark, smallest), CALLER_RULES, {"transactions": ["transaction_id"], "products": ["product_id"]})
    found = {(r.file_id, r.rule_name): (r.failed_count, r.total_count, r.passed) for r in assess(data, rules).collect()}
    assert found[1, "large_amount"] == found[1, "outlier_amounts"] == found[1, "txn_id_unique"] == (1, 9, False)
    assert found[1, "positive_amount"] == found[1, "duplicate_check"] == (0, 9, True)
    assert found[8, "positive_price"] == (1, 1, False)
    assert found[8, "product_name_filled"] == (0, 1, True)
    assert {name for file, name in found if file == 8} == {
        "null_check", "duplicate_check", "data_type_check", "positive_price", "stock_quantity_check", "valid_category", "product_name_filled"}


def test_user_files_score_as_before_without_added_rules(spark, smallest):
    scores = {r.file_id: (r.quality_score, r.rules_run, r.rules_failed) for r in quality_score(spark, smallest).collect()}
    found = [r for r in dataset_assessment(spark, smallest).collect() if r.table_name == "users"]
    assert found and all((r.stored_score, r.rules_run, r.rules_failed) == scores[r.file_id] for r in found)


def test_unknown_rule_types_are_an_error(spark, smallest):
    with pytest.raises(ValueError, match="no_such_type"):
        rules_by_table(quality_rules(spark, smallest), [{"table_name": "users", "rule_name": "x", "column_name": "age", "rule_type": "no_such_type"}], {"users": ["age"]})


def test_statistics_hold_one_number_per_distinct_text(spark):
    cells = spark.createDataFrame([(1, "7"), (1, "7"), (1, "123"), (1, None), (2, None)], "file_id long, value string")
    stats = value_stats(cells, ["file_id"])
    plan = stats._jdf.queryExecution().sparkPlan().toString()
    first = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert first.count("partial_") == 1 and "partial_count(1)" in first
    found = {r.file_id: (r.rows, r.null_count, r.unique_count, r._min_len, r._max_len, r._avg_len, r.data_type) for r in stats.collect()}
    assert found == {1: (4, 1, 2, 1, 3, 5 / 3, "integer"), 2: (1, 1, 0, None, None, None, "string")}
