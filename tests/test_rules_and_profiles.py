from pyspark.sql import functions as F

from quarry.operators import profile, rules
from quarry.sources.inbox import Inbox

from inbox_fixture import build


def _inbox(spark):
    files, lines = build(spark)
    return Inbox(spark, files, lines, materialize=False)


def test_column_stats_types(spark):
    stats = {(r.file_id, r.column_name): r for r in profile.column_stats(_inbox(spark)).collect()}
    assert stats[(1, "user_id")].data_type == "integer"      # " 3 " trims to digits
    assert stats[(1, "age")].data_type == "string"           # "unknown"
    assert stats[(1, "signup_date")].data_type == "string"
    assert stats[(2, "age")].data_type == "integer"
    assert stats[(2, "sign_up_date")].data_type == "string"  # mixes date and datetime
    assert stats[(1, "name")].null_count == 1 and stats[(1, "name")].rows == 5
    assert stats[(1, "age")].null_count == 2  # an empty field and a short row


def test_row_rules(spark):
    ib = _inbox(spark)
    cells = ib.user_cells.select("file_id", "line_no", "column_name", F.col("column_name").alias("match_name"), "value")
    rule = spark.createDataFrame(
        [(1, "users", "age_range", "age", "value_range", "warning", 0.0, 150.0, True, None, None, None, True),
         (2, "users", "email", "email", "regex", "warning", None, None, None, None, r"^[^@\s]+@[^@\s]+\.[^@\s]+$", None, True)],
        "rule_id long, table_name string, rule_name string, column_name string, rule_type string, severity string, "
        "min_value double, max_value double, min_inclusive boolean, max_percentage double, pattern string, "
        "allowed_values array<string>, enabled boolean")
    out = {(r.file_id, r.rule_id): r for r in rules.row_rule_results(cells, rule).collect()}
    r = out[(1, 1)]
    assert (r.failed_count, r.total_count, r.sample_failed_values) == (1, 5, ["unknown"])
    r = out[(2, 1)]
    assert (r.failed_count, r.sample_failed_values) == (1, ["-5"])
    r = out[(1, 2)]
    assert (r.failed_count, r.sample_failed_values) == (1, ["bad-email"])


def test_worst_null_column_and_duplicates(spark):
    ib = _inbox(spark)
    w = {r.file_id: r for r in rules.worst_null_column(profile.column_stats(ib)).collect()}
    assert w[1].worst_column == "age" and w[1].max_null_percentage == 40.0
    assert not w[1].passed and w[1].failed_count == 40 and w[1].sample_failed_values == ["age"]
    assert w[2].worst_column is None and w[2].passed
    d = {r.file_id: r for r in rules.duplicate_rows(ib.user_records).collect()}
    assert d[1].failed_count == 0 and d[1].total_count == 5


def test_quality_score_formula(spark):
    res = spark.createDataFrame(
        [(1, True, "warning", 0.0), (1, False, "warning", 20.0), (1, True, "error", 0.0), (2, False, "critical", 250.0)],
        "file_id long, passed boolean, severity string, failed_percentage double")
    s = {r.file_id: r for r in rules.quality_scores(res).collect()}
    # 100 - 0.3 * 20 / (0.3 + 0.3 + 0.7) = 95.38, and a score never drops below 0.
    assert s[1].quality_score == 95.38 and s[1].rules_run == 3 and s[1].rules_failed == 1
    assert s[2].quality_score == 0.0


def test_columns_that_no_contract_lists_count_like_any_other(spark):
    files, lines = build(spark)
    header = "user_id,age,city,created_at"
    rows = [header, "1,30,Oslo,2024-01-01", "1,30,Rome,2024-01-01", "1,30,Rome,2024-01-01"]
    files = files.where("file_id = 1")
    lines = spark.createDataFrame([(1, k + 1, text) for k, text in enumerate(rows)], lines.schema)
    ib = Inbox(spark, files, lines, materialize=False)
    stats = {r.column_name: r for r in profile.column_stats(ib).collect()}
    assert (stats["city"].null_count, stats["city"].unique_count, stats["city"].data_type) == (0, 2, "string")
    assert (stats["created_at"].null_count, stats["created_at"].data_type) == (0, "date")
    assert rules.duplicate_rows(ib.user_records).first().failed_count == 1
