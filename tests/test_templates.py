import datetime as dt

import pytest

from quarry.operators import querylog, templates
from quarry.sources.tables import read_table


def _accounts(spark):
    # Made-up accounts with odd values: a negative age, 999, a null date and a 2030 date.
    rows = [("a", 25, dt.date(2024, 3, 30), True), ("b", -5, dt.date(2024, 3, 1), False),
            ("c", 999, None, True), ("d", 45, dt.date(2030, 1, 1), True), ("e", 35, dt.date(2024, 3, 24), False)]
    return spark.createDataFrame(rows, "user_id string, age int, sign_up_date date, is_active boolean")


def test_age_bands_and_shares(spark):
    out = {r.age_group: r for r in templates.age_distribution(spark, "", accounts=_accounts(spark)).collect()}
    assert set(out) == {"20-29", "Under 20", "60+", "40-49", "30-39"}
    assert out["Under 20"].user_count == 1 and out["60+"].avg_age_in_group == 999.0
    assert out["20-29"].percentage == 20.0


def test_recent_signups_have_no_upper_bound(spark):
    got = {r.user_id: r.days_since_signup for r in templates.recent_signups(spark, "", accounts=_accounts(spark)).collect()}
    assert got == {"a": 1, "d": -2102, "e": 7}


def test_activity_periods(spark):
    rows = templates.activity_by_signup_period(spark, "", period="week", accounts=_accounts(spark)).collect()
    assert rows[0].signup_period == dt.date(2029, 12, 31)  # weeks start on Monday
    with pytest.raises(ValueError):
        templates.activity_by_signup_period(spark, "", period="fortnight", accounts=_accounts(spark))


def test_query_history_limit_zero_means_all(spark, smallest):
    total = read_table(spark, smallest, "query_log").count()
    assert querylog.query_history(spark, smallest, limit=0).count() == total
    assert querylog.query_history(spark, smallest, limit=3).count() == 3
