"""The console's parameterised report templates over the account table.

Each template is a DataFrame plan with bound parameters (no text substitution),
so filters reach the Parquet scan and the aggregates are combined map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.util import pct, round_half_up
from quarry.sources.tables import read_table

AS_OF = _dt.date(2024, 3, 31)

# Age bands: (label, lowest age in the band, upper bound exclusive or None).
AGE_BANDS = [
    ("Under 20", None, 20),
    ("20-29", 20, 30),
    ("30-39", 30, 40),
    ("40-49", 40, 50),
    ("50-59", 50, 60),
    ("60+", 60, None),
]

PERIODS = {"day": "day", "week": "week", "month": "month", "year": "year"}


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_accounts")


def active_users_over_age(spark: SparkSession, base: str, min_age: int = 30, limit: int = 100,
                          accounts: DataFrame | None = None) -> DataFrame:
    """The ``limit`` oldest active users above ``min_age`` with a known sign-up date (ties by key)."""
    t = accounts if accounts is not None else _accounts(spark, base)
    rows = t.where(F.col("is_active") & (F.col("age") > min_age) & F.col("sign_up_date").isNotNull())
    return rows.select("user_id", "age", "sign_up_date", "is_active").orderBy(
        F.desc("age"), F.asc("user_id")
    ).limit(limit)


def recent_signups(spark: SparkSession, base: str, as_of=AS_OF, days: int = 7,
                   accounts: DataFrame | None = None) -> DataFrame:
    """Users who signed up on or after ``as_of - days`` (no upper bound), with days since sign-up."""
    t = accounts if accounts is not None else _accounts(spark, base)
    day = F.lit(as_of).cast("date")
    return t.where(F.col("sign_up_date") >= F.date_sub(day, days)).select(
        "user_id", "age", "sign_up_date", "is_active",
        F.datediff(day, F.col("sign_up_date")).cast("int").alias("days_since_signup"),
    )


def age_band(age) -> F.Column:
    """The age band label of an age (negatives fall under 20, 999 under 60+)."""
    out = F.lit(None).cast("string")
    for label, low, high in reversed(AGE_BANDS):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age < high)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def age_distribution(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> DataFrame:
    """Users per age band, their share of all users with an age, and the band's mean age."""
    t = accounts if accounts is not None else _accounts(spark, base)
    bands = t.where(F.col("age").isNotNull()).groupBy(age_band(F.col("age")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("user_count"), F.avg("age").alias("avg_age_in_group"), F.min("age").alias("_low")
    )
    # Six band rows at most: the window over them is trivially small.
    everyone = Window.partitionBy()
    return bands.select(
        "age_group", "user_count",
        round_half_up(pct(F.col("user_count"), F.sum("user_count").over(everyone)), 2).alias("percentage"),
        F.col("avg_age_in_group").cast("double"), "_low",
    ).orderBy("_low").drop("_low")


def activity_by_signup_period(spark: SparkSession, base: str, period: str = "month", limit: int = 12,
                              accounts: DataFrame | None = None) -> DataFrame:
    """Per sign-up period (day, Monday week, month or year): total and active users and the rate."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; use one of {sorted(PERIODS)}")
    t = accounts if accounts is not None else _accounts(spark, base)
    start = F.to_date(F.date_trunc(PERIODS[period], F.col("sign_up_date").cast("timestamp")))
    g = t.where(F.col("sign_up_date").isNotNull()).groupBy(start.alias("signup_period")).agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("is_active")).alias("active_users")
    )
    return g.select(
        "signup_period", "total_users", "active_users",
        round_half_up(pct(F.col("active_users"), F.col("total_users")), 2).alias("activity_rate"),
    ).orderBy(F.desc("signup_period")).limit(limit)


def data_quality_check(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> DataFrame:
    """Five quality figures of the account table, with percentages as text like 12.50%."""
    t = accounts if accounts is not None else _accounts(spark, base)
    one = t.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("user_id").isNull()).alias("no_id"),
        F.count_if(F.col("age").isNull()).alias("no_age"),
        F.count_if((F.col("age") < 0) | (F.col("age") > 150)).alias("bad_age"),
        F.count_if(F.col("sign_up_date").isNull()).alias("no_date"),
    )
    metrics = [
        ("Total Records", "total"), ("Missing User IDs", "no_id"), ("Missing Ages", "no_age"),
        ("Invalid Ages", "bad_age"), ("Missing Signup Dates", "no_date"),
    ]
    rows = []
    for label, col in metrics:
        share = F.format_string("%.2f%%", round_half_up(pct(F.col(col), F.col("total")), 2))
        text = F.lit("") if col == "total" else F.coalesce(share, F.lit("0.00%"))
        rows.append(F.struct(F.lit(label).alias("metric"), F.col(col).cast("long").alias("value"), text.alias("percentage")))
    return one.select(F.inline(F.array(*rows)))


def signup_trend(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> DataFrame:
    """New users and their mean age per sign-up day."""
    t = accounts if accounts is not None else _accounts(spark, base)
    return t.groupBy(F.col("sign_up_date").alias("signup_date")).agg(
        F.count(F.lit(1)).alias("new_users"), F.avg("age").cast("double").alias("avg_age")
    ).orderBy(F.desc("signup_date"))
