"""Accounts that probably belong to one person: keys spelt differently, or one shared address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.components import components
from quarry.plans.ingest import load_user_files
from quarry.sources.store import keep
from quarry.sources.tables import read_table


def exact_number(key: Column) -> Column:
    """One spelling for each decimal number: 42, 42.0 and 042 give 42; null for other texts."""
    short = F.regexp_replace(F.regexp_replace(key, r"^0+(?=[0-9])", ""), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")
    return F.when(key.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), short)


def linked_accounts(accounts: DataFrame, email_pattern: str) -> DataFrame:
    """Groups of accounts (user_id, email) that share a key or an address, directly or through others.

    Those who share something are all linked to the first of them, not to each other, so a
    very common address gives one link per account. One row per account in a group of two or more.
    """
    address = F.lower(strip_ws(F.col("email")))
    accounts = keep(accounts.select(
        F.monotonically_increasing_id().alias("id"), "user_id", exact_number(F.col("user_id")).alias("key"),
        F.when(address.rlike(email_pattern), address).alias("email")), "accounts")
    shared, links = accounts.select("id", "user_id"), []
    for name in ("key", "email"):
        groups = accounts.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
        linked = keep(accounts.join(groups, name).select(F.col("id").alias("a"), "b"), "account-links")
        links.append(linked)
        shared = shared.join(linked.select(F.col("a").alias("id"), F.lit(True).alias(f"shares_{name}")), "id", "left")
    groups = keep(shared.join(components(reduce(DataFrame.union, links)), "id"), "account-groups")
    sizes = groups.groupBy("component").agg(F.min("user_id").alias("group_id"), F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        "user_id", "group_id", "group_size", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("shares_key", "shares_email")])


def duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of probable duplicates in the account table after all user files are loaded."""
    rules = read_table(spark, base, "quality_rules")
    pattern = rules.where("rule_name = 'valid_email_format'").first().pattern
    return linked_accounts(load_user_files(spark, base).table, pattern)
