"""Cleaning, constraint checks and the keyed upsert of user records.

The upsert is a set-based merge: the winning incoming row per key is found by
one aggregation (``max_by`` over the load order, which Spark combines map-side,
so a key on a tenth of all rows costs no more than any other), then a single
full outer join against the current table decides insert, update or keep.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.clean import clean_age, clean_flag, clean_key, parse_date
from quarry.operators.util import named, side_by_side

ACCOUNT_COLUMNS = [
    "user_id", "name", "email", "age", "sign_up_date", "is_active",
    "subscription_tier", "created_at", "updated_at",
]

# The three values a load brings for each key; the others belong to the table.
LOADED_VALUES = ["age", "sign_up_date", "is_active"]

# Records load in this order; the last one of a key counts.
LOAD_ORDER = ["landed_at", "file_id", "line_no"]

DEFAULT_LOAD_TIME = _dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def clean_users(records: DataFrame) -> DataFrame:
    """Clean wide user records into the four typed target columns; one row out per row in.

    The sign-up date comes from ``sign_up_date`` when the record's file has that
    column, else from ``signup_date``. Extra columns of ``records`` (file id,
    line number, load order, raw text, header and values) are kept.
    """
    if "header" in records.columns:
        date_src = F.when(F.array_contains("header", "sign_up_date"), F.col("sign_up_date")).otherwise(
            F.col("signup_date")
        )
    else:
        date_src = F.coalesce(F.col("sign_up_date"), F.col("signup_date"))
    keep = [c for c in ("file_id", "line_no", "landed_at", "raw_line", "first_line", "header", "values") if c in records.columns]
    return records.select(
        *keep,
        clean_key(F.col("user_id")).alias("user_id"),
        clean_age(F.col("age")).alias("age"),
        parse_date(date_src).alias("sign_up_date"),
        clean_flag(F.col("is_active")).alias("is_active"),
    )


def contract_checks(contract_rows: list[dict]) -> list[tuple[str, F.Column]]:
    """Ordered (reason, failing condition) pairs from a table contract's columns.

    The key must be present and within its maximum length; every other required
    column must be present.
    """
    checks = []
    for row in sorted(contract_rows, key=lambda r: r["position"]):
        col = F.col(row["column_name"])
        if row["is_key"]:
            checks.append(("null_key", col.isNull()))
            if row.get("max_length"):
                checks.append(("key_too_long", F.length(col) > F.lit(int(row["max_length"]))))
        elif row["required"]:
            checks.append((f"null_{row['column_name']}", col.isNull()))
    return checks


def table_contract(cleaned: DataFrame, contract_rows: list[dict]) -> DataFrame:
    """Tag each cleaned row with the first failed constraint; accepted when none fails."""
    reason = F.lit(None).cast("string")
    for name, failing in reversed(contract_checks(contract_rows)):
        reason = F.when(failing, F.lit(name)).otherwise(reason)
    return cleaned.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def winners(incoming: DataFrame, order: list[str]) -> DataFrame:
    """The last incoming row per user_id in ``order``: one row per key."""
    last = F.max_by(F.struct(*LOADED_VALUES), F.struct(*order))
    return incoming.groupBy("user_id").agg(last.alias("w")).select("user_id", *[F.col(f"w.{c}").alias(c) for c in LOADED_VALUES])


def upsert_accounts(target: DataFrame, incoming: DataFrame, load_time=DEFAULT_LOAD_TIME,
                    order: list[str] | None = None) -> DataFrame:
    """Merge accepted incoming rows into the keyed account table.

    Keys only in the table are unchanged; matched keys take the loaded values
    and ``updated_at = load_time`` but keep every other column; new keys get the
    loaded values, nulls elsewhere and ``created_at = updated_at = load_time``.
    Keys match as exact text.
    """
    order = order or LOAD_ORDER
    win = winners(incoming, order).select("user_id", *[F.col(c).alias(f"_in_{c}") for c in LOADED_VALUES]).withColumn(
        "_in", F.lit(True)
    )
    merged = target.withColumn("_old", F.lit(True)).join(win, "user_id", "full_outer")
    ts = F.lit(load_time).cast("timestamp")
    out = []
    for c in target.columns:
        if c == "user_id":
            out.append(F.col("user_id"))
        elif c in LOADED_VALUES:
            out.append(F.when(F.col("_in"), F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_in"), ts).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            out.append(F.when(F.col("_old"), F.col(c)).otherwise(ts).alias(c))
        else:
            out.append(named(c))
    return merged.select(*out)


def verify_load(incoming: DataFrame, table: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Reconcile a loaded table with what was sent: counts, missing and stale keys."""
    order = order or LOAD_ORDER
    sent = incoming.agg(
        F.count(F.lit(1)).alias("expected_rows"), F.count_distinct("user_id").alias("incoming_keys")
    )
    stored = table.agg(F.count(F.lit(1)).alias("table_rows"))
    win = winners(incoming, order)
    joined = win.join(table.select("user_id", *[F.col(c).alias(f"_t_{c}") for c in LOADED_VALUES]).withColumn("_hit", F.lit(True)),
                      "user_id", "left")
    stale = ~F.col("_t_age").eqNullSafe(F.col("age")) | ~F.col("_t_sign_up_date").eqNullSafe(F.col("sign_up_date")) | \
        ~F.col("_t_is_active").eqNullSafe(F.col("is_active"))
    keys = joined.agg(
        F.count_if(F.col("_hit").isNull()).alias("missing_keys"),
        F.count_if(F.col("_hit") & stale).alias("stale_keys"),
    )
    return side_by_side(sent, stored, keys).select(
        "expected_rows", "incoming_keys", "table_rows",
        (F.col("table_rows") == F.col("expected_rows")).alias("count_matches"),
        "missing_keys", "stale_keys",
    )
