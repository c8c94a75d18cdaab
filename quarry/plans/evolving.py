"""Loading user files with all their columns, also those that nobody listed.

Files differ in their columns, so a key's newest record may lack a column that an
older one has. The last value is therefore found per key and column: first the
last record of each key and header, of which there are few, then the last of
these for each column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.load import ACCOUNT_COLUMNS, DEFAULT_LOAD_TIME, LOADED_VALUES, clean_users, table_contract
from quarry.operators.schema import (
    AS_OF, current_contract, drift_findings, file_columns, migration_table, migrations, next_version, registry, version_table, widen,
    written_names,
)
from quarry.operators.util import named
from quarry.plans.ingest import contract_rows
from quarry.sources.inbox import Inbox
from quarry.sources.store import AppendTable, SnapshotTable, keep, new_run_root
from quarry.sources.tables import read_table

ORDER = ["landed_at", "file_id", "line_no"]
OWN_COLUMNS = ["user_id", "created_at", "updated_at"]  # a file's values for these don't change an account


def filled_records(inbox: Inbox, as_of=AS_OF) -> DataFrame:
    """User records whose file lacks the date or the flag, with the defaults for them."""
    no_date = ~F.arrays_overlap("header", F.array(F.lit("signup_date"), F.lit("sign_up_date")))
    no_flag = ~F.array_contains("header", "is_active")
    return inbox.user_records.withColumns({
        "signup_date": F.when(no_date, F.lit(as_of.isoformat())).otherwise(F.col("signup_date")),
        "is_active": F.when(no_flag, F.lit("true")).otherwise(F.col("is_active")),
    })


def last_values(accepted: DataFrame) -> DataFrame:
    """Per user_id, the last loaded values and a map from every other column to its last text.

    A column is in the map if any record's file has it; its last text can be null.
    """
    last = accepted.groupBy("user_id", "header").agg(F.max_by(F.struct(*ORDER, *LOADED_VALUES, "values"), F.struct(*ORDER)).alias("r"))
    last = keep(last, "last-records")  # both steps below read it
    order = F.struct(*[F.col(f"r.{c}") for c in ORDER])
    loaded = last.groupBy("user_id").agg(F.max_by(F.struct(*[f"r.{c}" for c in LOADED_VALUES]), order).alias("loaded"))
    cells = last.select("user_id", "header", "r", F.posexplode("header").alias("place", "column_name"))
    date = (F.col("column_name") == "signup_date") & ~F.array_contains("header", "sign_up_date")
    cells = cells.where(~date & ~F.col("column_name").isin(OWN_COLUMNS + LOADED_VALUES))
    value = F.struct(F.get("r.values", F.col("place")).alias("text"))
    cells = cells.groupBy("user_id", "column_name").agg(F.max_by(value, F.struct(order, "place")).alias("value"))
    texts = cells.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value.text"))).alias("texts"))
    return loaded.join(texts, "user_id", "left").withColumn("in_load", F.lit(True))


def merge_all_columns(accounts: DataFrame, last: DataFrame, columns: list[str], load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The account table with the last values of a load; ``columns`` it lacks are appended as text."""
    merged = accounts.withColumn("in_table", F.lit(True)).join(last, "user_id", "full_outer")
    now, loads = F.lit(load_time).cast("timestamp"), F.coalesce("in_load", F.lit(False))
    written = {stored: name for name, stored in written_names(accounts).items()}
    values = []
    for field in accounts.schema.fields:
        old, name = named(field.name), written[field.name]
        if name in LOADED_VALUES:
            value = F.when(loads, F.col(f"loaded.{name}")).otherwise(old)
        elif name == "updated_at":
            value = F.when(loads, now).otherwise(old)
        elif name == "created_at":
            value = F.when(F.col("in_table"), old).otherwise(now)
        elif name == "user_id":
            value = old
        else:
            brought = F.coalesce(F.map_contains_key("texts", F.lit(name)), F.lit(False))
            value = F.when(brought, F.col("texts")[name]).otherwise(old)
        values.append(value.cast(field.dataType).alias(field.name, metadata=field.metadata))
    new = [c for c in columns if c not in written_names(accounts)]
    merged = merged.select(*values, "texts")
    return widen(merged, [(c, F.col("texts")[c]) for c in new]).drop("texts")


def evolving_account_load(spark: SparkSession, base: str, as_of=AS_OF, load_time=DEFAULT_LOAD_TIME,
                          store_root: str | None = None) -> DataFrame:
    """Load every user file with all its columns and give one row per account.

    Per account and column, the last accepted record whose file has the column gives the
    value. The widened table is committed as one snapshot; then the next contract version is
    registered and its migration logged. Rejected records and each file's drift issues are
    kept in tables of their own. Added columns are stored as text, so that no value is lost when
    files write different types. ``added`` lists an account's values in columns beyond the usual ones.
    """
    root = store_root or new_run_root(spark, "evolving-load")
    inbox = Inbox.load(spark, base)
    reg = registry(spark, base, root)
    checked = table_contract(clean_users(filled_records(inbox, as_of)), contract_rows(reg, "users", 1))
    version, contract, following = next_version(spark, base, inbox=inbox, store_root=root)

    given = read_table(spark, base, "user_accounts")
    store = SnapshotTable(spark, root, "user_accounts")
    headers = inbox.user_files.select(F.explode("header").alias("name"), F.array_contains("header", "sign_up_date").alias("has_date")).distinct()
    # The names of a table's columns: one row per distinct name in any header.
    columns = sorted({r.name for r in headers.collect() if r.name != "signup_date" or r.has_date} - set(OWN_COLUMNS))
    merged = merge_all_columns(store.read(given), last_values(checked.where("accepted")), columns, load_time)
    table = spark.read.parquet(store.commit(merged))

    known = [c["column_name"] for c in contract]
    if following.where(~F.col("column_name").isin(known)).limit(1).count():
        migration_table(spark, root).append(migrations(following, reg.where((F.col("table_name") == "users") & (F.col("version") == version))))
        version_table(spark, root).append(following.withColumn("registered_at", F.current_timestamp()))
    rejected = checked.where(~F.col("accepted")).select("file_id", "line_no", "reason", "raw_line")
    AppendTable(spark, root, "rejected_records", ["file_id", "line_no"]).append(rejected)
    _, latest = current_contract(registry(spark, base))
    issues = drift_findings(file_columns(spark, base, inbox), latest).where("severity is not null").drop("landed_at")
    AppendTable(spark, root, "drift_issues", ["file_id", "column_name", "kind"]).append(issues)

    usual = set(given.columns)
    cells = [F.struct(F.lit(name).alias("column_name"), named(stored).cast("string").alias("value"))
             for name, stored in sorted(written_names(table).items()) if name not in usual]
    empty = F.array().cast("array<struct<column_name:string,value:string>>")
    added = F.filter(F.array(*cells), lambda cell: cell["value"].isNotNull()) if cells else empty
    return table.select(*[c for c in ACCOUNT_COLUMNS if c not in OWN_COLUMNS or c == "user_id"], added.alias("added"))
