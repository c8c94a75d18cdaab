"""Schema detection against registered contracts: drift, versions, diffs, migrations, repairs.

Contracts are rows of ``schema_registry`` (one per table, version and column).
They are tiny metadata, so the current contract is collected once and turned
into column expressions; everything per file or per record stays in Spark:
detected schemas come from ``detect_schema``'s aggregation, per-file findings
from narrow projections over each file's column list, and record-level
backfills and repairs from the long cell table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.clean import parse_date, repair_boolean, repair_integer
from quarry.operators.profile import detect_schema
from quarry.operators.ranking import position_within
from quarry.sources.inbox import Inbox
from quarry.sources.store import AppendTable, SnapshotTable, new_run_root
from quarry.sources.tables import LANDING_TABLES, join_small, literal_rows, read_table

AS_OF = _dt.date(2024, 3, 31)

# Storage type of each logical type when a column is added to a table.
STORAGE_TYPES = {"integer": "bigint", "float": "double", "boolean": "boolean", "date": "date", "datetime": "timestamp"}

# Attributes compared between consecutive contract versions.
DIFF_ATTRIBUTES = ["logical_type", "required", "is_key", "max_length", "min_value", "max_value", "null_count", "unique_count"]
STAT_ATTRIBUTES = ["null_count", "unique_count"]

# Compatibility classes from best to worst.
COMPATIBILITY = ["none", "backward_compatible", "forward_compatible", "minor_breaking", "major_breaking"]

CONTRACT_FIELDS = ["column_name", "position", "logical_type", "required", "is_key", "max_length", "min_value", "max_value"]


def version_table(spark: SparkSession, root: str) -> AppendTable:
    """The contract versions that jobs registered below ``root``."""
    return AppendTable(spark, root, "schema_versions", ["table_name", "version", "column_name"])


def migration_table(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, root, "schema_migrations", ["version"])


def registry(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """The registered contracts, one row per table, version and column, with those stored below ``store_root``."""
    known = read_table(spark, base, "schema_registry")
    stored = version_table(spark, store_root).read() if store_root else None
    if stored is not None:
        known = known.unionByName(stored, allowMissingColumns=True)
    return known.dropDuplicates(["table_name", "version", "column_name"])


def current_contract(reg: DataFrame, table: str = "users") -> tuple[int, list[dict]]:
    """The latest version number of a table's contract and its column rows."""
    rows = reg.where(F.col("table_name") == table)
    version = rows.agg(F.max("version")).first()[0]
    if version is None:
        raise ValueError(f"no contract for table {table}")
    cols = [r.asDict() for r in rows.where(F.col("version") == version).orderBy("position").collect()]
    return int(version), cols


def file_columns(spark: SparkSession, base: str, inbox: Inbox | None = None) -> DataFrame:
    """Detected file schemas with signup_date named sign_up_date when the file lacks the latter."""
    inbox = inbox or Inbox.load(spark, base)
    det = detect_schema(spark, base, inbox)
    hdr = inbox.user_files.select("file_id", "header", "landed_at")
    det = join_small(det, hdr, "file_id", rows_bound=inbox.file_count)
    pos = F.array_position("header", F.col("column_name")).cast("int")
    name = F.when((F.col("column_name") == "signup_date") & ~F.array_contains("header", "sign_up_date"),
                  F.lit("sign_up_date")).otherwise(F.col("column_name"))
    return det.select("file_id", "landed_at", name.alias("column_name"), F.col("column_name").alias("source_column"),
                      pos.alias("position"), "data_type")


def _per_file(cols: DataFrame) -> DataFrame:
    """One row per file with a map from column name to detected type."""
    return cols.groupBy("file_id", "landed_at").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "data_type"))).alias("types"),
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda x: x["column_name"]).alias("names"),
    )


def drift_findings(cols: DataFrame, contract: list[dict]) -> DataFrame:
    """Findings of each file against one contract: added, removed, missing required, type mismatch."""
    per_file = _per_file(cols)
    known = F.array(*[F.lit(c["column_name"]) for c in contract])
    added = F.transform(
        F.filter("names", lambda n: ~F.array_contains(known, n)),
        lambda n: F.struct(n.alias("column_name"), F.lit("column_added").alias("kind"), F.lit(None).cast("string").alias("severity"),
                           F.element_at("types", n).alias("detected_type"), F.lit(None).cast("string").alias("contract_type")),
    )
    found = []
    for c in contract:
        name = c["column_name"]
        has = F.array_contains("names", F.lit(name))
        dt = F.element_at("types", F.lit(name))
        miss_kind, miss_sev = ("required_column_missing", "high") if c["required"] else ("column_removed", None)
        found.append(F.when(~has, F.struct(
            F.lit(name).alias("column_name"), F.lit(miss_kind).alias("kind"), F.lit(miss_sev).cast("string").alias("severity"),
            F.lit(None).cast("string").alias("detected_type"), F.lit(c["logical_type"]).alias("contract_type"))))
        found.append(F.when(has & (dt != F.lit(c["logical_type"])), F.struct(
            F.lit(name).alias("column_name"), F.lit("type_mismatch").alias("kind"), F.lit("medium").alias("severity"),
            dt.alias("detected_type"), F.lit(c["logical_type"]).alias("contract_type"))))
    rows = F.concat(added, F.array_compact(F.array(*found)))
    return per_file.select("file_id", "landed_at", F.inline(rows))


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per user file: added and removed columns, missing required columns and type mismatches against the latest users contract."""
    _, contract = current_contract(registry(spark, base))
    return drift_findings(file_columns(spark, base), contract).select(
        "file_id", "column_name", "kind", "severity", "detected_type", "contract_type")


def file_schema_drift_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user file: counts of schema changes and issues, compatibility and whether a migration is needed."""
    _, contract = current_contract(registry(spark, base))
    inbox = Inbox.load(spark, base)
    f = drift_findings(file_columns(spark, base, inbox), contract)
    per = f.groupBy("file_id").agg(
        F.count_if(F.col("kind").isin("column_added", "column_removed")).alias("changes"),
        F.count_if(F.col("kind").isin("required_column_missing", "type_mismatch")).alias("issues"),
    )
    return inbox.user_files.select("file_id").join(per, "file_id", "left").select(
        "file_id", F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes"),
        F.coalesce(F.col("issues"), F.lit(0)).cast("long").alias("issues"),
    ).select("file_id", "changes", "issues", (F.col("issues") == 0).alias("compatible"),
             ((F.col("changes") > 0) | (F.col("issues") > 0)).alias("requires_migration"))


def added_columns(cols: DataFrame, contract: list[dict]) -> DataFrame:
    """Columns the files add to a contract, each once: type from the earliest file, first-appearance order.

    Files come in the order of ``seq``, if ``cols`` has it, and then as they landed.
    """
    known = [c["column_name"] for c in contract]
    new = cols.where(~F.col("column_name").isin(known))
    places = [c for c in ("seq", "landed_at", "file_id", "position") if c in cols.columns]
    first = new.groupBy("column_name").agg(F.min_by(F.struct(*places, "data_type"), F.struct(*places)).alias("f"))
    # One row per added column name: a small set, ordered in one window.
    order = Window.orderBy(*[F.col(f"f.{c}") for c in places])
    return first.select("column_name", F.col("f.data_type").alias("logical_type"),
                        F.col("f.file_id").alias("first_file_id"), F.row_number().over(order).alias("rank"))


def next_version(spark: SparkSession, base: str, table: str = "users", inbox: Inbox | None = None,
                 store_root: str | None = None, columns: DataFrame | None = None) -> tuple[int, list[dict], DataFrame]:
    """The next contract version: the current columns unchanged, then every column that the files add.

    ``columns`` are the files' detected columns (``file_columns``), if they are at hand.
    """
    reg = registry(spark, base, store_root)
    version, contract = current_contract(reg, table)
    adds = added_columns(file_columns(spark, base, inbox) if columns is None else columns, contract)
    top = max(c["position"] for c in contract)
    old = reg.where((F.col("table_name") == table) & (F.col("version") == version)).select(
        F.lit(table).alias("table_name"), F.lit(version + 1).alias("version"), *CONTRACT_FIELDS
    )
    new = adds.select(
        F.lit(table).alias("table_name"), F.lit(version + 1).alias("version"), "column_name",
        (F.lit(top) + F.col("rank")).cast("int").alias("position"), "logical_type",
        F.lit(False).alias("required"), F.lit(False).alias("is_key"), F.lit(None).cast("int").alias("max_length"),
        F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"),
    )
    return version, contract, new.unionByName(old.select(*new.columns))


def schema_versions(spark: SparkSession, base: str, store_root: str | None = None,
                    columns: DataFrame | None = None) -> DataFrame:
    """Register the next users contract version (empty when the files add no column).

    The widened account table is committed first; the version is appended to
    the registry table only after that commit.
    """
    version, contract, nxt = next_version(spark, base, store_root=store_root, columns=columns)
    added = nxt.where(F.col("version") == version + 1).where(~F.col("column_name").isin([c["column_name"] for c in contract]))
    if added.limit(1).count() == 0:
        return nxt.limit(0)
    root = store_root or new_run_root(spark, "schema")
    _migrate(spark, base, nxt, root)
    version_table(spark, root).append(nxt.withColumn("registered_at", F.current_timestamp()))
    return nxt


# Column metadata that keeps the name under which files write an added column.
WRITTEN_NAME = "written_name"


def written_names(table: DataFrame) -> dict[str, str]:
    """The table's column for each name as files write it."""
    return {f.metadata.get(WRITTEN_NAME, f.name): f.name for f in table.schema.fields}


def widen(table: DataFrame, added: list[tuple[str, Column]]) -> DataFrame:
    """Append columns that the table lacks, as (written name, value) pairs.

    Table columns can't differ in case alone, so such a column is stored with a number
    behind its name; its written name stays in the column's metadata.
    """
    known, taken = written_names(table), {c.lower() for c in table.columns}
    columns = []
    for name, value in added:
        if name in known:
            continue
        stored, number = name, 2
        while stored.lower() in taken:
            stored, number = f"{name}_{number}", number + 1
        taken.add(stored.lower())
        columns.append(value.alias(stored, metadata={WRITTEN_NAME: name}))
    return table.select("*", *columns)


def _migrate(spark: SparkSession, base: str, contract: DataFrame, root: str) -> tuple[DataFrame, list[dict]]:
    """Widen the account table with the contract's columns it lacks; commit it as a snapshot."""
    accounts = SnapshotTable(spark, root, "user_accounts")
    target = accounts.read(read_table(spark, base, "user_accounts"))
    known = written_names(target)
    adds = [r.asDict() for r in contract.orderBy("position").collect() if r.column_name not in known]
    empty = [(a["column_name"], F.lit(None).cast(STORAGE_TYPES.get(a["logical_type"], "string"))) for a in adds]
    widened = widen(target, empty)
    if adds:
        accounts.commit(widened)
    return widened, adds


def migrate_table(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Columns of the widened account table: existing ones in order, then the added ones."""
    version, contract, nxt = next_version(spark, base, store_root=store_root)
    root = store_root or new_run_root(spark, "migrate")
    widened, adds = _migrate(spark, base, nxt, root)
    stored = written_names(widened)
    added = {stored[a["column_name"]] for a in adds}
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in added) for i, f in enumerate(widened.schema.fields)]
    return literal_rows(spark, rows, "position int, column_name string, data_type string, added boolean")


def migrations(versions: DataFrame, known: DataFrame) -> DataFrame:
    """Log rows of new versions: what each adds to the one before it, and the statements that undo it.

    ``versions`` holds the columns of the new versions, ``known`` those of all earlier ones.
    """
    every = known.select("table_name", "version", "column_name").union(versions.select("table_name", "version", "column_name"))
    before = every.select("table_name", (F.col("version") + 1).alias("version"), "column_name")
    adds = versions.join(before, ["table_name", "version", "column_name"], "left_anti").groupBy("version").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda x: x["column_name"]).alias("cols")
    )
    return adds.select(
        F.col("version").cast("int"),
        F.format_string("Auto-evolution: %d changes", F.size("cols")).alias("description"),
        F.current_timestamp().alias("applied_at"),
        F.col("cols").alias("added_columns"),
        F.transform(F.reverse("cols"), lambda c: F.concat(F.lit("ALTER TABLE users DROP COLUMN "), c)).alias("rollback_sql"),
    )


def migration_log(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """One log row per new version: description, time, added columns and the undo statements."""
    version, _, nxt = next_version(spark, base, store_root=store_root)
    root = store_root or new_run_root(spark, "migrations")
    table = migration_table(spark, root)
    table.append(migrations(nxt, registry(spark, base, store_root).where(F.col("table_name") == "users")))
    return table.read()


def _as_text(c) -> F.Column:
    return c.cast("string")


def schema_diff_of(reg: DataFrame) -> DataFrame:
    """Added, removed and modified columns between consecutive versions of each table."""
    cols = ["table_name", "version", "column_name", *DIFF_ATTRIBUTES]
    r = reg.select(*cols)
    pairs = r.select("table_name", "version").distinct()
    nxt = pairs.select("table_name", F.col("version").alias("from_version")).join(
        pairs.select("table_name", F.col("version").alias("to_version")), "table_name"
    ).where(F.col("to_version") == F.col("from_version") + 1)
    old = r.select("table_name", F.col("version").alias("from_version"), "column_name",
                   *[F.col(a).alias(f"o_{a}") for a in DIFF_ATTRIBUTES]).withColumn("_o", F.lit(True))
    new = r.select("table_name", (F.col("version") - 1).alias("from_version"), "column_name",
                   *[F.col(a).alias(f"n_{a}") for a in DIFF_ATTRIBUTES]).withColumn("_n", F.lit(True))
    both = nxt.join(old, ["table_name", "from_version"], "left").join(
        new, ["table_name", "from_version", "column_name"], "full_outer"
    ).where(F.col("to_version").isNotNull() | F.col("_n").isNotNull())
    both = both.join(nxt.select("table_name", "from_version", F.col("to_version").alias("_to")), ["table_name", "from_version"])
    null_s = F.lit(None).cast("string")
    entries = [F.when(F.col("_o").isNull(), F.struct(F.lit("added").alias("change"), null_s.alias("attribute"),
                                                      null_s.alias("old_value"), null_s.alias("new_value"))),
               F.when(F.col("_n").isNull(), F.struct(F.lit("removed").alias("change"), null_s.alias("attribute"),
                                                     null_s.alias("old_value"), null_s.alias("new_value")))]
    for a in DIFF_ATTRIBUTES:
        differs = F.col("_o") & F.col("_n") & ~F.col(f"o_{a}").eqNullSafe(F.col(f"n_{a}"))
        entries.append(F.when(differs, F.struct(F.lit("modified").alias("change"), F.lit(a).alias("attribute"),
                                                _as_text(F.col(f"o_{a}")).alias("old_value"),
                                                _as_text(F.col(f"n_{a}")).alias("new_value"))))
    return both.select("table_name", F.col("from_version").cast("int"), F.col("_to").cast("int").alias("to_version"),
                       "column_name", F.inline(F.array_compact(F.array(*entries))),
                       *[F.col(f"o_{a}") for a in ("required",)], F.col("n_required"))


def schema_diff(spark: SparkSession, base: str, table: str | None = None, from_version: int | None = None) -> DataFrame:
    """Changes between consecutive registered versions; asking for an unknown version is an error."""
    reg = registry(spark, base)
    if from_version is not None:
        have = reg.where((F.col("table_name") == table) & F.col("version").isin(from_version, from_version + 1))
        if have.select("version").distinct().count() < 2:
            raise ValueError(f"versions {from_version} and {from_version + 1} of {table} are not both registered")
    d = schema_diff_of(reg)
    if table is not None:
        d = d.where(F.col("table_name") == table)
    if from_version is not None:
        d = d.where(F.col("from_version") == from_version)
    return d.select("table_name", "from_version", "to_version", "column_name", "change", "attribute", "old_value", "new_value")


def schema_history_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per version with a predecessor: number of changes and the worst compatibility class."""
    reg = registry(spark, base)
    d = schema_diff_of(reg).where(F.col("attribute").isNull() | ~F.col("attribute").isin(STAT_ATTRIBUTES))

    def num(c):
        return c.try_cast("double")

    loosened = (
        ((F.col("attribute") == "min_value") & (F.col("new_value").isNull() | (num(F.col("new_value")) < num(F.col("old_value")))))
        | ((F.col("attribute") == "max_value") & (F.col("new_value").isNull() | (num(F.col("new_value")) > num(F.col("old_value")))))
    ) & F.col("old_value").isNotNull()
    minor = (
        ((F.col("attribute") == "logical_type") & (F.col("old_value") == "integer") & (F.col("new_value") == "float"))
        | ((F.col("attribute") == "max_length") & (num(F.col("new_value")) > num(F.col("old_value"))))
        | ((F.col("attribute") == "max_length") & F.col("new_value").isNull() & F.col("old_value").isNotNull())
        | loosened
    )
    cls = (
        F.when((F.col("change") == "added") & ~F.coalesce(F.col("n_required"), F.lit(False)), 1)
        .when((F.col("change") == "removed") & ~F.coalesce(F.col("o_required"), F.lit(False)), 2)
        .when((F.col("change") == "modified") & minor, 3)
        .otherwise(4)
    )
    per = d.groupBy("table_name", F.col("to_version").alias("version")).agg(
        F.count(F.lit(1)).alias("change_count"), F.max(cls).alias("_cls")
    )
    versions = reg.groupBy("table_name", "version").agg(F.min("registered_at").alias("registered_at"))
    prev = versions.select("table_name", (F.col("version") + 1).alias("version")).withColumn("_has_prev", F.lit(True))
    v = versions.join(prev, ["table_name", "version"]).join(per, ["table_name", "version"], "left")
    names = F.array(*[F.lit(c) for c in COMPATIBILITY])
    return v.select(
        "table_name", F.col("version").cast("int"), "registered_at",
        F.date_format("registered_at", "yyyy-MM").alias("month"),
        F.coalesce(F.col("change_count"), F.lit(0)).cast("long").alias("change_count"),
        F.element_at(names, (F.coalesce(F.col("_cls"), F.lit(0)) + 1).cast("int")).alias("compatibility"),
    )


# ---------------------------------------------------------------- record-level fixes

DEFAULT_FILLS = {"age": "0", "is_active": "true"}


def backfill_required(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Default values for the required users columns each CSV file lacks, one row per record and column."""
    _, contract = current_contract(registry(spark, base))
    required = [c["column_name"] for c in contract if c["required"]]
    inbox = Inbox.load(spark, base)
    files = inbox.csv_files.select(
        "file_id",
        F.transform("header", lambda h: F.when(h == "signup_date", F.lit("sign_up_date")).otherwise(h)).alias("names"),
    )
    lacking = files.select("file_id", F.filter(F.array(*map(F.lit, required)), lambda c: ~F.array_contains(F.col("names"), c)).alias("lack"))
    lacking = lacking.where(F.size("lack") > 0)
    recs = join_small(inbox.csv_records.select("file_id", "line_no"), lacking.select("file_id"), "file_id", "left_semi",
                      rows_bound=inbox.file_count)
    ranked = position_within(recs, ["file_id"], "line_no", "n")
    rows = ranked.join(lacking, "file_id").select("file_id", "line_no", "n", F.explode("lack").alias("column_name"))
    fill = (
        F.when(F.col("column_name") == "user_id", F.col("n").cast("string"))
        .when(F.col("column_name") == "sign_up_date", F.lit(as_of.isoformat()))
        .otherwise(F.element_at(F.create_map(*[x for k, v in DEFAULT_FILLS.items() for x in (F.lit(k), F.lit(v))]),
                                F.col("column_name")))
    )
    return rows.select("file_id", "line_no", "column_name", fill.alias("filled_value"))


def repair_types(spark: SparkSession, base: str) -> DataFrame:
    """Text columns that mismatch an integer, boolean or date contract type, converted per record."""
    _, contract = current_contract(registry(spark, base))
    inbox = Inbox.load(spark, base)
    cols = file_columns(spark, base, inbox)
    mism = drift_findings(cols, contract).where(
        (F.col("kind") == "type_mismatch") & (F.col("detected_type") == "string")
        & F.col("contract_type").isin("integer", "boolean", "date")
    ).join(cols.select("file_id", "column_name", "source_column"), ["file_id", "column_name"])
    targets = mism.select("file_id", F.col("source_column").alias("column_name"), F.col("column_name").alias("target"),
                          "contract_type")
    cells = join_small(inbox.user_cells, targets, ["file_id", "column_name"], rows_bound=inbox.file_count * 16)
    v = F.col("value")
    repaired = (
        F.when(F.col("contract_type") == "integer", repair_integer(v).cast("string"))
        .when(F.col("contract_type") == "boolean", repair_boolean(v).cast("string"))
        .otherwise(F.date_format(parse_date(v), "yyyy-MM-dd"))
    )
    return cells.select("file_id", "line_no", F.col("target").alias("column_name"), v.alias("raw_value"),
                        repaired.alias("repaired_value"))


class Evolution(NamedTuple):
    """What evolving the users contract over all files did, and the records as the contract wants them."""

    report: DataFrame
    records: DataFrame


def _new_versions(current: DataFrame, version: int, adds: DataFrame) -> DataFrame:
    """The columns of every new version: those of the current one and all that were added up to it.

    ``adds`` has the added columns with the version that each first belongs to.
    """
    last = adds.agg(F.max("new_version").alias("last"))
    numbers = last.select(F.explode(F.sequence(F.lit(version + 1), F.col("last"))).alias("version"), F.lit(1).alias("one"))
    kept = current.select("table_name", *CONTRACT_FIELDS, F.lit(1).alias("one")).join(numbers, "one").drop("one")
    top = current.agg(F.max("position").alias("top"), F.first("table_name").alias("table_name"))
    new = adds.withColumn("one", F.lit(1)).join(numbers, "one").where(F.col("version") >= F.col("new_version"))
    new = new.join(top.withColumn("one", F.lit(1)), "one").select(
        "table_name", "version", "column_name", (F.col("top") + F.col("rank")).cast("int").alias("position"), "logical_type",
        F.lit(False).alias("required"), F.lit(False).alias("is_key"),
    )
    return kept.unionByName(new, allowMissingColumns=True).withColumn("registered_at", F.current_timestamp())


def _adders(cols: DataFrame, version: int, contract: list[dict]) -> DataFrame:
    """Added columns with the version each first belongs to: one new version per ``seq`` whose files add some."""
    adds = added_columns(cols, contract).withColumnRenamed("first_file_id", "file_id")
    # At most one row per added column, so they are numbered in one window.
    adders = adds.join(cols.select("file_id", "seq").distinct(), "file_id")
    return adders.withColumn("new_version", (F.lit(version) + F.dense_rank().over(Window.orderBy("seq"))).cast("int"))


def _widen_to_newest(spark: SparkSession, base: str, versions: DataFrame, root: str) -> None:
    newest = versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])
    _migrate(spark, base, newest, root)


def register_runs(spark: SparkSession, base: str, root: str, cols: DataFrame) -> None:
    """Register what several runs add to the users contract, one version per run that adds columns.

    ``cols`` are the files' detected columns with their run's number as ``seq``. The versions are
    appended together, after the widened account table is committed.
    """
    reg = registry(spark, base, root)
    version, contract = current_contract(reg)
    adders = _adders(cols, version, contract)
    if adders.limit(1).count():
        versions = _new_versions(reg.where((F.col("table_name") == "users") & (F.col("version") == version)), version, adders)
        _widen_to_newest(spark, base, versions, root)
        version_table(spark, root).append(versions)


def evolved_records(inbox: Inbox, report: DataFrame, cols: DataFrame, as_of=AS_OF) -> DataFrame:
    """User records with their file's repairs and backfills applied: (file_id, line_no, cells).

    ``cells`` is an array of (column_name, value) in header order, then the filled columns.
    """
    repairs = report.where(F.col("action") == "repair").select("file_id", "column_name", F.col("detail").alias("repair"))
    columns = cols.join(repairs, ["file_id", "column_name"], "left").groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "repair"))).alias("columns")
    )
    fills = report.where(F.col("action") == "backfill").groupBy("file_id").agg(F.array_sort(F.collect_list("column_name")).alias("fills"))
    plans = columns.join(fills, "file_id", "left")
    records = join_small(inbox.user_records.select("file_id", "line_no", "values"), plans, "file_id", rows_bound=inbox.file_count)

    def cell(column: Column) -> Column:
        value, repair = F.get("values", column["position"] - 1), column["repair"]
        mended = (
            F.when(repair == "integer", repair_integer(value).cast("string"))
            .when(repair == "boolean", repair_boolean(value).cast("string"))
            .when(repair == "date", F.date_format(parse_date(value), "yyyy-MM-dd"))
            .otherwise(value)
        )
        return F.struct(column["column_name"].alias("column_name"), mended.alias("value"))

    defaults = F.create_map(*[F.lit(x) for pair in {**DEFAULT_FILLS, "sign_up_date": as_of.isoformat()}.items() for x in pair])
    filled = F.transform(
        F.coalesce("fills", F.array().cast("array<string>")),
        lambda c: F.struct(c.alias("column_name"), F.element_at(defaults, c).alias("value")),
    )
    return records.select("file_id", "line_no", F.concat(F.transform("columns", cell), filled).alias("cells"))


def evolve(spark: SparkSession, base: str, as_of=AS_OF, store_root: str | None = None) -> Evolution:
    """Take every user file, in landing order, through the contract that is current when it arrives.

    Columns that a file adds widen the account table and give the next contract version, one per
    such file; later files know them. Versions are registered, and their migrations logged, after the
    widened table is committed. Files that were evolved below the same ``store_root`` add nothing again.
    """
    root = store_root or new_run_root(spark, "evolve")
    reg = registry(spark, base, root)
    version, contract = current_contract(reg)
    inbox = Inbox.load(spark, base)
    cols = file_columns(spark, base, inbox).withColumn("seq", F.struct("landed_at", "file_id"))
    adders = _adders(cols, version, contract)

    known = literal_rows(spark, [(c["column_name"], c["logical_type"]) for c in contract], "column_name string, known_type string")
    first = adders.select("column_name", F.col("logical_type").alias("added_type"), F.col("seq").alias("first_seq"))
    c = cols.join(known, "column_name", "left").join(first, "column_name", "left")
    contract_type = F.coalesce("known_type", F.when(F.col("first_seq") < F.col("seq"), F.col("added_type")))
    differs = contract_type.isNotNull() & (F.col("data_type") != contract_type)
    repairable = differs & (F.col("data_type") == "string") & contract_type.isin("integer", "boolean", "date")

    def action(when: Column, name: str, detail: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("action"), F.col("column_name"), detail.alias("detail")))

    found = F.array_compact(F.array(
        action(F.col("first_seq") == F.col("seq"), "add_column", F.lit("column_added")),
        action(differs, "issue", F.lit("type_mismatch")),
        action(repairable, "repair", contract_type),
    ))
    present = c.select("file_id", F.inline(found))
    required = F.array(*[F.struct(F.lit(x["column_name"]).alias("column_name"), F.lit(x["logical_type"]).alias("type")) for x in contract if x["required"]])
    names = cols.groupBy("file_id").agg(F.collect_set("column_name").alias("names"))
    lacking = names.select("file_id", F.inline(F.filter(required, lambda r: ~F.array_contains("names", r["column_name"]))))
    missing = lacking.select("file_id", F.inline(F.array(
        F.struct(F.lit("issue").alias("action"), "column_name", F.lit("required_column_missing").alias("detail")),
        F.struct(F.lit("backfill").alias("action"), "column_name", F.col("type").alias("detail")),
    )))
    report = present.unionByName(missing).join(adders.select("file_id", "new_version").distinct(), "file_id", "left")
    path = f"{root}/evolution_reports/{uuid.uuid4().hex}"
    report.select("file_id", "action", "column_name", "detail", "new_version").write.parquet(path)
    report = spark.read.parquet(path)

    current = reg.where((F.col("table_name") == "users") & (F.col("version") == version))
    if report.where("new_version is not null").limit(1).count():
        versions = _new_versions(current, version, adders)
        _widen_to_newest(spark, base, versions, root)
        migration_table(spark, root).append(migrations(versions, current))
        version_table(spark, root).append(versions)
    return Evolution(report, evolved_records(inbox, report, cols, as_of))


def evolve_schema(spark: SparkSession, base: str, as_of=AS_OF, store_root: str | None = None) -> DataFrame:
    """Per user file, what evolving the contract did: backfills, repairs, added columns and issues."""
    return evolve(spark, base, as_of, store_root).report


def catalog_schema(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    """Every landing-zone table's columns with short type names and the table's row count."""
    rows = []
    for name in tables or LANDING_TABLES:
        df = read_table(spark, base, name)
        df.createOrReplaceTempView(name)
        n = df.count()
        rows += [(name, f.name, i + 1, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ])
    return literal_rows(spark, rows, schema)
