"""Every state an account went through across file loads, to audit each upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.load import LOADED_VALUES, clean_users, table_contract
from quarry.plans.ingest import contract_rows
from quarry.sources.inbox import Inbox
from quarry.sources.tables import read_table

VERSIONS = 64  # versions of one account that are looked through together


def states(accounts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Versions of each account: the stored row, then each load that changed one of its values.

    ``accepted`` has cleaned rows with file_id, line_no and landed_at; each file is one
    load, of which an account's last row counts. Rows are reduced to one per account and file before
    accounts are looked at one by one, so an account on many lines costs no more than the files it is in.
    """
    last = accepted.groupBy("user_id", "file_id", "landed_at").agg(F.max_by(F.struct("line_no", *LOADED_VALUES), "line_no").alias("r"))
    loads = last.select("user_id", "r.*", "file_id", F.col("landed_at").alias("valid_from"), F.lit(1).alias("loaded"))
    stored = accounts.select("user_id", *LOADED_VALUES, F.lit(0).alias("loaded"))
    in_order = Window.partitionBy("user_id").orderBy("loaded", "valid_from", "file_id")
    every = stored.unionByName(loads, allowMissingColumns=True).withColumn("before", F.lag(F.struct(*LOADED_VALUES)).over(in_order))
    changes = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in LOADED_VALUES]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changes)))
    kept = every.withColumn("changed", changed).where(F.col("before").isNull() | (F.size("changed") > 0))
    following = F.lead("loaded").over(in_order)
    return kept.select(
        "user_id", F.row_number().over(in_order).alias("version_no"), *LOADED_VALUES, "changed", "file_id", F.col("line_no").cast("int"),
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), following.isNull().alias("is_current"),
    )


def account_history(spark: SparkSession, base: str) -> DataFrame:
    """All states of all accounts after loading every user file, with the record that brought each."""
    contract = contract_rows(read_table(spark, base, "schema_registry"), "users", 1)
    accepted = table_contract(clean_users(Inbox.load(spark, base).user_records), contract).where("accepted")
    return states(read_table(spark, base, "user_accounts"), accepted)


class StatesAsOf:
    """Account states by time. An account with many versions is looked up in two steps, not version by version."""

    def __init__(self, history: DataFrame):
        since = F.coalesce("valid_from", F.timestamp_micros(F.lit(-(1 << 62))))
        version = F.struct(since.alias("since"), "version_no", *LOADED_VALUES)
        part = F.floor((F.col("version_no") - 1) / VERSIONS).cast("int").alias("part")
        self.parts = history.groupBy("user_id", part).agg(F.array_sort(F.collect_list(version)).alias("versions"))
        starts = F.array_sort(F.collect_list(F.col("versions")[0]["since"]))
        self.starts = self.parts.groupBy("user_id").agg(starts.alias("starts"))

    def join(self, events: DataFrame, time: str) -> DataFrame:
        """Add ``state``, the version of the event's account at its ``time``; null if there was none."""
        def since(start: Column) -> Column:
            return start <= F.col(time)

        found = events.join(self.starts, "user_id", "left").withColumn("part", F.size(F.filter("starts", since)) - 1)
        found = found.join(self.parts, ["user_id", "part"], "left")
        state = F.try_element_at(F.filter("versions", lambda v: since(v["since"])), F.lit(-1))
        return found.withColumn("state", state.dropFields("since")).drop("starts", "part", "versions")
