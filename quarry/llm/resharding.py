"""Resharding with the fewest moved bytes.

Old shard sizes and new capacities form a transport problem, solved as a
minimum-cost flow on shards alone. Each transfer is a run of bytes in the old
shard's order, so every row finds its new shard from its running position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import boxed, documents, keep
from quarry.sources.store import new_run_root

SLICES = 4096  # hash slices of an old shard, which follow each other in its order


def transfers(sizes: list[int], capacities: list[int]) -> list[list[int]]:
    """flow[i][j]: bytes that go from old shard i to new shard j, with the fewest that leave their shard.

    Shard i and shard j are the same place if i equals j; the capacities must hold all
    sizes. Staying costs nothing and every move costs the same, so the flow of least cost
    is known: each shard keeps all it has room for, and the rest goes wherever room is left.
    """
    flow, left, room = [[0] * len(capacities) for _ in sizes], list(sizes), list(capacities)
    for i in range(min(len(sizes), len(capacities))):
        flow[i][i] = min(sizes[i], capacities[i])
        left[i] -= flow[i][i]
        room[i] -= flow[i][i]
    j = 0
    for i, rest in enumerate(left):
        while rest:
            sent = min(rest, room[j])
            flow[i][j] += sent
            room[j] -= sent
            rest -= sent
            j += not room[j]
    return flow


def assign(docs: DataFrame, old_shards: int, new_shards: int, key: str = "source") -> tuple[DataFrame, list[int]]:
    """The new shard of every row, and the shards that give or take any bytes.

    Whole rows stay in the column ``row``, so none has to be found again by a key.
    A slice of an old shard mostly goes to one new shard; only in the few slices
    that are divided are rows put in order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = boxed(
        docs,
        doc_id=F.col("doc_id").cast("long"),
        size=(F.octet_length(text) + 1).cast("long"),
        text_crc32=F.crc32(text),
        old_shard=F.pmod(F.xxhash64(key), F.lit(old_shards)).cast("int"),
    ).withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLICES)))
    slices = keep(rows.groupBy("old_shard", "slice").agg(F.sum("size").alias("bytes")), "slice-sizes")
    totals = dict(slices.groupBy("old_shard").agg(F.sum("bytes")).toPandas().itertuples(index=False))
    sizes = [int(totals.get(i, 0)) for i in range(old_shards)]
    whole = sum(sizes)
    flow = transfers(sizes, [whole * (j + 1) // new_shards - whole * j // new_shards for j in range(new_shards)])

    def target(at: Column) -> Column:
        """The new shard of the byte ``at`` of the old shard."""
        shard = F.lit(None).cast("int")
        for i, sent in enumerate(flow):
            end, goes = sum(sent), F.lit(None).cast("int")
            for j in reversed(range(new_shards)):
                if sent[j]:
                    goes, end = F.when(at < end, F.when(at >= end - sent[j], j).otherwise(goes)).otherwise(goes), end - sent[j]
            shard = F.when(F.col("old_shard") == i, goes).otherwise(shard)
        return shard

    earlier = Window.partitionBy("old_shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("offset", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
    ends = offsets.withColumn("shard", target(F.col("offset"))).withColumn("last", target(F.col("offset") + F.col("bytes") - 1))
    # Slices of one old and one new shard follow each other, so their ends say where each slice goes.
    spans = ends.groupBy("old_shard", "shard", (F.col("shard") != F.col("last")).alias("divided"))
    spans = spans.agg(F.min("slice").alias("low"), F.max("slice").alias("high"), F.min("offset").alias("offset")).collect()
    inside = lambda r: (F.col("old_shard") == r.old_shard) & F.col("slice").between(r.low, r.high)
    shard = F.coalesce(F.lit(None).cast("int"), *[F.when(inside(r), r.shard) for r in spans if not r.divided])
    offset = F.coalesce(F.lit(None).cast("long"), *[F.when(inside(r), r.offset) for r in spans if r.divided])
    before = Window.partitionBy("old_shard", "slice").orderBy("doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    divided = rows.withColumn("offset", offset).where("offset is not null")
    divided = divided.withColumn("at", F.col("offset") + F.coalesce(F.sum("size").over(before), F.lit(0)))
    divided = divided.withColumn("shard", target(F.col("at"))).drop("at", "offset")
    affected = {s for i, sent in enumerate(flow) for j, n in enumerate(sent) if n and i != j for s in (i, j)}
    return rows.withColumn("shard", shard).where("shard is not null").unionByName(divided), sorted(affected)


def slots(assigned: DataFrame) -> DataFrame:
    """Number the assigned rows of each new shard.

    Returns per row: doc_id, size (UTF-8 bytes of the text, none for null, plus
    1), text_crc32, old_shard, shard and slot, the gapless place in the new shard.
    """
    placed = keep(assigned.select("doc_id", "size", "text_crc32", "old_shard", "slice", "shard"), "moved-rows")
    counts = placed.groupBy("shard", "old_shard", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("old_shard", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "old_shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "old_shard", "slice").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("number", F.row_number().over(within) - 1).join(offsets, ["shard", "old_shard", "slice"])
    slot = (F.col("offset") + F.col("number")).cast("long")
    return numbered.select("doc_id", "size", "text_crc32", "old_shard", "shard", slot.alias("slot"))


def reshard(docs: DataFrame, old_shards: int, new_shards: int, key: str = "source") -> DataFrame:
    """Move rows (doc_id, text, key) from shards by a hash of ``key`` to shards of nearly equal bytes.

    Returns the rows' places as slots() does. New shards differ by no more than the
    largest rows at their ends.
    """
    return slots(assign(docs, old_shards, new_shards, key)[0])


def rewrite(assigned: DataFrame, affected: list[int], path: str) -> None:
    """Write the whole rows of the affected shards to ``path``/shard=N; all other shards stay as they are."""
    assigned.where(F.col("shard").isin(affected)).select("row.*", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, moved from 12 shards by source to 16 of nearly equal bytes; affected shards are written anew."""
    assigned, affected = assign(documents(spark, tables_dir), old_shards=12, new_shards=16)
    rewrite(assigned, affected, new_run_root(spark, "shards"))
    moved = slots(assigned)
    return moved.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
