"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents stand in a seeded order and are cut into blocks of
nearly equal numbers of words. Blocks are given to sources by highest quotients,
wanted / 1, wanted / 3, wanted / 5 and so on. As a longer list of winners only
adds to a shorter one, consecutive stretches of the list are the shards' quotas,
and every shard holds the sources in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import boxed, documents, keep
from quarry.llm.packing import word_count

SLICES = 4096  # hash slices that a source's documents are placed in, each on its own


def alternating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the distinct values of ``source`` the weights in turn, by code point and null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.select("source").distinct().withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))


def targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Add ``target``: the words of all sources together, shared out by ``weight``.

    No source gets more than ``repeats`` times its ``size``; what is above goes to the
    others by weight, until none is above. The share per weight at which this ends is
    the highest one found while sources are filled up in the order of their limits.
    """
    limit = F.col("size") * repeats
    by_limit = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "source")
    full = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    shared = sources.withColumn("level", F.try_divide(F.sum("size").over(everything) - full, others))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return shared.withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("level")


def quotas(sources: DataFrame, shards: int) -> DataFrame:
    """Blocks per source up to the end of each shard: (source, ``quotas`` array), by highest quotients.

    ``wanted`` is a source's ideal number of blocks, ``most`` its limit. A divisor that
    gives all seats lies so close to the ideal one that only a few seats of a source are
    in doubt, about four times the number of sources in all. Only these are ranked.
    """
    every = Window.partitionBy("shard")
    wanted, total = F.col("wanted"), F.sum("wanted").over(every)
    seats = sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn(
        "seats", F.round(total * (F.col("shard") + 1) / shards)
    )
    ideal = F.coalesce(F.try_divide(wanted * F.col("seats"), total), F.lit(0.0))
    doubt = F.coalesce(F.try_divide(wanted * F.count("*").over(every), total * 2), F.lit(0.0))
    seats = seats.withColumn("sure", F.greatest(F.floor(ideal - doubt - 0.501), F.lit(0))).withColumn(
        "last", F.floor(ideal + doubt + 1.5)
    )
    seats = seats.withColumn("open", F.col("seats") - F.sum("sure").over(every))
    seats = seats.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("last"))))
    ranked = every.orderBy((wanted / (F.col("seat") * 2 - 1)).desc(), "source", "seat")
    won = seats.withColumn("won", F.row_number().over(ranked) <= F.col("open"))
    per_shard = won.groupBy("source", "shard").agg(
        F.least(F.first("sure") + F.count_if("won"), F.first("most")).alias("quota")
    )
    in_order = F.array_sort(F.collect_list(F.struct("shard", "quota")))
    return per_shard.groupBy("source").agg(F.transform(in_order, lambda s: s["quota"]).alias("quotas"))


def mix(docs: DataFrame, weights: DataFrame, block: int = 64, shards: int = 16, repeats: int = 3, seed: int = 0) -> DataFrame:
    """Say which words of which documents make up each shard of a mix as large as its input.

    ``docs`` has doc_id, source and size (words); ``weights`` has source and weight.
    Every row comes back with its columns and source_size, target and ``pieces``, an
    array of (shard, first, words): a run of its words that a shard takes. Added columns
    replace columns of the same name. A document is taken whole but where a shard
    or the source's quota ends, and at most ``repeats`` times. The same rows and seed
    give the same mix. A null source is a source of its own; null sizes count as 0, and
    documents without words have no pieces. A source without a weight isn't taken.

    Only the table of sources, one row of numbers each, is ranked in one task.
    """
    # Structs compare null with null as equal, so a null source is found by joins too.
    source, size = F.struct("source"), F.coalesce("size", F.lit(0)).cast("long")
    by = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = keep(boxed(docs, source=source, size=size, by=by).withColumn("slice", F.pmod("by", F.lit(SLICES))), "mix-sizes")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    weights = weights.select(F.struct("source").alias("source"), F.greatest("weight", F.lit(0)).alias("weight"))
    sources = slices.groupBy("source").agg(F.sum("size").alias("size")).join(weights, "source", "left").fillna(0, ["weight"])
    blocks = F.greatest(F.round(F.col("size") / block), F.lit(1)).cast("long")
    sources = targets(sources, repeats).withColumn("blocks", blocks).withColumn("most", F.col("blocks") * repeats)
    sources = sources.withColumn("wanted", F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), F.col("size")), F.lit(0.0)))
    sources = keep(sources, "mix-sources")

    # A source's first blocks are one word longer where its words don't divide evenly.
    rest = F.col("size") % F.col("blocks")

    def first_word(number: Column) -> Column:
        copy, within = F.floor(number / F.col("blocks")), number % F.col("blocks")
        return copy * F.col("size") + within * F.floor(F.col("size") / F.col("blocks")) + F.least(within, rest)

    ends = F.transform("quotas", lambda q: first_word(q).cast("long"))
    plan = sources.join(quotas(sources, shards), "source").select(
        "source", F.col("size").alias("source_size"), "target", ends.alias("ends")
    )

    within = Window.partitionBy("source", "slice").orderBy("by", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("place", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source", "slice"])
    placed = placed.join(plan, "source").withColumn("place", F.col("place") + F.col("offset"))

    def in_shard(copy: Column, end: Column, shard: Column) -> Column:
        start = F.col("place") + copy * F.col("source_size")
        begin = F.greatest(start, F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0))
        words = F.least(start + F.col("size"), end) - begin
        return F.struct(shard.alias("shard"), (begin - start).alias("first"), words.alias("words"))

    copies = F.sequence(F.lit(0).cast("long"), F.lit(repeats - 1).cast("long"))
    pieces = F.flatten(F.transform(copies, lambda c: F.transform("ends", lambda end, shard: in_shard(c, end, shard))))
    placed = placed.withColumn("pieces", F.filter(pieces, lambda p: p["words"] > 0))
    added = ["source_size", "target", "pieces"]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.select(*kept, *added)


def shard_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix whose documents carry ``text``: (shard, doc_id, text), one row per piece.

    A whole document keeps its text as it is; of a part, the words are joined by spaces.
    """
    pieces = mixed.select("doc_id", "text", "size", F.inline("pieces"))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("first") + 1).cast("int"), F.col("words").cast("int")), " ")
    return pieces.select("shard", "doc_id", F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(part).alias("text"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document: (doc_id, size, source_size, target, taken)."""
    docs = keep(documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size")), "document-sizes")
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["words"])
    return mix(docs, alternating_weights(docs)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
