"""Benchmark passages in documents, found by spaced seeds.

Fixed masks hash some of the words of a short window and ignore the others, so
a passage is still hit when words in it were replaced. Around each hit, the
words of document and passage are then compared place by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import boxed, documents, keep

MASKS = ("11111", "1101101", "110010101")  # 1: the word counts
STRETCH = 16  # words compared around a hit, or the whole passage if it is shorter
PERCENT = 75  # of them that must be equal
SHORTEST = 8  # words of a passage that can be told from chance
BROADCAST_BYTES = 64 << 20


def word_codes(text: str) -> Column:
    """A hash per word, in order; null without words."""
    words = F.split(F.btrim(F.lower(F.col(text)), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    return F.when(F.length(F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))) > 0, F.transform(words, lambda w: F.xxhash64(w)))


def seeds(rows: DataFrame, *keys: str) -> DataFrame:
    """All masked windows of rows with a column ``codes``: the keys, at, seed."""
    rows = rows.where(F.size("codes") >= min(map(len, MASKS))).select(*keys, "codes", F.size("codes").alias("n"))
    places = rows.select(*keys, "codes", "n", F.explode(F.sequence(F.lit(0), F.col("n") - min(map(len, MASKS)))).alias("at"))
    found = []
    for k, mask in enumerate(MASKS):
        picked = [F.get("codes", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        found.append(F.when(F.col("at") + len(mask) <= F.col("n"), F.xxhash64(F.lit(k), *picked)))
    return places.select(*keys, "at", F.explode(F.array(*found)).alias("seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The pairs of a document and a benchmark item that share a passage.

    Returns doc_id, item_id, at_word (of the document) and share, the best share
    of equal words over 16 words of the item (all of a shorter item) around a
    hit; 0.75 or more count. Items with fewer than 8 words count only where a
    document holds them word for word. Null texts and null ids give nothing.
    """
    items = benchmark.where("item_id is not null").select("item_id", word_codes("text").alias("codes"))
    items = keep(items.where("codes is not null").distinct(), "benchmark-words")
    return similar(docs, items.where(F.size("codes") >= SHORTEST)).unionByName(verbatim(docs, items.where(F.size("codes") < SHORTEST)))


def verbatim(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs of a document and a whole item (item_id, codes) in it, at its first place."""
    lengths = sorted(r.n for r in items.select(F.size("codes").alias("n")).distinct().collect())
    known = items.select("item_id", F.xxhash64("codes").alias("whole"))
    words = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), word_codes("text").alias("codes"))
    if not lengths:
        words = words.limit(0)
    places = words.where("codes is not null").select("doc_id", "codes", F.explode(F.sequence(F.lit(0), F.size("codes") - 1)).alias("at"))
    runs = [F.when(F.col("at") + n <= F.size("codes"), F.xxhash64(F.slice("codes", F.col("at") + 1, n))) for n in lengths]
    found = places.select("doc_id", "at", F.explode(F.array(*runs).cast("array<bigint>")).alias("whole")).join(known, "whole")
    return found.groupBy("doc_id", "item_id").agg(F.min("at").cast("long").alias("at_word"), F.lit(1.0).alias("share"))


def similar(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs of a document and an item (item_id, codes) that share a passage, in which words may be replaced."""
    from_items = seeds(items, "item_id", "codes").select("seed", "item_id", F.col("at").alias("item_at"))
    known = keep(from_items, "benchmark-seeds")
    if known.count() * 64 <= BROADCAST_BYTES:  # a hash table entry takes less
        known = F.broadcast(known)

    words = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), word_codes("text").alias("codes"))
    hits = seeds(words, "doc_id").join(known, "seed").select("doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = hits.distinct().join(items, "item_id")
    length = F.least(F.size("codes"), F.lit(STRETCH))
    start = F.greatest(F.lit(0), F.least(F.col("item_at") - 4, F.size("codes") - length))
    hit = F.struct("item_id", (F.col("shift") + start).cast("int").alias("at"), F.slice("codes", start + 1, length).alias("expected"))
    hits = hits.groupBy("doc_id").agg(F.collect_set(hit).alias("hits"))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(hits, "doc_id")
    found = texts.select("doc_id", "hits", word_codes("text").alias("codes"))
    equal = lambda h: F.size(F.filter(h["expected"], lambda w, i: F.get(F.col("codes"), h["at"] + i) == w))
    judged = F.transform("hits", lambda h: F.struct(h["item_id"].alias("item_id"), h["at"].alias("at"), (equal(h) / F.size(h["expected"])).alias("share")))
    found = found.select("doc_id", F.inline(F.filter(judged, lambda h: h["share"] >= PERCENT / 100)))
    best = F.max_by(F.struct("at", "share"), F.struct("share", -F.col("at")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", F.greatest("b.at", F.lit(0)).cast("long").alias("at_word"), F.col("b.share").alias("share")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, whole; rows without doc_id stay.

    Items with fewer than 8 words drop nothing: many documents hold them by chance.
    """
    bad = contaminated(docs, benchmark.where(F.size(word_codes("text")) >= SHORTEST)).select(F.col("doc_id").alias("id")).distinct()
    return boxed(docs, id=F.col("doc_id").cast("long")).join(bad, "id", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
