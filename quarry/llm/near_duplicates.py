"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles. One pass turns every text
into 128 mergeable registers; bands of five registers bring similar documents
into the same bucket (a pair at the threshold of 0.8 is missed by all 25 bands
with a chance of 5 in 100,000). Candidates pass an estimate made jointly from
all registers and are then confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import sketch
from quarry.operators.components import components
from quarry.llm.frames import boxed, documents, keep
from quarry.llm.words import mix, shingles, texts

REGISTERS = 128
BAND_ROWS = 5
PERCENT = 80  # least similarity of linked documents
# An estimate is off by more than five standard deviations in one of 3 million pairs.
SLACK = 5 * (PERCENT / 100 * (1 - PERCENT / 100) / REGISTERS) ** 0.5

TURNS = 2  # comparisons with a bucket's largest group before all groups are compared
BLOCK = 1 << 16  # shingles that a block of a bucket's members holds, or one document


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found, bands = [], [], [], []
            for raw in texts(batch["text"]):
                elements = shingles(raw, words)
                sizes.append(len(elements))
                if not len(elements):
                    for column in (digests, found, bands):
                        column.append(None)
                    continue
                values = sketch.registers(elements, REGISTERS)
                digests.append(int(mix(elements).sum(dtype=np.uint64).view(np.int64)))
                found.append(values.tobytes())
                bands.append(sketch.band_keys(values, BAND_ROWS).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.int64()),
                    pa.array(found, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "size", "digest", "registers", "bands"],
            )

    return sign


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose registers allow the wanted similarity."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            sizes = (batch[c].to_numpy().astype(float) for c in ("na", "nb"))
            likely = sketch.similarity(a, b, *sizes) >= PERCENT / 100 - SLACK
            yield batch.select(["a", "b"]).filter(pa.array(likely))


def _elements(words: int):
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(raw, words).tobytes() for raw in texts(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], sets], ["id", "elements"])

    return elements


def _similar(size_a, size_b, both):
    return 100 * both >= PERCENT * (size_a + size_b - both)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(texts(batch["ea"]), texts(batch["eb"])):
            a, b = np.frombuffer(a.tobytes(), np.uint64), np.frombuffer(b.tobytes(), np.uint64)
            linked.append(_similar(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the members outside a bucket's largest group to other groups, one for each group."""
    for batch in batches:
        found = []
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            for some, others in [(left, right)] + [(right, left)] * (left[0]["id"] != right[0]["id"]):
                sets = [np.frombuffer(m["elements"], np.uint64) for m in others]
                sizes, joined = np.array([len(x) for x in sets]), np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                groups, ids = (np.array([m[k] for m in others]) for k in ("group", "id"))
                for one in some:
                    if one["outside"]:
                        mine = np.frombuffer(one["elements"], np.uint64)
                        at = np.minimum(np.searchsorted(mine, joined), len(mine) - 1)
                        both = np.add.reduceat((mine[at] == joined).astype(np.int64), starts)
                        near = np.flatnonzero(_similar(len(mine), sizes, both) & (groups != one["group"]))
                        _, first = np.unique(groups[near], return_index=True)
                        found += [(one["id"], y) for y in ids[near[first]].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _sets_of(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents with the given ids, made once."""
    wanted = docs.join(ids.distinct(), "id", "left_semi")
    return keep(wanted.mapInArrow(_elements(words), "id long, elements binary"), "shingle-sets")


def _links(pairs: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b) whose full sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("size").alias(f"n{c}"), F.col("registers").alias(f"r{c}"))
    likely = keep(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely, "a long, b long"), "likely-pairs")
    side = lambda c: full.select(F.col("id").alias(c), F.col("elements").alias(f"e{c}"))
    return keep(likely.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm, "a long, b long"), "links")


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a < b").distinct()


def _mixed(placed: DataFrame) -> DataFrame:
    """The members (bucket, id, group) of buckets that hold several groups, with their largest group."""
    sizes = placed.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
    return placed.join(largest.where("groups > 1").drop("groups"), "bucket")


def _centred(placed: DataFrame, turn: int) -> DataFrame:
    mixed, by = _mixed(placed), F.xxhash64("id", "bucket", F.lit(turn))
    centres = mixed.where("group = largest").groupBy("bucket").agg(F.min_by("id", by).alias("low"), F.max_by("id", by).alias("high"))
    outside = mixed.where("group <> largest").select("bucket", F.col("id").alias("x"))
    return outside.join(centres, "bucket").select("x", F.explode(F.array("low", "high")).alias("y"))


def _across(placed: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """All groups within a bucket that a link joins, found block by block on full sets."""
    mixed = keep(_mixed(placed).withColumn("outside", F.expr("group <> largest")), "mixed-buckets")
    parts = mixed.join(sets.select("id", "size"), "id").groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK).alias("parts"))
    member = F.struct("id", "group", "outside", "elements")
    blocks = (
        mixed.join(parts, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .join(full, "id")
        .groupBy("bucket", "part")
        .agg(F.array_sort(F.collect_list(member)).alias("members"), F.max("outside").alias("outside"))
    )
    blocks = keep(blocks, "bucket-blocks")
    left = blocks.select("bucket", F.col("part").alias("p"), F.col("members").alias("left"), F.col("outside").alias("o"))
    right = blocks.withColumnRenamed("members", "right")
    pairs = left.join(right, "bucket").where("p <= part and (o or outside)")
    return pairs.select("left", "right").mapInArrow(_between, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a similarity of 0.8 or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (true for that document alone). Texts
    with fewer than ``words`` words have one shingle, their whole sequence; null
    texts and texts without words have none and are linked with nothing. Rows
    that share a doc_id are one document; a row without doc_id stands alone,
    with a null component, and is kept.

    Within a bucket, all members outside its largest group are compared with two
    members of that group, other ones in each of two turns, which joins many copies
    of a text with few comparisons each. Then every member still outside is held
    against all members of other groups in its bucket, in blocks of bounded size
    that only give the links they find, so that no link between groups is lost.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = keep(
        docs.mapInArrow(_sign(words), "id long, size long, digest long, registers binary, bands array<long>"), "signatures"
    )
    filled = signed.where("size > 0 and id is not null")
    first = filled.groupBy("digest", "size").agg(F.min("id").alias("id"))
    copies = filled.select("digest", "size", F.col("id").alias("b")).join(first, ["digest", "size"]).select(F.col("id").alias("a"), "b")
    copies = copies.where("a <> b")
    sets = keep(filled.join(first, ["id", "digest", "size"], "left_semi"), "distinct-sets")

    members = sets.select("id", F.explode("bands").alias("bucket"))
    several = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(members.join(several, "bucket", "left_semi"), "buckets")
    full = _sets_of(members.select("id"), docs, words)
    found, placed = [], members.withColumn("group", F.col("id"))
    for turn in range(TURNS):
        found.append(_links(_pairs(_centred(placed, turn)), sets, full))
        groups = components(reduce(DataFrame.unionByName, found))
        found = [groups.select(F.col("id").alias("a"), F.col("component").alias("b"))]
        placed = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("group"))
    groups = components(reduce(DataFrame.unionByName, [copies, *found, _across(placed, sets, full)]))

    return signed.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """The documents without near-duplicates: of each group, one row stays, whole.

    All columns come back as they were. Of rows that repeat a doc_id, those with
    different texts in a kept document all stay.
    """
    kept = near_duplicates(docs, words).where("kept").select(F.col("doc_id").alias("id")).distinct()
    rows = boxed(docs, id=F.col("doc_id").cast("long"))
    single = rows.where("id is not null").join(kept, "id", "left_semi")
    single = single.withColumn("text", F.xxhash64("row.text"))
    single = single.withColumn("copy", F.row_number().over(Window.partitionBy("id", "text").orderBy("id"))).where("copy = 1")
    return single.select("row.*").unionByName(rows.where("id is null").select("row.*"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by runs of two words."""
    return near_duplicates(documents(spark, tables_dir), words=2)
