"""Training batches from length buckets with the least padding.

Dynamic programming over the histogram of all lengths finds the bucket
boundaries; in each bucket, as many texts form a batch as the token budget
allows at the bucket's padded length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import boxed, documents, keep

SLICES = 4096  # hash slices that a bucket's rows are numbered in, each on its own


def word_count(text: str = "text") -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rounded_up(length: Column) -> Column:
    """Lengths over 256 on a grid of 128 to 256 steps per doubling: few cells for texts of any length."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 7, F.lit(0)))
    return (F.ceil(F.greatest(length, F.lit(1)) / step) * step).cast("long")


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` upper lengths that minimise the padded total.

    ``lengths`` ascend; the largest is always a boundary.
    """
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, back = np.full(len(lengths) + 1, np.inf), []
    cost[0] = 0
    # total[i, j]: cells i to j in one bucket, padded to the length of j
    total = np.where(np.tri(len(lengths), dtype=bool).T, lengths * (before[1:] - before[:-1, None]), np.inf)
    for _ in range(min(buckets, len(lengths))):
        sums = cost[:-1, None] + total
        back.append(sums.argmin(0))
        cost = np.concatenate([[0], np.minimum(sums.min(0), np.inf)])
    found, end = [], len(lengths)
    for choice in reversed(back):
        if end:
            found.append(int(lengths[end - 1]))
            end = int(choice[end - 1])
    return found[::-1]


def pack(docs: DataFrame, buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """Put every row, with its length in ``n_tokens``, into a padded_length, batch and place.

    ``batch`` counts from 0 within a padded length and ``place`` within a batch;
    rows times padded length stay within ``budget``, but for a longer text, which
    is a batch of its own. No text is cut or dropped; empty and null ones count
    as 0 tokens and are padded like one. Added columns replace columns of the
    same name. A padded length is the largest length in its bucket. Lengths over 256
    that differ by less than 1% can be kept together, so the padded total is at
    most 1% above the least possible. Order within a bucket follows a hash, so batches are mixed.
    """
    # Written once, as the costly lengths are used again and again below.
    docs = keep(docs, "text-lengths")
    slices = F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(SLICES))
    rows = boxed(docs, cell=rounded_up(F.col("n_tokens")), slice=slices, by=F.xxhash64("doc_id"))
    counts = keep(rows.groupBy("cell", "slice").agg(F.count("*").alias("n"), F.max("row.n_tokens").alias("top")), "length-counts")
    histogram = counts.groupBy("cell").agg(F.sum("n").alias("n"), F.greatest(F.max("top"), F.lit(1)).alias("top")).orderBy("cell").toPandas()
    if histogram.empty:
        uppers, cells = [1], {1: 1}
    else:
        uppers = boundaries(histogram["top"].to_numpy(), histogram["n"].to_numpy(), buckets)
        cells = dict(zip(histogram["top"].tolist(), histogram["cell"].tolist()))
    padded = F.coalesce(*[F.when(F.col("cell") <= cells[upper], F.lit(upper)) for upper in uppers]).cast("long")

    earlier = Window.partitionBy("padded_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy(padded.alias("padded_length"), "slice").agg(F.sum("n").alias("n"))
    offsets = slices.select("padded_length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("padded_length", "slice").orderBy("by")
    placed = rows.withColumn("padded_length", padded).withColumn("number", F.row_number().over(within) - 1)
    number, size = F.col("offset") + F.col("number"), F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    added = {"padded_length": F.col("padded_length"), "batch": F.floor(number / size), "place": number % size}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.join(offsets, ["padded_length", "slice"]).select(*kept, *[c.cast("long").alias(k) for k, c in added.items()])


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch of every document: (doc_id, n_tokens, padded_length, batch, place)."""
    return pack(documents(spark, tables_dir).select("doc_id", word_count().alias("n_tokens")))
