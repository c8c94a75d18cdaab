"""Connected components of very large link tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.store import keep

PIECE = 1 << 20  # links that a task contracts at once


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of some links beside the smallest id they join it to, without those smallest ids."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(ids))
    while (least[a] != least[b]).any():
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least[least] != least).any():
            least = least[least]
    hung = least != np.arange(len(ids))
    return ids[hung], ids[least[hung]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
        if rows and (batch is None or rows >= PIECE):
            links = pa.Table.from_batches(held)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(links["u"].to_numpy(), links["v"].to_numpy())], ["u", "v"])
            held, rows = [], 0


def components(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id reachable from it: (id, component).

    ``links`` has long columns ``a`` and ``b``; their order, repeats and loops
    don't matter. Tasks first contract the links they hold, in pieces of bounded
    size. Then each turn hangs the larger neighbours of every id, then the
    smaller ones, on the smallest neighbour, until each component is a star
    around its smallest id. That takes at most about log(size) turns, and each is
    two joins and pre-aggregated minima, so a hub with a large share of all links
    never meets in one task.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    while True:
        edges = keep(edges.mapInArrow(_contract, "u long, v long").distinct(), "component-links")
        # Done when every id hangs on one other that hangs on none.
        ends = edges.select("u", F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("up")).distinct())
        if ends.groupBy("u").count().where("count > 1").isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        upper = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = upper.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = lower.unionByName(least.withColumnRenamed("m", "v"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
