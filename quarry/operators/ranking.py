"""Positions within very large groups without sending a group to one task.

A plain ``row_number`` over ``partitionBy(group)`` sorts a whole group in one
task, which fails when one file or key holds a third of all rows. Here the
ordering column is cut into fixed-size blocks: block sizes are counted, turned
into running offsets over the (few) blocks of each group, and the final
``row_number`` runs per (group, block), whose size is bounded by the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 50_000


def position_within(df: DataFrame, group: list[str], order: str, name: str = "position", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``group`` by ascending ``order``.

    ``order`` must be a non-negative integer column, unique within a group
    (such as a line number).
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    tagged = df.withColumn("_blk", blk)
    counts = tagged.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group, "_blk").orderBy(order)
    return (
        tagged.join(offsets, [*group, "_blk"])
        .withColumn(name, (F.col("_off") + F.row_number().over(inner)).cast("long"))
        .drop("_blk", "_off")
    )


def first_k(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank in ``_rank``.

    Spark plans ``row_number() <= k`` as a partial group limit before the
    shuffle, so each map task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def first_k_values(df: DataFrame, group: list[str], order: str, value: str, k: int, name: str) -> DataFrame:
    """Per group, the first ``k`` values by ``order`` as an array (at most ``k`` long)."""
    top = first_k(df.select(*group, order, value), group, [F.col(order)], k)
    return top.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias(name)
    )
