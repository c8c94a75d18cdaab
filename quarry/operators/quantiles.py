"""Exact quantiles of groups of any size.

A plain window over a group's sorted values, or an exact percentile, holds all distinct
values of the group in one task. Here a group is first cut into cells by repeated
histograms: approximate percentiles give the borders, exact counts tell which cell
holds a wanted rank, and only that cell is cut further. What is left fits in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.store import keep

CELLS = 64  # parts that a histogram cuts a cell into
SORTED = 200_000  # distinct values that one task may sort


def quantiles(values: DataFrame, group: list[str], value: str, shares: list[float], at_once: int = SORTED) -> DataFrame:
    """Per group, its exact quantiles at ``shares`` as an array, by linear interpolation between ranks.

    Nulls don't count; a group without values gives no row, and group columns must not be null.
    """
    present = values.where(F.col(value).isNotNull())
    left = keep(present.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")).withColumn("_cell", F.lit(0).cast("long")), "value-counts")
    cell = [*group, "_cell"]
    place = F.col("_share") * (F.col("_n") - 1)
    wanted = left.groupBy(*group).agg(F.sum("_c").alias("_n")).select(
        *group, "_n", F.posexplode(F.array(*[F.lit(float(s)) for s in shares])).alias("_k", "_share"))
    wanted = wanted.select(*group, "_k", place.alias("_place"), F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place)))).alias("_at"))
    wanted = wanted.select(*group, F.lit(0).cast("long").alias("_cell"), "_k", "_place", "_at", F.col("_at").alias("_rank"))

    while (left.groupBy(*cell).count().agg(F.max("count")).first()[0] or 0) > at_once:
        borders = left.groupBy(*cell).agg(F.percentile_approx("_v", [k / CELLS for k in range(1, CELLS)]).alias("_borders"))
        part = F.size(F.filter("_borders", lambda b: b < F.col("_v")))
        binned = left.join(borders, cell).withColumn("_part", part).drop("_borders")
        weights = binned.groupBy(*cell, "_part").agg(F.sum("_c").alias("_w"))
        end = F.sum("_w").over(Window.partitionBy(*cell).orderBy("_part"))
        ends = weights.withColumn("_end", end)
        finer = (F.col("_cell") * CELLS + F.col("_part")).alias("_cell")
        start = F.col("_end") - F.col("_w")
        wanted = keep(wanted.join(ends, cell).where((start <= F.col("_rank")) & (F.col("_rank") < F.col("_end"))).select(
            *group, finer, "_k", "_place", "_at", (F.col("_rank") - start).alias("_rank")), "wanted-ranks")
        left = keep(binned.select(*group, finer, "_v", "_c").join(wanted.select(*cell).distinct(), cell, "left_semi"), "value-counts")

    ordered = left.withColumn("_end", F.sum("_c").over(Window.partitionBy(*cell).orderBy("_v")))
    found = ordered.join(wanted, cell).where((F.col("_end") - F.col("_c") <= F.col("_rank")) & (F.col("_rank") < F.col("_end")))
    # The nearer a rank lies to the wanted place, the more its value counts.
    weight = 1 - F.abs(F.col("_place") - F.col("_at"))
    value = F.when(F.min("_v") == F.max("_v"), F.min("_v")).otherwise(F.sum(weight * F.col("_v")))
    each = found.groupBy(*group, "_k").agg(value.alias("_q"))
    return each.groupBy(*group).agg(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_q"))), lambda q: q["_q"]).alias("quantiles"))
